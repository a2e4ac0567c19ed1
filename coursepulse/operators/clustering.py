"""Data-driven customer groups: k-means over RFM and behaviour features.

An alternative to the rule-based segments. Features are the segmentation's
recency days, purchase rows, spend, completion, rating and engagement; missing
values are imputed with the feature median, features are standardised, and
Spark ML's distributed k-means (k-means|| initialisation, fixed seed) assigns
each customer to a cluster.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.session import checkpoint_root

FEATURES = ["days_since_last_purchase", "total_purchases", "total_spent", "avg_completion_rate",
            "avg_rating", "engagement_ratio"]


def rfm_kmeans_clusters(segmentation: DataFrame, k: int = 6, seed: int = 42,
                        max_iter: int = 30) -> DataFrame:
    """customer_id, rule-based segment, cluster (0..k-1) and distance to its centre."""
    checkpoint_root(segmentation.sparkSession)
    # Every fitting step reads the features, some many times: compute them once.
    feats = segmentation.select("customer_id", "segment",
                                *[F.col(c).cast("double").alias(c) for c in FEATURES]).checkpoint()
    filled = [f"{c}_f" for c in FEATURES]
    model = Pipeline(stages=[
        Imputer(inputCols=FEATURES, outputCols=filled, strategy="median"),
        VectorAssembler(inputCols=filled, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_x", withMean=True, withStd=True),
        KMeans(featuresCol="_x", predictionCol="cluster", k=k, seed=seed, maxIter=max_iter),
    ]).fit(feats)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(feats)
    centre_arr = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres])
    x = vector_to_array(F.col("_x"))
    centre = F.element_at(centre_arr, F.col("cluster") + 1)
    dist = F.sqrt(F.aggregate(F.arrays_zip(x.alias("a"), centre.alias("b")), F.lit(0.0),
                              lambda acc, p: acc + (p["a"] - p["b"]) * (p["a"] - p["b"])))
    return scored.select("customer_id", "segment", F.col("cluster").cast("int"),
                         dist.alias("distance"))
