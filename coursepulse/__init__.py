"""Customer analytics for an online course platform on Apache Spark.

Validation, profiling, RFM scoring, behaviour features, rule-based segments,
dashboard measures, approximate queries, models, streams and the nightly
refresh. :mod:`coursepulse.jobs` has one entry point per query.
"""
