"""Customer lifetime: the BG/NBD "buy till you die" model (Fader, Hardie and Lee, 2005).

Each buyer is summarised by repeat purchase days x, the time t_x from the first
to the last purchase day and the age T from the first purchase to ``as_of``
(in weeks). Customers with equal (x, t_x, T) contribute equal likelihood terms,
so the summaries are counted per distinct triple first. The four parameters
(r, alpha, a, b) are fitted by maximum likelihood: every evaluation of the
likelihood (and of its finite-difference gradient, and of the candidate steps
of a line search) is one distributed pass over the triples, in which each task
sums the log-likelihood of its rows for a small batch of parameter vectors.
The Spark driver only sees those few sums. Predictions per customer (probability of
being alive, expected purchases over a horizon) are then computed in parallel.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursepulse.functions.dates import to_date_col
from coursepulse.session import checkpoint_root

_LANCZOS = np.array([0.99999999999980993, 676.5203681218851, -1259.1392167224028,
                     771.32342877765313, -176.61502916214059, 12.507343278686905,
                     -0.13857109526572012, 9.9843695780195716e-6, 1.5056327351493116e-7])


def lgamma(z: np.ndarray) -> np.ndarray:
    """log Gamma for positive arguments (Lanczos approximation, g = 7)."""
    z = np.asarray(z, dtype=float) - 1.0
    acc = np.full_like(z, _LANCZOS[0])
    for i in range(1, 9):
        acc = acc + _LANCZOS[i] / (z + i)
    t = z + 7.5
    return 0.5 * math.log(2 * math.pi) + (z + 0.5) * np.log(t) - t + np.log(acc)


def log_likelihood(params: np.ndarray, x: np.ndarray, tx: np.ndarray, T: np.ndarray) -> np.ndarray:
    """Per-row BG/NBD log-likelihood for one parameter vector (r, alpha, a, b)."""
    r, alpha, a, b = params
    head = (lgamma(r + x) - lgamma(r) + r * math.log(alpha)
            + lgamma(a + b) + lgamma(b + x) - lgamma(b) - lgamma(a + b + x))
    u1 = -(r + x) * np.log(alpha + T)
    with np.errstate(divide="ignore", invalid="ignore"):
        u2 = np.where(x > 0, math.log(a) - np.log(np.maximum(b + x - 1, 1e-300))
                      - (r + x) * np.log(alpha + tx), -np.inf)
    top = np.maximum(u1, u2)
    return head + top + np.log(np.exp(u1 - top) + np.exp(u2 - top))


def customer_summaries(purchases: DataFrame, as_of) -> DataFrame:
    """customer_id, x (repeat purchase days), t_x and T in weeks."""
    days = (purchases.where(F.col("customer_id").isNotNull() & F.col("purchase_date").isNotNull()
                            & (F.col("purchase_date") <= to_date_col(as_of)))
            .select("customer_id", "purchase_date").distinct())
    per = days.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_days"), F.min("purchase_date").alias("_first"),
        F.max("purchase_date").alias("_last"))
    return per.select(
        "customer_id", (F.col("_days") - 1).cast("double").alias("x"),
        (F.datediff("_last", "_first") / 7.0).alias("t_x"),
        (F.datediff(to_date_col(as_of), "_first") / 7.0).alias("T"))


def _total_ll(triples: DataFrame, batch: list[np.ndarray]) -> np.ndarray:
    """Sum of weighted log-likelihoods of every parameter vector in ``batch``."""
    params = [np.asarray(p, dtype=float) for p in batch]

    def partial(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros(len(params))
        for f in frames:
            x, tx, T, w = (f[c].to_numpy(dtype=float) for c in ("x", "t_x", "T", "w"))
            for i, p in enumerate(params):
                sums[i] += float(np.sum(w * log_likelihood(p, x, tx, T)))
        yield pd.DataFrame({"i": np.arange(len(params)), "ll": sums})

    rows = triples.mapInPandas(partial, "i int, ll double").groupBy("i").agg(F.sum("ll").alias("ll")).collect()
    out = np.full(len(params), -np.inf)
    for row in rows:
        out[row.i] = row.ll if np.isfinite(row.ll) else -np.inf
    return out


def _derivative_probes(theta: np.ndarray, h: float) -> list[np.ndarray]:
    """theta, theta +- h e_i, and theta +- h e_i +- h e_j (i < j), in that order."""
    eye = np.eye(len(theta))
    probes = [theta]
    for i in range(len(theta)):
        probes += [theta + h * eye[i], theta - h * eye[i]]
    for i in range(len(theta)):
        for j in range(i + 1, len(theta)):
            for si, sj in ((1, 1), (1, -1), (-1, 1), (-1, -1)):
                probes.append(theta + h * (si * eye[i] + sj * eye[j]))
    return probes


def _gradient_hessian(vals: np.ndarray, k: int, h: float) -> tuple[np.ndarray, np.ndarray]:
    f0 = vals[0]
    plus, minus = vals[1:1 + 2 * k:2], vals[2:2 + 2 * k:2]
    grad = (plus - minus) / (2 * h)
    hess = np.diag((plus - 2 * f0 + minus) / h ** 2)
    pos = 1 + 2 * k
    for i in range(k):
        for j in range(i + 1, k):
            pp, pm, mp, mm = vals[pos:pos + 4]
            hess[i, j] = hess[j, i] = (pp - pm - mp + mm) / (4 * h * h)
            pos += 4
    return grad, hess


def fit_bgnbd(triples: DataFrame, max_iter: int = 40, tol: float = 1e-8) -> np.ndarray:
    """Maximum likelihood (r, alpha, a, b) on log-parameters.

    Each iteration takes two distributed passes: one evaluates the likelihood at
    the finite-difference probes for the gradient and Hessian, the next at a
    ladder of step sizes along the Newton direction (or the gradient, where the
    Hessian is not negative definite), keeping the best.
    """
    theta = np.log(np.array([1.0, 10.0, 1.0, 3.0]))
    h = 1e-3
    for _ in range(max_iter):
        vals = _total_ll(triples, [np.exp(p) for p in _derivative_probes(theta, h)])
        current = vals[0]
        grad, hess = _gradient_hessian(vals, len(theta), h)
        if not np.all(np.isfinite(grad)) or np.linalg.norm(grad) < 1e-6:
            break
        direction = grad / max(np.linalg.norm(grad), 1e-12)
        if np.all(np.isfinite(hess)) and np.all(np.linalg.eigvalsh(hess) < 0):
            direction = -np.linalg.solve(hess, grad)
        sizes = 2.0 ** np.arange(0, -12, -1)
        cands = [theta + s * direction for s in sizes]
        lls = _total_ll(triples, [np.exp(c) for c in cands])
        best = int(np.argmax(lls))
        if not lls[best] > current:
            break
        gain = lls[best] - current
        theta = cands[best]
        if gain <= tol * max(1.0, abs(current)):
            break
    else:
        raise RuntimeError(f"the lifetime model did not converge in {max_iter} iterations")
    return np.exp(theta)


def _hyp2f1(a: np.ndarray, b: np.ndarray, c: np.ndarray, z: np.ndarray) -> np.ndarray:
    """The series for 0 <= z < 1, summed until no term changes any value."""
    total = np.ones_like(z)
    term = np.ones_like(z)
    n = 0
    while np.any(np.abs(term) >= 1e-12 * np.abs(total)):
        term = term * (a + n) * (b + n) / ((c + n) * (n + 1)) * z
        total = total + term
        n += 1
    return total


def predict(summaries: DataFrame, params: np.ndarray, horizon_weeks: float) -> DataFrame:
    r, alpha, a, b = (float(v) for v in params)

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            x, tx, T = (f[c].to_numpy(dtype=float) for c in ("x", "t_x", "T"))
            with np.errstate(over="ignore", divide="ignore", invalid="ignore"):
                odds = np.where(x > 0, a / np.maximum(b + x - 1, 1e-300)
                                * ((alpha + T) / (alpha + tx)) ** (r + x), 0.0)
                p_alive = 1.0 / (1.0 + odds)
                if a != 1:
                    t = horizon_weeks
                    z = t / (alpha + T + t)
                    hyp = _hyp2f1(r + x, b + x, a + b + x - 1, z)
                    expected = ((a + b + x - 1) / (a - 1)
                                * (1 - ((alpha + T) / (alpha + T + t)) ** (r + x) * hyp)) / (1 + odds)
                else:
                    expected = np.full_like(x, np.nan)
            yield pd.DataFrame({"customer_id": f["customer_id"], "repeat_purchases": x.astype("int64"),
                                "recency_weeks": tx, "age_weeks": T, "p_alive": p_alive,
                                "expected_purchases": expected,
                                "r": r, "alpha": alpha, "a": a, "b": b})

    schema = ("customer_id string, repeat_purchases long, recency_weeks double, age_weeks double, "
              "p_alive double, expected_purchases double, r double, alpha double, a double, b double")
    return summaries.mapInPandas(score, schema)


def customer_lifetime_value(purchases: DataFrame, as_of="2024-12-31", horizon_days: int = 90) -> DataFrame:
    """Fit BG/NBD to the purchase histories and score every buyer."""
    spark = purchases.sparkSession
    checkpoint_root(spark)
    summaries = customer_summaries(purchases, as_of).checkpoint(eager=True)
    triples = (summaries.groupBy("x", "t_x", "T").agg(F.count(F.lit(1)).cast("double").alias("w"))
               .checkpoint(eager=True))
    params = fit_bgnbd(triples)
    return predict(summaries, params, horizon_days / 7.0)
