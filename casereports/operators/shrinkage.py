"""Disproportionality scores that few cases can't inflate.

The number of cases of a product and a reaction is taken as Poisson distributed
around its expected number times a rate. How such rates vary over all products and
reactions is learned from the data as a mixture of two gamma distributions. Each
score then weighs a pair's own cases against what is usual.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casereports.functions.gamma import digamma, log_gamma, mixture_quantile, trigamma
from casereports.storage import write_table

# Shapes and rates of both distributions and the weight of the first, from which the fit starts.
STARTS = [(0.2, 0.1, 2.0, 4.0, 1 / 3), (1.0, 1.0, 5.0, 5.0, 0.5), (0.5, 0.5, 50.0, 50.0, 0.2), (0.1, 0.5, 3.0, 2.0, 0.7)]


def count_cells(signals: DataFrame) -> DataFrame:
    """``a``, ``expected`` and how many combinations of product and reaction have them, those without cases included.

    ``signals`` has a row per combination with cases and its four-fold table. Those
    without are counted through the sizes of products and reactions: only distinct
    sizes are combined, whose number grows with the root of the cases at most.
    """
    a, b, c, d = (F.col(x) for x in "abcd")
    held = signals.select("product_name", "reaction", "a", (a + b).alias("n_product"), (a + c).alias("n_reaction"), (a + b + c + d).alias("n"))
    products = held.select("product_name", "n_product", "n").distinct().groupBy("n_product", "n").agg(F.count("*").alias("products"))
    reactions = held.select("reaction", "n_reaction").distinct().groupBy("n_reaction").agg(F.count("*").alias("reactions"))
    every = reactions.agg(F.collect_list(F.struct("n_reaction", "reactions")).alias("sizes"))  # a single row
    combined = products.join(F.broadcast(every)).select("n_product", "n", "products", F.inline("sizes"))
    some = held.groupBy("n_product", "n_reaction").agg(F.count("*").alias("some"))
    none = combined.join(some, ["n_product", "n_reaction"], "left").select(
        F.lit(0).cast("long").alias("a"), (F.col("n_product") * F.col("n_reaction").cast("double") / F.col("n")).alias("expected"),
        (F.col("products") * F.col("reactions") - F.coalesce("some", F.lit(0))).alias("cells")).where("cells > 0")
    return none.union(held.groupBy("a", (F.col("n_product") * F.col("n_reaction").cast("double") / F.col("n")).alias("expected")).agg(F.count("*")))


def _component(a: np.ndarray, e: np.ndarray, alpha: float, beta: float) -> tuple[np.ndarray, ...]:
    """Log-likelihood of the counts for one gamma distribution, with first and second derivatives by the logarithms of its parameters."""
    fit = log_gamma(a + alpha) - log_gamma(np.float64(alpha)) - log_gamma(a + 1) + alpha * np.log(beta / (beta + e)) + a * np.log(e / (beta + e))
    by_alpha = alpha * (digamma(a + alpha) - digamma(np.float64(alpha)) + np.log(beta / (beta + e)))
    by_beta = alpha - beta * (alpha + a) / (beta + e)
    twice_alpha = by_alpha + alpha**2 * (trigamma(a + alpha) - trigamma(np.float64(alpha)))
    both = alpha * e / (beta + e)
    twice_beta = -beta * (alpha + a) * e / (beta + e) ** 2
    return fit, by_alpha, by_beta, twice_alpha, both, twice_beta


def likelihood(cells: pd.DataFrame, point: np.ndarray) -> np.ndarray:
    """Log-likelihood of the cells, its gradient and its matrix of second derivatives, in one array of 31 numbers.

    ``point`` holds the logarithms of shape and rate of both distributions, and the log-odds of the first.
    """
    a, e, n = (cells[c].to_numpy(float) for c in ("a", "expected", "cells"))
    share = 1 / (1 + np.exp(-point[4]))
    parts = [_component(a, e, *np.exp(point[i : i + 2])) for i in (0, 2)]
    weighted = np.stack([parts[0][0] + np.log(share), parts[1][0] + np.log1p(-share)])
    fit = np.logaddexp(*weighted)
    own = np.exp(weighted - fit)  # how likely each distribution is for each cell
    slope, curve = np.zeros((5, len(a))), np.zeros((5, 5, len(a)))
    for i, (part, odds) in enumerate(zip(parts, (1 - share, -share))):
        g, h = np.zeros((5, len(a))), np.zeros((5, 5, len(a)))
        g[2 * i], g[2 * i + 1], g[4] = part[1], part[2], odds
        h[2 * i, 2 * i], h[2 * i, 2 * i + 1], h[2 * i + 1, 2 * i], h[2 * i + 1, 2 * i + 1] = part[3], part[4], part[4], part[5]
        h[4, 4] = -share * (1 - share)
        slope += own[i] * g
        curve += own[i] * (h + g[:, None] * g[None])
    curve -= slope[:, None] * slope[None]
    return np.concatenate([[fit @ n], slope @ n, (curve @ n).ravel()])


def fit_rates(cells: DataFrame, rounds: int = 60, gain: float = 1e-3) -> tuple[float, ...]:
    """The likeliest (alpha1, beta1, alpha2, beta2, weight), by Newton steps from several starts at once.

    Every round is one pass over the cells that returns 31 sums for each start. A
    step that lowers the likelihood is taken back and made shorter. The fit ends when
    no start has gained more than ``gain`` in its last full step.
    """
    points = [np.array([*np.log(s[:4]), np.log(s[4] / (1 - s[4]))]) for s in STARTS]

    def measure(tried: list[np.ndarray]) -> np.ndarray:
        def sums(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for part in parts:
                yield pd.DataFrame({"i": np.arange(31 * len(tried)), "x": np.concatenate([likelihood(part, p) for p in tried])})

        rows = cells.mapInPandas(sums, "i int, x double").groupBy("i").agg(F.sum("x").alias("x")).collect()
        out = np.zeros(31 * len(tried))
        for r in rows:
            out[r.i] = r.x
        return out.reshape(len(tried), 31)

    best = list(zip(points, measure(points)))
    damping, done = [1e-3] * len(points), [False] * len(points)
    for _ in range(rounds):
        tried = []
        for (point, state), least in zip(best, damping):
            values, vectors = np.linalg.eigh(-state[6:].reshape(5, 5))
            bend = np.abs(values) + least * np.abs(values).max() + 1e-9
            step = vectors @ ((vectors.T @ state[1:6]) / bend)
            tried.append(np.clip(point + step / max(1.0, np.abs(step).max() / 2), -12, 12))
        for i, (point, state) in enumerate(zip(tried, measure(tried))):
            better = state[0] > best[i][1][0]
            done[i] = state[0] - best[i][1][0] < gain and (better or damping[i] > 1e3)
            damping[i] = damping[i] / 10 if better else damping[i] * 10
            if better:
                best[i] = (point, state)
        if all(done):
            break
    point = max(best, key=lambda b: b[1][0])[0]
    return (*np.exp(point[:4]).tolist(), float(1 / (1 + np.exp(-point[4]))))


def shrunken_signal_scores(signals: DataFrame, path: str) -> DataFrame:
    """``signals`` with the expected number of cases, the usual rate given the cases, and its lower bound.

    ``ebgm`` is the geometric mean of the rate, ``eb05`` its 5th percentile. The
    fitted parameters are the same in every row. Tables are written below ``path``.
    """
    signals = write_table(signals.select("product_name", "reaction", "a", "b", "c", "d"), path + "/signals")
    schema = "product_name string, reaction string, a bigint, expected double, ebgm double, eb05 double"
    if signals.isEmpty():
        return signals.sparkSession.createDataFrame([], schema + ", alpha1 double, beta1 double, alpha2 double, beta2 double, weight double")
    alpha1, beta1, alpha2, beta2, weight = fitted = fit_rates(write_table(count_cells(signals), path + "/cells"))

    def score(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            a, e = part["a"].to_numpy(float), part["expected"].to_numpy(float)
            first, second = _component(a, e, alpha1, beta1)[0], _component(a, e, alpha2, beta2)[0]
            own = 1 / (1 + np.exp(np.clip(second - first, -700, 700)) * (1 - weight) / weight)
            mean = own * (digamma(a + alpha1) - np.log(e + beta1)) + (1 - own) * (digamma(a + alpha2) - np.log(e + beta2))
            low = mixture_quantile(0.05, own, (a + alpha1, a + alpha2), (e + beta1, e + beta2))
            yield part.assign(ebgm=np.exp(mean), eb05=low)

    n = F.col("a") + F.col("b") + F.col("c") + F.col("d")
    expected = (F.col("a") + F.col("b")) * (F.col("a") + F.col("c")).cast("double") / n
    scored = signals.select("product_name", "reaction", "a", expected.alias("expected")).mapInPandas(score, schema)
    return scored.select("*", *[F.lit(value).alias(name) for name, value in zip(("alpha1", "beta1", "alpha2", "beta2", "weight"), fitted)])
