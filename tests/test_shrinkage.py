"""Special functions, the fit of reporting rates and the shrunken scores."""

import math
import random

import numpy as np
import pandas as pd
import pytest

from casereports.functions.gamma import digamma, gamma_cdf, log_gamma, mixture_quantile, trigamma
from casereports.operators import shrinkage


def test_gamma_functions():
    x = np.array([0.01, 0.5, 1.0, 3.7, 40.0, 1e5])
    assert log_gamma(x) == pytest.approx([math.lgamma(v) for v in x], rel=1e-12, abs=1e-12)
    h = 1e-5 * x
    assert digamma(x) == pytest.approx((log_gamma(x + h) - log_gamma(x - h)) / (2 * h), rel=1e-5, abs=1e-5)
    assert trigamma(x) == pytest.approx((digamma(x + h) - digamma(x - h)) / (2 * h), rel=1e-5)
    assert gamma_cdf(np.array([1.0, 2.0]), np.array([1.5, 1.5])) == pytest.approx([1 - math.exp(-1.5), 1 - 2.5 * math.exp(-1.5)])
    one = np.ones(1)
    assert mixture_quantile(0.05, one * 0.3, (one, one), (one * 2, one * 2)) == pytest.approx(-math.log(0.95) / 2)


def test_derivatives_match_differences():
    cells = pd.DataFrame({"a": [0, 0, 3, 40], "expected": [0.1, 5.0, 1.0, 20.0], "cells": [50, 3, 2, 1]})
    point = np.array([-0.5, 0.2, 1.0, 0.7, -0.4])
    at = shrinkage.likelihood(cells, point)
    for i in range(5):
        step = np.eye(5)[i] * 1e-5
        change = (shrinkage.likelihood(cells, point + step) - shrinkage.likelihood(cells, point - step)) / 2e-5
        assert change[0] == pytest.approx(at[1 + i], rel=1e-5, abs=1e-6) and change[1:6] == pytest.approx(at[6:].reshape(5, 5)[i], rel=1e-4, abs=1e-5)


def _signals(spark, counts):
    """Four-fold tables of counts per (product, reaction), as if each case had one reaction."""
    products, reactions, total = {}, {}, sum(counts.values())
    for (p, r), n in counts.items():
        products[p], reactions[r] = products.get(p, 0) + n, reactions.get(r, 0) + n
    rows = [(p, r, n, products[p] - n, reactions[r] - n, total - products[p] - reactions[r] + n) for (p, r), n in counts.items() if n]
    return spark.createDataFrame(rows, "product_name string, reaction string, a long, b long, c long, d long")


def test_scores_shrink_and_cells_cover_all_combinations(spark, tmp_path):
    rng = np.random.default_rng(4)
    counts = {(f"p{p}", f"r{r}"): int(rng.poisson(rng.gamma(2, 0.5) * 300 / (r + 1) / (p + 1))) for p in range(12) for r in range(60)}
    counts["p11", "rare"], counts["p0", "r59"] = 1, 90  # one surprising case, and a planted signal
    signals = _signals(spark, counts)
    cells = shrinkage.count_cells(signals).toPandas()
    held = {r for (_, r), n in counts.items() if n}
    assert cells["cells"].sum() == 12 * len(held) and cells.loc[cells["a"] > 0, "cells"].sum() == sum(n > 0 for n in counts.values())

    rows = {(r.product_name, r.reaction): r for r in shrinkage.shrunken_signal_scores(signals, str(tmp_path / "scores")).collect()}
    some = next(iter(rows.values()))
    point = np.array([*np.log([some.alpha1, some.beta1, some.alpha2, some.beta2]), math.log(some.weight / (1 - some.weight))])
    reached, random_walk = shrinkage.likelihood(cells, point)[0], random.Random(2)
    # A plain search from many random points finds nothing much better.
    for _ in range(12):
        trial = np.array([random_walk.uniform(-3, 4) for _ in range(5)])
        best = shrinkage.likelihood(cells, trial)[0]
        for i in range(250):
            other = trial + np.array([random_walk.gauss(0, 0.4 * 0.985**i) for _ in range(5)])
            if (found := shrinkage.likelihood(cells, other)[0]) > best:
                trial, best = other, found
        assert best < reached + 0.5
    alone, signal = rows["p11", "rare"], rows["p0", "r59"]
    assert 1 / alone.expected > 20 and alone.ebgm < 5 and alone.eb05 < alone.ebgm
    assert signal.eb05 > 2 and signal.ebgm < signal.a / signal.expected * 1.01


def test_no_signals(spark, tmp_path):
    assert shrinkage.shrunken_signal_scores(_signals(spark, {}), str(tmp_path / "none")).count() == 0
