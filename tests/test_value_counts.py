"""Quantiles, ranks and joins on values and keys that are spread unevenly."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from seam.operators.ranking import spread_join
from seam.operators.stats import (average_ranks, exact_quantiles,
                                  rank_correlation)

PROBS = {"low": 0.0, "q1": 0.25, "middle": 0.5, "high": 0.99, "top": 1.0}


def uneven():
    """Values that one histogram can't tell apart: outliers far outside, a
    value that most rows share, and a range narrower than one bin."""
    rng = np.random.default_rng(3)
    return {
        "far": [*rng.normal(size=400), 1e300, -1e300],
        "ties": [5.0] * 700 + [*rng.integers(0, 9, 300).astype(float)],
        "close": [*(1 + rng.random(500) * 1e-12), 0.0, 1e6],
        "widest": [-1.7e308, 1.7e308, 0.0, 2.5],
        "one": [7.25],
        None: [1.0, 2.0],
    }


def test_quantiles_of_uneven_values(spark):
    rows = [(g, float(v)) for g, vs in uneven().items() for v in vs]
    rows += [("far", None), ("far", float("nan")), ("empty", None)]
    got = {r["g"]: r for r in exact_quantiles(
        spark.createDataFrame(rows, "g string, v double"), ["g"], "v",
        PROBS).collect()}
    assert set(got) == set(uneven())
    for group, values in uneven().items():
        values = sorted(values)
        for name, p in PROBS.items():
            spot = p * (len(values) - 1)
            low, part = int(spot), spot - int(spot)
            high = values[min(low + 1, len(values) - 1)]
            assert got[group][name] == pytest.approx(
                values[low] * (1 - part) + high * part, rel=1e-12), (group, name)


def test_quantiles_without_rows(spark):
    none = spark.createDataFrame([], "g string, v double")
    assert exact_quantiles(none, ["g"], "v", PROBS).collect() == []


def test_ranks_and_correlation_of_tied_values(spark):
    pdf = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, "a").otherwise("b").alias("g"),
        (F.col("id") * 7919 % 101).cast("double").alias("x"),
        F.when(F.col("id") % 2 == 0, 5).otherwise(
            F.col("id") * 31 % 7).cast("int").alias("y")).toPandas()
    df = spark.createDataFrame(pdf)
    ranks = {(r["g"], r["x"]): r["avg_rank"]
             for r in average_ranks(df, ["g"], "x").collect()}
    rho = {r["g"]: r for r in rank_correlation(df, ["g"], "x", "y").collect()}
    for group, rows in pdf.groupby("g"):
        x, y = rows["x"].rank(), rows["y"].rank()
        assert all(ranks[group, v] == r for v, r in zip(rows["x"], x))
        assert rho[group]["n"] == len(rows)
        assert rho[group]["rho"] == pytest.approx(np.corrcoef(x, y)[0, 1])


def test_correlation_with_a_constant_is_null(spark):
    df = spark.createDataFrame([("a", 1.0, 3), ("a", 2.0, 3)],
                               "g string, x double, y int")
    assert rank_correlation(df, ["g"], "x", "y").first()["rho"] is None


@pytest.mark.parametrize("how", ["inner", "left"])
def test_crowded_keys_are_split(spark, how):
    """One key holds most rows, some of them equal; others are rare, null or
    without a partner."""
    big = spark.range(5000).select(
        F.when(F.col("id") < 4000, "hot").when(F.col("id") < 4500, "rare")
        .when(F.col("id") < 4900, "alone").alias("k"),
        (F.col("id") % 50).alias("v")).repartition(8)
    other = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("rare", 3), (None, 4), ("unused", 5)],
        "k string, w int")
    joined = spread_join(big, other, ["k"], how, rows_per_part=300)
    want = big.join(other, ["k"], how)
    assert joined.columns == want.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, want.collect()))
    assert "_part" in joined._jdf.queryExecution().toString()
