"""Models for relations that no straight line follows: a classifier with
hidden layers and regression with a radial kernel."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml import functions as MF
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.operators.ranking import ranks_within
from seam.operators.stats import exact_quantiles, join_small
from seam.plans.training import PATIENCE, split_accuracy
from seam.plans.wine import (SERVING_FEATURES, apply_standardizer,
                             fit_standardizer, split_ordered, usable_rows)
from seam.session import cut_lineage, run_dir
from seam.sources.sinks import write_table
from seam.sources.tables import read_table

SEED = 7


# ---------------------------------------------------------------- layers

def fit_hidden_layers(data: DataFrame, hidden: list[int], out: str,
                      steps: int = 10, most_epochs: int = 20,
                      patience: int = PATIENCE, seed: int = SEED):
    """Train a multi-layer perceptron and return it as it was after the epoch
    with the best validation accuracy, the first of equals.

    ``data`` has split ('train', 'valid', others are ignored), features (a
    vector) and label (0, 1, ...).  An epoch is ``steps`` optimiser steps over
    all training rows.  Training ends once ``patience`` epochs since the last
    improvement had a higher validation loss.  The log of epochs and the model
    are stored in ``out``.
    """
    train = data.where("split = 'train'")
    inputs, classes = len(train.first()["features"]), 1 + int(
        data.agg(F.max("label")).first()[0])
    learner = MultilayerPerceptronClassifier(
        layers=[inputs, *hidden, classes], maxIter=steps, tol=1e-9, seed=seed)
    chance = F.get(MF.vector_to_array("probability"), F.col("label").cast("int"))
    log, best, least, worse = [], None, np.inf, 0
    for epoch in range(1, most_epochs + 1):
        model = learner.fit(train)
        learner.setInitialWeights(model.weights)
        phases = {r["split"]: r for r in model.transform(
            data.where("split in ('train', 'valid')")).groupBy("split").agg(
            F.avg(-F.log(F.greatest(chance, F.lit(1e-300)))).alias("loss"),
            F.avg((F.col("prediction") == F.col("label")).cast("double"))
            .alias("accuracy")).collect()}
        log += [(epoch, name, r["loss"], r["accuracy"])
                for name, r in phases.items()]
        judged = phases.get("valid", phases["train"])
        if best is None or judged["accuracy"] > best[0]:
            best = judged["accuracy"], model
        worse = worse + 1 if judged["loss"] > least else 0
        least = min(least, judged["loss"])
        if worse >= patience:
            break
    write_table(data.sparkSession.createDataFrame(
        log, "epoch int, phase string, loss double, accuracy double"),
        f"{out}/epochs")
    best[1].save(f"{out}/model")
    return best[1]


def opposite_halves(wine: DataFrame) -> DataFrame:
    """Rows with alcohol and ph, split in row order into test, valid and
    train, and labelled 1 if exactly one of the two lies above its median."""
    rows = wine.where("alcohol is not null and ph is not null").select(
        "row_id", "alcohol", "ph")
    ranked = ranks_within(rows, [], ["row_id"], "rank")
    n = ranked.count()
    tested = round(0.3 * n)
    checked = tested + round(0.2 * (n - tested))
    one = rows.withColumn("group", F.lit(0))
    middle = {name: exact_quantiles(one, ["group"], name, {"m": 0.5})
              .first()["m"] for name in ("alcohol", "ph")} if n else {}
    above = [F.col(c) > F.lit(m) for c, m in middle.items()]
    return ranked.select(
        "row_id", "alcohol", "ph",
        F.when(F.col("rank") <= tested, "test").when(
            F.col("rank") <= checked, "valid").otherwise("train")
        .alias("split"),
        (above[0] != above[1] if above else F.lit(False)).cast("double")
        .alias("label"))


def hidden_layer_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy per split of a classifier with hidden layers on wines whose
    alcohol and ph lie on opposite sides of their medians."""
    rows = opposite_halves(read_table(spark, data_dir, "wine_samples"))
    scale = rows.where("split = 'train'").agg(*[
        f(c).alias(f"{n}_{c}") for c in ("alcohol", "ph")
        for n, f in (("mean", F.avg), ("std", F.stddev_pop))]).first()
    if scale["mean_ph"] is None:
        return rows.select("split", F.lit(0).cast("long").alias("rows"),
                           F.lit(0.0).alias("accuracy")).limit(0)
    data = cut_lineage(rows.select(
        "split", "label", F.array(*[
            (F.col(c) - scale[f"mean_{c}"]) / (scale[f"std_{c}"] or 1.0)
            for c in ("alcohol", "ph")]).alias("values"))).select(
        "split", "label", MF.array_to_vector("values").alias("features"))
    model = fit_hidden_layers(data, [12, 6],
                              run_dir(spark, "hidden_layer_classifier"))
    return split_accuracy(model.transform(data))


# ---------------------------------------------------------------- kernel

WAVES = 200


def _waves(inputs: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Random waves whose products average to exp(-d / inputs) for rows at a
    squared distance d."""
    draw = np.random.default_rng(seed)
    return (draw.normal(0, np.sqrt(2 / inputs), (inputs, WAVES)),
            draw.uniform(0, 2 * np.pi, WAVES))


def _mapped(values: pd.Series, seed: int) -> np.ndarray:
    x = np.vstack(values.to_numpy())
    slopes, shifts = _waves(x.shape[1], seed)
    return np.hstack([np.ones((len(x), 1)), np.sqrt(2 / WAVES) * np.cos(
        x @ slopes + shifts)])


def _tube_sums(weights: dict, epsilon: float, seed: int):
    """Partial sums of one step: loss, right side and upper triangle."""
    upper = np.triu_indices(WAVES + 1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for key, rows in batch.groupby(["segment", "target"]):
                z, y = _mapped(rows["values"], seed), rows["y"].to_numpy()
                error = y - z @ weights[key] if key in weights else None
                if error is None:
                    u = v = np.ones(len(y))
                    loss = np.inf
                else:
                    u = 1 / np.maximum(np.abs(error - epsilon), 1e-3)
                    v = 1 / np.maximum(np.abs(error + epsilon), 1e-3)
                    loss = np.maximum(np.abs(error) - epsilon, 0).sum()
                part = np.concatenate([
                    [loss], z.T @ (u * (y - epsilon) + v * (y + epsilon)),
                    (z.T @ (z * (u + v)[:, None]))[upper]])
                sums[key] = sums.get(key, 0) + part
        for (segment, target), part in sums.items():
            yield pd.DataFrame({"segment": segment, "target": target,
                                "at": np.arange(len(part)), "part": part})
    return run


def fit_kernel_svr(data: DataFrame, epsilon: float = 0.1, c: float = 1.0,
                   tolerance: float = 1e-3, seed: int = SEED) -> DataFrame:
    """Epsilon-insensitive regression with a radial kernel, one model per
    segment and target: (segment, target, weights).

    ``data`` has segment, target, values (standardised features) and y.  The
    kernel is approximated by ``WAVES`` random waves, in which the model is
    linear.  Each step weighs rows by the inverse of their distance to the tube
    and solves least squares; the cluster adds up its sums, whose size does not
    grow with the data.  It ends once no loss falls by ``tolerance`` of itself.
    """
    size = WAVES + 1
    upper = np.triu_indices(size)
    weights: dict = {}
    best: dict = {}
    while True:
        sums = data.mapInPandas(
            _tube_sums(weights, epsilon, seed),
            "segment string, target string, at int, part double").groupBy(
            "segment", "target", "at").agg(F.sum("part").alias("part")).toPandas()
        going = False
        for key, rows in sums.groupby(["segment", "target"]):
            part = rows.sort_values("at")["part"].to_numpy()
            w = weights.get(key)
            if w is not None:
                loss = 0.5 * float(w[1:] @ w[1:]) + c * part[0]
                least = best.get(key, (np.inf,))[0]
                going |= not loss >= least * (1 - tolerance)
                if loss < least:
                    best[key] = loss, w
            else:
                going = True
            left = np.zeros((size, size))
            left[upper] = 0.5 * c * part[1 + size:]
            left += np.triu(left, 1).T + np.diag([1e-9] + [1.0] * WAVES)
            weights[key] = np.linalg.solve(left, 0.5 * c * part[1:1 + size])
        if not going:
            break
    return data.sparkSession.createDataFrame(
        [(*key, w.tolist()) for key, (_, w) in best.items()],
        "segment string, target string, weights array<double>")


def score_kernel_svr(data: DataFrame, model: DataFrame, seed: int = SEED
                     ) -> DataFrame:
    """Add ``prediction`` to the rows of segments and targets with a model."""
    def predict(values: pd.Series, weights: pd.Series) -> pd.Series:
        # Segments may have different numbers of features.
        return pd.concat([pd.Series(
            (_mapped(own, seed) * np.vstack(weights[own.index])).sum(axis=1),
            own.index) for _, own in values.groupby(values.map(len))]
        ).reindex(values.index)

    scored = F.pandas_udf(predict, "double")
    return join_small(data, model, ["segment", "target"]).withColumn(
        "prediction", scored("values", "weights")).drop("weights")


def wine_kernel_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of radial-kernel regression of the quality grade, and of how far
    alcohol lies from its median (at most 3), on the ordered hold-out."""
    wine = read_table(spark, data_dir, "wine_samples")
    middle = exact_quantiles(wine, ["segment"], "alcohol", {"middle": 0.5})
    split = join_small(usable_rows(split_ordered(wine), SERVING_FEATURES),
                       middle, "segment").withColumn("deviation", F.least(
                           F.abs(F.col("alcohol") - F.col("middle")), F.lit(3)))
    scaled = apply_standardizer(split, fit_standardizer(
        split.where("split = 'train'"),
        sorted({f for names in SERVING_FEATURES.values() for f in names})),
        sorted({f for names in SERVING_FEATURES.values() for f in names}))
    values = F.coalesce(*[F.when(F.col("segment") == segment, F.array(*names))
                          for segment, names in SERVING_FEATURES.items()])
    data = cut_lineage(with_targets(scaled.withColumn("values", values)))
    path = write_table(fit_kernel_svr(data.where("split = 'train'")),
                       run_dir(spark, "wine_kernel_regression") + "/model")
    error = F.col("y") - F.col("prediction")
    total = F.var_pop("y") * F.count("*")
    return score_kernel_svr(data, spark.read.parquet(path)).groupBy(
        "segment", "target", "split").agg(
        F.count("*").alias("rows"), F.avg(error * error).alias("mse"),
        F.when(total > 0, 1 - F.sum(error * error) / total).alias("r2"))


def with_targets(rows: DataFrame) -> DataFrame:
    """One row per target: the quality grade and the alcohol deviation."""
    return rows.where("forall(values, v -> v is not null)").select(
        "segment", "split", "values", F.inline(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(t).cast("double").alias("y"))
            for t in ("quality", "deviation")])))
