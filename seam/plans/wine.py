"""Wine quality jobs: profiling, outliers, scaling, splits, linear and
forest models, and their evaluation.

Profiling works on a long (row_id, segment, measure, value) form so that one
aggregation covers every measure.  Exact quantiles and ranks come from counts
of values (:mod:`seam.operators.stats`), not from sorted rows; linear models are
solved from distributed moment sums (:mod:`seam.operators.linear`), so only
coefficient-sized statistics ever reach the Spark driver.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seam.operators import linear
from seam.operators.ranking import ranks_within, split_by_rank
from seam.operators.stats import (exact_quantiles, gaussian_kde_grid,
                                  join_small, pearson, rank_correlation,
                                  unpivot)
from seam.session import cut_lineage, run_dir, shared_dir
from seam.sources.sinks import write_table
from seam.sources.tables import WINE_MEASURES, read_table

# Features the serving models use, per segment.
SERVING_FEATURES = {
    "red": ["sulphates", "alcohol", "citric_acid", "volatile_acidity"],
    "white": ["density", "alcohol", "residual_sugar", "volatile_acidity",
              "chlorides"],
}
SEED = 42
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def _wine(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wine_samples")


def _long(wine: DataFrame, measures: list[str]) -> DataFrame:
    return unpivot(wine, ["row_id", "segment"], measures)


# ---------------------------------------------------------------- profiling

def describe(wine: DataFrame, measures: list[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles, max per
    (segment, measure)."""
    long = _long(wine, measures)
    basic = long.groupBy("segment", "measure").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.when(F.count("value") >= 2, F.stddev_samp("value")).alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    quart = exact_quantiles(long, ["segment", "measure"], "value",
                            QUARTILES)
    return basic.join(quart, ["segment", "measure"], "left").select(
        "segment", "measure", "count", "mean", "std", "min", "q1", "median",
        "q3", "max")


def wine_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics per wine segment and measure (and quality)."""
    return describe(_wine(spark, data_dir), [*WINE_MEASURES, "quality"])


def wine_approx_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles from mergeable sketches: one pass, bounded
    memory per group, rank error at most 1/10,000 of the count."""
    long = _long(_wine(spark, data_dir), [*WINE_MEASURES, "quality"])
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], 10000)
    return long.groupBy("segment", "measure").agg(
        F.count("value").alias("count"), q.alias("_q")).select(
        "segment", "measure", "count", F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))


def missing_profile(wine: DataFrame) -> DataFrame:
    """Rows, NULL-or-NaN count and negative count per (segment, column)."""
    cols = ["row_id", "segment", "quality", *WINE_MEASURES]
    aggs = [F.count(F.lit(1)).alias("rows")]
    for c in cols:
        numeric = c != "segment"
        miss = F.col(c).isNull() | (F.isnan(c) if numeric else F.lit(False))
        aggs.append(F.count_if(miss).alias(f"{c}__m"))
        aggs.append((F.count_if(F.col(c) < 0) if numeric
                     else F.lit(0).cast("long")).alias(f"{c}__n"))
    wide = wine.groupBy("segment").agg(*aggs)
    stack = ", ".join(f"'{c}', `{c}__m`, `{c}__n`" for c in cols)
    return wide.selectExpr(
        "segment", "rows",
        f"stack({len(cols)}, {stack}) as (column_name, missing, negative)"
    ).select("segment", "column_name", "rows",
             F.col("missing").cast("long").alias("missing"),
             F.col("negative").cast("long").alias("negative"))


def wine_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and negative values per wine column and segment."""
    return missing_profile(_wine(spark, data_dir))


def iqr_fences(wine: DataFrame, measures: list[str], k: float = 1.5
               ) -> DataFrame:
    """(segment, measure, lower, upper) from exact quartiles."""
    q = exact_quantiles(_long(wine, measures), ["segment", "measure"],
                        "value", {"q1": 0.25, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    return q.select("segment", "measure",
                    (F.col("q1") - k * iqr).alias("lower"),
                    (F.col("q3") + k * iqr).alias("upper"))


def filter_outliers_iqr(wine: DataFrame, measures: list[str],
                        k: float = 1.5) -> DataFrame:
    """Drop rows strictly outside any measure's fences; fences come from the
    unfiltered data and NULLs never drop a row."""
    fences = iqr_fences(wine, measures, k)
    wide = fences.groupBy("segment").pivot("measure", measures).agg(
        F.first(F.struct("lower", "upper")))
    wide = wide.select("segment", *[F.col(m).alias(f"_f_{m}")
                                    for m in measures])
    joined = join_small(wine, wide, "segment", "left")
    keep = F.lit(True)
    for m in measures:
        f = F.col(f"_f_{m}")
        inside = (F.col(m).isNull() | f.isNull()
                  | ((F.col(m) >= f["lower"]) & (F.col(m) <= f["upper"])))
        keep = keep & inside
    return joined.where(keep).select(*wine.columns)


def wine_outlier_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wine rows inside the 1.5-IQR fences of every measure."""
    return filter_outliers_iqr(_wine(spark, data_dir), WINE_MEASURES)


def wine_median_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Absolute deviation of each value from its segment median."""
    long = _long(_wine(spark, data_dir), WINE_MEASURES)
    med = exact_quantiles(long, ["segment", "measure"], "value",
                          {"median": 0.5})
    vals = long.where(F.col("value").isNotNull())
    return join_small(vals, med, ["segment", "measure"]).select(
        "row_id", "measure", "value", "median",
        F.abs(F.col("value") - F.col("median")).alias("deviation"))


def wine_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson r between all measures and quality, in one
    aggregation pass per segment."""
    wine = _wine(spark, data_dir)
    cols = sorted([*WINE_MEASURES, "quality"])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i + 1:]]
    aggs = []
    for k, (a, b) in enumerate(pairs):
        both = F.col(a).isNotNull() & F.col(b).isNotNull()
        aggs += [F.count_if(both).alias(f"n{k}"),
                 pearson(F.col(a).cast("double"), F.col(b).cast("double"))
                 .alias(f"r{k}")]
    wide = wine.groupBy("segment").agg(*aggs)
    stack = ", ".join(f"'{a}', '{b}', n{k}, r{k}"
                      for k, (a, b) in enumerate(pairs))
    return wide.selectExpr(
        "segment", f"stack({len(pairs)}, {stack}) as (col_a, col_b, n, r)")


def wine_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho of each measure with quality (average ranks for ties),
    positioned from strongest positive to strongest negative."""
    wine = _wine(spark, data_dir)
    long = unpivot(wine, ["segment", "quality"], WINE_MEASURES).where(
        F.col("value").isNotNull() & F.col("quality").isNotNull())
    group = ["segment", "measure"]
    rho = rank_correlation(long, group, "value", "quality")
    pos = F.row_number().over(Window.partitionBy("segment").orderBy(
        F.col("rho").desc_nulls_last(), "measure"))
    return rho.select(*group, "n", "rho", pos.cast("int").alias("position"))


def wine_density_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of each measure on a 1,000-point grid."""
    long = _long(_wine(spark, data_dir), WINE_MEASURES)
    return gaussian_kde_grid(long, ["segment", "measure"], "value").select(
        "segment", "measure", F.col("point_index").cast("int"), "x",
        "density")


def wine_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per group of identical measurements and grade (NULLs equal):
    the smallest row_id and the group size."""
    wine = _wine(spark, data_dir)
    return wine.groupBy("segment", "quality", *WINE_MEASURES).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")
    ).select("row_id", "copies")


# ---------------------------------------------------------------- scaling

def fit_standardizer(wine: DataFrame, measures: list[str]) -> DataFrame:
    """(segment, measure, mean, std) with the population std."""
    long = _long(wine, measures)
    return long.groupBy("segment", "measure").agg(
        F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"))


def apply_standardizer(wine: DataFrame, stats: DataFrame,
                       measures: list[str]) -> DataFrame:
    """Replace each measure by z = (x - mean) / std; std 0 gives NULL."""
    wide = stats.groupBy("segment").pivot("measure", measures).agg(
        F.first(F.struct("mean", "std")))
    wide = wide.select("segment", *[F.col(m).alias(f"_s_{m}")
                                    for m in measures])
    joined = join_small(wine, wide, "segment", "left")
    z = {m: F.when(F.col(f"_s_{m}")["std"] > 0,
                   (F.col(m) - F.col(f"_s_{m}")["mean"])
                   / F.col(f"_s_{m}")["std"]) for m in measures}
    return joined.select(*[z[c].alias(c) if c in z else F.col(c)
                           for c in wine.columns])


def wine_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised measures; the fitted statistics are saved as a table in
    the shared folder and read back before they are applied."""
    wine = _wine(spark, data_dir)
    path = write_table(fit_standardizer(wine, WINE_MEASURES),
                       run_dir(spark, "wine_standardize") + "/stats")
    stats = spark.read.parquet(path)
    return apply_standardizer(wine, stats, WINE_MEASURES)


# ---------------------------------------------------------------- models

MODEL_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("term", T.StringType()),
    T.StructField("coefficient", T.DoubleType()),
    T.StructField("rows", T.LongType()),
])


def fit_linear_models(wine: DataFrame, features: dict[str, list[str]],
                      label: str = "quality", standardise: bool = False,
                      ridge: float = 0.0) -> DataFrame:
    """Least squares with intercept per segment on that segment's features.
    Returns (segment, term, coefficient, rows); a singular segment gives no
    rows."""
    spark = wine.sparkSession
    rows = []
    for seg, feats in features.items():
        moments = linear.moment_sums(wine.where(F.col("segment") == seg), [],
                                     feats, label)
        m = moments.get(())
        if m is None or m.n == 0:
            continue
        coef = linear.solve(m, ridge=ridge, standardise=standardise)
        if coef is None:
            continue
        for term, c in zip(["intercept", *feats], coef):
            rows.append((seg, term, float(c), int(m.n)))
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def save_model(model: DataFrame, path: str) -> str:
    """Persist a coefficient table; the terms carry the feature list."""
    return write_table(model, path)


def score_linear(wine: DataFrame, model: DataFrame,
                 measures: list[str] = WINE_MEASURES) -> DataFrame:
    """prediction = intercept + sum(coefficient * feature) with the row's
    segment model; NULL when a feature is NULL or there is no model.
    grade is the prediction rounded half to even."""
    coefs = model.groupBy("segment").agg(F.map_from_entries(F.collect_list(
        F.struct("term", "coefficient"))).alias("_coef"))
    joined = join_small(wine, coefs, "segment", "left")
    vals = F.create_map(*[x for m in measures
                          for x in (F.lit(m), F.col(m).cast("double"))])
    terms = F.filter(F.map_keys("_coef"), lambda k: k != "intercept")
    pred = F.aggregate(terms, F.element_at("_coef", F.lit("intercept")),
                       lambda acc, k: acc + F.element_at("_coef", k)
                       * F.element_at(vals, k))
    out = joined.withColumn("prediction", pred).drop("_coef")
    return out.withColumn("grade", F.bround("prediction", 0).cast("int"))


def _model_folder(spark: SparkSession, data_dir: str) -> str:
    """Where the linear models of a data folder are kept, one version per
    fit."""
    return f"{shared_dir(spark)}/wine-linear-models/{crc32(data_dir.encode())}"


def load_linear_models(spark: SparkSession, data_dir: str) -> DataFrame | None:
    """The models that were fitted last on a data folder, if there are any."""
    schema = T.StructType([*MODEL_SCHEMA.fields,
                           T.StructField("fitted_at", T.TimestampType())])
    try:
        fits = spark.read.schema(schema).parquet(_model_folder(spark, data_dir))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = fits.agg(F.max("fitted_at")).first()[0]
    return None if latest is None else fits.where(
        F.col("fitted_at") == latest).drop("fitted_at")


def wine_linear_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-segment least-squares coefficients, saved with their features for
    scoring."""
    model = fit_linear_models(_wine(spark, data_dir), SERVING_FEATURES)
    write_table(model.withColumn("fitted_at", F.current_timestamp()),
                _model_folder(spark, data_dir), mode="append")
    saved = load_linear_models(spark, data_dir)
    return model if saved is None else saved


def _saved_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the saved models; only a data folder without any is fitted."""
    model = load_linear_models(spark, data_dir)
    return score_linear(_wine(spark, data_dir), wine_linear_fit(
        spark, data_dir) if model is None else model)


def wine_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every wine row scored with its segment's saved linear model."""
    return _saved_scores(spark, data_dir).select(
        "row_id", "segment", "quality", "prediction", "grade")


def rounded_accuracy(scored: DataFrame) -> DataFrame:
    """Hits of the rounded grade per (segment, quality), plus a per-segment
    total row with quality NULL."""
    s = scored.where(F.col("grade").isNotNull())
    hit = (F.col("grade") == F.col("quality")).cast("long")
    agg = [F.count(F.lit(1)).alias("rows"), F.sum(hit).alias("hits")]
    per = s.groupBy("segment", "quality").agg(*agg)
    tot = s.groupBy("segment").agg(*agg).select(
        "segment", F.lit(None).cast("int").alias("quality"), "rows", "hits")
    return per.unionByName(tot).withColumn(
        "accuracy", F.col("hits") / F.col("rows"))


def wine_rounded_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return rounded_accuracy(_saved_scores(spark, data_dir))


def regression_metrics(scored: DataFrame, group: list[str],
                       label: str = "quality") -> DataFrame:
    """n, mse and r2 per group over rows with a prediction."""
    s = scored.where(F.col("prediction").isNotNull())
    err = F.col(label) - F.col("prediction")
    return s.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(label) * F.count(F.lit(1))).alias("_sst")
    ).select(*group, "n", "mse",
             F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
             .alias("r2"))


def wine_regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return regression_metrics(_saved_scores(spark, data_dir), ["segment"])


# ---------------------------------------------------------------- splits

def _seeded_ranks(wine: DataFrame, seed: int) -> DataFrame:
    h = F.xxhash64(F.lit(seed), F.col("row_id"))
    return ranks_within(wine.withColumn("_h", h), ["segment"],
                        ["_h", "row_id"], "_rank")


def split_shuffled(wine: DataFrame, test_size: float = 0.3,
                   seed: int = SEED) -> DataFrame:
    """Exactly floor(n * test_size) seeded-random test rows per segment.
    The order is a hash of (seed, row_id), so partitioning never changes
    membership."""
    return split_by_rank(
        wine.withColumn("_h", F.xxhash64(F.lit(seed), F.col("row_id"))),
        ["segment"], ["_h", "row_id"],
        {"test": F.floor(F.col("n") * test_size)}, "train").drop("_h")


def wine_split_shuffled(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_shuffled(_wine(spark, data_dir)).select(
        "row_id", "segment", "split")


def assign_folds(wine: DataFrame, k: int = 5, seed: int = SEED
                 ) -> DataFrame:
    """k seeded folds per segment with sizes differing by at most one, the
    larger folds first."""
    ranked = _seeded_ranks(wine, seed)
    return ranked.withColumn("fold", ((F.col("_rank") - 1) % k).cast("int")
                             ).drop("_h", "_rank")


def wine_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_folds(_wine(spark, data_dir)).select("row_id", "segment",
                                                       "fold")


def split_ordered(wine: DataFrame, test: float = 0.3) -> DataFrame:
    """The first round-half-even(test * n) rows of each segment by row_id are
    'test', the rest 'train'."""
    return split_by_rank(wine, ["segment"], ["row_id"],
                         {"test": F.bround(F.col("n") * test, 0)}, "train")


def usable_rows(df: DataFrame, features: dict[str, list[str]]) -> DataFrame:
    cond = F.lit(False)
    for seg, feats in features.items():
        ok = F.col("segment") == seg
        for f in feats:
            ok = ok & F.col(f).isNotNull()
        cond = cond | ok
    return df.where(cond & F.col("quality").isNotNull())


def _split_metrics(scored: DataFrame) -> DataFrame:
    err = F.col("quality") - F.col("prediction")
    return scored.groupBy("segment", "split").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(err * err).alias("mse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop("quality") * F.count(F.lit(1))).alias("_sst"),
        F.avg((F.col("grade") == F.col("quality")).cast("double"))
        .alias("accuracy")
    ).select("segment", "split", "rows", "mse",
             F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
             .alias("r2"), "accuracy")


def wine_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered 30% hold-out; train-only scaling and linear fit; train and
    test mse, r2 and rounded accuracy.  Scaling statistics and the model
    are saved per segment."""
    wine = _wine(spark, data_dir)
    split = cut_lineage(usable_rows(split_ordered(wine), SERVING_FEATURES))
    train = split.where(F.col("split") == "train")
    out = run_dir(spark, "wine_train_evaluate")
    scaling = fit_standardizer(train, WINE_MEASURES)
    write_table(scaling, out + "/scaling")
    model = fit_linear_models(train, SERVING_FEATURES, standardise=True)
    save_model(model, out + "/model")
    scored = score_linear(split, spark.read.parquet(out + "/model"))
    return _split_metrics(scored)


def wine_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, seeded) per segment on all eleven
    measures, evaluated on the ordered 30% hold-out; models are saved."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import RandomForestRegressor
    wine = _wine(spark, data_dir)
    feats = {s: WINE_MEASURES for s in SERVING_FEATURES}
    split = cut_lineage(usable_rows(split_ordered(wine), feats))
    assembler = VectorAssembler(inputCols=WINE_MEASURES, outputCol="features")
    out = run_dir(spark, "wine_forest")
    parts = []
    for seg in SERVING_FEATURES:
        data = assembler.transform(split.where(F.col("segment") == seg))
        rf = RandomForestRegressor(numTrees=100, seed=SEED, labelCol="quality",
                                   featuresCol="features", maxDepth=8)
        model = rf.fit(data.where(F.col("split") == "train"))
        model.write().overwrite().save(f"{out}/{seg}")
        parts.append(model.transform(data).select(
            "segment", "split", "quality", "prediction"))
    scored = parts[0]
    for p in parts[1:]:
        scored = scored.unionByName(p)
    scored = scored.withColumn("grade", F.bround("prediction", 0).cast("int"))
    return _split_metrics(scored).drop("accuracy")


def _standardised_split(spark, wine, feats):
    split = usable_rows(split_ordered(wine), feats)
    train = split.where(F.col("split") == "train")
    stats = fit_standardizer(train, WINE_MEASURES)
    return apply_standardizer(split, stats, WINE_MEASURES)


def fit_linear_svr(data: DataFrame, features: dict[str, list[str]],
                   label: str = "quality", epsilon: float = 0.1,
                   c: float = 1.0, tolerance: float = 1e-5) -> DataFrame:
    """Epsilon-insensitive linear regression per segment:
    minimise 0.5 * |w|^2 + C * sum(max(0, |y - w.x - b| - epsilon)).

    The loss is half the distance to each edge of the tube, less a constant.
    Each step weighs rows by the inverse of these distances and solves least
    squares, which never raises the loss by more than rounding; it ends once a
    step gains less than ``tolerance`` of the loss.  A step is one distributed
    aggregation, over data checkpointed first.
    """
    spark = data.sparkSession
    data = cut_lineage(data.select("segment", label,
                                   *sorted({f for v in features.values()
                                            for f in v})))
    start = fit_linear_models(data, features).collect()
    rows = []
    for segment, names in features.items():
        w = np.array([r["coefficient"] for r in start
                      if r["segment"] == segment])
        if not len(w):
            continue
        own = data.where(F.col("segment") == segment)
        z = [F.lit(1.0), *map(F.col, names)]
        pairs = [(i, j) for i in range(len(z)) for j in range(i, len(z))]
        best, least = w, np.inf
        while True:
            error = F.col(label) - sum(
                (F.lit(float(v)) * x for v, x in zip(w[1:], z[1:])),
                F.lit(float(w[0])))
            r = own.withColumn("_r", error).withColumns({
                "_u": 1 / F.greatest(F.abs(F.col("_r") - epsilon),
                                     F.lit(1e-4)),
                "_v": 1 / F.greatest(F.abs(F.col("_r") + epsilon),
                                     F.lit(1e-4))})
            pull = (F.col("_u") * (F.col(label) - epsilon)
                    + F.col("_v") * (F.col(label) + epsilon))
            sums = r.agg(
                F.sum(F.greatest(F.abs("_r") - epsilon, F.lit(0.0))),
                *[F.sum(pull * x) for x in z],
                *[F.sum((F.col("_u") + F.col("_v")) * z[i] * z[j])
                  for i, j in pairs]).first()
            loss = 0.5 * float(w[1:] @ w[1:]) + c * sums[0]
            gained = least - loss
            if loss < least:
                best, least = w, loss
            if not gained > tolerance * loss:
                break
            left = np.diag([0.0] + [1.0] * len(names))
            for (i, j), value in zip(pairs, sums[1 + len(z):]):
                left[i, j] += 0.5 * c * value
                left[j, i] = left[i, j]
            w = np.linalg.solve(left, 0.5 * c * np.array(sums[1:1 + len(z)]))
        rows += [(segment, term, float(v), 0)
                 for term, v in zip(["intercept", *names], best)]
    return spark.createDataFrame(rows, MODEL_SCHEMA)


def wine_svr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear epsilon-insensitive regression on train-standardised
    features, evaluated on the ordered hold-out."""
    data = _standardised_split(spark, _wine(spark, data_dir),
                               SERVING_FEATURES)
    train = data.where(F.col("split") == "train")
    model = fit_linear_svr(train, SERVING_FEATURES)
    scored = score_linear(data, model)
    return _split_metrics(scored).drop("accuracy")


def _fold_moments(wine: DataFrame) -> dict[str, dict[int, linear.Moments]]:
    folded = assign_folds(wine)
    out: dict[str, dict[int, linear.Moments]] = {}
    for seg, feats in SERVING_FEATURES.items():
        ms = linear.moment_sums(folded.where(F.col("segment") == seg),
                                ["fold"], feats, "quality", centre_by=[])
        out[seg] = {k[0]: v for k, v in ms.items()}
    return out


def _cv_r2(folds: dict[int, linear.Moments], ridge: float,
           standardise: bool) -> list[tuple[int, int, float | None]]:
    total = None
    for m in folds.values():
        total = m if total is None else total + m
    res = []
    for f in sorted(folds):
        held = folds[f]
        coef = linear.solve(total - held, ridge=ridge,
                            standardise=standardise)
        t = linear.sst(held)
        r2 = None if coef is None or t <= 0 else \
            1 - linear.sse(held, coef) / t
        res.append((f, held.n, r2))
    return res


CV_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("rows", T.LongType()),
    T.StructField("r2", T.DoubleType()),
])


def wine_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold R^2 of the linear model per segment, from one pass of
    per-fold moment sums; the mean row has fold NULL."""
    rows = []
    for seg, folds in _fold_moments(_wine(spark, data_dir)).items():
        res = _cv_r2(folds, 0.0, False)
        rows += [(seg, f, n, r2) for f, n, r2 in res]
        vals = [r2 for _, _, r2 in res if r2 is not None]
        rows.append((seg, None, sum(n for _, n, _ in res),
                     float(np.mean(vals)) if vals else None))
    return spark.createDataFrame(rows, CV_SCHEMA)


SEARCH_SCHEMA = T.StructType([
    T.StructField("segment", T.StringType()),
    T.StructField("penalty", T.DoubleType()),
    T.StructField("mean_r2", T.DoubleType()),
    T.StructField("chosen", T.BooleanType()),
])
PENALTIES = [0.0, 0.01, 0.1, 1.0, 10.0]


def wine_param_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge penalty per segment chosen by mean five-fold R^2 on
    standardised features (scaled with each training fold's statistics)."""
    rows = []
    for seg, folds in _fold_moments(_wine(spark, data_dir)).items():
        scores = []
        for lam in PENALTIES:
            vals = [r2 for _, _, r2 in _cv_r2(folds, lam, True)
                    if r2 is not None]
            scores.append((lam, float(np.mean(vals)) if vals else None))
        valid = [s for s in scores if s[1] is not None]
        best = max(valid, key=lambda s: (s[1], -s[0]))[0] if valid else None
        rows += [(seg, lam, r2, lam == best) for lam, r2 in scores]
    return spark.createDataFrame(rows, SEARCH_SCHEMA)

