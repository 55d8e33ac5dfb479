"""Models that follow curves, saved models, hashed counts and the registry
table."""

from helpers import data_dir
from pyspark.sql import functions as F
from seam.plans import curved, registry, wine
from seam.sources.sinks import write_table
from seam.sources.tables import read_table


def test_hidden_layers_separate_opposite_halves(spark):
    found = {r["split"]: r for r in curved.hidden_layer_classifier(
        spark, data_dir("sf0.01")).collect()}
    n = read_table(spark, data_dir("sf0.01"), "wine_samples").where(
        "alcohol is not null and ph is not null").count()
    assert found["test"]["rows"] == round(0.3 * n)
    assert found["valid"]["rows"] == round(0.2 * (n - round(0.3 * n)))
    assert sum(r["rows"] for r in found.values()) == n
    assert found["test"]["accuracy"] >= 0.85


def test_kernel_regression_follows_curves(spark):
    found = {(r["segment"], r["target"]): r["r2"]
             for r in curved.wine_kernel_regression(
                 spark, data_dir("sf0.1")).where("split = 'test'").collect()}
    assert len(found) == 4
    for (_, target), r2 in found.items():
        assert r2 >= (0.6 if target == "deviation" else 0.1), found


def test_scoring_loads_the_saved_model(spark, monkeypatch):
    folder = data_dir("sf0.001")
    saved = {(r["segment"], r["term"]): r["coefficient"]
             for r in wine.wine_linear_fit(spark, folder).collect()}

    def no_fit(*_, **__):
        raise AssertionError("scoring must not fit")
    monkeypatch.setattr(wine, "fit_linear_models", no_fit)
    row = wine.wine_score(spark, folder).where(
        "segment = 'red' and prediction is not null").join(
        read_table(spark, folder, "wine_samples").drop("segment", "quality"),
        "row_id").first()
    plain = saved["red", "intercept"] + sum(
        saved["red", f] * row[f] for f in wine.SERVING_FEATURES["red"])
    assert abs(row["prediction"] - plain) < 1e-9


def test_two_appends_continue_the_ids_in_one_table(spark, work_dir):
    users = read_table(spark, data_dir("sf0.01"), "registry_users")
    table, mirror = f"{work_dir}/both/registry", f"{work_dir}/both/mirror"
    first = registry.append_batch(users.where("id < 0"),
                                  users.where("id <= 50"))
    write_table(first, table)
    size = spark.read.parquet(table).count()
    for low, high in ((50, 100), (100, 150)):
        held = spark.read.parquet(table).select(F.col("new_id").alias("id"))
        registry.append_to_registry(registry.append_batch(held, users.where(
            F.col("id").between(low + 1, high))), table, mirror)
        ids = sorted(r[0] for r in spark.read.parquet(table).select(
            "new_id").collect())
        assert ids == list(range(1, len(ids) + 1)) and len(ids) > size
        size = len(ids)
