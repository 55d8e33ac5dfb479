"""User registry jobs: validation with reasons, cleaning, appends with
continuing ids, fresh unique codes and image lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seam.functions.text import strip_ws
from seam.operators.ranking import ranks_within
from seam.session import run_dir
from seam.sources.sinks import write_delimited, write_table
from seam.sources.tables import read_table

MAX_NAME = 20
CODE_LOW, CODE_HIGH = 100000, 999999
APPEND_CUTOFF = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)
SEED = 42


def _registry(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registry_users")


def rejection_reasons(users: DataFrame) -> DataFrame:
    """(id, accepted, reasons) with reasons in rule order."""
    name, age, code = strip_ws("username"), strip_ws("age"), \
        strip_ws("user_id")
    missing = name.isNull() | name.isin("", "None")
    bad_part = F.exists(F.split(name, " "), lambda p: (p == "") | ~p.rlike(
        r"^[\p{L}\p{Nd}]+$"))
    reasons = F.array_compact(F.array(
        F.when(missing, F.lit("name_missing")),
        F.when(~missing & bad_part, F.lit("name_chars")),
        F.when(F.coalesce(F.length(name) > MAX_NAME, F.lit(False)),
               F.lit("name_length")),
        F.when(~F.coalesce(age.rlike(r"^[0-9]+$"), F.lit(False)),
               F.lit("age_not_digits")),
        F.when(~F.coalesce(code.rlike(r"^[0-9]{6}$"), F.lit(False)),
               F.lit("code_invalid"))))
    return users.select("id", (F.size(reasons) == 0).alias("accepted"),
                        reasons.alias("reasons"))


def registry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every registry row, and store rejected ones with their reasons."""
    users = _registry(spark, data_dir)
    checked = rejection_reasons(users)
    write_rejections(users, checked, run_dir(spark, "registry-rejections"))
    return checked


def write_rejections(users: DataFrame, checked: DataFrame, path: str) -> str:
    """Quarantine table of rejected rows with their reasons."""
    rejected = users.join(checked.where(~F.col("accepted")), "id")
    return write_table(rejected, path)


def _clean_columns() -> dict[str, Column]:
    raw = strip_ws("username")
    kept = F.regexp_replace(F.col("username"), r"[^\p{L}\p{Nd} ]", "")
    squeezed = F.trim(F.regexp_replace(kept, " +", " "))
    name = F.when(raw == "None", F.lit(None)).otherwise(
        F.when(squeezed == "", F.lit(None)).otherwise(squeezed))
    a = strip_ws("age")
    num = F.when(a.rlike(r"^-?[0-9]+$"), a.try_cast("long"))
    age = F.when(num <= 0, F.lit(1)).otherwise(num).try_cast("int")
    path = F.when(strip_ws("image_path") == "None", F.lit(None)).otherwise(
        F.col("image_path"))
    return {"username": name, "age": age, "image_path": path}


def clean_users(users: DataFrame) -> DataFrame:
    """Normalised username, age and image_path per row."""
    cols = _clean_columns()
    return users.select("id", *[c.alias(n) for n, c in cols.items()])


def registry_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_users(_registry(spark, data_dir))


def image_flags(users: DataFrame) -> DataFrame:
    """has_image = 1 when a path with a file name is on record."""
    p = strip_ws("image_path")
    has = (~p.isin("None", "") & (F.substring_index(p, "/", -1) != ""))
    return users.select("id", "username",
                        F.coalesce(has, F.lit(False)).cast("int")
                        .alias("has_image"))


def registry_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return image_flags(_registry(spark, data_dir))


def append_batch(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Accepted batch rows with new ids continuing after the largest
    existing id, in (created_at, id) order; cleaned name, age and path."""
    ok = rejection_reasons(batch).where("accepted").select("id")
    rows = batch.join(ok, "id")
    ranked = ranks_within(rows, [], ["created_at", "id"], "_r")
    top = existing.agg(F.coalesce(F.max("id"), F.lit(0)).alias("_top"))
    cols = _clean_columns()
    return ranked.crossJoin(F.broadcast(top)).select(
        (F.col("_top") + F.col("_r")).alias("new_id"),
        F.col("id").alias("source_id"),
        strip_ws("user_id").alias("user_id"),
        *[c.alias(n) for n, c in cols.items()], "created_at")


def append_to_registry(appended: DataFrame, table_path: str,
                       mirror_path: str) -> DataFrame:
    """Append the batch to the registry table and to its tab-separated
    mirror.  The batch is written once to the table and the mirror is
    written from that stored copy, so both receive the same rows."""
    write_table(appended, table_path, mode="append")
    stored = appended.sparkSession.read.parquet(table_path)
    batch_ids = appended.select("new_id")
    mirror = stored.join(batch_ids, "new_id", "left_semi")
    write_delimited(mirror, mirror_path, sep="\t", mode="append")
    return mirror


def registry_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows created from 2024-03-16 onwards appended to the table that holds
    the earlier registry, and to its text mirror."""
    users = _registry(spark, data_dir)
    cutoff = F.lit(APPEND_CUTOFF).cast("timestamp")
    existing = users.where(F.col("created_at") < cutoff)
    batch = users.where(~(F.col("created_at") < cutoff)
                        | F.col("created_at").isNull())
    out = run_dir(spark, "registry_append")
    cleaned = [c.alias(n) for n, c in _clean_columns().items()]
    write_table(existing.select(
        F.col("id").alias("new_id"), F.col("id").alias("source_id"),
        strip_ws("user_id").alias("user_id"), *cleaned, "created_at"),
        f"{out}/registry")
    appended = append_batch(spark.read.parquet(f"{out}/registry").select(
        F.col("new_id").alias("id")), batch)
    return append_to_registry(appended, f"{out}/registry", f"{out}/mirror")


def assign_unique_codes(users: DataFrame, seed: int = SEED) -> DataFrame:
    """Fresh six-digit codes for rows with a malformed code or a code
    already held by a row with a smaller id.

    Unused codes are the code space minus every held code (a bounded
    900,000-row range); they are ordered by a seeded hash and the k-th goes
    to the k-th row needing one, both orders being exact distributed ranks.
    """
    spark = users.sparkSession
    code = strip_ws("user_id")
    u = users.select("id", "user_id", code.alias("_code"))
    first_holder = u.groupBy("_code").agg(F.min("id").alias("_first"))
    need = u.join(first_holder, "_code", "left").where(
        ~F.coalesce(F.col("_code").rlike(r"^[0-9]{6}$"), F.lit(False))
        | (F.col("id") > F.col("_first")))
    held = u.where(F.col("_code").rlike(r"^[0-9]{6}$")).select(
        F.col("_code").cast("long").alias("code")).distinct()
    free = spark.range(CODE_LOW, CODE_HIGH + 1).withColumnRenamed(
        "id", "code").join(held, "code", "left_anti").withColumn(
        "_h", F.xxhash64(F.lit(seed), F.col("code")))
    n_need, n_free = need.count(), free.count()
    if n_need > n_free:
        raise ValueError(f"{n_need} rows need a code, only {n_free} left")
    ranked_need = ranks_within(need.select("id", "user_id"), [], ["id"], "_k")
    ranked_free = ranks_within(free, [], ["_h", "code"], "_k").where(
        F.col("_k") <= n_need)
    return ranked_need.join(ranked_free, "_k").select(
        "id", F.col("user_id").alias("old_user_id"),
        F.col("code").cast("string").alias("new_user_id"))


def registry_unique_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return assign_unique_codes(_registry(spark, data_dir))
