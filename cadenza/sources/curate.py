"""Load the raw store tables into curated tables, quarantining rows that break their key.

For each table: the declared schema is enforced (a missing column fails the
load), exact repeated rows are kept once, and rows whose key (first column)
is null or carries different values on different rows go to a quarantine
table with the reason.  Values are stored unchanged.  Every write
overwrites, so running the load twice leaves the same tables.
"""

from __future__ import annotations

import hashlib
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import default_table_path
from cadenza.sources.published import stored
from cadenza.sources.store import SCHEMAS, TABLES, read_table

NULL_KEY = "null key"
CONFLICTING_KEY = "key repeated with different values"


def classify_rows(df: DataFrame, key: str) -> DataFrame:
    """One row per distinct version of a row, with ``copies`` and ``reason`` (null when accepted).

    Versions are found by grouping on every column (nulls group together) and
    stored.  Only keys that have more than one version are then looked up in
    them: as these are few in a sound table, whole rows are dealt out once.
    """
    versions = stored(df.groupBy(*df.columns).agg(F.count("*").alias("copies")), "row-versions")
    conflicts = stored(versions.where(F.col(key).isNotNull()).groupBy(key).agg(F.count("*").alias("versions"))
                       .where("versions > 1"), "conflicting-keys")
    return (versions.join(conflicts, key, "left")
            .withColumn("reason", F.when(F.col(key).isNull(), F.lit(NULL_KEY))
                        .when(F.col("versions").isNotNull(), F.lit(CONFLICTING_KEY)))
            .select(*df.columns, "copies", "reason"))


def load_table(spark: SparkSession, path: str, table: str, out: str) -> tuple[int, int, int]:
    """Curate one table into ``{out}/{table}``; return (rows read, rows written, rows rejected)."""
    raw = read_table(spark, path, table)
    key = SCHEMAS[table].fields[0].name
    classified = classify_rows(raw, key)
    classified.where(F.col("reason").isNull()).drop("copies", "reason").write.mode("overwrite").parquet(f"{out}/{table}")
    classified.where(F.col("reason").isNotNull()).drop("copies").write.mode("overwrite").parquet(f"{out}/_quarantine/{table}")
    counts = classified.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("read"), F.count_if(F.col("reason").isNull()).alias("written"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected")).first()
    return int(counts["read"]), int(counts["written"]), int(counts["rejected"])


LOAD_REPORT = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
])


def load_store_tables(spark: SparkSession, path: str, out: str | None = None, parallel: int = 4) -> DataFrame:
    """Curate the eight store tables under ``path`` into ``out`` and report the row counts.

    ``out`` defaults to a folder of this store's own below the shared checkpoint
    folder.  Rows that are equal in every column are kept once, rejected ones
    too: ``rows_read = rows_written + rows_rejected + exact repeats dropped``.
    Up to ``parallel`` tables are loaded at once from driver threads.
    """
    target = (out or default_table_path(spark, f"curated-{hashlib.sha1(path.rstrip('/').encode()).hexdigest()[:12]}")).rstrip("/")
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = list(pool.map(lambda table: (table, *load_table(spark, path, table, target)), TABLES))
    return spark.createDataFrame(report, LOAD_REPORT)
