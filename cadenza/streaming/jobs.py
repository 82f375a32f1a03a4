"""Streaming jobs over invoices and invoice lines as they reach the store's log.

Each job has a ``start_*`` function returning the running ``StreamingQuery``
for a source location (a folder that receives Parquet files, or one file),
a sink and a checkpoint folder; and a batch-style entry point that drains
what is available now and returns the resulting table.  Progress lives in
the checkpoint folder, so a restarted job continues where it stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.dates import complete_hours
from cadenza.functions.money import money
from cadenza.operators.customers import invoice_totals
from cadenza.operators.lines import catalog, revenue_by_track, unique_lines
from cadenza.session import shared_base
from cadenza.sources.store import SCHEMAS, Store, table_path
from cadenza.streaming.sinks import read_current, read_with_changes, write_changes, write_version


def stream_table(spark: SparkSession, location: str, table: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a store table as a stream of Parquet files with its declared schema.

    ``location`` is a folder that receives files, or a single file (read
    through a glob that matches only it, as file streams watch folders).
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if location.endswith(".parquet") and not location.endswith("/"):
        location = f"{location[:-1]}[{location[-1]}]"
    return reader.parquet(location)


def start_query(df: DataFrame, checkpoint: str, available_now: bool, **how) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint)
    for key, value in how.items():
        writer = getattr(writer, key)(*value) if isinstance(value, tuple) else getattr(writer, key)(value)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_daily_revenue(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running orders and invoice revenue per sale day; late invoices update their own day.

    A streaming aggregate keeps one state row per day in the checkpointed
    state store; each batch writes the whole (calendar-sized) table as a new
    version of ``sink``.
    """
    invoices = stream_table(spark, source, "invoices", max_files_per_trigger)
    daily = (invoices.groupBy(F.to_date("invoice_date").alias("sale_date"))
             .agg(F.count("*").alias("orders"), money(F.sum("total")).alias("revenue")))
    return start_query(daily, checkpoint, available_now, outputMode="complete",
                  foreachBatch=lambda batch, batch_id: write_version(batch, sink, batch_id))


def merge_customer_batch(spark: SparkSession, sink: str, batch: DataFrame, batch_id: int, compact_every: int = 20) -> None:
    """Merge one batch of invoices into the per-customer summary by ``customer_id``.

    A batch writes sums for its own customers only, so its cost follows the
    batch and not the number of customers.  Every ``compact_every``-th batch
    folds all sums so far into a new complete version, which keeps the number
    of folders that a reader adds up small.
    """
    sums = invoice_totals(batch).withColumn("total_spent", money(F.col("total_spent")))
    if (batch_id + 1) % compact_every:
        write_changes(sums, sink, batch_id)
        return
    earlier = read_with_changes(spark, sink, before=batch_id)
    write_version(sums if earlier is None else _added_up(sums.unionByName(earlier)), sink, batch_id)


def _added_up(sums: DataFrame) -> DataFrame:
    """One row per customer from partial summaries."""
    return sums.groupBy("customer_id").agg(
        F.sum("order_count").alias("order_count"), money(F.sum("total_spent")).alias("total_spent"),
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"))


def read_customer_summary(spark: SparkSession, sink: str) -> DataFrame | None:
    """The per-customer summary as of the last finished batch, or None before the first."""
    sums = read_with_changes(spark, sink)
    return None if sums is None else _added_up(sums)


def start_customer_summary_upsert(spark: SparkSession, source: str, sink: str, checkpoint: str,
                                  available_now: bool = False,
                                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the per-customer purchase summary current by merging each batch of invoices."""
    invoices = stream_table(spark, source, "invoices", max_files_per_trigger)
    return start_query(invoices.select("customer_id", "invoice_date", "total"), checkpoint, available_now,
                  foreachBatch=lambda batch, batch_id: merge_customer_batch(spark, sink, batch, batch_id))


def start_genre_revenue(spark: SparkSession, source: str, catalog_path: str, sink: str, checkpoint: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running line count and line revenue per genre as invoice lines arrive.

    Repeated ``invoice_line_id`` values are dropped across batches by a
    streaming de-duplication whose state lives in the checkpoint.  The stream
    sums lines per track, which absorbs a hit track before the shuffle; each
    batch then looks these sums up in the tracks and genres tables.  Lines with
    a missing track or genre are left out.
    """
    lines = stream_table(spark, source, "invoice_lines", max_files_per_trigger)
    tracks = revenue_by_track(unique_lines(lines)).select("track_id", "lines", "revenue")

    def write_genres(batch: DataFrame, batch_id: int) -> None:
        genres = catalog(Store(spark, catalog_path), genre=True)
        write_version(batch.join(genres, "track_id").groupBy("genre_name").agg(
            F.sum("lines").alias("line_count"), money(F.sum("revenue")).alias("revenue")), sink, batch_id)

    return start_query(tracks, checkpoint, available_now, outputMode="complete", foreachBatch=write_genres)


def late_invoices(invoices: DataFrame, late_hours: int = 24) -> DataFrame:
    """Invoices recorded more than ``late_hours`` hours after the sale, with the whole hours of delay."""
    delay_us = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("recorded_at"))
    return (invoices.where(delay_us > late_hours * 3_600_000_000)
            .select("invoice_id", "invoice_date", "recorded_at",
                    complete_hours(F.col("invoice_date"), F.col("recorded_at")).alias("delay_hours")))


def start_late_invoice_monitor(spark: SparkSession, source: str, sink: str, checkpoint: str,
                               late_hours: int = 24, available_now: bool = False,
                               max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append every late invoice to the alert table ``sink`` (Parquet, exactly once)."""
    invoices = stream_table(spark, source, "invoices", max_files_per_trigger)
    return start_query(late_invoices(invoices, late_hours), checkpoint, available_now,
                  outputMode="append", format="parquet", option=("path", sink))


def default_folders(spark: SparkSession, name: str, path: str) -> tuple[str, str]:
    """Default sink and checkpoint of a job, one pair per input location."""
    digest = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    base = f"{shared_base(spark)}/streams/{name}-{digest}"
    return f"{base}/table", f"{base}/checkpoint"


def drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def streaming_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Drain the invoices available under ``path`` through the daily revenue stream; return the table."""
    sink, checkpoint = default_folders(spark, "daily_revenue", path)
    drain(start_daily_revenue(spark, table_path(path, "invoices"), sink, checkpoint, available_now=True))
    return read_current(spark, sink)


def streaming_customer_summary_upsert(spark: SparkSession, path: str) -> DataFrame:
    """Drain the available invoices through the customer summary merge; return the summary."""
    sink, checkpoint = default_folders(spark, "customer_summary", path)
    drain(start_customer_summary_upsert(spark, table_path(path, "invoices"), sink, checkpoint,
                                         available_now=True))
    return read_customer_summary(spark, sink)


def streaming_genre_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Drain the available invoice lines through the genre revenue stream; return the table."""
    sink, checkpoint = default_folders(spark, "genre_revenue_by_track", path)
    drain(start_genre_revenue(spark, table_path(path, "invoice_lines"), path, sink, checkpoint,
                               available_now=True))
    return read_current(spark, sink)


def streaming_late_invoice_monitor(spark: SparkSession, path: str) -> DataFrame:
    """Drain the available invoices through the late-invoice monitor; return the alert table."""
    sink, checkpoint = default_folders(spark, "late_invoices", path)
    drain(start_late_invoice_monitor(spark, table_path(path, "invoices"), sink, checkpoint, available_now=True))
    return spark.read.parquet(sink)


# After the whole input has arrived, each stream's table equals a plain aggregate of the table.
STREAMING_DAILY_REVENUE_SQL = """
SELECT CAST(invoice_date AS DATE) AS sale_date, COUNT(*) AS orders, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM invoices GROUP BY 1
"""

STREAMING_CUSTOMER_SUMMARY_UPSERT_SQL = """
SELECT customer_id, COUNT(*) AS order_count, CAST(SUM(total) AS DECIMAL(38,2)) AS total_spent,
       MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase
FROM invoices WHERE customer_id IS NOT NULL GROUP BY 1
"""

STREAMING_GENRE_REVENUE_SQL = """
SELECT g.name AS genre_name, COUNT(*) AS line_count, CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM (SELECT DISTINCT ON (invoice_line_id) * FROM invoice_lines) l
JOIN tracks t ON t.track_id = l.track_id JOIN genres g ON g.genre_id = t.genre_id
GROUP BY 1
"""

STREAMING_LATE_INVOICE_MONITOR_SQL = """
SELECT invoice_id, invoice_date, recorded_at,
       CAST((epoch_us(recorded_at) - epoch_us(invoice_date)) // 3600000000 AS BIGINT) AS delay_hours
FROM invoices WHERE epoch_us(recorded_at) - epoch_us(invoice_date) > 86400000000
"""
