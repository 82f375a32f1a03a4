"""Churn alerts raised by a stream of invoices as soon as sale time has moved on far enough.

Per customer and calendar month the stream remembers the first and the last
purchase.  No silence lies within a month, so that is all an alert can depend
on, and it stays small however much a customer buys.  Each batch adds its own
months; then the alerts that follow from all months and from the latest sale are
compared with those that stand, and what differs is stored.  So an alert comes
without waiting for the customer, and a late invoice counts however late it is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.functions.dates import complete_months, month_start
from cadenza.plans.sqltext import complete_months as months_sql
from cadenza.sources.store import table_path
from cadenza.streaming.jobs import default_folders, drain, start_query, stream_table
from cadenza.streaming.sinks import read_with_changes, write_changes, write_version

_EPOCH = dt.datetime(1970, 1, 1)


def _micros(moment: dt.datetime) -> int:
    return (moment - _EPOCH) // dt.timedelta(microseconds=1)


def silent_from(purchase: int, months: int) -> int:
    """The first moment that lies more than ``months`` complete months after ``purchase`` (both in microseconds)."""
    day = _EPOCH + dt.timedelta(microseconds=purchase)
    year, month = divmod(12 * day.year + day.month + months, 12)
    try:
        return _micros(day.replace(year=year, month=month + 1))
    except ValueError:  # the month has no such day, so its successor's first moment completes it
        year, month = divmod(12 * year + month + 1, 12)
        return _micros(dt.datetime(year, month + 1, 1))


def active_months(invoices: DataFrame) -> DataFrame:
    """First and last purchase of every customer in each calendar month: ``customer_id, month, first, last``."""
    return (invoices.groupBy("customer_id", month_start(F.col("invoice_date")).alias("month"))
            .agg(F.min("invoice_date").alias("first"), F.max("invoice_date").alias("last")))


def _joined(active: DataFrame) -> DataFrame:
    """One row per customer and month from those of several batches."""
    return active.groupBy("customer_id", "month").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(active: DataFrame, months: int = 3) -> DataFrame:
    """Purchases followed by more than ``months`` complete months without one: ``customer_id, last_purchase, returned_at``.

    Time runs up to the latest purchase in ``active``, be it by no known customer.
    """
    in_order = Window.partitionBy("customer_id").orderBy("month")
    return (active.withColumn("clock", active.agg(F.max("last")).scalar()).where(F.col("customer_id").isNotNull())
            .withColumn("returned_at", F.lead("first").over(in_order))
            .where(complete_months(F.col("last"), F.coalesce("returned_at", "clock")) > months)
            .select("customer_id", F.col("last").alias("last_purchase"), "returned_at"))


def _latest(changes: DataFrame) -> DataFrame:
    """The newest state of each alert that stands."""
    state = F.struct("returned_at", "withdrawn", "batch")
    return (changes.groupBy("customer_id", "last_purchase").agg(F.max_by(state, "batch").alias("now"))
            .select("customer_id", "last_purchase", "now.*").where("not withdrawn"))


def _write(spark: SparkSession, sink: str, batch: DataFrame, batch_id: int, months: int, compact_every: int = 20) -> None:
    """Store the months of one batch and what they change in the alerts; every ``compact_every``-th batch stores both as a whole."""
    history = f"{sink.rstrip('/')}/months"
    whole = (batch_id + 1) % compact_every == 0
    fresh, earlier = active_months(batch), read_with_changes(spark, history, before=batch_id)
    if whole:
        write_version(fresh if earlier is None else _joined(fresh.unionByName(earlier)), history, batch_id)
    else:
        write_changes(fresh, history, batch_id)
    now = silences(_joined(read_with_changes(spark, history)), months)
    stored = read_with_changes(spark, sink, before=batch_id)
    number = F.lit(batch_id).cast("long").alias("batch")
    if whole or stored is None:
        write_version(now.select("*", F.lit(False).alias("withdrawn"), number), sink, batch_id)
        return
    before = _latest(stored).select("customer_id", "last_purchase", F.struct("returned_at").alias("before"))
    both = now.select("customer_id", "last_purchase", F.struct("returned_at").alias("now")).join(before, ["customer_id", "last_purchase"], "full")
    write_changes(both.where(~F.col("now").eqNullSafe(F.col("before")))
                  .select("customer_id", "last_purchase", "now.returned_at", F.col("now").isNull().alias("withdrawn"), number), sink, batch_id)


def start_churn_alerts(spark: SparkSession, source: str, sink: str, checkpoint: str, months: int = 3,
                       available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the alert table ``sink`` current: an alert for every silence of more than ``months`` complete months.

    Silence is measured on sale time, which is that of the latest sale so far.
    Restarted from its checkpoint, the stream repeats at most its last batch,
    which then replaces its own changes.
    """
    invoices = stream_table(spark, source, "invoices", max_files_per_trigger).select("customer_id", "invoice_date")
    return start_query(invoices, checkpoint, available_now, foreachBatch=lambda batch, batch_id: _write(spark, sink, batch, batch_id, months))


def read_churn_alerts(spark: SparkSession, sink: str) -> DataFrame | None:
    """All alerts that stand, as ``customer_id, last_purchase, returned_at``; None before the first batch.

    ``returned_at`` is null while the customer stays away.
    """
    changes = read_with_changes(spark, sink)
    return None if changes is None else _latest(changes).drop("withdrawn", "batch")


def churn_alert_stream(spark: SparkSession, path: str, months: int = 3) -> DataFrame:
    """Drain the available invoices through the churn alerts; return the alert table."""
    sink, checkpoint = default_folders(spark, f"churn_alerts_{months}", path)
    drain(start_churn_alerts(spark, table_path(path, "invoices"), sink, checkpoint, months, available_now=True))
    return read_churn_alerts(spark, sink)


CHURN_ALERT_STREAM_SQL = f"""
WITH p AS (SELECT DISTINCT customer_id, invoice_date FROM invoices WHERE customer_id IS NOT NULL),
n AS (SELECT *, lead(invoice_date) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS next,
             COALESCE(next, (SELECT max(invoice_date) FROM invoices)) AS until FROM p)
SELECT customer_id, invoice_date AS last_purchase, next AS returned_at
FROM n WHERE {months_sql('invoice_date', 'until')} > 3
"""
