"""Streams end equal to the whole-table aggregate, across batches and restarts."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cadenza.sources.store import table_path
from cadenza.streaming import jobs
from cadenza.streaming.sinks import read_current
from tests.conftest import as_bag, data_dir, duck


def _split(source: str, table: str, parts: int, order: str) -> list[str]:
    """Write a table as ``parts`` files in log order, as the store's log would deliver them."""
    rows = pq.read_table(source).sort_by(order)
    folder = tempfile.mkdtemp(prefix=f"stream-{table}-")
    step = -(-rows.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(rows.slice(i * step, step), path)
        paths.append(path)
    return paths



@pytest.fixture(scope="module")
def odd():
    return data_dir("odd")


def _run_in_two_steps(spark, start, paths, **kwargs):
    """Deliver half the files, drain, then the rest, restarting from the same checkpoint."""
    landing = tempfile.mkdtemp(prefix="landing-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    sink, checkpoint = f"{work}/table", f"{work}/checkpoint"
    half = len(paths) // 2
    for group in (paths[:half], paths[half:]):
        for path in group:
            os.symlink(path, os.path.join(landing, os.path.basename(path)))
        query = start(spark, landing, sink=sink, checkpoint=checkpoint, available_now=True,
                      max_files_per_trigger=2, **kwargs)
        query.awaitTermination()
        assert query.exception() is None
    return sink


def test_daily_revenue_restarts_without_loss(spark, odd):
    paths = _split(table_path(odd, "invoices"), "invoices", 6, "recorded_at")
    sink = _run_in_two_steps(spark, jobs.start_daily_revenue, paths)
    expected = duck(odd).sql(jobs.STREAMING_DAILY_REVENUE_SQL).fetchall()
    assert as_bag(read_current(spark, sink).collect()) == as_bag(expected)


def test_customer_summary_merge_restarts_without_loss(spark, odd):
    paths = _split(table_path(odd, "invoices"), "invoices", 6, "recorded_at")
    sink = _run_in_two_steps(spark, jobs.start_customer_summary_upsert, paths)
    expected = duck(odd).sql(jobs.STREAMING_CUSTOMER_SUMMARY_UPSERT_SQL).fetchall()
    assert as_bag(jobs.read_customer_summary(spark, sink).collect()) == as_bag(expected)


def test_customer_summary_survives_compaction_and_replay(spark, odd, tmp_path):
    invoices = spark.read.parquet(table_path(odd, "invoices"))
    sink, batches = str(tmp_path / "table"), 5
    for batch_id in (0, 1, 1, 2, 3, 3, 4):  # batches 1 (a complete version) and 3 are run again after a failure
        part = invoices.where(F.pmod(F.hash("invoice_id"), F.lit(batches)) == batch_id)
        jobs.merge_customer_batch(spark, sink, part, batch_id, compact_every=2)
    expected = duck(odd).sql(jobs.STREAMING_CUSTOMER_SUMMARY_UPSERT_SQL).fetchall()
    assert as_bag(jobs.read_customer_summary(spark, sink).collect()) == as_bag(expected)
    assert sorted(os.listdir(sink)) == [f"{kind}={n:012d}" for kind, n in (("d", 0), ("d", 2), ("d", 4), ("v", 1), ("v", 3))]


def test_genre_revenue_drops_copies_across_batches(spark, odd):
    # The copies sit at the end of the raw file, so they arrive in later batches.
    paths = _split(table_path(odd, "invoice_lines"), "invoice_lines", 6, "invoice_line_id")
    sink = _run_in_two_steps(spark, jobs.start_genre_revenue, paths, catalog_path=odd)
    expected = duck(odd).sql(jobs.STREAMING_GENRE_REVENUE_SQL).fetchall()
    assert as_bag(read_current(spark, sink).collect()) == as_bag(expected)


def test_late_invoice_monitor_appends_each_alert_once(spark, odd):
    paths = _split(table_path(odd, "invoices"), "invoices", 6, "recorded_at")
    sink = _run_in_two_steps(spark, jobs.start_late_invoice_monitor, paths)
    expected = duck(odd).sql(jobs.STREAMING_LATE_INVOICE_MONITOR_SQL).fetchall()
    assert as_bag(spark.read.parquet(sink).collect()) == as_bag(expected)


@pytest.mark.parametrize("name", ["streaming_daily_revenue", "streaming_customer_summary_upsert",
                                  "streaming_genre_revenue", "streaming_late_invoice_monitor"])
def test_drained_stream_equals_table_aggregate(spark, name):
    path = data_dir("sf0.01")
    result = getattr(jobs, name)(spark, path)
    expected = duck(path).sql(getattr(jobs, name.upper() + "_SQL")).fetchall()
    assert as_bag(result.collect()) == as_bag(expected)
