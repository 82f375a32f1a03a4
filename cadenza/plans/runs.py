"""Run every store analysis on one input snapshot and store each result.

The run folder holds ``input/`` (the time up to which the raw tables are read,
or a copy of them on request, so every analysis reads the same rows),
``as_of/`` (the day fixed for the run), ``customer_summary/`` (the summary per
shopper that the retention analyses share), ``results/{analysis}/`` and, once
the run has finished, ``report/``.  Each
result is written with Spark's committer, whose ``_SUCCESS`` marker tells a
restarted run to skip it; an interrupted write is simply redone.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadenza.plans import affinity, customers, markets, products, quality, retention
from cadenza.session import default_table_path
from cadenza.sources.files import child_folders, is_complete
from cadenza.sources.store import TABLES, fix_snapshot, read_table, table_path

# The store study's analyses, in the order the study presents them.
STUDY: dict[str, Callable[..., DataFrame]] = {
    "null_audit": quality.null_audit,
    "top_artist_genres": products.top_artist_genres,
    "customers_by_country": markets.customers_by_country,
    "revenue_by_location": markets.revenue_by_location,
    "top_customers_per_country": customers.top_customers_per_country,
    "top_track_per_customer": customers.top_track_per_customer,
    "purchase_frequency": customers.purchase_frequency,
    "average_order_value": customers.average_order_value,
    "monthly_trends": markets.monthly_trends,
    "purchase_interval": customers.purchase_interval,
    "churn_rate": retention.churn_rate,
    "top_artists": products.top_artists,
    "diverse_customers": customers.diverse_customers,
    "genre_ranking": products.genre_ranking,
    "churned_customers": retention.churned_customers,
    "top_albums": products.top_albums,
    "top_genres_per_country": products.top_genres_per_country,
    "tenure_segments": retention.tenure_segments,
    "genre_affinity": affinity.genre_affinity,
    "artist_affinity": affinity.artist_affinity,
    "album_affinity": affinity.album_affinity,
    "country_scorecard": markets.country_scorecard,
    "churn_risk_by_country": retention.churn_risk_by_country,
    "customer_lifetime_value": retention.customer_lifetime_value,
    "add_release_year": quality.add_release_year,
    "country_customer_stats": markets.country_customer_stats,
}

#: Analyses that read the summary per shopper instead of the invoices.
SUMMARISED = {"churn_rate", "churned_customers", "tenure_segments", "churn_risk_by_country", "customer_lifetime_value"}

RUN_REPORT = T.StructType([
    T.StructField("analysis_name", T.StringType()),
    T.StructField("rows_written", T.LongType()),
])


def default_run_folder(spark: SparkSession, path: str) -> str:
    """The unfinished run over the store at ``path``, or the folder of a new one."""
    digest = hashlib.sha1(path.rstrip("/").encode()).hexdigest()[:12]
    base = default_table_path(spark, f"store-analysis-{digest}")
    unfinished = [run for run in sorted(child_folders(spark, base)) if not is_complete(spark, f"{base}/{run}/report")]
    now = dt.datetime.now(dt.timezone.utc)
    return f"{base}/{unfinished[-1] if unfinished else f'{now:%Y%m%dT%H%M%S%f}'}"


def snapshot_input(spark: SparkSession, path: str, run: str, copy: bool = False) -> str:
    """The run's fixed input under ``{run}/input``, made on the first call and reused after.

    By default the tables are read in place as they stood when the run began,
    which costs no copy however large they are.  ``copy=True`` copies them
    instead, for sources whose files are rewritten in place.
    """
    target = f"{run}/input"
    if copy:
        for table in TABLES:
            folder = table_path(target, table)
            if not is_complete(spark, folder):
                read_table(spark, path, table).write.mode("overwrite").parquet(folder)
    else:
        fix_snapshot(spark, path, target)
    return target


def run_day(spark: SparkSession, run: str, as_of: dt.date | None) -> dt.date:
    """The day fixed for the run, stored with it so a restart uses the same one."""
    folder = f"{run}/as_of"
    if not is_complete(spark, folder):
        day = as_of or dt.date.today()
        spark.createDataFrame([(day,)], "as_of date").write.mode("overwrite").parquet(folder)
    return spark.read.parquet(folder).first()["as_of"]


def store_analysis_run(spark: SparkSession, path: str, run: str | None = None,
                       as_of: dt.date | None = None, parallel: int = 4, copy_input: bool = False) -> DataFrame:
    """Run the 26 study analyses with default parameters and write each result.

    Up to ``parallel`` analyses are submitted at once from driver threads, so
    small analyses share the cluster instead of waiting in line.  Without a
    ``run`` folder an interrupted run over this store is taken up again; after
    a finished one a new run reads the store as it is now.  Returns one row per
    analysis with the number of rows its stored result has.
    """
    run = (run or default_run_folder(spark, path)).rstrip("/")
    snapshot = snapshot_input(spark, path, run, copy_input)
    day = run_day(spark, run, as_of)
    summary = f"{run}/customer_summary"
    if not is_complete(spark, summary):
        retention.customer_summary_table(spark, snapshot, summary)
    given = {"country_scorecard": {"as_of": day}} | {name: {"summary": summary} for name in SUMMARISED}

    def produce(name: str) -> tuple[str, int]:
        folder = f"{run}/results/{name}"
        if not is_complete(spark, folder):
            STUDY[name](spark, snapshot, **given.get(name, {})).write.mode("overwrite").parquet(folder)
        return name, spark.read.parquet(folder).count()

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        report = spark.createDataFrame(list(pool.map(produce, STUDY)), RUN_REPORT)
    if not is_complete(spark, f"{run}/report"):
        report.coalesce(1).write.mode("overwrite").parquet(f"{run}/report")
    return report
