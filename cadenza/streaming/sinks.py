"""Versioned tables for streaming results, safe under batch replay.

Each micro-batch writes one folder: a complete new version of the table,
``{table}/v={batch_id}``, or only its own changes, ``{table}/d={batch_id}``.
Readers take the newest version whose write finished (Spark's ``_SUCCESS``
marker), with the changes written since where the table has any.  A batch that
is replayed after a failure rebuilds the same folder from the same
predecessors, so results are neither lost nor counted twice.  Versions are
never deleted here: keeping or expiring history is the table owner's choice.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from cadenza.sources.files import child_folders, is_complete

_VERSION, _CHANGES = "v=", "d="


def _newest_first(spark: SparkSession, table: str, kinds: tuple[str, ...], before: int | None = None) -> Iterator[str]:
    """Finished folders of ``table``, by batches earlier than ``before``; older ones are looked at only when asked for."""
    found = [(int(name[2:]), name) for name in child_folders(spark, table) if name.startswith(kinds)]
    for batch_id, name in sorted(found, reverse=True):
        folder = f"{table.rstrip('/')}/{name}"
        if (before is None or batch_id < before) and is_complete(spark, folder):
            yield folder


def read_current(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest finished version of ``table``, or None before the first batch."""
    newest = next(_newest_first(spark, table, (_VERSION,)), None)
    return spark.read.parquet(newest) if newest else None


def read_with_changes(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest finished version and of all changes since, or None before the first batch."""
    folders = []
    for folder in _newest_first(spark, table, (_VERSION, _CHANGES), before):
        folders.append(folder)
        if folder.rsplit("/", 1)[1].startswith(_VERSION):
            break
    return spark.read.parquet(*folders) if folders else None


def write_version(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the version of ``batch_id`` (overwriting a half-written attempt)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{_VERSION}{batch_id:012d}")


def write_changes(df: DataFrame, table: str, batch_id: int) -> None:
    """Write ``df`` as the changes that ``batch_id`` brings (overwriting a half-written attempt)."""
    df.write.mode("overwrite").parquet(f"{table.rstrip('/')}/{_CHANGES}{batch_id:012d}")
