"""Shared fixtures: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import decimal
import os
import tempfile

import duckdb
import pytest

from cadenza.session import build_session
from cadenza.sources.store import TABLES, table_path


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01`` ...) below TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cadenza-tests-")
    session = build_session("local[*]", app_name="cadenza-tests", **{
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.enabled": "false",
        "spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
        "spark.sql.warehouse.dir": os.path.join(scratch, "warehouse"),
    })
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def duck(path: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with one view per store table under ``path``."""
    con = duckdb.connect()
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{table_path(path, table)}')")
    return con


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    return value


def as_bag(rows) -> list[str]:
    """Rows as a sorted list of comparable strings (order-insensitive)."""
    return sorted(repr(tuple(normalise(v) for v in row)) for row in rows)
