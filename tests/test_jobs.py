"""Curation and the study run: counts, reruns, restarts and schema enforcement."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from cadenza.plans import runs
from cadenza.sources import curate
from cadenza.sources.store import SchemaError, table_path
from tests.conftest import data_dir, duck
from tests.edge_store import write_edge_store


def test_curation_counts_balance_and_rerun_is_stable(spark, tmp_path):
    path = data_dir("odd")
    out = str(tmp_path / "curated")
    first = sorted(curate.load_store_tables(spark, path, out).collect())
    assert sorted(curate.load_store_tables(spark, path, out).collect()) == first
    con = duck(path)
    for table, read, written, rejected in first:
        raw, distinct = con.sql(f"SELECT COUNT(*), COUNT(DISTINCT COLUMNS(*)) FROM {table}").fetchall()[0][:2]
        assert read == raw
        assert spark.read.parquet(f"{out}/{table}").count() == written
        assert read >= written + rejected
    lines = {r[0]: r for r in first}["invoice_lines"]
    assert lines[2] == con.sql("SELECT COUNT(DISTINCT invoice_line_id) FROM invoice_lines").fetchall()[0][0]


def test_curation_quarantines_bad_keys(spark, tmp_path):
    store = write_edge_store(str(tmp_path / "store"))
    # Made-up bad rows: a null key, and one key carrying two different names.
    genres = pq.read_table(table_path(store, "genres")).to_pylist()
    genres += [{"genre_id": None, "name": "Nameless"}, {"genre_id": 2, "name": "Jazz again"},
               {"genre_id": 1, "name": "Rock"}]
    pq.write_table(pa.Table.from_pylist(genres, schema=pq.read_schema(table_path(store, "genres"))),
                   table_path(store, "genres"))
    out = str(tmp_path / "curated")
    report = {r[0]: r[1:] for r in curate.load_store_tables(spark, store, out).collect()}
    assert report["genres"] == (6, 2, 3)
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/_quarantine/genres").collect())
    assert reasons == sorted([curate.NULL_KEY] + [curate.CONFLICTING_KEY] * 2)


def test_curation_deals_out_whole_rows_once(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d")], "id long, name string")
    classified = curate.classify_rows(rows, "id")
    assert "hashpartitioning" not in classified._jdf.queryExecution().executedPlan().toString()
    assert {(r.id, r.name, r.copies, r.reason) for r in classified.collect()} == {
        (1, "a", 2, None), (2, "b", 1, curate.CONFLICTING_KEY), (2, "c", 1, curate.CONFLICTING_KEY), (None, "d", 1, curate.NULL_KEY)}


def test_missing_column_fails_the_load(spark, tmp_path):
    store = write_edge_store(str(tmp_path / "store"))
    artists = pq.read_table(table_path(store, "artists")).drop(["name"])
    pq.write_table(artists, table_path(store, "artists"))
    with pytest.raises(SchemaError):
        curate.load_store_tables(spark, store, str(tmp_path / "curated"))


def test_study_run_refuses_a_changed_file(spark, tmp_path):
    store = write_edge_store(str(tmp_path / "store"))
    run = str(tmp_path / "run")
    in_place = dict(runs.store_analysis_run(spark, store, run).collect())
    copied = dict(runs.store_analysis_run(spark, store, str(tmp_path / "copy"), copy_input=True).collect())
    assert in_place == copied
    # Made-up extra genre, written over the old file before a restart.
    genres = pq.read_table(table_path(store, "genres")).to_pylist() + [{"genre_id": 99, "name": "Added"}]
    pq.write_table(pa.Table.from_pylist(genres, schema=pq.read_schema(table_path(store, "genres"))), table_path(store, "genres"))
    with pytest.raises(ValueError, match="genres"):
        runs.store_analysis_run(spark, store, run)
    assert dict(runs.store_analysis_run(spark, store, str(tmp_path / "copy"), copy_input=True).collect()) == copied


def test_lossy_prices_fail_the_load(spark, tmp_path):
    store = write_edge_store(str(tmp_path / "store"))
    tracks = pq.read_table(table_path(store, "tracks"))
    at = tracks.schema.get_field_index("unit_price")
    pq.write_table(tracks.set_column(at, "unit_price", tracks["unit_price"].cast(pa.decimal128(12, 4))), table_path(store, "tracks"))
    with pytest.raises(SchemaError, match="unit_price"):
        curate.load_store_tables(spark, store, str(tmp_path / "curated"))


def test_findings_always_have_four_rows(spark, tmp_path):
    from cadenza.plans.findings import key_findings
    store = write_edge_store(str(tmp_path / "store"))
    small = {r.finding: r for r in key_findings(spark, store).collect()}
    assert len(small) == 4 and small["highest_churn_country"].value is None
    assert {r.finding: r.value for r in key_findings(spark, store, min_customers=1).collect()}["highest_churn_country"] is not None
