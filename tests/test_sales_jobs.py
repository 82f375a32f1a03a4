"""Campaigns, sales cube, statements, mart, refreshes, survival and closing on small hand-made stores."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza.operators.customers import invoice_totals
from cadenza.plans import campaigns, closing, cube, mart, refresh, royalties, survival
from cadenza.sources.store import Store
from tests.conftest import as_bag, data_dir
from tests.edge_store import AWKWARD_ROWS, ROWS, write_edge_store


@pytest.fixture(scope="module")
def edge(tmp_path_factory):
    return write_edge_store(str(tmp_path_factory.mktemp("edge") / "store"))


def test_campaign_offers_the_best_seller_not_owned(spark, edge, tmp_path):
    # Latest sale: 31 December 2020.  Units: Rock has tracks 2 (4), 1 (4), 5 (1), Jazz 3 (3), 6 (1).
    rows = {r.customer_id: tuple(r)[2:] for r in campaigns.retention_campaign(spark, edge, folder=str(tmp_path / "list")).collect()}
    assert rows == {
        2: (3, "medium_risk", "Rock", 2),      # owns track 1 in Rock, spent as much on it as on Jazz
        3: (6, "high_risk", "Jazz", 6),        # as much on Jazz as on Pop: the smaller genre id
        4: (10, "high_risk", "Rock", 2),
        6: (4, "medium_risk", "Rock", 1),
    }


def test_campaign_without_an_offer(spark, tmp_path):
    # Made-up shopper who owns the only track of its genre, and one whose only track is unknown.
    rows = ROWS | {"invoices": [(1, 1, "2020-01-01", None, None, None, "1.00"), (2, 2, "2020-01-01", None, None, None, "1.00"),
                                (3, 3, "2020-12-01", None, None, None, "1.00")],
                   "invoice_lines": [(1, 4, "1.00", 1), (2, 88, "1.00", 1)]}
    offers = campaigns.campaign_offers(Store(spark, write_edge_store(str(tmp_path / "store"), rows)))
    assert {(r.customer_id, r.genre_name, r.track_id) for r in offers.collect()} == {(1, "Pop", None), (2, None, None)}


def test_first_gap_of_each_key(spark):
    places = {"a": [1, 2, 4], "b": [2, 3], "c": [0], "d": [1, 2, 3], "e": [1, 1]}
    taken = spark.createDataFrame([(k, p) for k, held in places.items() for p in held], "k string, place int")
    assert {tuple(r) for r in campaigns.first_gaps(taken, ["k"]).collect()} == {("a", 3), ("b", 1), ("c", 1), ("d", 4), ("e", 2)}


@pytest.mark.parametrize("rows", [ROWS, AWKWARD_ROWS])
def test_each_breakdown_of_the_cube_adds_up(spark, tmp_path, rows):
    found = cube.sales_cube(spark, write_edge_store(str(tmp_path / "store"), rows)).collect()
    levels = {}
    for r in found:
        levels.setdefault((r.by_year, r.by_country, r.by_genre), []).append(r)
    total, = levels.pop((False, False, False))
    assert len(levels) == 7 and total.year is None and total.genre_name is None
    for flags, held in levels.items():
        assert sum(r.revenue or 0 for r in held) == total.revenue
        assert flags[2] or sum(r.orders for r in held) == total.orders
        assert max(r.buyers for r in held) <= total.buyers <= sum(r.buyers for r in held)


def test_cube_tells_a_null_country_from_no_country(spark, edge):
    rows = [r for r in cube.sales_cube(spark, edge).collect() if r.billing_country is None and not r.by_year and not r.by_genre]
    assert {(r.by_country, r.revenue, r.orders, r.buyers) for r in rows} == {
        (True, Decimal("3.00"), 1, 1), (False, Decimal("16.00"), 8, 5)}


def test_leftover_cents_go_to_the_first_composers(spark, tmp_path):
    composers = [" Ann /Bo,, Ann　, Cy", None, " , /", "ann", "Bo"]
    rows = ROWS | {"tracks": [(i, f"T{i}", 1, 1, c) for i, c in enumerate(composers, 1)],
                   "invoices": [(1, 1, "2020-03-31", None, None, None, "1.00"), (2, None, "2020-04-01", None, None, None, "1.00")],
                   "invoice_lines": [(1, 1, "1.00", 1), (1, 1, "0.25", -2), (1, 1, None, 1), (1, 2, "0.10", 1), (1, 3, "0.20", 1), (1, 4, "0.30", 1),
                                     (2, 1, "0.02", 1), (2, 5, "0.05", 1), (2, 77, "9.00", 1), (9, 1, "9.00", 1), (1, 4, "0.30", 1)]}
    found = royalties.composer_statements(spark, write_edge_store(str(tmp_path / "store"), rows)).collect()
    spring, winter = dt.date(2020, 4, 1), dt.date(2020, 1, 1)
    assert {(r.composer, r.quarter_start): (r.line_count, str(r.revenue)) for r in found} == {
        ("Ann", winter): (3, "0.17"), ("Bo", winter): (3, "0.16"), ("Cy", winter): (3, "0.17"),  # 34 33 33 less 17 17 16
        (None, winter): (2, "0.30"), ("ann", winter): (1, "0.30"),
        ("Ann", spring): (1, "0.01"), ("Bo", spring): (2, "0.06"), ("Cy", spring): (1, "0.00")}


def _files(folder):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_refresh_rewrites_only_what_new_invoices_touch(spark, tmp_path):
    invoices = Store(spark, data_dir("sf0.001")).invoices
    folder = tmp_path / "summary"
    old, new = invoices.where("recorded_at < '2025-12-20'"), invoices.where("recorded_at >= '2025-12-20'")
    refresh.refresh_summary(old, str(folder), buckets=40)
    before = _files(folder)
    assert refresh.refresh_summary(new, str(folder), buckets=40) == new.where("customer_id IS NOT NULL").count()
    after = _files(folder)
    touched = {r[0] for r in new.where("customer_id IS NOT NULL").select(F.pmod(F.xxhash64("customer_id"), F.lit(40))).distinct().collect()}
    assert 0 < len(touched) < 40
    bucket = lambda name: int(name.split("/")[0].removeprefix("bucket="))
    assert {bucket(f) for f in before.items() ^ after.items() for f in [f[0]]} == touched
    expected = as_bag(invoice_totals(invoices).collect())
    assert as_bag(refresh.read_summary(spark, str(folder)).collect()) == expected
    # Some invoices again, old and new ones: nothing changes.
    assert refresh.refresh_summary(invoices.where("invoice_id % 3 = 0"), str(folder), buckets=40) == 0
    assert _files(folder) == after


def test_survival_curve_against_a_plain_estimate(spark):
    # Made-up lives: tenure in months and whether the customer left.
    lives = [("X", 0, True), ("X", 0, False), ("X", 2, True), ("X", 2, True), ("X", 5, False), ("Y", 3, True), ("Y", 1, False), (None, 4, False)]
    rows = survival.kaplan_meier(spark.createDataFrame(lives, "country string, tenure long, ended boolean"), "country", "tenure", "ended").collect()
    for r in rows:
        share = 1.0
        for t in sorted({t for c, t, _ in lives if c == r.country and t <= r.tenure}):
            at_risk = sum(c == r.country and u >= t for c, u, _ in lives)
            share *= 1 - sum(c == r.country and u == t and gone for c, u, gone in lives) / at_risk
        assert r.survival == pytest.approx(share, abs=1e-12)
    assert len(rows) == 6 and {r.survival for r in rows if r.country == "Y"} == {1.0, 0.0}


def test_close_report_uses_nothing_recorded_later(spark, tmp_path):
    rows = ROWS | {"invoices": [(1, 1, "2020-01-10", None, None, None, "10.00"), (2, 1, "2020-01-31", None, None, None, "5.00", "2020-02-01"),
                                (3, 1, "2020-02-10", None, None, None, "20.00"), (4, 1, "2020-02-28", None, None, None, "1.00", "2020-04-30")]}
    report = closing.monthly_close_report(spark, write_edge_store(str(tmp_path / "store"), rows)).orderBy("month_start").collect()
    assert [tuple(str(v) for v in r) for r in report] == [
        ("2020-01-01", "10.00", "0.00", "None", "15.00"), ("2020-02-01", "20.00", "5.00", "30.00", "21.00"),
        ("2020-03-01", "0.00", "0.00", "0.00", "0.00"), ("2020-04-01", "0.00", "1.00", "0.00", "0.00")]


def test_estimate_at_close_beats_the_known_revenue(spark):
    """Held-out months: the estimate made at close is nearer to the final revenue than what was known by then."""
    report = closing.monthly_close_report(spark, data_dir("sf0.1")).orderBy("month_start").collect()
    judged = [r for r in report[12:] if r.final_revenue]
    miss = lambda column: sum(abs(r[column] - r.final_revenue) for r in judged)
    assert miss("expected_revenue") < 0.8 * float(miss("revenue_at_close"))
