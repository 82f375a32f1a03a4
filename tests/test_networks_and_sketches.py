"""Graph jobs against brute-force walks; sketches within their stated error."""

from __future__ import annotations

import collections
import math

import pytest

from cadenza.plans import approx, network
from tests.conftest import data_dir, duck

SCALES = ["sf0.01", "odd"]


def _employee_truth(rows):
    ids = {e for e, _ in rows}
    parent = {e: r for e, r in rows if r in ids}
    truth = {}
    for e in ids:
        chain, cur, loops = [e], e, False
        while cur in parent:
            cur = parent[cur]
            if cur in chain:
                loops = True
                break
            chain.append(cur)
        below = 0
        for x in ids - {e}:
            seen, cur = set(), x
            while cur in parent and cur not in seen:
                seen.add(cur)
                cur = parent[cur]
                if cur == e:
                    below += 1
                    break
        direct = sum(1 for _, r in rows if r == e)
        truth[e] = (None if loops else len(chain), None if loops else chain[-1], direct, below)
    return truth


@pytest.mark.parametrize("scale", SCALES)
def test_hierarchy_matches_walk(spark, scale):
    path = data_dir(scale)
    rows = duck(path).sql("SELECT employee_id, reports_to FROM employees").fetchall()
    got = {r[0]: tuple(r[1:]) for r in network.employee_hierarchy_levels(spark, path).collect()}
    assert got == _employee_truth(rows)


def test_hierarchy_with_a_loop(spark, tmp_path):
    # A made-up reporting table: 1 is the top, 2 and 3 report in a loop, 4 reports into the loop.
    import pyarrow as pa
    import pyarrow.parquet as pq
    rows = [(1, None), (2, 3), (3, 2), (4, 2), (5, 1), (6, 99)]
    table = pa.table({
        "employee_id": [r[0] for r in rows], "last_name": ["x"] * 6, "first_name": ["y"] * 6,
        "title": ["t"] * 6, "reports_to": [r[1] for r in rows],
        "hire_date": pa.array([None] * 6, pa.timestamp("us")), "country": ["c"] * 6, "email": ["e"] * 6})
    pq.write_table(table, tmp_path / "employees.parquet")
    got = {r[0]: tuple(r[1:]) for r in network.employee_hierarchy_levels(spark, str(tmp_path)).collect()}
    assert got == _employee_truth(rows)
    assert got[4][:2] == (None, None) and got[5][:2] == (2, 1) and got[6][:2] == (1, 6)


@pytest.mark.parametrize("scale", SCALES)
def test_components_match_union_find(spark, scale):
    path = data_dir(scale)
    rows = duck(path).sql("""
        SELECT DISTINCT l.invoice_id, al.artist_id FROM invoice_lines l
        JOIN tracks t ON t.track_id = l.track_id JOIN albums al ON al.album_id = t.album_id
        JOIN artists ar ON ar.artist_id = al.artist_id""").fetchall()
    baskets = collections.defaultdict(set)
    for invoice, artist in rows:
        baskets[invoice].add(artist)
    together = collections.Counter()
    for artists in baskets.values():
        ordered = sorted(artists)
        for i, a in enumerate(ordered):
            for b in ordered[i + 1:]:
                together[(a, b)] += 1
    root = {a: a for _, a in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for (a, b), n in together.items():
        if n >= 2:
            ra, rb = find(a), find(b)
            root[max(ra, rb)] = min(ra, rb)
    members = collections.defaultdict(list)
    for a in root:
        members[find(a)].append(a)
    truth = {a: (min(m), len(m)) for m in members.values() for a in m}
    got = {r[0]: (r[1], r[2]) for r in network.artist_copurchase_components(spark, path).collect()}
    assert got == truth


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_buyers_within_error(spark, scale):
    path = data_dir(scale)
    exact = dict(duck(path).sql(
        "SELECT billing_country, COUNT(DISTINCT customer_id) FROM invoices GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_buyers_by_country(spark, path).collect()}
    assert set(got) == set(exact)
    for country, n in exact.items():
        assert abs(got[country] - n) <= (5 if n < 100 else 0.05 * n)


@pytest.mark.parametrize("scale", SCALES)
def test_quantiles_within_rank_error(spark, scale):
    path = data_dir(scale)
    totals = collections.defaultdict(list)
    for country, total in duck(path).sql("SELECT billing_country, total FROM invoices").fetchall():
        totals[country].append(total)
    got = approx.approx_order_value_quantiles(spark, path).collect()
    assert len(got) == len(totals)
    for row in got:
        values = sorted(totals[row[0]])
        n = len(values)
        for q, v in zip((0.5, 0.9, 0.99), row[1:]):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= n / 100


@pytest.mark.parametrize("scale", SCALES)
def test_top_tracks_within_error(spark, scale):
    path = data_dir(scale)
    counts = duck(path).sql("""SELECT track_id, COUNT(*) FROM (SELECT DISTINCT ON (invoice_line_id) * FROM invoice_lines)
                               GROUP BY 1 ORDER BY 2 DESC""").fetchall()
    lines = sum(c for _, c in counts)
    truth = dict(counts)
    got = approx.approx_top_tracks(spark, path).collect()
    assert len(got) == 20
    for track, est in got:
        assert abs(est - truth[track]) <= lines / 1000
    kth = counts[19][1]
    must = {t for t, c in counts if c > kth + lines / 500}
    assert must <= {t for t, _ in got}


def test_components_of_a_badly_numbered_chain(spark):
    # Neighbours alternate between both ends of the number range.
    order = [n // 2 if n % 2 == 0 else 999 - n // 2 for n in range(1000)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src bigint, dst bigint")
    from cadenza.operators.graph import connected_components
    found = connected_components(spark.range(1002), edges).collect()
    assert {r.component for r in found if r.id < 1000} == {0}
    assert {r.id: r.component for r in found if r.id >= 1000} == {1000: 1000, 1001: 1001}
