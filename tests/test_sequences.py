"""Genre sequences against a search through every customer's purchases."""

from __future__ import annotations

from collections import defaultdict

import pytest

from cadenza.plans import sequences
from tests.conftest import data_dir, duck


def searched(purchases, min_pct):
    """Frequent sequences with their followers and those of their beginnings, by extending them customer by customer."""
    history = defaultdict(list)
    for who, at, what in purchases:
        history[who].append((at, what))
    found, frontier = {}, {(): {who: None for who in history}}
    while frontier:
        longer = {}
        for sequence, ends in frontier.items():
            reached = defaultdict(dict)
            for who, end in ends.items():
                for at, what in sorted(history[who]):
                    if (end is None or at > end) and what not in sequence:
                        reached[what].setdefault(who, at)
            longer |= {(*sequence, what): ends for what, ends in reached.items() if 100 * len(ends) >= min_pct * len(history)}
        found |= {s: (len(ends), len(frontier[s[:-1]])) for s, ends in longer.items() if len(s) > 1}
        frontier = longer
    return found


@pytest.mark.parametrize("min_pct", [10, 25, 100])
def test_sequences_match_a_search(spark, min_pct):
    path = data_dir("odd")
    purchases = duck(path).sql("""SELECT DISTINCT i.customer_id, i.invoice_date, g.name FROM invoice_lines l
        JOIN invoices i USING (invoice_id) JOIN tracks t USING (track_id) JOIN genres g USING (genre_id)
        WHERE i.customer_id IS NOT NULL""").fetchall()
    want = {s: (n, f"{100 * n / before:.2f}") for s, (n, before) in searched(purchases, min_pct).items()}
    got = {tuple(r.genres): (r.customers, f"{r.next_pct:.2f}") for r in sequences.genre_sequences(spark, path, min_pct).collect()}
    assert got.keys() == want.keys() and all(abs(float(got[s][1]) - float(want[s][1])) < 0.011 and got[s][0] == want[s][0] for s in want)


def test_events_at_one_time_are_in_no_order(spark):
    # Made-up events: b and c together, then a again, then c.
    events = [(who, at, what) for who in range(4) for at, what in [(1, "a"), (2, "b"), (2, "c"), (3, "a"), (4, "c")]] + [(9, 1, "z")]
    frame = spark.createDataFrame(events, "who long, at long, what string")
    got = {tuple(r.sequence): (r.followers, r.before) for r in sequences.frequent_sequences(frame, "who", "what", "at", 50).collect()}
    assert got == searched([(w, t, k) for w, t, k in events], 50) and ("b", "c") in got and ("c", "b") not in got
    assert sequences.frequent_sequences(frame.limit(0), "who", "what", "at", 50).count() == 0


def test_only_sequences_with_frequent_parts_are_tried(spark):
    pairs = [(1, ["a", "b"], 9), (2, ["b", "c"], 8), (3, ["b", "a"], 7), (4, ["c", "d"], 6)]
    longer = sequences.longer_sequences(spark.createDataFrame(pairs, "id long, sequence array<string>, followers long"))
    assert {(r.id, r.before, *r.sequence) for r in longer.collect()} == {(1, 9, "a", "b", "c"), (2, 8, "b", "c", "d")}


def test_sequences_with_a_rare_part_are_not_tried(spark, monkeypatch):
    # Made-up events: a, b and b, c are often in this order, but a, c only once.
    events = [(1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 2, "b"), (3, 1, "b"), (3, 2, "c"), (4, 1, "b"), (4, 2, "c"), (4, 3, "c"), (5, 1, "a"), (5, 2, "c")]
    tried, stored = [], sequences.stored

    def keep(frame, purpose):
        kept = stored(frame, purpose)
        if purpose == "longer-sequences":
            tried.extend(tuple(r.sequence) for r in kept.select("sequence").collect())
        return kept

    monkeypatch.setattr(sequences, "stored", keep)
    found = sequences.frequent_sequences(spark.createDataFrame(events, "who long, at long, what string"), "who", "what", "at", 40)
    assert {tuple(r.sequence) for r in found.collect()} == {("a", "b"), ("b", "c")}
    assert sorted(tried) == [(x, y) for x in "abc" for y in "abc" if x != y]


def test_odd_events_and_a_single_kind(spark):
    # Made-up events: one comes twice, one has no kind, and one has no time.
    events = [(1, 1, "a"), (1, 1, "a"), (1, 2, "b"), (2, 1, "a"), (2, 3, "b"), (3, 1, None), (4, None, "b")]
    find = lambda rows: [tuple(r) for r in sequences.frequent_sequences(
        spark.createDataFrame(rows, "who long, at long, what string"), "who", "what", "at", 50).select("sequence", "followers", "before").collect()]
    assert find(events) == [(["a", "b"], 2, 2)]
    assert find([(1, 1, "a"), (1, 2, "a"), (2, 1, "a")]) == []
