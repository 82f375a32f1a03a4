"""Source audit, whitening and mixing against plain Python."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.llm import divergence, mixing, whitening
from cadenza.llm.text import read_table
from tests.conftest import data_dir


def audited(rows, least_docs=10, ranks=10):
    """The audit of (lang, source, text) rows, straight from its definition."""
    counts, docs, groups = defaultdict(Counter), defaultdict(Counter), set()
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in terms]
        key = lang or "", source or ""
        groups.add(key)
        counts[key].update(terms)
        docs[key[0]].update(set(terms))
    result = set()
    for lang, source in groups:
        kept = [t for t, n in docs[lang].items() if n >= least_docs]
        whole = Counter()
        for other in groups:
            whole.update(counts[other] if other[0] == lang else {})

        def shares(held):
            total = sum(held[t] for t in kept)
            return {t: 1 + 10 ** 9 * (held[t] + 2) // (total + 2 * len(kept)) for t in kept}

        p, q = shares(counts[lang, source]), shares(whole)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        parts = {"pair": [(-sum(f(p[t], r[t]) for t in kept), other.encode()) for other, r in
                          ((o, shares(counts[lang, o])) for l, o in groups if l == lang and o != source)],
                 "term": [(-f(p[t], q[t]), t.encode()) for t in kept if counts[lang, source][t] and p[t] > q[t]]}
        for part, found in parts.items():
            for rank, (value, item) in enumerate(sorted(found), 1):
                if part == "pair" or rank <= ranks:
                    result.add((lang, source, part, item.decode(), -value, rank))
    return result


def test_source_audit_matches_its_definition(spark):
    docs = read_table(spark, data_dir("odd"), "documents")
    got = [tuple(r) for r in divergence.audit_sources(docs).collect()]
    assert len(got) == len(set(got)) and set(got) == audited([(r.lang, r.source, r.text) for r in docs.collect()])


def test_source_audit_of_awkward_rows(spark):
    # Made-up rows: ties, a source without terms, nulls, a language with one source, one that keeps no term.
    rows = [("en", f"s{i % 3}", "Same same é" + " tie TIE2" * (i % 2)) for i in range(30)] + [
        ("en", "empty", None), ("en", None, "1 2 3"), (None, "only", "word " * 20), ("xx", "a", "rare"), ("xx", "b", "x" * 100_000)]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").withColumn("rank", F.lit("clash"))
    assert {tuple(r) for r in divergence.audit_sources(docs, 5, 2).collect()} == audited(rows, 5, 2)
    assert divergence.audit_sources(docs.limit(0)).count() == 0


def test_skyband_holds_the_best_of_any_fitting_order():
    import pyarrow as pa
    draw = np.random.default_rng(4)
    n, total = draw.integers(1, 60, 3000), draw.integers(60, 200, 3000)
    rows = pa.table({"n": n, "total": total, "term": [f"t{i:04}" for i in draw.permutation(3000)]})
    band = divergence.skyband(rows, 10)
    kept = set(band["term"].to_pylist())
    assert len(kept) < 1500
    for value in (lambda a, b: a, lambda a, b: -b, lambda a, b: a / b, lambda a, b: 5 * a // b):
        best = sorted((-value(a, b), t) for a, b, t in zip(n.tolist(), total.tolist(), rows["term"].to_pylist()))[:10]
        assert {t for _, t in best} <= kept


def test_shares_of_huge_counts_are_exact():
    count, total = 3 * 10 ** 14, 10 ** 15 + 7
    assert divergence.share(np.array([count]), total, 5)[0] == 1 + 10 ** 9 * (count + 2) // (total + 10)


def test_whitening_matches_a_dense_decomposition(spark):
    vectors = read_table(spark, data_dir("odd"), "embeddings").select("vec_id", "embedding", F.lit("clash").alias("whitened"))
    rows = whitening.whiten(vectors).toPandas()
    held = [(r.vec_id, [float(c) for c in r.embedding]) for r in vectors.collect() if r.embedding]
    x = np.array([np.floor(np.array(v) * 256) for _, v in held]).astype(np.int64)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, bases = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert len(rows) == 4 * len(held) and set(rows.n) == {n}
    deviation = Counter(zip([i for i, _ in held], ((n * x - sums) ** 2).sum(axis=1).tolist()))
    for k in range(1, 5):
        part = rows[rows.component == k]
        assert Counter(zip(part.vec_id, part.deviation)) == deviation
        want = (x - sums / n) @ bases[:, -k] / values[-k] ** 0.5
        got = sorted(zip(part.vec_id, part.whitened))
        want = min((sorted(zip([i for i, _ in held], sign * want)) for sign in (1, -1)), key=lambda w: abs(w[0][1] - got[0][1]))
        assert np.allclose(np.array(got), np.array(want), atol=1e-9)
        assert np.allclose(part.explained, values[-k] / values.sum(), rtol=1e-9) and part.identity_error.max() < 1e-9


def test_whitening_drops_unusable_vectors_and_missing_directions(spark):
    nan, inf = float("nan"), float("inf")
    rows = [[1.0, 2.0, 3.0], [2.0, 2.0, 3.0], [4.0, 2.0, 3.0], [4.0, 2.0, 3.0], [1e30, 0.0], [], None, [1.0, None, 2.0], [nan, 1.0, 1.0], [inf, 1.0, 1.0]]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = whitening.whiten(frame(rows)).collect()
    assert sorted(r.vec_id for r in got) == [0, 1, 2, 3] and {(r.component, r.n, r.explained) for r in got} == {(1, 3, 1.0)}
    assert whitening.whiten(frame(rows[3:4] * 3)).count() == whitening.whiten(frame([None])).count() == 0
    assert whitening.whiten(frame([[1e30, 1.0], [-1e30, 1.0], [0.0, 1.0]])).count() == 3


@pytest.mark.parametrize("values", [[5, 5, 5, 1], [3, 3, 2, 0], [1e6, 1 + 1e-12, 1, 1e-9], [7, 0, 0, 0], range(1, 41)])
def test_leading_components_of_equal_and_close_eigenvalues(values):
    values = np.array(values, float)
    basis = np.linalg.qr(np.random.default_rng(1).standard_normal((len(values),) * 2))[0]
    matrix = basis * values @ basis.T
    matrix = (matrix + matrix.T) / 2
    assert whitening.eigenvalues_above(matrix, 0.5) == (values > 0.5).sum()
    found = whitening.leading_components(matrix, 4)
    want = sorted((v for v in values if v > 1e-14 * values.sum()), reverse=True)[:4]
    assert np.allclose([c.eigenvalue for c in found], want, atol=1e-13 * values.sum())
    vectors = np.array([c.vector for c in found])
    assert np.allclose(vectors @ vectors.T, np.eye(len(found)), atol=1e-12)
    assert np.allclose(matrix @ vectors.T, vectors.T * want, atol=1e-12 * values.sum())


def test_sources_reach_their_targets(spark):
    def targets(sizes):
        weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
        wanted, left, full = {}, 1.5 * sum(sizes.values()), {}
        while True:
            free = {s: w for s, w in weights.items() if s not in full}
            wanted = full | {s: (left - sum(full.values())) * w / sum(free.values()) for s, w in free.items()}
            over = {s: 2 * sizes[s] for s in free if wanted[s] > 2 * sizes[s]}
            if not over:
                return wanted
            full |= over

    path = data_dir("odd")
    rows = mixing.document_mix(spark, path).collect()
    docs = read_table(spark, path, "documents").collect()
    count = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.size) for r in rows) == Counter((d.doc_id, count(d.text)) for d in docs)
    sizes = Counter()
    for d in docs:
        sizes[d.source] += count(d.text)
    wanted = targets(sizes)
    assert {(r.source_size, round(r.target, 3)) for r in rows} == {(sizes[s], round(t, 3)) for s, t in wanted.items()}
    by_source = defaultdict(list)
    for r in rows:
        by_source[r.source_size, r.target].append(r)
    for (_, target), held in by_source.items():
        assert abs(sum(r.taken for r in held) - target) <= 0.01 * target  # some hold one document of a fifth of their words
        assert all(r.taken in (0, r.size, 2 * r.size) for r in held)
    assert sorted(rows, key=str) == sorted(mixing.document_mix(spark, path).collect(), key=str)


def test_mix_repeats_rows_whole(spark):
    # Made-up rows with null and repeated ids, an empty source, and a column named like one of the result's.
    rows = [(i if i % 7 else None, "ab"[i % 2] if i % 5 else None, i % 9, "clash") for i in range(400)] + [(1, "zero", 0, "clash")] * 3
    rows = spark.createDataFrame(rows, "doc_id long, source string, size long, target string")
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), (None, 1.0), ("zero", 1.0)], "source string, weight double")
    mix = mixing.mixed(rows, weights, share=1.0, most_copies=2)
    size = {r.source: r.size for r in mix.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    whole = {r.source: r.size for r in rows.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    wanted = sum(whole.values()) / 5
    assert abs(size["a"] - wanted) <= 8 and abs(size[None] - wanted) <= 8 and abs(size["b"] - min(3 * wanted, 2 * whole["b"])) <= 8
    assert mix.columns == [*rows.columns, "copy"] and mix.where("target != 'clash' or copy > 2").count() == 0
    assert mixing.mixed(rows.limit(0), weights).count() == 0
