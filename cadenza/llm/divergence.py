"""Audit of how far the sources of a language differ from each other, and by which terms.

Every source of a language is a distribution over the language's terms.  Two
sources are compared by the squared difference of their shares over the sum of
both, added up over all terms; the terms that set a source apart from its
language are the ones where this value is largest.  Shares are whole billionths
and all arithmetic is exact, so results don't depend on how rows are spread.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored

#: Maps UTF-8 bytes: A-Z to lower case, every other ASCII byte but letters to a blank, the rest to themselves.
_LETTERS = bytes(b if b > 0x7F else ord(chr(b).lower()) if chr(b).isalpha() else 0x20 for b in range(256))
#: Distinct terms that a task counts in memory before it hands them on.
_HELD_TERMS = 500_000
#: Candidates of one group that are held before the dominated ones go.
_HELD_ROWS = 16_384
_CANDIDATES = "lang string, source string, term string, n long, total long"


class Language(NamedTuple):
    """A language's ``sources`` with their occurrences of kept terms, in the same order; ``kept`` counts the terms."""

    sources: list[str]
    totals: np.ndarray
    kept: int
    total: int


def share(count, total, kept: int):
    """Smoothed share ``1 + floor(10**9 * (count + 2) / (total + 2 * kept))``, three digits at a time against overflow."""
    rest, whole, found = count + 2, total + 2 * kept, 0
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        found = found * 1000 + digits
    return found + 1


def divergence(p, q):
    """``(p - q)**2 / (p + q)``, rounded down."""
    return (p - q) ** 2 // (p + q)


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` and documents ``docs`` of every term by ``lang, source``, as partial sums of each task."""
    def rows(held: dict) -> Iterator[pa.RecordBatch]:
        for (lang, source), (n, docs) in held.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(n), pa.string()), "source": pa.array([source] * len(n), pa.string()),
                "term": pa.array(list(n), pa.binary()).cast(pa.string()), "n": pa.array(n.values(), pa.int64()),
                "docs": pa.array([docs[t] for t in n], pa.int64())})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: defaultdict = defaultdict(lambda: (Counter(), Counter()))
        for batch in batches:
            for lang, source, text in zip(*(batch[c].to_pylist() for c in ("lang", "source", "text"))):
                terms = text.translate(_LETTERS).split()
                n, docs = held[lang, source]
                n.update(terms)
                docs.update(set(terms))
            if sum(len(n) for n, _ in held.values()) > _HELD_TERMS:
                yield from rows(held)
                held.clear()
        yield from rows(held)

    return docs.select("lang", "source", F.col("text").cast("binary").alias("text")).mapInArrow(
        count, "lang string, source string, term string, n long, docs long")


def kept_terms(docs: DataFrame, least_docs: int) -> DataFrame:
    """Terms in at least ``least_docs`` documents of a language: ``lang, term, total, counts`` (``source, n`` each)."""
    # Dealt out by language and term once, the rows serve both sums.
    by_source = term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return (by_source.groupBy("lang", "term")
            .agg(F.sum("n").alias("total"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
            .where(F.col("docs") >= least_docs).drop("docs"))


def _languages(groups: DataFrame, terms: DataFrame) -> dict[str, Language]:
    """What each language holds, one entry per source: as small as the square root of the list of source pairs."""
    sums = terms.select("lang", F.explode("counts").alias("c")).groupBy("lang", "c.source").agg(F.sum("c.n").alias("n"))
    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("total").alias("total"))
    rows = groups.join(sums, ["lang", "source"], "left").join(kept, "lang").orderBy("lang", "source").collect()
    found = defaultdict(list)
    for row in rows:
        found[row.lang].append(row)
    return {lang: Language([r.source for r in rows], np.array([r.n or 0 for r in rows], np.int64), rows[0].kept, rows[0].total)
            for lang, rows in found.items()}


def source_pairs(groups: DataFrame, terms: DataFrame, languages: dict[str, Language]) -> DataFrame:
    """Divergence of every two sources of a language over all its kept terms: ``lang, source, item, value``.

    Each task adds up one square of sources per language, so no term is
    unfolded into pairs of rows.
    """
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(known.sources),) * 2, np.int64) for lang, known in languages.items()}
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                known, square = languages[lang], sums[lang]
                rows = batch.filter(pc.equal(batch["lang"], lang))
                step = max(1, 2 ** 20 // len(known.sources))
                for part in (rows.slice(at, step) for at in range(0, rows.num_rows, step)):
                    counts = np.zeros((part.num_rows, len(known.sources)), np.int64)
                    source = pc.index_in(part["sources"].flatten(), pa.array(known.sources, pa.string()))
                    counts[pc.list_parent_indices(part["sources"]).to_numpy(), source.to_numpy()] = part["n"].flatten().to_numpy()
                    p = share(counts, known.totals, known.kept)
                    for i in range(len(known.sources)):
                        square[i] += divergence(p, p[:, i:i + 1]).sum(axis=0)
        for lang, square in sums.items():
            names = np.array(languages[lang].sources, object)
            for i, name in enumerate(names):
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([lang] * len(names), pa.string()), "source": pa.array([name] * len(names), pa.string()),
                    "item": pa.array(names, pa.string()), "value": pa.array(square[i])})

    sums = (terms.select("lang", F.col("counts.source").alias("sources"), F.col("counts.n").alias("n"))
            .mapInArrow(add_up, "lang string, source string, item string, value long"))
    # Languages that keep no term have pairs as well, at 0.
    nothing = groups.join(groups.withColumnRenamed("source", "item"), "lang").select("lang", "source", "item", F.lit(0).cast("long").alias("value"))
    return (sums.unionByName(nothing).where(F.col("source") != F.col("item"))
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def skyband(rows: pa.Table, k: int) -> pa.Table:
    """Rows that fewer than ``k`` others dominate by higher ``n``, lower ``total`` and earlier ``term``.

    With a value that never falls as ``n`` rises or ``total`` drops, and ties
    going to the earlier term, the best ``k`` rows are among them.
    """
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("n", "descending"), ("total", "ascending"), ("term", "ascending")]))
    total, term = rows["total"].to_numpy(), pc.rank(rows["term"].combine_chunks(), tiebreaker="first").to_numpy().astype(np.int64)
    band = np.empty(0, np.int64)
    # In this order only earlier rows dominate, and those of the band suffice to tell.
    for at in range(0, len(total), 512):
        new = np.arange(at, min(at + 512, len(total)))
        rivals = np.concatenate([band, new])[:, None]
        above = (rivals < new) & (total[rivals] <= total[new]) & (term[rivals] < term[new])
        band = np.concatenate([band, new[above.sum(axis=0) < k]])
    return rows.take(band)


def _by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, str], pa.Table]]:
    """Runs of rows with equal ``lang, source``, cut where a batch ends."""
    for batch in batches:
        codes = [batch[c].dictionary_encode().indices.to_numpy() for c in ("lang", "source")]
        ends = np.flatnonzero(np.diff(codes[0]) | np.diff(codes[1])) + 1
        for start, end in zip([0, *ends], [*ends, batch.num_rows]):
            if end > start:
                yield (batch["lang"][start].as_py(), batch["source"][start].as_py()), pa.Table.from_batches([batch.slice(start, end - start)])


def _bands(rows: DataFrame, k: int) -> DataFrame:
    """The ``k``-skyband of each group's rows in each partition of ``rows``, a bounded number of rows in memory."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, held = None, None
        for key, run in _by_group(batches):
            if key != group:
                if group:
                    yield from skyband(held, k).to_batches()
                group, held = key, run
                continue
            held = pa.concat_tables([held, run])
            if held.num_rows > _HELD_ROWS:
                held = skyband(held, k)
        if group:
            yield from skyband(held, k).to_batches()

    return rows.sortWithinPartitions("lang", "source").mapInArrow(keep, _CANDIDATES)


def telling_terms(terms: DataFrame, languages: dict[str, Language], ranks: int) -> DataFrame:
    """The ``ranks`` terms by which each source exceeds its language most: ``lang, source, item, value, rank``.

    Partitions keep only the skyband of their terms; these are merged by group
    and ranked by their exact values.
    """
    totals = {(lang, source): total for lang, known in languages.items() for source, total in zip(known.sources, known.totals)}

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[str, str], list[tuple[int, bytes]]] = defaultdict(list)
        for (lang, source), rows in _by_group(batches):
            known = languages[lang]
            p = share(rows["n"].to_numpy(), totals[lang, source], known.kept)
            q = share(rows["total"].to_numpy(), known.total, known.kept)
            terms = rows["term"].cast(pa.binary()).to_pylist()
            values = zip((-divergence(p, q)).tolist(), terms, (p > q).tolist())
            best[lang, source] = sorted(best[lang, source] + [(value, term) for value, term, more in values if more])[:ranks]
        for (lang, source), found in best.items():
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([lang] * len(found), pa.string()), "source": pa.array([source] * len(found), pa.string()),
                "item": pa.array([t for _, t in found], pa.binary()).cast(pa.string()), "value": pa.array([-v for v, _ in found], pa.int64()),
                "rank": pa.array(range(1, len(found) + 1), pa.int32())})

    rows = terms.select("lang", F.explode("counts").alias("c"), "term", "total").select("lang", "c.source", "term", "c.n", "total")
    merged = _bands(_bands(rows, ranks).repartition("lang", "source"), ranks)
    return merged.mapInArrow(rank, "lang string, source string, item string, value long, rank int")


def audit_sources(docs: DataFrame, least_docs: int = 10, ranks: int = 10) -> DataFrame:
    """How each source of a language differs: ``lang, source, part, item, value, rank``.

    Part ``pair`` ranks the other sources of the language by divergence, part
    ``term`` the ``ranks`` terms that the source uses more than its language.
    Terms are runs of letters in ``text``; those in fewer than ``least_docs``
    documents of a language are left out.  Null ``text``, ``lang`` and
    ``source`` count as empty, repeated rows each count, and sources without
    any term are compared like the others.  An empty table gives no rows.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups = stored(docs.select("lang", "source").distinct(), "audited-sources")
    terms = stored(kept_terms(docs, least_docs), "audited-terms")
    languages = _languages(groups, terms)
    order = W.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(groups, terms, languages).withColumn("rank", F.row_number().over(order))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(telling_terms(terms, languages, ranks).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_sources(spark: SparkSession, path: str) -> DataFrame:
    """The audit of all documents."""
    return audit_sources(read_table(spark, path, "documents"))
