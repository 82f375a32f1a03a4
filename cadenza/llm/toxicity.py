"""Toxicity scores from a weighted lexicon that is learned from labelled documents.

Text is folded first: lower case, look-alike letters of other scripts and the
digits and signs written in their place become Latin letters, invisible
characters vanish.  An Aho-Corasick automaton then finds every lexicon entry
in one pass over the text, however large the lexicon is.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored

#: Letters that look like a Latin letter, each pair as look-alike and Latin letter.
HOMOGLYPHS = ("аa вb еe ёe кk мm нh оo рp сc тt уy хx іi їi јj ѕs ԁd һh ԛq ԝw "
              "αa βb εe ηn ιi κk νv οo ρp τt υu χx").split()
#: Digits and signs written for letters.  ``1`` and ``|`` stand for both i and l, so l folds to i as well.
SUBSTITUTES = "0o 1i 3e 4a 5s 7t 8b @a $s |i li".split()
INVISIBLE = "­​‌‍⁠﻿"
#: Harmless phrases that contain words otherwise used as insults.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "class clown", "clown fish", "sore loser", "stupid question")

_FOLD = ({chr(c): " " for c in range(128) if not chr(c).isalnum()} | {c: " " for c in "«»“”„‘’…–—¡¿ "}
         | {pair[0]: pair[1] for pair in HOMOGLYPHS + SUBSTITUTES} | {c: "" for c in INVISIBLE})
_FOLD = str.maketrans(_FOLD)


class Lexicon(NamedTuple):
    """``terms`` maps folded text, blanks marking word edges, to its weight; ``prior`` is the log-odds without any."""

    terms: dict[str, float]
    prior: float


def fold(text: str) -> str:
    """``text`` in folded form with one blank between words and at both ends."""
    return f" {' '.join(text.lower().translate(_FOLD).split())} "


def _candidates(text: str, shortest: int, longest: int) -> set[str]:
    """Whole words (`` word ``) and word beginnings of ``shortest`` to ``longest`` letters (`` word``) of one document."""
    words = set(fold(text).split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(shortest, min(longest, len(w)) + 1)}


def _signature(text: str) -> int:
    """A number that near copies of a text nearly always share: the least hash of its words."""
    return min((zlib.crc32(w.encode()) for w in fold(text).split()), default=-1)


def learn_lexicon(docs: DataFrame, labels: DataFrame, sample_rows: int = 10_000, min_support: int = 3,
                  min_share: float = 0.01, min_weight: float = 2.5) -> Lexicon:
    """Fit the lexicon on at most ``sample_rows`` labelled documents, picked by a hash of their id.

    ``docs`` has ``doc_id, text``; ``labels`` has ``doc_id, toxic`` (rows with
    a null in either are left out).  A term's weight is the smoothed log-odds
    of a toxic document holding it, less one standard error.  Near copies of a toxic document count
    once, or the accidental words of a much copied text would look toxic.
    A term needs ``min_support`` toxic documents and ``min_share`` of them
    all.  Word beginnings catch inflected and compound forms; one is taken
    only where it covers more toxic documents than any longer term.
    """
    picked = (labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean: Counter = Counter()
            toxic: defaultdict[str, set[int]] = defaultdict(set)
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                terms = _candidates(text or "", 4, 8) | {""}
                if label > 0:
                    signature = _signature(text or "")
                    for term in terms:
                        toxic[term].add(signature)
                else:
                    clean.update(terms)
            terms = sorted(clean.keys() | toxic.keys())
            yield pa.RecordBatch.from_pydict({
                "term": pa.array(terms, pa.string()), "clean": pa.array([clean[t] for t in terms], pa.int64()),
                "toxic": pa.array([sorted(toxic.get(t, ())) for t in terms], pa.list_(pa.int64()))})

    counts = (sample.mapInArrow(count, "term string, clean bigint, toxic array<bigint>").groupBy("term")
              .agg(F.sum("clean").alias("clean"), F.size(F.array_distinct(F.flatten(F.collect_list("toxic")))).alias("toxic")))
    counts = stored(counts.where((F.col("term") == "") | (F.col("toxic") >= min_support) & (F.col("toxic") > F.col("clean"))), "toxic-terms")
    total = counts.where("term = ''").first()
    if not total or not total.toxic:
        return Lexicon({}, -math.inf)
    n_clean, n_toxic = total.clean, total.toxic
    # A sampled document has only so many words, and each term takes its share of the documents: the list is bounded.
    rows = counts.where((F.col("term") != "") & (F.col("toxic") >= min_share * n_toxic)).collect()
    found = {r.term: r.toxic for r in rows}
    weights = {r.term: math.log((r.toxic + 0.5) / (n_toxic + 1)) - math.log((r.clean + 0.5) / (n_clean + 1))
               - math.sqrt(1 / (r.toxic + 0.5) + 1 / (r.clean + 0.5)) for r in rows}
    kept: dict[str, float] = {}
    for term in sorted(found, key=lambda t: (len(t), t)):
        if weights[term] < min_weight or any(term[:n] in kept for n in range(2, len(term))):
            continue
        longer = max((found[t] for t in found if t != term and t.startswith(term)), default=0)
        if longer < 0.95 * found[term]:
            kept[term] = weights[term]
    return Lexicon(kept, math.log((n_toxic + 0.5) / (n_clean + 0.5)))


def score_text(column: str, lexicon: Lexicon, exceptions: Iterable[str] = EXCEPTIONS):
    """Column with the chance, 0 to 1, that the text in ``column`` is toxic; null and empty text get the prior.

    The weights of the terms found, each counted once, are added and divided
    by a factor that grows slowly with the number of words, because long
    texts meet rare terms by accident.  Terms inside an exception phrase
    don't count.
    """
    terms, prior = lexicon
    phrases = [fold(p) for p in exceptions]

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for phrase in phrases:
            automaton.add_word(phrase, (len(phrase), phrase, 0.0))
        for term, weight in terms.items():
            automaton.add_word(term, (len(term), term, weight))
        if len(automaton):
            automaton.make_automaton()
        for batch in batches:
            yield pa.array((_score(t.as_py() or "", automaton, prior) for t in batch), pa.float64())

    return score(F.col(column))


def _score(text: str, automaton: ahocorasick.Automaton, prior: float) -> float:
    folded = fold(text)
    hits = [(end - size + 1, end, term, weight) for end, (size, term, weight) in automaton.iter(folded)] if len(automaton) else []
    phrases = sorted((start, end) for start, end, _, weight in hits if not weight)
    starts, ends = [start for start, _ in phrases], [*accumulate((end for _, end in phrases), max)]

    def excused(start: int, end: int) -> bool:
        """Whether a phrase that starts no later ends no earlier."""
        before = bisect_right(starts, start)
        return before > 0 and ends[before - 1] >= end

    found = {term: weight for start, end, term, weight in hits if weight and not excused(start, end)}
    evidence = sum(found.values()) / (1 + 0.1 * math.log1p(folded.count(" ") / 100))
    return 1 / (1 + math.exp(-max(-700.0, prior + evidence)))


def held_out(column: str = "doc_id"):
    """True for the third of the ids that no lexicon is learned from."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score every row of ``docs``: ``doc_id, held_out, score, predicted``.

    One row per input row, repeated and null ids included.  Null text counts
    as empty; an empty text gets the prior chance.  Without labels nothing is
    toxic and every score is 0.
    """
    lexicon = learn_lexicon(docs, labels.where(~held_out()))
    return (docs.select("doc_id", score_text("text", lexicon).alias("score"))
            .select("doc_id", held_out().alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    return toxicity_scores(read_table(spark, path, "documents"), read_table(spark, path, "labels"))


def without_toxic(spark: SparkSession, docs: DataFrame, path: str, threshold: float = 0.7) -> DataFrame:
    """``docs`` less the toxic ones, all columns kept; the lexicon comes from the labels below ``path``."""
    lexicon = learn_lexicon(docs, read_table(spark, path, "labels").where(~held_out()))
    return docs.where(score_text("text", lexicon) < threshold)
