"""Duplicates, decontamination, lines, shards, packing and archives against brute force and exact round trips."""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import decontamination, line_dedup, near_duplicates, packing, sharding, toxicity, warc
from cadenza.llm.text import folded_words

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="site"):
    return spark.createDataFrame([(i, t, "en", source, None if t is None else len(t)) for i, t in enumerate(texts)], SCHEMA)


def prose(seed: int, words: int) -> list[str]:
    draw = np.random.default_rng(seed)
    return [f"w{n}" for n in draw.integers(0, 5_000, words)]


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_TEXTS", 7)  # cuts the larger groups into blocks
    texts = [None, None, "", "", "!!", "short text", "Short, text", "short"]
    for group in range(12):
        base = prose(group, 120)
        for copy in range(1 + 3 * group):
            words = list(base)
            for change in range(copy % 5):
                words[(37 * copy + 29 * change) % 120] = f"c{copy}"
            texts.append(" ".join(words))
    rows = near_duplicates.near_duplicates(documents(spark, texts)).collect()

    def grams(text):
        words = folded_words(text.encode())
        return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    distinct = sorted({t for t in texts if t is not None})
    sets, parent, links = {t: grams(t) for t in distinct}, {t: t for t in distinct}, dict.fromkeys(distinct, 0)
    root = lambda t: t if parent[t] == t else root(parent[t])
    for a, b in itertools.combinations(distinct, 2):
        if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]) > 0:
            parent[root(a)] = root(b)
            links[a] += 1
            links[b] += 1
    first = {}
    for i, t in enumerate(texts):
        if t is not None:
            first.setdefault(root(t), i)
    want = [(i, i, 0, 1) if t is None else (i, first[root(t)], links[t], texts.count(t)) for i, t in enumerate(texts)]
    assert sorted(map(tuple, rows)) == want


def test_one_document_of_each_class_stays(spark):
    base = " ".join(prose(1, 60))
    kept = near_duplicates.without_near_duplicates(spark, documents(spark, [base, base, base + " more", "other text", None]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3, 4] and kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]


def test_contamination_matches_a_plain_search(spark):
    items = [(1, " ".join(prose(5, 25))), (2, "Two WORDS"), (3, None), (4, "..."), (10, " ".join(prose(5, 12))), (None, "lone item words")]
    texts = ["x two, words y two words", " ".join(prose(5, 25)[3:20]), " ".join(prose(5, 25)[3:12]), None, "", "a lone item words b", "words two"]
    texts.append(texts[0])
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = lambda t: pattern.findall((t or "").lower())
    want = []
    for i, text in enumerate(texts):
        held, hit, found = words(text), set(), set()
        for item, passage in items:
            asked = words(passage)
            for run in [asked[k:k + 10] for k in range(max(1, len(asked) - 9))] if asked else []:
                for at in range(len(held) - len(run) + 1):
                    if held[at:at + len(run)] == run:
                        hit.update(range(at, at + len(run)))
                        found |= {str(item)} if item else set()
        want.append((i, len(held), len(hit), sorted(found)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.contamination(documents(spark, texts), benchmark).select("doc_id", "n_words", "n_hit", "item_ids").collect()
    assert sorted(map(tuple, got)) == want
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.contamination(documents(spark, texts), empty).where("n_hit > 0").count() == 0


def test_boilerplate_goes_by_site(spark):
    pages = [f"story {i}\nsubscribe now\n\nend {i}" for i in range(30)] + ["subscribe now"]
    other = documents(spark, ["subscribe now\nonce here", None], source=None)
    rows = line_dedup.without_boilerplate(documents(spark, pages).unionByName(other)).collect()
    assert sorted(r.text or "" for r in rows) == sorted([f"story {i}\n\nend {i}" for i in range(30)] + ["subscribe now", "subscribe now\nonce here", ""])


def test_edited_copies_of_an_article_are_not_boilerplate(spark):
    # Made-up site: a third of the pages are one article with a word changed in each copy; all have a menu and a footer.
    article = [" ".join(prose(line, 10)) for line in range(12)]
    copies = [[f"{text} edit{copy}" if line == copy % 12 else text for line, text in enumerate(article)] for copy in range(40)]
    stories = [[" ".join(prose(100 + 5 * page + line, 10)) for line in range(1 + page % 5)] for page in range(80)]
    pages = ["\n".join(["Home", "News", "About us", *own, "Imprint", "Contact"]) for own in copies + stories]
    rows = line_dedup.without_boilerplate(documents(spark, pages)).collect()
    assert sorted(r.text for r in rows) == sorted("\n".join(own) for own in copies + stories)


def test_long_lines_and_lines_of_one_language_need_few_pages(spark):
    # Made-up site of 1,000 pages: a notice on 1.5% of them, a menu line on a third of the few French ones, a short word by chance.
    notice, menu = " ".join(prose(1, 60)), "Lire la suite"
    pages = [[f"start {page}", *[notice] * (page % 66 == 0), *[menu] * (page % 60 == 1), *["Yes."] * (page % 50 == 2), f"end {page}"] for page in range(1_000)]
    docs = documents(spark, ["\n".join(p) for p in pages]).withColumn("lang", F.when(F.col("doc_id") % 20 == 1, "fr").otherwise("en"))
    rows = line_dedup.without_boilerplate(docs).collect()
    assert {r.doc_id: r.text for r in rows} == {i: "\n".join(x for x in p if x not in (notice, menu)) for i, p in enumerate(pages)}


def test_shards_are_even_gapless_and_reproducible(spark):
    for count in (0, 1, 3, 100, 5_003):
        rows = spark.range(count).select(F.when(F.col("id") > 2, F.col("id")).alias("key"), F.lit("x").alias("shard"))
        dealt = sharding.shard_rows(rows, 7, ["key"]).collect()
        slots = [sorted(r.slot for r in dealt if r.shard == s) for s in range(7)]
        assert all(s == list(range(len(s))) for s in slots) and max(map(len, slots)) - min(map(len, slots)) <= 1
        again = sharding.shard_rows(rows.repartition(5), 7, ["key"]).collect()
        assert sorted(r for r in dealt if r.key) == sorted(r for r in again if r.key)
        assert count < 100 or [r.key for r in sorted(dealt, key=lambda r: (r.slot, r.shard))] != sorted(r.key or 0 for r in dealt)


def test_packing_keeps_every_id_within_the_limits(spark):
    from tokenizers import Tokenizer
    file = packing.tokenizer_file()
    texts = [None, "", "  two  blanks ", "a\n\n b", "<|endoftext|> quoted", "日本 語"] + [" ".join(prose(i, 10 + 40 * i)) for i in range(40)]
    limits = packing.Limits(tokens=256, segments=4, loss_tokens=200)
    docs = documents(spark, texts).withColumn("ask", F.lit("a question "))
    rows = packing.packed_sequences(docs, file, limits, prompt="ask").collect()
    tokenizer = Tokenizer.from_file(file)
    encode = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    asked = len(encode("a question "))
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.ids for r in pieces), "<u4").tolist() == encode("a question ") + encode(text or "") + [0]
        assert [r.start for r in pieces] == [0, *itertools.accumulate(r.length for r in pieces)][:-1]
    for _, members in itertools.groupby(sorted(rows, key=lambda r: (r.sequence_id, r.offset)), key=lambda r: r.sequence_id):
        members = list(members)
        assert [m.offset for m in members] == [0, *itertools.accumulate(m.length for m in members)][:-1]
        assert len(members) <= 4 and sum(m.length for m in members) <= 256
        assert sum(max(0, m.start + m.length - max(m.start, asked)) for m in members) <= 200


def test_ids_equal_those_of_the_tokenizers_library():
    from tokenizers import Tokenizer
    own, library = packing.byte_tokenizer(packing.tokenizer_file()), Tokenizer.from_file(packing.tokenizer_file())
    parts = ["a", "Zz", "é", "日本", " ", "  ", "\n", "\t", "\u00a0", "\u3000", "\u200b", "'s", "12", "#!", "😀", ".", "<|endoftext|>", "\x1c", "\x85", "\u0301"]
    draw = np.random.default_rng(11)
    texts = ["".join(draw.choice(parts, size)) for size in draw.integers(0, 25, 3_000)]
    texts += [f"{before}{blank * 100_001}{after}" for blank in (" ", "\n") for before in ("", "a") for after in ("", "b", "1  ")]
    for text in texts:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
    assert own.encode(" " * 3_000_000 + "x")


def test_archives_give_back_every_page(spark, tmp_path):
    html = [None, "", "<p>é</p>" * 900, "same", "same", "quotes WARC/1.1\r\nWARC-Type: x\r\n\r\nWARC-Segment-Number: 2\r\n\r\n", "日本\r\n\r\n0\r\n\r\n"]
    pages = spark.createDataFrame([(i, None if i == 3 else f"http://a.b/{i}\n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages, least_bytes=1), str(tmp_path / "warc"), segment_bytes=500, chunk_bytes=90)
    rows = warc.read_archives(spark, str(tmp_path / "warc")).collect()
    assert len(rows) == len(html)
    assert sorted(bytes(r.payload).decode() for r in rows if r.record_type == "response") == sorted((h or "" for i, h in enumerate(html) if i != 3))
    assert [r.refers_to for r in rows if r.record_type == "revisit"] == [r.record_id for r in rows if r.url == "http://a.b/4%0A"]


def test_archives_are_valid_and_references_resolve(spark, tmp_path):
    html = ["same", "same", "other", "same", "twice", "twice", None, "é" * 400]
    pages = spark.createDataFrame([(min(i, 5) if i != 4 else 5, f"http://a.b/{i}", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(warc.with_revisits(pages), str(tmp_path / "warc"), segment_bytes=300)
    records = "".join(gzip.open(f, "rt", newline="").read() for f in (tmp_path / "warc").glob("*.gz")).split("WARC/1.1\r\n")[1:]
    fields = [dict(line.split(": ", 1) for line in r.split("\r\n\r\n")[0].split("\r\n")) for r in records]
    named = [f["WARC-Record-ID"] for f in fields]
    assert len(set(named)) == len(named) > len(html)
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ", f["WARC-Date"]) and f["WARC-Type"] and f["Content-Length"] for f in fields)
    revisits = [f for f in fields if f["WARC-Type"] == "revisit"]
    assert len(revisits) == 2 and all(f["WARC-Refers-To"] in named and "WARC-Profile" in f for f in revisits)
    for row in warc.read_archives(spark, str(tmp_path / "warc")).where("record_type = 'response'").collect():
        assert row.digest == base64.b32encode(hashlib.sha1(bytes(row.payload)).digest()).decode()


def test_small_sites_lose_their_footer(spark):
    pages = [f"story {i}\nabout this site\nend {i}\nImprint and contact" for i in range(9)]
    rows = line_dedup.without_boilerplate(documents(spark, pages)).collect()
    assert sorted(r.text for r in rows) == sorted(f"story {i}\nend {i}" for i in range(9))
    pair = ["one\nsame line\nmore", "two\nsame line\nless"]
    assert {r.text for r in line_dedup.without_boilerplate(documents(spark, pair)).collect()} == set(pair)


def test_every_pipeline_stage_keeps_clean_documents(spark, tmp_path):
    # Made-up corpus: an insult, a benchmark passage, an edited copy and clean stories, with columns named like those used inside.
    passage, story = " ".join(prose(3, 14)), prose(4, 80)
    texts = {i: " ".join(prose(100 + i, 60)) for i in range(140)} | {i: f"{' '.join(prose(200 + i, 60))} idiot" for i in range(140, 200)}
    texts |= {200: " ".join(story), 201: " ".join([*story[:-1], "edit"]), 202: f"{' '.join(prose(7, 30))} {passage} end"}
    columns = "doc_id long, text string, lang string, source string, n_chars long, bad string, key string, size string"
    docs = spark.createDataFrame([(i, t, "en", "site", len(t), "clash", "clash", "clash") for i, t in texts.items()], columns)
    spark.createDataFrame([(i, int("idiot" in t), 1) for i, t in texts.items()], "doc_id long, toxic int, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = lambda stage, rows: (found := stage(spark, rows, str(tmp_path))).columns == docs.columns and {r.doc_id for r in found.collect()}
    clean = set(range(140))
    assert left(toxicity.without_toxic, docs) == clean | {200, 201, 202}
    assert left(line_dedup.clean_lines, docs) == set(texts)
    assert left(near_duplicates.without_near_duplicates, docs) == set(texts) - {201}
    assert left(decontamination.without_contaminated, docs) == set(texts) - {202}
    assert {r.doc_id for r in packing.pack_documents(spark, docs, "").collect()} == set(texts)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == clean | {200}
