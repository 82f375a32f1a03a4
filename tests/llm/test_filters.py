"""Toxicity, quality, personal data and URL verdicts against plain Python and hand-made rows."""

from __future__ import annotations

import random
import re
import string

import pytest
from pyspark.sql import functions as F

from cadenza.llm import pii, quality, toxicity, url_filter
from cadenza.llm.text import read_table
from tests.conftest import data_dir

# Made-up texts: empty, null, one word, repeats, other scripts, blanks only and one very long word.
ODD = [None, "", " \n\t", "word", "a b c d e f g h i j k", "x y z v w " * 40, "línea\nlínea\n\n" * 3, "日本 語 #*|", "q" * 50_000,
       "one two three four five six one two three four five"]


def frame(spark, texts, **extra):
    """Rows with ids from 0, the last id repeated, and columns named like results."""
    rows = [(min(i, len(texts) - 2), t, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string").withColumn("score", F.lit("clash"))


def test_quality_counts_match_a_plain_count(spark):
    def count(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        inside = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                sum(x in lines[:i] for i, x in enumerate(lines)), len(inside))

    got = quality.quality_rules(frame(spark, ODD)).collect()
    assert sorted(tuple(r)[1:6] for r in got) == sorted(map(count, ODD))
    assert all(r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words) for r in got)


def test_compression_bands_reject_repeats_and_noise(spark):
    draw = random.Random(3)
    good = " ".join("".join(draw.choices(["the", "er", "in", "on", "st", "al", "re", "ou", "nd", "ti"], k=draw.randint(1, 4))) for _ in range(400))
    noise = " ".join(f"{(i * 2654435761) % 2**61:x}{(i * 40503) % 2**59:x}" for i in range(1, 400))
    repeats = " ".join(f"{i} aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa" for i in range(300))
    got = {r.doc_id: r.kept for r in quality.quality_rules(frame(spark, [good, repeats, noise, None])).collect()}
    assert got[0] and not got[1]


def test_toxicity_separates_held_out_documents(spark):
    path = data_dir("sf0.1")
    labels = read_table(spark, path, "labels")
    rows = toxicity.document_toxicity(spark, path).where("held_out").join(labels, "doc_id").select("toxic", "predicted").collect()
    toxic = [r.predicted for r in rows if r.toxic]
    clean = [r.predicted for r in rows if not r.toxic]
    assert sum(toxic) >= 0.9 * len(toxic) and sum(clean) <= 0.02 * len(clean)


def test_toxicity_sees_through_disguise_and_excuses_phrases():
    import ahocorasick
    lexicon = ahocorasick.Automaton()
    for term, weight in ((" trash can ", 0.0), (" trash ", 6.0), (" idiot ", 6.0)):
        folded = toxicity.fold(term)
        lexicon.add_word(folded, (len(folded), folded, weight))
    lexicon.make_automaton()
    score = lambda text: toxicity._score(text, lexicon, -2.0)
    assert min(map(score, ["You 1D10T!", "іdіоt", "id\u200biot", "trash", "trash can, trash"])) > 0.7
    assert max(map(score, ["", "the trash can", "idiotic", "a clean text"])) < 0.3


def test_toxicity_without_labels_is_zero(spark):
    docs = frame(spark, ODD)
    got = toxicity.toxicity_scores(docs, spark.createDataFrame([], "doc_id long, toxic int")).collect()
    assert len(got) == len(ODD) and not any(r.predicted for r in got)


def test_personal_data_places(spark):
    texts = ["a@b.com_x@y.com é a@b.c@d.e", "1.2.3.4.5 0001.2.03.4 256.0.0.0", "4111 1111 1111 1111 and 4111-1111-1111-1112",
             "+1 (555) 123-4567 +12 ((( 😀 +1234567", None, "", "1" * 30_000, "a" * 30_000 + "@"]
    patterns = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
    rows = pii.personal_data(frame(spark, texts)).collect()
    assert len(rows) == len(texts)
    for row in rows:
        for kind, pattern in patterns.items():
            want = [m.span() for m in re.finditer(pattern, row.text[:5_000]) if kind == "email" or 8 <= len(re.sub("[^0-9]", "", m[0])) <= 15]
            assert [(s.start, s.end) for s in row[kind]] == want
    assert sum(len(r.card) for r in rows) == 1 and sum(len(r.ip) for r in rows) == 2


def test_terms_that_disclose_an_entity_are_removed(spark):
    # Made-up people: the name stands only beside one address, in texts that share little else.
    rows = [(i, f"letter{i} from{i} Zanzibel at jo@x.org about{i} thing{i}" if i < 5 else f"note{i} about{i} the weather") for i in range(400)]
    found = pii.personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    clean = {r.doc_id: r.text for r in pii.sanitised(found).collect()}
    assert clean[0] == "letter0 from0  at [email] about0 thing0" and clean[9] == rows[9][1]


def test_disclosing_names_of_any_length_far_away_in_long_texts(spark):
    # Made-up letters of one vocabulary: a short name at the top, the address at the end; edited copies of one more letter name another.
    draw = random.Random(5)
    prose = lambda: " ".join(draw.choices([f"word{n}" for n in range(60)], k=400))
    copied = prose().split()
    copies = [" ".join([*copied[:40 * i], f"edit{i}", *copied[40 * i + 1:]]) for i in range(8)]
    texts = [f"Kim {prose()} office@x.org" for _ in range(3)] + [f"Bo {c} bo@y.org" for c in copies] + [prose() for _ in range(300)]
    found = pii.personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: [s.value for s in r.remove] for r in found if r.remove or r.general} == {i: ["Kim"] for i in range(3)}


def test_url_rules_and_parts(spark):
    urls = {"http://WWW.Example.com/en/1?x#y": ("www.example.com", "/en/1", "allow"), "http://m.example.com/en/1": ("m.example.com", "/en/1", "block"),
            "http://a.com": ("a.com", "", "allow"), "https://notnet/fr/": ("notnet", "/fr/", "allow"), "x://b.net/fr/#": ("b.net", "/fr/", "block"),
            "no scheme": ("", "", "allow"), None: ("", "", "allow")}
    pages = spark.createDataFrame([(u, u, None) for u in urls], "page_id string, url string, bad boolean")
    assert {r.page_id: (r.host, r.path, r.verdict) for r in url_filter.filter_urls(pages).collect()} == urls


def test_reputation_shrinks_small_hosts(spark):
    rows = [("bad.spam.org", i < 190) for i in range(200)] + [("new.spam.org", True)] + [(f"h{i}.fine.org", False) for i in range(200)] + [("lone.net", True)]
    got = {r.host: r for r in url_filter.host_reputation(spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert got["bad.spam.org"].bad_share_least > 0.5 > got["lone.net"].bad_share_least
    assert got["lone.net"].bad_share < 1 and got["h1.fine.org"].bad_share < 0.1


@pytest.mark.parametrize("operator", [quality.quality_rules, pii.personal_data])
def test_empty_tables(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_noise_and_a_bad_end_are_rejected(spark):
    # Made-up texts: letters drawn evenly from a large alphabet, alone and behind good text that they end.
    draw = random.Random(9)
    letters = string.digits + string.ascii_letters + string.punctuation
    noise = lambda words: " ".join("".join(draw.choices(letters, k=12)) for _ in range(words))
    good = " ".join("".join(draw.choices(["the", "er", "in", "on", "st", "al", "re", "ou", "nd", "ti"], k=draw.randint(1, 4))) for _ in range(350))
    good = good[:2_100]
    rows = {r.doc_id: r for r in quality.quality_rules(frame(spark, [noise(300), good + noise(150), good, None, None])).collect()}
    assert not rows[0].kept and rows[2].kept and rows[2].bad_chunk_share == 0
    assert not rows[1].kept and rows[1].bad_chunk_share > quality.BAD_CHUNKS


def test_short_insults_are_learned(spark):
    # Made-up labels: one three-letter word marks the toxic texts.
    words = lambda i: " ".join(f"word{(i * 7 + k * 13) % 50}" for k in range(12))
    docs = spark.createDataFrame([(i, words(i) + (" git" if i % 4 == 0 else "")) for i in range(400)], "doc_id long, text string")
    labels = docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    rows = toxicity.toxicity_scores(docs, labels).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in rows)
    assert toxicity.toxicity_scores(docs.limit(0), labels).count() == 0


def test_hosts_with_spam_addresses_are_blocked(spark):
    urls = [f"http://cheap-pills.example.net/en/{i}" for i in range(30)] + [f"http://news{i % 5}.example.net/en/{i}" for i in range(300)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://adsorption.org/", None])), "page_id long, url string")
    judged = pages.withColumn("bad", url_filter.spam_url(F.col("url")))
    blocked = {r.url for r in url_filter.filter_urls(judged).where("verdict = 'block'").join(pages, "page_id").collect()}
    assert blocked == set(urls[:30])


def test_limits_learned_from_good_texts_reject_held_out_junk(spark):
    path = data_dir("sf0.1")
    labels = read_table(spark, path, "labels")
    measures = quality.measured(read_table(spark, path, "documents").join(labels, "doc_id", "left_semi")).where("not base_failed").cache()
    good = measures.join(labels.where("quality = 1 and doc_id % 2 = 0"), "doc_id")
    bands = quality.learned_bands(good)
    rows = quality.judged(measures, bands).join(labels.where("doc_id % 2 = 1"), "doc_id").collect()
    kept = {label: [r.kept for r in rows if r.quality == label] for label in (0, 1)}
    assert sum(kept[1]) >= 0.998 * len(kept[1]) and sum(kept[0]) <= 0.5 * len(kept[0])
    fixed = quality.DOCUMENT_BANDS
    assert all(high <= quality._band(size, fixed)[1] for size, _, high in bands)
    assert quality.learned_bands(good.limit(5)) == quality.learned_bands(good.limit(0)) == fixed
