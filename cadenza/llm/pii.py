"""Personal data: patterns for contact data and numbers, and terms that give such data away.

Deleting an e-mail address does not hide whose text it is if a rare name that
always comes with it stays.  A term discloses an entity when seeing the term
tells nearly all there is to know about the entity: its pointwise mutual
information with the entity, counted over the corpus, comes close to the
entity's own information content.  Such terms are removed or, when they tell
a little less, replaced by a general word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored

#: Patterns by kind.  The possessive quantifiers and the look-behinds, which
#: let a match start only where a run of its characters starts or the match
#: before has ended, change no match; they keep long runs from being tried anew
#: at each of their characters.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
_NEEDS = {"email": "@", "ip": ".", "phone": "+"}
_SPANS = "array<struct<start:bigint,end:bigint,value:string>>"
_WORD = r"\p{L}\p{N}"
#: What stands in a cleaned text for each kind.
PLACEHOLDERS = {"email": "[email]", "ip": "[address]", "card": "[number]", "phone": "[phone]", "general": "[someone]", "remove": ""}


def matches(text: Column, pattern: Column | str) -> Column:
    """Leftmost non-overlapping matches as ``start, end, value``, in code points, ``end`` exclusive."""
    pattern = F.lit(pattern) if isinstance(pattern, str) else pattern
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    pairs = F.zip_with(gaps, values, lambda gap, value: F.struct(F.length(gap).alias("gap"), value.alias("value")))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        found = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.when(pair["value"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.concat(state["found"], F.array(found)).alias("found")))

    nothing = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("found"))
    return F.aggregate(pairs, nothing, add, lambda state: state["found"])


def luhn(digits: Column) -> Column:
    """True when the check digit of ``digits`` is right."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substr(digits, -place, F.lit(1)).cast("int") * F.when(place % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def patterns_found(text: Column) -> dict[str, Column]:
    """Valid matches in ``text`` by kind."""
    found = {}
    for kind, pattern in PATTERNS.items():
        spans = F.filter(matches(text, pattern), lambda span: _valid(kind, span["value"]))
        present = text.contains(_NEEDS[kind]) if kind in _NEEDS else text.rlike("[0-9]")
        found[kind] = F.when(present, spans).otherwise(F.array().cast(_SPANS))
    return found


def words(text: Column) -> Column:
    """Words of ``text`` in lower case, in their order."""
    return F.filter(F.split(F.lower(text), f"[^{_WORD}]+"), lambda w: w != "")


def naming_words(text: Column) -> Column:
    """Distinct words of ``text``, in lower case, that may name something: all but those of under 4 small letters."""
    spelled = F.filter(F.split(text, f"[^{_WORD}]+"), lambda w: (w != "") & ((F.length(w) >= 4) | (w != F.lower(w)) | (w == F.upper(w))))
    return F.array_distinct(F.transform(spelled, lambda w: F.lower(w)))


def copied_from(texts: DataFrame) -> DataFrame:
    """The first ``row`` that each of ``texts`` (``row, text``) is a near copy of, or itself: ``row, original``.

    Near copies share most of their five-word runs, which unrelated texts do
    not, however many words they have in common.  Each of four signatures
    joins the least hashes of all runs in two orders; one equal signature is enough.
    """
    hashed = texts.select("row", F.transform(words(F.col("text")), lambda w: F.xxhash64(w)).alias("words"))
    run = F.transform("words", lambda w, i: F.xxhash64(w, *(F.get("words", i + k) for k in range(1, 5))))
    runs = hashed.select("row", F.slice(run, F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))).alias("runs"))
    least = lambda seed: F.array_min(F.transform("runs", lambda run: F.xxhash64(run, F.lit(seed))))
    signatures = F.array(*(F.xxhash64(F.lit(i), least(i), least(i + 1)) for i in range(0, 8, 2)))
    signed = stored(runs.select("row", F.explode(signatures).alias("signature")), "signatures")
    first = signed.groupBy("signature").agg(F.min("row").alias("original"))
    return signed.join(first, "signature").groupBy("row").agg(F.min("original").alias("original"))


def disclosing_terms(docs: DataFrame, least_support: int = 3, general_from: float = 0.85, remove_from: float = 0.95) -> DataFrame:
    """Terms of ``docs`` (``text, email, ip, card, phone``) that give an entity away: ``term, kind``.

    An entity is one value that a pattern finds.  Its terms are the other words
    of the texts that hold it, wherever they stand; short ones such as "at"
    only where they are spelled like a name.  A term counts once it stands
    with the entity in ``least_support`` texts, so entities in fewer texts need
    no look.  Near copies are one text there, or every rare word of a copied
    text would seem tied to the entities in it.
    ``kind`` is ``remove`` where the term's mutual information with an entity is
    at least ``remove_from`` of the entity's information, ``general`` from
    ``general_from`` on.
    """
    total = docs.count()
    values = F.array_distinct(F.transform(F.concat(*PATTERNS), lambda s: s["value"]))
    texts = docs.select("text", values.alias("entities")).where(F.size("entities") > 0)
    texts = stored(texts.select(F.monotonically_increasing_id().alias("row"), "text", "entities"), "texts-with-entities")
    mentions = texts.select("row", F.explode("entities").alias("entity"))
    entities = stored(mentions.groupBy("entity").agg(F.count("*").alias("n_entity")).where(F.col("n_entity") >= least_support), "entities")
    mentions = stored(mentions.join(entities, "entity").select("row", "entity"), "mentions")
    originals = copied_from(texts.join(mentions.select("row").distinct(), "row", "left_semi"))
    mentions = stored(mentions.join(originals, "row"), "mentions-by-original")
    terms = naming_words(F.replace(F.col("text"), F.col("entity"), F.lit(" ")))
    pairs = (texts.select("row", "text").join(mentions, "row").select("entity", "original", F.explode(terms).alias("term"))
             .groupBy("entity", "term", "original").agg(F.count("*").alias("n")).groupBy("entity", "term")
             .agg(F.sum("n").alias("n_both"), F.count("*").alias("support")).where(F.col("support") >= least_support))
    pairs = stored(pairs.join(entities, "entity"), "entity-terms")
    # Counted before they are looked up, words that most texts hold meet the candidates as one row each.
    counts = docs.select(F.explode(F.array_distinct(words(F.col("text")))).alias("term")).groupBy("term").agg(F.count("*").alias("n_term"))
    content = -F.log2(F.col("n_entity") / total)
    shared = F.log2(F.col("n_both") * F.lit(float(total)) / (F.col("n_term") * F.col("n_entity")))
    return (pairs.join(counts, "term").where(F.col("n_entity") < total).groupBy("term").agg(F.max(shared / content).alias("share"))
            .where(F.col("share") >= general_from)
            .select("term", F.when(F.col("share") >= remove_from, "remove").otherwise("general").alias("kind")))


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in every row of ``docs``: ``doc_id, text, email, ip, card, phone, general, remove``.

    The last six columns list spans (``start, end, value``) by kind.  One row
    per input row, repeated and null ids included.  Null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text")).select("doc_id", "text", *(s.alias(k) for k, s in patterns_found(F.col("text")).items()))
    terms = stored(disclosing_terms(found), "disclosing-terms")
    held = (found.select(F.xxhash64("text").alias("key"), F.explode(F.array_distinct(words(F.col("text")))).alias("term")).join(terms, "term")
            .groupBy("key").agg(*(F.collect_set(F.when(F.col("kind") == k, F.col("term"))).alias(f"{k}_terms") for k in ("general", "remove"))))
    # Few texts hold such terms.  Stored, their size is known before the join, and the texts need no shuffle while it is small.
    held = stored(held, "held-terms")
    rows = found.join(held, F.xxhash64("text") == F.col("key"), "left")

    def spans(kind: str) -> Column:
        listed = F.array_join(f"{kind}_terms", "|")
        pattern = F.concat(F.lit(f"(?iu)(?<![{_WORD}])(?:"), listed, F.lit(f")(?![{_WORD}])"))
        return F.when(F.length(listed) > 0, matches(F.col("text"), pattern)).otherwise(F.array().cast(_SPANS)).alias(kind)

    return rows.select("doc_id", "text", *PATTERNS, spans("general"), spans("remove"))


def sanitised(found: DataFrame) -> DataFrame:
    """The texts of ``personal_data`` with a placeholder for each span: ``doc_id, text``.

    Of overlapping spans the one that starts first is replaced, together with
    what the others add to it.
    """
    spans = F.array_sort(F.concat(*(F.transform(k, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(p).alias("put")))
                                    for k, p in PLACEHOLDERS.items())))

    def put(state: Column, span: Column) -> Column:
        between = F.substr("text", (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.when(span["start"] < state["at"], state["text"]).otherwise(
            F.concat(state["text"], between, span["put"])).alias("text"))

    whole = F.aggregate(spans, F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("text")), put,
                        lambda state: F.concat(state["text"], F.substr("text", (state["at"] + 1).cast("int"), F.length("text"))))
    return found.select("doc_id", whole.alias("text"))


def document_personal_data(spark: SparkSession, path: str) -> DataFrame:
    """Counts, places and a digest of the personal data in every document."""
    listed = lambda kinds: F.array_join(F.concat(*(F.transform(k, lambda s: F.concat_ws(":", F.lit(k), s["start"].cast("string"), s["end"].cast("string")))
                                                   for k in kinds)), ",")
    found = personal_data(read_table(spark, path, "documents"))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(listed(PATTERNS), 256).alias("base_sha256"), listed([*PATTERNS, "general", "remove"]).alias("spans"))
