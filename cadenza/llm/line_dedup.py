"""Removal of boilerplate lines: menus, notices and footers that a site repeats on many pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.text import read_table, stored
from cadenza.operators.graph import connected_components


#: Lines of up to so many bytes need the full share of a site's pages.
SHORT_LINE = 10


def boilerplate(docs: DataFrame, site: str, language: str, ratio: float, least_pages: int) -> DataFrame:
    """Hashes of the boilerplate lines of every site: ``site, drop``.

    A line is common when at least ``least_pages`` of the site's pages hold it,
    or half of them if the site is smaller but never under three, and, in the language where it is most frequent, more than a certain share
    of them.  That share is ``ratio`` for a short line such as "Yes." and falls
    with the length, since long lines do not repeat by chance.  Common lines
    are boilerplate when they stand beside other text on other pages; see
    ``changing_blocks``.  At most (bytes per page / ratio / ``SHORT_LINE``)
    lines of a site and language can be that common, besides short ones, so
    ``drop`` stays short for a site of any size.
    """
    filled = F.filter(F.split("text", "\n"), lambda line: F.trim(line) != "")
    pages = docs.select(F.col(site).alias("site"), F.transform(filled, lambda line: F.xxhash64(line)).alias("lines"))
    spoken = F.coalesce(F.col(language).cast("string"), F.lit("")).alias("language")
    totals = docs.groupBy(F.col(site).alias("site"), spoken).agg(F.count("*").alias("pages"))
    held = F.transform(F.array_distinct(filled), lambda line: F.struct(F.xxhash64(line).alias("line"), F.octet_length(line).alias("size")))
    counts = (docs.select(F.col(site).alias("site"), spoken, F.explode(held).alias("held")).groupBy("site", "language", "held.line")
              .agg(F.count("*").alias("n"), F.max("held.size").alias("size")))
    needed = ratio * F.least(F.lit(1.0), SHORT_LINE / F.col("size"))
    sites = totals.groupBy("site").agg(F.greatest(F.lit(3), F.least(F.lit(least_pages), F.ceil(F.sum("pages") / 2))).alias("enough"))
    common = (counts.groupBy("site", "line").agg(F.sum("n").alias("all"), F.max(F.struct("n", "language")).alias("most"), F.max("size").alias("size"))
              .join(sites, "site").where(F.col("all") >= F.col("enough")).select("site", "line", "size", "enough", "most.*")
              .join(totals, ["site", "language"]).where(F.col("n") > needed * F.col("pages"))
              .select("site", "line", "enough", F.xxhash64("site", "line").alias("id")))
    common = stored(common, "common-lines")
    return (common.join(changing_blocks(pages, common), "id", "left_semi")
            .groupBy("site").agg(F.collect_list("line").alias("drop")))


def changing_blocks(pages: DataFrame, common: DataFrame) -> DataFrame:
    """``id`` of the ``common`` lines whose block stands beside other text on other pages.

    Copies of one article share its lines too, even when every copy has an edit
    of its own, but there a line has mostly the same neighbours.  A menu or a
    footer borders on text that changes from page to page.  Lines that mostly
    stand together form a block, and one changing border tells for the whole
    block: as many different neighbours on one side as pages make a line common
    (``enough``), and no fewer than half the places where the line stands.
    """
    places = F.transform("lines", lambda line, i: F.struct(
        line.alias("line"), F.when(i > 0, F.get("lines", i - 1)).alias("before"), F.get("lines", i + 1).alias("after")))
    sides = F.explode(F.array(*(F.struct(F.lit(side).alias("side"), F.xxhash64("site", side).alias("other")) for side in ("before", "after"))))
    beside = (pages.select("site", F.explode(places).alias("place")).select("site", "place.*").join(common, ["site", "line"])
              .select("id", sides.alias("beside")).groupBy("id", "beside.side", "beside.other").agg(F.count("*").alias("n")))
    beside = stored(beside, "line-neighbours")
    borders = beside.groupBy("id", "side").agg(F.count("*").alias("others"), F.sum("n").alias("places"))
    changing = (borders.join(common.select("id", "enough"), "id")
                .where((F.col("others") >= F.col("enough")) & (2 * F.col("others") >= F.col("places"))).select("id").distinct())
    counts = borders.where("side = 'after'").select("id", "places")
    together = (beside.where("side = 'after'").join(counts, "id")
                .join(counts.select(F.col("id").alias("other"), F.col("places").alias("other_places")), "other")
                .where(2 * F.col("n") >= F.greatest("places", "other_places")).select(F.col("id").alias("src"), F.col("other").alias("dst")))
    blocks = stored(connected_components(common.select("id"), stored(together, "line-pairs")), "line-blocks")
    return blocks.join(blocks.join(changing, "id").select("component").distinct(), "component", "left_semi").select("id")


def without_boilerplate(docs: DataFrame, site: str = "source", language: str = "lang", ratio: float = 0.05,
                        least_pages: int = 10) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, plus ``lines_dropped``.

    All rows and columns stay; an existing ``lines_dropped`` is replaced.
    Rows with a null site form one site of their own.  Null text stays null.
    A text made of nothing but common lines is a page that the site copied, not
    boilerplate around other text; it stays whole, for the removal of
    duplicates to judge.  Blank lines are never boilerplate.
    """
    others = [F.col(f"row.{c}").alias(c) for c in docs.columns if c not in ("text", "lines_dropped")]
    key = F.coalesce(F.concat(F.lit("="), F.col(site).cast("string")), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), key.alias("site"))
    common = stored(boilerplate(docs.select(key.alias("site"), language, "text"), "site", language, ratio, least_pages), "boilerplate")
    lines = F.split("row.text", "\n")
    rest = F.filter(lines, lambda line: ~F.array_contains("drop", F.xxhash64(line)))
    cleaned = rows.join(common, "site", "left").withColumn("rest", F.when(F.col("drop").isNotNull(), rest))
    kept = F.when(F.exists("rest", lambda line: F.trim(line) != ""), F.col("rest")).otherwise(lines)
    cleaned = cleaned.withColumn("kept", kept)
    return (cleaned.select(*others, F.array_join("kept", "\n").alias("text"),
                           F.coalesce(F.size(lines) - F.size("kept"), F.lit(0)).alias("lines_dropped"))
            .select(*[c for c in docs.columns if c != "lines_dropped"], "lines_dropped"))


def document_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every document without its source's boilerplate lines."""
    return without_boilerplate(read_table(spark, path, "documents").select("doc_id", "source", "lang", "text")).drop("lang")


def clean_lines(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """``docs`` without boilerplate lines, ``n_chars`` kept true; texts that lose nothing stay as they are."""
    return (without_boilerplate(docs).withColumn("n_chars", F.when(F.col("lines_dropped") > 0, F.length("text").cast("long"))
                                                 .otherwise(F.col("n_chars"))).select(docs.columns))
