"""Audits of the raw store extract: gaps, dangling references, copies and variants.

Audits count rows as read, unless they say that repeated invoice lines
count once.  Grouped counts are taken before any join, so a value held by a
huge share of rows (the hit track, a popular country) is one row by the time
it meets another table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.dates import complete_hours
from cadenza.functions.money import line_amount, money, rounded_ratio
from cadenza.functions.text import folded
from cadenza.operators.lines import unique_lines
from cadenza.plans.sqltext import SQL_SPACE, UNIQUE_LINES, ratio, sql_trim
from cadenza.sources.store import SCHEMAS, TABLES, Store

# A blank value, as a Java regular expression with Unicode-aware \s.
_BLANK = r"(?U)^\s*$"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def revenue_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """Invoices whose charged total differs from the sum of their lines.

    ``line_total`` is 0 for an invoice without lines; null prices add nothing.
    """
    store = Store(spark, path)
    line_totals = (unique_lines(store.invoice_lines).groupBy("invoice_id")
                   .agg(F.sum(line_amount()).alias("line_total")))
    joined = (store.invoices.select("invoice_id", "total")
              .join(line_totals, "invoice_id", "left")
              .withColumn("line_total", money(F.coalesce("line_total", F.lit(0)))))
    return (joined.where(F.col("total") != F.col("line_total"))
            .select("invoice_id", money(F.col("total")).alias("total"), "line_total",
                    money(F.col("total") - F.col("line_total")).alias("difference")))


REVENUE_RECONCILIATION_SQL = f"""
WITH lt AS (SELECT invoice_id, SUM(unit_price * quantity) AS s FROM ({UNIQUE_LINES}) GROUP BY 1)
SELECT i.invoice_id, CAST(i.total AS DECIMAL(38,2)) AS total,
       CAST(COALESCE(lt.s, 0) AS DECIMAL(38,2)) AS line_total,
       CAST(i.total - COALESCE(lt.s, 0) AS DECIMAL(38,2)) AS difference
FROM invoices i LEFT JOIN lt ON lt.invoice_id = i.invoice_id
WHERE i.total <> COALESCE(lt.s, 0)
"""

# Every reference between store tables: (child table, column, parent table, parent key).
REFERENCES = (
    ("invoice_lines", "invoice_id", "invoices", "invoice_id"),
    ("invoice_lines", "track_id", "tracks", "track_id"),
    ("invoices", "customer_id", "shoppers", "customer_id"),
    ("tracks", "album_id", "albums", "album_id"),
    ("tracks", "genre_id", "genres", "genre_id"),
    ("albums", "artist_id", "artists", "artist_id"),
    ("shoppers", "support_rep_id", "employees", "employee_id"),
    ("employees", "reports_to", "employees", "employee_id"),
)


def orphan_reference_audit(spark: SparkSession, path: str) -> DataFrame:
    """Null and dangling counts for every reference between the store tables.

    Each child table is read once: its reference columns unfold into
    ``(reference, value)`` rows, counted per distinct value before any join.
    All parents' distinct keys, tagged with the reference they serve, meet
    those counts in a single join on ``(reference, value)``.  Every
    reference gets a row, zeros included.
    """
    store = Store(spark, path)
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, key in REFERENCES:
        by_child.setdefault(child, []).append((column, parent, key))
    values, keys = [], []
    for child, refs in by_child.items():
        child_df = unique_lines(store.invoice_lines) if child == "invoice_lines" else store.table(child)
        unfolded = F.explode(F.array(*[
            F.struct(F.lit(f"{child}.{column}").alias("reference"), F.col(column).cast("long").alias("value"))
            for column, _, _ in refs]))
        values.append(child_df.select(unfolded.alias("r")).select("r.reference", "r.value"))
        keys += [store.table(parent).select(F.lit(f"{child}.{column}").alias("reference"),
                                            F.col(key).cast("long").alias("value"))
                 for column, parent, key in refs]
    counted = _union(values).groupBy("reference", "value").agg(F.count("*").alias("rows"))
    known = _union(keys).where(F.col("value").isNotNull()).distinct().withColumn("known", F.lit(True))
    dangling = F.col("value").isNotNull() & F.col("known").isNull()
    per_reference = (counted.join(known, ["reference", "value"], "left")
                     .groupBy("reference")
                     .agg(F.sum(F.when(F.col("value").isNull(), F.col("rows"))).alias("null_rows"),
                          F.sum(F.when(dangling, F.col("rows"))).alias("dangling_rows"),
                          F.count_if(dangling).alias("dangling_values")))
    names = spark.createDataFrame([(f"{child}.{column}",) for child, column, _, _ in REFERENCES], "reference string")
    return names.join(per_reference, "reference", "left").select(
        "reference", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                       for c in ("null_rows", "dangling_rows", "dangling_values")])


def _orphan_sql(child: str, column: str, parent: str, key: str) -> str:
    source = f"({UNIQUE_LINES})" if child == "invoice_lines" else child
    return (f"SELECT '{child}.{column}' AS reference, COUNT(*) FILTER (WHERE c.{column} IS NULL) AS null_rows, "
            f"COUNT(*) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS dangling_rows, "
            f"COUNT(DISTINCT c.{column}) FILTER (WHERE c.{column} IS NOT NULL AND p.k IS NULL) AS dangling_values "
            f"FROM {source} c LEFT JOIN (SELECT DISTINCT {key} AS k FROM {parent}) p ON p.k = c.{column}")


ORPHAN_REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(_orphan_sql(*ref) for ref in REFERENCES)


def duplicate_line_audit(spark: SparkSession, path: str) -> DataFrame:
    """Invoice line ids found on two or more raw rows, and whether the copies are identical.

    Rows are dealt out by line id and first grouped on all their columns (nulls
    group together), so ``identical`` means one distinct version.
    """
    lines = Store(spark, path).invoice_lines.repartition("invoice_line_id")
    versions = lines.groupBy(*lines.columns).agg(F.count("*").alias("rows"))
    return (versions.groupBy("invoice_line_id")
            .agg(F.sum("rows").alias("copies"), F.count("*").alias("versions"))
            .where(F.col("copies") >= 2)
            .select("invoice_line_id", "copies", (F.col("versions") == 1).alias("identical")))


DUPLICATE_LINE_AUDIT_SQL = """
WITH v AS (SELECT invoice_line_id, invoice_id, track_id, unit_price, quantity, COUNT(*) AS n
           FROM invoice_lines GROUP BY ALL)
SELECT invoice_line_id, SUM(n) AS copies, COUNT(*) = 1 AS identical
FROM v GROUP BY invoice_line_id HAVING SUM(n) >= 2
"""


def null_audit_all_columns(spark: SparkSession, path: str) -> DataFrame:
    """Rows, nulls and blanks for every column of the eight store tables.

    Blank means a non-null string that is empty or only (Unicode) white
    space; ``blank_count`` is null for non-string columns.  One scan per table.
    """
    store = Store(spark, path)
    parts = []
    for table in TABLES:
        df = store.table(table)
        aggs = [F.count("*").alias("__rows")]
        for field in df.schema.fields:
            aggs.append(F.count_if(F.col(field.name).isNull()).alias(f"n_{field.name}"))
            blank = (F.count_if(F.col(field.name).rlike(_BLANK))
                     if isinstance(field.dataType, T.StringType) else F.lit(None).cast("long"))
            aggs.append(blank.alias(f"b_{field.name}"))
        counts = df.agg(*aggs)
        stacked = F.explode(F.array(*[
            F.struct(F.lit(f.name.lower()).alias("column_name"),
                     F.col(f"n_{f.name}").alias("null_count"),
                     F.col(f"b_{f.name}").alias("blank_count"))
            for f in df.schema.fields])).alias("c")
        parts.append(counts.select(F.col("__rows").alias("row_count"), stacked)
                     .select(F.lit(table).alias("table_name"), "c.column_name",
                             "row_count", "c.null_count", "c.blank_count"))
    return _union(parts)


def _null_audit_sql(table: str) -> str:
    parts = []
    for field in SCHEMAS[table].fields:
        blank = (f"COUNT(*) FILTER (WHERE regexp_matches({field.name}, '^{SQL_SPACE}*$'))"
                 if isinstance(field.dataType, T.StringType) else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, COUNT(*) AS row_count, "
                     f"COUNT(*) FILTER (WHERE {field.name} IS NULL) AS null_count, {blank} AS blank_count "
                     f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_AUDIT_ALL_COLUMNS_SQL = "\nUNION ALL\n".join(_null_audit_sql(t) for t in TABLES)


def duplicate_customer_groups(spark: SparkSession, path: str) -> DataFrame:
    """Shopper ids sharing one email once case and surrounding blanks are ignored.

    The id list is the result itself, so it is built by a grouped
    ``collect_list`` whose partial step runs before the shuffle.
    """
    shoppers = Store(spark, path).shoppers
    keyed = shoppers.select("customer_id", folded(F.col("email")).alias("email_key"))
    return (keyed.where(F.col("email_key").isNotNull())
            .groupBy("email_key")
            .agg(F.count("*").alias("customer_count"),
                 F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
                 F.min("customer_id").alias("first_customer_id"))
            .where(F.col("customer_count") >= 2))


DUPLICATE_CUSTOMER_GROUPS_SQL = f"""
SELECT lower({sql_trim('email')}) AS email_key, COUNT(*) AS customer_count,
       list_sort(list(customer_id)) AS customer_ids, MIN(customer_id) AS first_customer_id
FROM shoppers WHERE email IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 2
"""


def country_variant_audit(spark: SparkSession, path: str) -> DataFrame:
    """Country values differing only in case or surrounding blanks, in shoppers and invoices.

    Rows are counted per raw spelling first; only the distinct spellings of a
    key are gathered into the ``variants`` list.
    """
    store = Store(spark, path)
    parts = []
    for source, df, column in (("shoppers.country", store.shoppers, "country"),
                               ("invoices.billing_country", store.invoices, "billing_country")):
        spellings = (df.where(F.col(column).isNotNull())
                     .groupBy(F.col(column).alias("raw")).agg(F.count("*").alias("rows"))
                     .withColumn("country_key", folded(F.col("raw"))))
        parts.append(spellings.groupBy("country_key")
                     .agg(F.count("*").alias("spellings"),
                          F.sort_array(F.collect_list("raw")).alias("variants"),
                          F.sum("rows").alias("row_count"))
                     .where(F.col("spellings") >= 2)
                     .select(F.lit(source).alias("source"), "country_key", "variants", "row_count"))
    return _union(parts)


def _variant_sql(source: str, table: str, column: str) -> str:
    return (f"SELECT '{source}' AS source, lower({sql_trim(column)}) AS country_key, "
            f"list_sort(list(DISTINCT {column})) AS variants, COUNT(*) AS row_count "
            f"FROM {table} WHERE {column} IS NOT NULL GROUP BY 2 HAVING COUNT(DISTINCT {column}) >= 2")


COUNTRY_VARIANT_AUDIT_SQL = (_variant_sql("shoppers.country", "shoppers", "country") + "\nUNION ALL\n"
                             + _variant_sql("invoices.billing_country", "invoices", "billing_country"))


def late_invoice_report(spark: SparkSession, path: str, late_hours: int = 24) -> DataFrame:
    """Per sale day: invoices, how many reached the log more than ``late_hours`` late, and the worst delay."""
    invoices = Store(spark, path).invoices
    delay_us = F.timestamp_diff("MICROSECOND", F.col("invoice_date"), F.col("recorded_at"))
    per_day = (invoices.groupBy(F.to_date("invoice_date").alias("sale_date"))
               .agg(F.count("*").alias("invoices"),
                    F.count_if(delay_us > late_hours * 3_600_000_000).alias("late_invoices"),
                    F.max(complete_hours(F.col("invoice_date"), F.col("recorded_at"))).alias("max_delay_hours")))
    return per_day.select(
        "sale_date", "invoices", "late_invoices",
        rounded_ratio(F.col("late_invoices"), F.col("invoices"), num_scale=0, times=100).alias("late_pct"),
        "max_delay_hours")


LATE_INVOICE_REPORT_SQL = f"""
WITH d AS (SELECT CAST(invoice_date AS DATE) AS sale_date,
                  epoch_us(recorded_at) - epoch_us(invoice_date) AS us FROM invoices)
SELECT sale_date, COUNT(*) AS invoices, COUNT(*) FILTER (WHERE us > 86400000000) AS late_invoices,
       {ratio('COUNT(*) FILTER (WHERE us > 86400000000) * 100', 'COUNT(*)')} AS late_pct,
       CAST(MAX(us // 3600000000) AS BIGINT) AS max_delay_hours
FROM d GROUP BY sale_date
"""


def unsold_tracks(spark: SparkSession, path: str) -> DataFrame:
    """Tracks that appear on no invoice line."""
    store = Store(spark, path)
    sold = store.invoice_lines.select("track_id").distinct()
    return (store.tracks.join(sold, "track_id", "left_anti")
            .select("track_id", "name", "album_id", "genre_id"))


UNSOLD_TRACKS_SQL = """
SELECT track_id, name, album_id, genre_id FROM tracks
WHERE track_id NOT IN (SELECT track_id FROM invoice_lines WHERE track_id IS NOT NULL)
"""


def artist_catalog_coverage(spark: SparkSession, path: str) -> DataFrame:
    """Share of each artist's tracks that sold at least once."""
    store = Store(spark, path)
    sold = store.invoice_lines.select("track_id").distinct().withColumn("sold", F.lit(True))
    tracks = (store.tracks.select("track_id", "album_id")
              .join(store.albums.select("album_id", "artist_id"), "album_id")
              .join(sold, "track_id", "left"))
    per_artist = (tracks.groupBy("artist_id")
                  .agg(F.count("*").alias("tracks"), F.count("sold").alias("sold_tracks")))
    return (per_artist.join(store.artists.select("artist_id", F.col("name").alias("artist_name")), "artist_id")
            .select("artist_id", "artist_name", "tracks", "sold_tracks",
                    rounded_ratio(F.col("sold_tracks"), F.col("tracks"), num_scale=0, times=100)
                    .alias("coverage_pct")))


ARTIST_CATALOG_COVERAGE_SQL = f"""
WITH t AS (
  SELECT al.artist_id, t.track_id,
         t.track_id IN (SELECT track_id FROM invoice_lines WHERE track_id IS NOT NULL) AS sold
  FROM tracks t JOIN albums al ON al.album_id = t.album_id)
SELECT t.artist_id, ar.name AS artist_name, COUNT(*) AS tracks, COUNT(*) FILTER (WHERE sold) AS sold_tracks,
       {ratio('COUNT(*) FILTER (WHERE sold) * 100', 'COUNT(*)')} AS coverage_pct
FROM t JOIN artists ar ON ar.artist_id = t.artist_id
GROUP BY t.artist_id, ar.name
"""
