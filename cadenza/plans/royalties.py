"""Statements that share sales among the people credited for a track."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import line_amount, money
from cadenza.functions.text import unicode_trim
from cadenza.operators.lines import sold_lines
from cadenza.plans.sqltext import UNIQUE_LINES, cents, sql_trim
from cadenza.sources.store import Store


def credited_names(composer: Column) -> Column:
    """The names that a track's ``composer`` lists, each once and in order; a list of one null where there is none.

    Names are separated by commas or slashes.  White space around them doesn't count, their case does.
    """
    names = F.array_distinct(F.filter(F.transform(F.split(composer, "[,/]"), unicode_trim), lambda name: name != ""))
    return F.when(F.size(names) > 0, names).otherwise(F.array(F.lit(None).cast("string")))


def equal_shares(amount: str, parts: str) -> Column:
    """Whole-cent shares of ``amount`` cents for each of the array ``parts``; leftover cents go to the first ones.

    A negative amount is split like the positive one and then negated.
    """
    each = F.expr(f"abs({amount}) div size({parts})")
    left = F.abs(amount) % F.size(parts)
    return F.transform(parts, lambda part, i: F.struct(part.alias("part"), (F.sign(amount).cast("long") * (each + F.when(i < left, 1).otherwise(0))).alias("share")))


def composer_statements(spark: SparkSession, path: str) -> DataFrame:
    """Lines and revenue per composer and calendar quarter, each line shared among its composers to the cent.

    The shares of a quarter add up to its lines' revenue exactly.  Tracks without
    any name are credited to the null composer.  Lines of one track that cost
    the same in the same quarter split alike, so they are counted before they
    meet the tracks: a hit track arrives as a few rows, not as one per sale.
    """
    store = Store(spark, path)
    quarter = F.to_date(F.date_trunc("quarter", "invoice_date")).alias("quarter_start")
    amount = (F.coalesce(line_amount(), F.lit(0)) * 100).cast("long").alias("amount")
    sales = (sold_lines(store, store.invoices.select("invoice_id", quarter)).groupBy("track_id", "quarter_start", amount)
             .agg(F.count("*").alias("lines")))
    tracks = store.tracks.select("track_id", credited_names(F.col("composer")).alias("composers"))
    shares = sales.join(tracks, "track_id").select("quarter_start", "lines", F.explode(equal_shares("amount", "composers")).alias("credit"))
    revenue = F.sum(F.col("credit.share").cast("decimal(20,0)") * F.col("lines")) * F.lit("0.01").cast("decimal(3,2)")
    return (shares.groupBy(F.col("credit.part").alias("composer"), "quarter_start")
            .agg(F.sum("lines").alias("line_count"), money(revenue).alias("revenue")))


COMPOSER_STATEMENTS_SQL = f"""
WITH t AS (
  SELECT track_id, CASE WHEN len(names) > 0 THEN names ELSE [NULL] END AS names
  FROM (SELECT track_id, list_filter(list_transform(regexp_split_to_array(composer, '[,/]'), lambda x: {sql_trim('x')}),
                                     lambda x: x <> '') AS listed,
               list_filter(listed, lambda x, i: list_position(listed, x) = i) AS names FROM tracks)),
s AS (
  SELECT CAST(date_trunc('quarter', i.invoice_date) AS DATE) AS quarter_start, t.names,
         {cents('COALESCE(l.unit_price * l.quantity, 0)')} AS amount
  FROM ({UNIQUE_LINES}) l JOIN invoices i ON i.invoice_id = l.invoice_id JOIN t ON t.track_id = l.track_id),
c AS (SELECT quarter_start, amount, len(names) AS n, unnest(names) AS composer, generate_subscripts(names, 1) AS place FROM s)
SELECT composer, quarter_start, COUNT(*) AS line_count,
       CAST(SUM(sign(amount) * (abs(amount) // n + CASE WHEN place <= abs(amount) % n THEN 1 ELSE 0 END)) * 0.01 AS DECIMAL(38,2)) AS revenue
FROM c GROUP BY composer, quarter_start
"""
