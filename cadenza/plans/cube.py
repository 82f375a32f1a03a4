"""Sales totals at every level of year, billing country and genre."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import line_amount, money
from cadenza.operators.lines import catalog, sold_lines
from cadenza.plans.sqltext import UNIQUE_LINES
from cadenza.sources.published import stored
from cadenza.sources.store import Store

LEVELS = {"by_year": "year", "by_country": "billing_country", "by_genre": "genre_name"}


def _rolled_up(cells: DataFrame, by_genre: bool) -> DataFrame:
    """Sums of ``revenue, orders`` over the year, the country, both or neither, from ``cells`` with or without genre."""
    def flag(column: str):
        return (F.grouping(column) == 0).alias(f"by_{column.removeprefix('billing_')}")

    genre = F.col("genre_name") if by_genre else F.lit(None).cast("string")
    rows = cells.withColumn("genre_name", genre)
    # The genre is in every grouping of its own cells, so a plain column stands for it.
    return (rows.withColumn("cell", F.struct("genre_name")).cube("year", "billing_country", "cell")
            .agg(flag("year"), flag("billing_country"), F.grouping("cell").alias("pooled"),
                 F.sum("revenue").alias("revenue"), F.sum("orders").alias("orders"))
            .where("pooled = 0").select("by_year", "by_country", F.lit(by_genre).alias("by_genre"), "year", "billing_country",
                                        "cell.genre_name", "revenue", "orders"))


def sales_cube(spark: SparkSession, path: str) -> DataFrame:
    """Revenue, orders and buyers for all eight ways to break sales down by year, billing country and genre.

    ``by_year``, ``by_country`` and ``by_genre`` say what a row is broken down
    by, so that a null country is told from no country.  Distinct counts need no
    eightfold copy of the lines: an order has one date and one country, so its
    counts add up over these, with and without genre; and each customer's few
    distinct combinations are unfolded into the levels on their own.
    """
    store = Store(spark, path)
    invoices = store.invoices.select("invoice_id", "customer_id", F.year("invoice_date").alias("year"), "billing_country")
    order = ["invoice_id", "customer_id", "year", "billing_country"]
    per_order = stored(sold_lines(store, invoices).join(catalog(store, genre=True), "track_id")
                       .groupBy(*order, "genre_name").agg(F.sum(line_amount()).alias("revenue")), "order-genres")
    cells = per_order.groupBy("year", "billing_country", "genre_name").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders"))
    whole = (per_order.groupBy("invoice_id", "year", "billing_country").agg(F.sum("revenue").alias("revenue"))
             .groupBy("year", "billing_country").agg(F.sum("revenue").alias("revenue"), F.count("*").alias("orders")))
    sums = _rolled_up(cells, True).unionByName(_rolled_up(whole, False)).withColumn("buyers", F.lit(0).cast("long"))

    # A customer has at most as many combinations as the finest level has rows.
    people = (per_order.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.collect_set(F.struct(*LEVELS.values())).alias("held")))

    def level(flags: tuple[bool, ...]):
        return F.transform("held", lambda cell: F.struct(
            *(F.lit(on).alias(name) for on, name in zip(flags, LEVELS)),
            *((cell[c] if on else F.lit(None).cast("int" if c == "year" else "string")).alias(c) for on, c in zip(flags, LEVELS.values()))))

    buyers = (people.select(F.explode(F.concat(*(F.array_distinct(level(flags)) for flags in product((False, True), repeat=3)))).alias("cell"))
              .groupBy("cell").agg(F.count("*").alias("buyers"))
              .select("cell.*", F.lit(None).cast("decimal(38,2)").alias("revenue"), F.lit(0).cast("long").alias("orders"), "buyers"))
    keys = [*LEVELS, *LEVELS.values()]
    return (sums.withColumn("revenue", money(F.col("revenue"))).unionByName(buyers).groupBy(*keys)
            .agg(money(F.sum("revenue")).alias("revenue"), F.sum("orders").alias("orders"), F.sum("buyers").alias("buyers")))


SALES_CUBE_SQL = f"""
SELECT GROUPING(year) = 0 AS by_year, GROUPING(billing_country) = 0 AS by_country, GROUPING(genre_name) = 0 AS by_genre,
       year, billing_country, genre_name, CAST(SUM(amount) AS DECIMAL(38,2)) AS revenue,
       COUNT(DISTINCT invoice_id) AS orders, COUNT(DISTINCT customer_id) AS buyers
FROM (SELECT CAST(year(i.invoice_date) AS INTEGER) AS year, i.billing_country, g.name AS genre_name,
             l.unit_price * l.quantity AS amount, i.invoice_id, i.customer_id
      FROM ({UNIQUE_LINES}) l JOIN invoices i ON i.invoice_id = l.invoice_id
      JOIN tracks t ON t.track_id = l.track_id JOIN genres g ON g.genre_id = t.genre_id)
GROUP BY CUBE (year, billing_country, genre_name)
"""
