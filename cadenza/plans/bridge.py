"""What changed a market's yearly revenue: customers won, returned, grown, shrunk and lost."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import money, rounded_ratio
from cadenza.plans.sqltext import cents, ratio
from cadenza.sources.store import Store

CHANGES = ("won", "returned", "grown", "shrunk", "lost")


def revenue_retention_bridge(spark: SparkSession, path: str) -> DataFrame:
    """Each home country's revenue of one year explained from that of the year before.

    ``opening_revenue`` plus the five changes is ``closing_revenue``.  Each
    shopper's year counts twice, as the year itself and as the past of the
    next, so no year has to be joined with another.
    """
    store = Store(spark, path)
    years = store.invoices.groupBy("customer_id", F.year("invoice_date").alias("year")).agg(F.sum("total").alias("revenue"))
    first = years.groupBy("customer_id").agg(F.min("year").alias("first_year"))
    latest = store.invoices.agg(F.max(F.year("invoice_date"))).scalar()
    now = years.select("customer_id", "year", F.col("revenue").alias("now"), F.lit(None).cast("decimal(20,2)").alias("before"))
    next_year = years.select("customer_id", (F.col("year") + 1).alias("year"), F.lit(None).cast("decimal(20,2)").alias("now"), F.col("revenue").alias("before"))
    # Null stands for no invoices in that year; a year whose invoices add up to 0 is one.
    both = (now.unionByName(next_year.withColumn("latest", latest).where("year <= latest").drop("latest"))
            .groupBy("customer_id", "year").agg(F.max("now").alias("now"), F.max("before").alias("before")))
    new, gone = F.col("before").isNull(), F.col("now").isNull()
    change = F.coalesce("now", F.lit(0)) - F.coalesce("before", F.lit(0))
    kind = (F.when(new, F.when(F.col("year") == F.col("first_year"), "won").otherwise("returned")).when(gone, "lost")
            .when(change > 0, "grown").otherwise("shrunk"))
    amounts = both.join(first, "customer_id").join(store.shoppers.select("customer_id", "country"), "customer_id").select(
        "country", "year", "now", "before", change.alias("change"), kind.alias("kind"))
    total = lambda amount: money(F.coalesce(F.sum(amount), F.lit(0)))
    bridge = amounts.groupBy("country", "year").agg(
        total("before").alias("opening_revenue"), *(total(F.when(F.col("kind") == k, F.col("change"))).alias(k) for k in CHANGES),
        total("now").alias("closing_revenue"))
    kept = money(F.col("closing_revenue") - F.col("won") - F.col("returned"))
    return bridge.withColumn("kept_pct", rounded_ratio(kept, F.col("opening_revenue"), den_scale=2, times=100))


REVENUE_RETENTION_BRIDGE_SQL = f"""
WITH r AS (SELECT c.country, c.customer_id, CAST(year(i.invoice_date) AS INTEGER) AS year, SUM(i.total) AS revenue
           FROM shoppers c JOIN invoices i ON i.customer_id = c.customer_id GROUP BY 1, 2, 3),
y AS (SELECT DISTINCT customer_id, country, unnest([year, year + 1]) AS year FROM r),
b AS (SELECT y.country, y.year, n.revenue AS now, p.revenue AS before,
             EXISTS (SELECT 1 FROM r e WHERE e.customer_id = y.customer_id AND e.year < y.year) AS known
      FROM y LEFT JOIN r n ON n.customer_id = y.customer_id AND n.year = y.year
      LEFT JOIN r p ON p.customer_id = y.customer_id AND p.year = y.year - 1
      WHERE y.year <= (SELECT max(year(invoice_date)) FROM invoices)),
s AS (SELECT country, year, COALESCE(SUM(before), 0) AS o,
             COALESCE(SUM(now) FILTER (WHERE before IS NULL AND NOT known), 0) AS won,
             COALESCE(SUM(now) FILTER (WHERE before IS NULL AND known), 0) AS returned,
             COALESCE(SUM(now - before) FILTER (WHERE now > before), 0) AS grown,
             COALESCE(SUM(now - before) FILTER (WHERE now <= before), 0) AS shrunk,
             COALESCE(-SUM(before) FILTER (WHERE now IS NULL), 0) AS lost, COALESCE(SUM(now), 0) AS c
      FROM b GROUP BY 1, 2)
SELECT country, year, CAST(o AS DECIMAL(38,2)) AS opening_revenue, CAST(won AS DECIMAL(38,2)) AS won,
       CAST(returned AS DECIMAL(38,2)) AS returned, CAST(grown AS DECIMAL(38,2)) AS grown, CAST(shrunk AS DECIMAL(38,2)) AS shrunk,
       CAST(lost AS DECIMAL(38,2)) AS lost, CAST(c AS DECIMAL(38,2)) AS closing_revenue,
       {ratio(cents('c - won - returned') + ' * 100', cents('o'))} AS kept_pct
FROM s
"""
