"""The four headline figures of the store study, recomputed from the tables.

Each finding picks a winner from a small aggregated frame (countries or
genres), so the ordering windows below only ever see a few dozen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.operators.lines import catalog, revenue_by_track, unique_lines
from cadenza.plans.retention import churn_risk_by_country
from cadenza.plans.sqltext import UNIQUE_LINES
from cadenza.sources.store import Store


def _percent(part: Column, whole: Column) -> Column:
    return F.try_divide(part.cast("double") * 100, whole.cast("double"))


def _winner(candidates: DataFrame, finding: str) -> DataFrame:
    """The row with the largest ``score``, ties to the smallest ``subject``; null subjects never win.

    Always one row; without candidates its subject and value are null.
    """
    scored = candidates.where(F.col("subject").isNotNull() & F.col("score").isNotNull())
    best = scored.agg(F.min(F.struct((-F.col("score")).alias("rank"), "subject", "value")).alias("best"))
    return best.select(F.lit(finding).alias("finding"), "best.subject", F.col("best.value").cast("double").alias("value"))


def key_findings(spark: SparkSession, path: str, min_customers: int = 20) -> DataFrame:
    """Top revenue country, repeat-buyer revenue share, top genre share and highest churn country."""
    store = Store(spark, path)
    invoices = store.invoices
    all_revenue = invoices.agg(F.sum("total")).scalar()

    by_country = invoices.groupBy(F.col("billing_country").alias("subject")).agg(F.sum("total").alias("score"))
    top_country = _winner(by_country.withColumn("value", _percent(F.col("score"), all_revenue)),
                          "top_revenue_country")

    per_customer = (invoices.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
                    .agg(F.count("*").alias("orders"), F.sum("total").alias("revenue")))
    repeat = per_customer.agg(
        F.lit("repeat_customer_revenue_share").alias("finding"), F.lit(None).cast("string").alias("subject"),
        _percent(F.coalesce(F.sum(F.when(F.col("orders") >= 2, F.col("revenue"))), F.lit(0)), all_revenue)
        .alias("value"))

    per_track = revenue_by_track(unique_lines(store.invoice_lines))
    by_genre = (per_track.join(catalog(store, genre=True), "track_id")
                .groupBy(F.col("genre_name").alias("subject")).agg(F.sum("revenue").alias("score")))
    genre_total = F.sum("score").over(Window.partitionBy())
    top_genre = _winner(by_genre.withColumn("value", _percent(F.col("score"), genre_total)),
                        "top_genre_revenue_share")

    risk = churn_risk_by_country(spark, path)
    high_risk = F.max(F.when(F.col("risk_segment") == "high_risk", F.col("churn_rate")))
    churn = (risk.groupBy(F.col("country").alias("subject"))
             .agg(F.sum("customers").alias("customers"), F.coalesce(high_risk, F.lit(0)).alias("score"))
             .where(F.col("customers") >= min_customers).withColumn("value", F.col("score")))
    top_churn = _winner(churn, "highest_churn_country")

    return top_country.unionByName(repeat).unionByName(top_genre).unionByName(top_churn)


KEY_FINDINGS_SQL = f"""
WITH allrev AS (SELECT SUM(total) AS t FROM invoices),
c AS (SELECT billing_country AS subject, SUM(total) AS s FROM invoices
      WHERE billing_country IS NOT NULL GROUP BY 1 ORDER BY s DESC, subject LIMIT 1),
r AS (SELECT customer_id, COUNT(*) AS n, SUM(total) AS s FROM invoices WHERE customer_id IS NOT NULL GROUP BY 1),
g AS (SELECT gn.name AS subject, SUM(l.unit_price * l.quantity) AS s
      FROM ({UNIQUE_LINES}) l JOIN tracks t ON t.track_id = l.track_id JOIN genres gn ON gn.genre_id = t.genre_id
      GROUP BY 1),
latest AS (SELECT max(invoice_date) AS d FROM invoices),
sh AS (SELECT c.customer_id, c.country, max(i.invoice_date) AS recent
       FROM shoppers c LEFT JOIN invoices i ON i.customer_id = c.customer_id GROUP BY 1, 2),
k AS (SELECT country AS subject, COUNT(*) AS customers,
             COUNT(*) FILTER (WHERE (12 * (year(latest.d) - year(recent)) + month(latest.d) - month(recent)
               - CASE WHEN day(latest.d) * 86400000000 + epoch_us(latest.d) - epoch_us(date_trunc('day', latest.d))
                      < day(recent) * 86400000000 + epoch_us(recent) - epoch_us(date_trunc('day', recent))
                      THEN 1 ELSE 0 END) >= 6) AS high
      FROM sh, latest WHERE country IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 20),
kr AS (SELECT subject, CAST(CAST(sign(high) * ((20000 * high + customers) // (2 * customers)) AS DECIMAL(38,0)) * 0.01
                       AS DECIMAL(38,2)) AS rate FROM k WHERE high > 0)
SELECT 'top_revenue_country' AS finding, subject, CAST(s AS DOUBLE) * 100 / CAST((SELECT t FROM allrev) AS DOUBLE) AS value
FROM c
UNION ALL
SELECT 'repeat_customer_revenue_share', NULL,
       CAST(COALESCE(SUM(s) FILTER (WHERE n >= 2), 0) AS DOUBLE) * 100 / CAST((SELECT t FROM allrev) AS DOUBLE) FROM r
UNION ALL
SELECT 'top_genre_revenue_share', subject, CAST(s AS DOUBLE) * 100 / CAST((SELECT SUM(s) FROM g) AS DOUBLE)
FROM (SELECT * FROM g WHERE subject IS NOT NULL ORDER BY s DESC, subject LIMIT 1)
UNION ALL
SELECT 'highest_churn_country', subject, CAST(rate AS DOUBLE) FROM (SELECT * FROM kr ORDER BY rate DESC, subject LIMIT 1)
"""

