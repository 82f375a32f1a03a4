"""How long customers stay before they churn, with active customers counted as unfinished."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import complete_months
from cadenza.operators.customers import churned, shopper_summary
from cadenza.plans.sqltext import complete_months as months_sql
from cadenza.sources.store import Store


def kaplan_meier(lives: DataFrame, group: str, tenure: str, ended: str) -> DataFrame:
    """Survival curve of each ``group``: ``group, tenure, at_risk, churned, survival``.

    ``lives`` has one row per life with its length and whether it has ``ended``
    or still runs.  ``survival`` estimates the share of lives that last longer
    than ``tenure``.  Lives are counted per length first, so the windows run
    over one row for each length that occurs.
    """
    counts = lives.groupBy(group, tenure).agg(F.count("*").alias("lives"), F.count_if(ended).alias("churned"))
    longer = Window.partitionBy(group).orderBy(F.desc(tenure))
    shorter = Window.partitionBy(group).orderBy(tenure)
    at_risk = counts.withColumn("at_risk", F.sum("lives").over(longer))
    return at_risk.select(group, tenure, "at_risk", "churned", F.product(1 - F.col("churned") / F.col("at_risk")).over(shorter).alias("survival"))


def customer_survival_by_country(spark: SparkSession, path: str, months: int = 3) -> DataFrame:
    """Share of each home country's buying shoppers who stay longer than each tenure.

    Tenure is complete months from first to last invoice.  A shopper idle more
    than ``months`` complete months has churned; all others are still active, so
    their tenure only says that they stayed at least that long.
    """
    buyers = shopper_summary(Store(spark, path), "country", buyers_only=True)
    lives = buyers.select("country", complete_months(F.col("first_purchase"), F.col("last_purchase")).alias("tenure"),
                          churned(F.col("months_inactive"), months).alias("ended"))
    return kaplan_meier(lives, "country", "tenure", "ended")


CUSTOMER_SURVIVAL_BY_COUNTRY_SQL = f"""
WITH latest AS (SELECT max(invoice_date) AS d FROM invoices),
b AS (SELECT c.customer_id, c.country, min(i.invoice_date) AS first, max(i.invoice_date) AS last
      FROM shoppers c JOIN invoices i ON i.customer_id = c.customer_id GROUP BY 1, 2),
l AS (SELECT country, CAST({months_sql('first', 'last')} AS BIGINT) AS tenure, {months_sql('last', 'latest.d')} > 3 AS gone FROM b, latest),
t AS (SELECT DISTINCT country, tenure FROM l),
r AS (SELECT t.country, t.tenure, COUNT(*) AS at_risk, COUNT(*) FILTER (WHERE gone AND l.tenure = t.tenure) AS churned
      FROM t JOIN l ON l.country = t.country AND l.tenure >= t.tenure GROUP BY 1, 2)
SELECT a.country, a.tenure, a.at_risk, a.churned, product(1 - b.churned / b.at_risk) AS survival
FROM r a JOIN r b ON b.country = a.country AND b.tenure <= a.tenure GROUP BY ALL
"""
