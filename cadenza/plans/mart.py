"""The cleaned sales table that market and customer reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.money import line_amount, money
from cadenza.functions.text import folded
from cadenza.operators.lines import unique_lines
from cadenza.plans.sqltext import UNIQUE_LINES, sql_trim
from cadenza.session import default_table_path
from cadenza.sources.published import publish
from cadenza.sources.store import Store


class ControlTotalError(ValueError):
    """A built table doesn't hold the rows and revenue of its source."""


def people(store: Store) -> DataFrame:
    """Every shopper's ``customer_id`` with its ``person_id``, the smallest id signed up under the same email.

    Case and white space around an email don't matter; shoppers without one are people of their own.
    """
    shoppers = store.shoppers.select("customer_id", folded(F.col("email")).alias("email_key"))
    first = shoppers.groupBy("email_key").agg(F.min("customer_id").alias("person_id"))
    return shoppers.join(first, "email_key", "left").select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id"))


def main_spellings(store: Store) -> DataFrame:
    """``billing_country`` as stored with its main spelling, ``country``.

    Spellings that differ only in case or surrounding white space are one
    country, called by the one on most invoices; ties go to the first in binary
    order.  Invoices are counted per spelling first, so the rest is small.
    """
    spellings = store.invoices.groupBy("billing_country").agg(F.count("*").alias("n")).where(F.col("billing_country").isNotNull())
    spellings = spellings.withColumn("key", folded(F.col("billing_country")))
    main = spellings.groupBy("key").agg(F.min_by("billing_country", F.struct(-F.col("n"), "billing_country")).alias("country"))
    return spellings.join(main, "key").select("billing_country", "country")


def clean_sales(store: Store, persons: DataFrame) -> DataFrame:
    """Every invoice line once, with what its invoice, shopper and track are known by; null where that can't be resolved.

    Invoices and tracks are labelled before the lines arrive, so the lines take part in two joins only.
    """
    invoices = (store.invoices.select("invoice_id", "customer_id", "billing_country", F.to_date("invoice_date").alias("sale_date"))
                .join(main_spellings(store), "billing_country", "left").join(persons, "customer_id", "left")
                .select("invoice_id", "sale_date", "person_id", "country"))
    albums = store.albums.select("album_id", "artist_id").join(store.artists.select("artist_id", F.lit(True).alias("known")), "artist_id", "left")
    albums = albums.select("album_id", F.when(F.col("known"), F.col("artist_id")).alias("artist_id"), F.lit(True).alias("known"))
    genres = store.genres.select("genre_id", F.col("name").alias("genre_name"))
    tracks = (store.tracks.select("track_id", "album_id", "genre_id").join(albums, "album_id", "left").join(genres, "genre_id", "left")
              .select("track_id", F.when(F.col("known"), F.col("album_id")).alias("album_id"), "artist_id", "genre_name"))
    return (unique_lines(store.invoice_lines).join(invoices, "invoice_id", "left").join(tracks, "track_id", "left")
            .select("invoice_line_id", "invoice_id", "sale_date", "person_id", "country", "track_id", "album_id", "artist_id",
                    "genre_name", "quantity", money(line_amount()).alias("revenue")))


def check_totals(sales: DataFrame, lines: DataFrame) -> None:
    """Raise unless ``sales`` has as many rows and as much revenue as the distinct ``lines``."""
    built = sales.agg(F.count("*"), money(F.sum("revenue"))).first()
    source = unique_lines(lines).agg(F.count("*"), money(F.sum(line_amount()))).first()
    if built != source:
        raise ControlTotalError(f"sales table has {built[0]} rows and revenue {built[1]}, its lines have {source[0]} and {source[1]}")


def sales_mart_build(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Build the cleaned sales table, publish it if its totals agree with the source, and return it.

    ``folder`` (by default below the shared folder) then holds tables ``sales``
    and ``people``, which maps every shopper to its person; read them with
    ``cadenza.sources.published.read_published``.  If row count or revenue
    differ from those of the distinct invoice lines, the build fails and readers
    keep the previous tables.
    """
    store = Store(spark, path)
    persons = people(store)
    built = publish(spark, folder or default_table_path(spark, "sales_mart"), {"people": persons, "sales": clean_sales(store, persons)},
                    check=lambda tables: check_totals(tables["sales"], store.invoice_lines))
    return built["sales"]


SALES_MART_BUILD_SQL = f"""
WITH p AS (SELECT customer_id, MIN(customer_id) OVER (PARTITION BY lower({sql_trim('email')})) AS person_id FROM shoppers),
n AS (SELECT billing_country, lower({sql_trim('billing_country')}) AS key, COUNT(*) AS n FROM invoices GROUP BY 1),
c AS (SELECT billing_country, first(billing_country) OVER (PARTITION BY key ORDER BY n DESC, billing_country) AS country FROM n)
SELECT l.invoice_line_id, l.invoice_id, CAST(i.invoice_date AS DATE) AS sale_date, p.person_id, c.country, l.track_id,
       b.album_id, a.artist_id, g.name AS genre_name, l.quantity, CAST(l.unit_price * l.quantity AS DECIMAL(38,2)) AS revenue
FROM ({UNIQUE_LINES}) l
LEFT JOIN invoices i ON i.invoice_id = l.invoice_id LEFT JOIN p ON p.customer_id = i.customer_id
LEFT JOIN c ON c.billing_country = i.billing_country LEFT JOIN tracks t ON t.track_id = l.track_id
LEFT JOIN albums b ON b.album_id = t.album_id LEFT JOIN artists a ON a.artist_id = b.artist_id
LEFT JOIN genres g ON g.genre_id = t.genre_id
"""
