"""Marketing: whom to offer what, and whether discounts win customers who stay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.dates import complete_months
from cadenza.functions.money import line_amount, money, rounded_ratio
from cadenza.operators.customers import latest_sale, shopper_summary
from cadenza.operators.lines import catalog, sold_lines, unique_lines
from cadenza.plans.sqltext import UNIQUE_LINES, complete_months as months_sql, ratio
from cadenza.session import default_table_path
from cadenza.sources.published import publish, stored
from cadenza.sources.store import Store


def best_sellers(store: Store, n: int) -> DataFrame:
    """The ``n`` tracks of each genre with most units sold: ``genre_id, place, track_id``, places from 1.

    Unsold tracks count 0 units and ties go to the smaller id.  The filter on
    the place lets every partition drop all but its own best ``n`` before a
    genre's tracks meet in one task.
    """
    units = unique_lines(store.invoice_lines).groupBy("track_id").agg(F.sum("quantity").alias("units"))
    tracks = catalog(store, genre=True).join(units, "track_id", "left")
    order = Window.partitionBy("genre_id").orderBy(F.coalesce("units", F.lit(0)).desc(), "track_id")
    return tracks.withColumn("place", F.row_number().over(order)).where(F.col("place") <= n).select("genre_id", "place", "track_id")


def first_gaps(taken: DataFrame, key: list[str], place: str = "place") -> DataFrame:
    """The smallest place from 1 on that each ``key`` of ``taken`` does not hold.

    It is 1 or follows a place that is held, so only those places are looked
    at, one row each: no task needs all places of one key.
    """
    held = taken.select(*key, place, F.lit(1).alias("held"))
    after = taken.select(*key, (F.col(place) + 1).alias(place), F.lit(0).alias("held"))
    first = taken.select(*key, F.lit(1).alias(place), F.lit(0).alias("held"))
    return (held.unionByName(after).unionByName(first)
            .groupBy(*key, place).agg(F.max("held").alias("held")).where("held = 0")
            .groupBy(*key).agg(F.min(place).alias(place)))


def campaign_offers(store: Store, medium: int = 3, high: int = 6) -> DataFrame:
    """One offer for every shopper idle ``medium`` complete months or more.

    The offer is the best-selling track that the shopper doesn't own in the
    genre it spent most on.  Shoppers never meet the catalog: each track that
    a shopper owns in its genre has a place among the genre's best sellers, and
    the first place without one names the offer.  Whoever owns m tracks of a
    genre has such a place among the first m + 1, so no others are ranked.
    """
    idle = F.col("months_inactive")
    at_risk = stored(shopper_summary(store, "email", buyers_only=True).where(idle >= medium).select(
        "customer_id", "email", "months_inactive", F.when(idle >= high, "high_risk").otherwise("medium_risk").alias("risk_segment")), "at-risk")
    invoices = store.invoices.select("invoice_id", "customer_id").join(at_risk.select("customer_id"), "customer_id", "left_semi")
    owned = stored(sold_lines(store, invoices).groupBy("customer_id", "track_id").agg(F.sum(F.coalesce(line_amount(), F.lit(0))).alias("spent"))
                   .join(catalog(store, genre=True), "track_id"), "owned-tracks")
    genres = owned.groupBy("customer_id", "genre_id", "genre_name").agg(F.sum("spent").alias("spent"), F.count("*").alias("tracks"))
    favourite = stored(genres.groupBy("customer_id").agg(
        F.max_by(F.struct("genre_id", "genre_name", "tracks"), F.struct("spent", -F.col("genre_id"))).alias("genre"))
        .select("customer_id", "genre.*"), "favourite-genres")
    most_owned = favourite.agg(F.coalesce(F.max("tracks"), F.lit(0))).first()[0]
    best = stored(best_sellers(store, most_owned + 1), "best-sellers")
    places = owned.join(favourite.select("customer_id", "genre_id"), ["customer_id", "genre_id"]).join(best.select("track_id", "place"), "track_id")
    # A shopper may own none of the ranked tracks; place 0 stands for that.
    none = favourite.select("customer_id", "genre_id", F.lit(0).alias("place"))
    offers = (first_gaps(places.select("customer_id", "genre_id", "place").unionByName(none), ["customer_id", "genre_id"])
              .join(best, ["genre_id", "place"]).select("customer_id", "track_id"))
    return (at_risk.join(favourite.select("customer_id", "genre_name"), "customer_id", "left").join(offers, "customer_id", "left")
            .select("customer_id", "email", "months_inactive", "risk_segment", "genre_name", "track_id"))


def retention_campaign(spark: SparkSession, path: str, medium: int = 3, high: int = 6, folder: str | None = None) -> DataFrame:
    """Write the campaign list against churn, replacing the previous one, and return it.

    Every shopper idle ``medium`` complete months or more gets one row with its
    risk segment, its favourite genre and the track to offer; both are null
    where there is none.  The list is published in ``folder`` (by default below
    the shared folder) as table ``offers``; see ``cadenza.sources.published``.
    """
    target = folder or default_table_path(spark, "retention_campaign")
    return publish(spark, target, {"offers": campaign_offers(Store(spark, path), medium, high)})["offers"]


RETENTION_CAMPAIGN_SQL = f"""
WITH l AS ({UNIQUE_LINES}),
latest AS (SELECT max(invoice_date) AS d FROM invoices),
risk AS (
  SELECT c.customer_id, c.email, {months_sql('max(i.invoice_date)', 'any_value(latest.d)')} AS idle
  FROM shoppers c JOIN invoices i ON i.customer_id = c.customer_id CROSS JOIN latest
  GROUP BY c.customer_id, c.email HAVING idle >= 3),
sold AS (
  SELECT r.customer_id, t.track_id, g.genre_id, g.name, COALESCE(l.unit_price * l.quantity, 0) AS amount
  FROM risk r JOIN invoices i ON i.customer_id = r.customer_id JOIN l ON l.invoice_id = i.invoice_id
  JOIN tracks t ON t.track_id = l.track_id JOIN genres g ON g.genre_id = t.genre_id),
favourite AS (
  SELECT customer_id, genre_id, name FROM sold GROUP BY customer_id, genre_id, name
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY SUM(amount) DESC, genre_id) = 1),
units AS (
  SELECT t.track_id, t.genre_id, COALESCE(SUM(l.quantity), 0) AS units
  FROM tracks t LEFT JOIN l ON l.track_id = t.track_id GROUP BY ALL),
offer AS (
  SELECT f.customer_id, u.track_id
  FROM favourite f JOIN units u ON u.genre_id = f.genre_id
  ANTI JOIN sold s ON s.customer_id = f.customer_id AND s.track_id = u.track_id
  QUALIFY row_number() OVER (PARTITION BY f.customer_id ORDER BY u.units DESC, u.track_id) = 1)
SELECT r.customer_id, r.email, CAST(r.idle AS BIGINT) AS months_inactive,
       CASE WHEN r.idle >= 6 THEN 'high_risk' ELSE 'medium_risk' END AS risk_segment, f.name AS genre_name, o.track_id
FROM risk r LEFT JOIN favourite f ON f.customer_id = r.customer_id LEFT JOIN offer o ON o.customer_id = r.customer_id
"""


def album_completion_offers(spark: SparkSession, path: str, min_pct: int = 50) -> DataFrame:
    """Shoppers who own at least ``min_pct`` percent of an album, but not all, with the tracks they lack and their price.

    Shoppers meet an album only once they own enough of it, and then as one row
    with its list of tracks, so nothing grows with shoppers times tracks.
    """
    store = Store(spark, path)
    tracks = store.tracks.join(store.albums.select("album_id", F.col("title").alias("album_title")), "album_id")
    albums = tracks.groupBy("album_id", "album_title").agg(
        F.count("*").alias("n_tracks"), F.sort_array(F.collect_list(F.struct("track_id", "unit_price"))).alias("tracks"))
    buyers = store.invoices.select("invoice_id", "customer_id").join(store.shoppers.select("customer_id"), "customer_id", "left_semi")
    owned = (store.invoice_lines.select("invoice_id", "track_id").join(buyers, "invoice_id").select("customer_id", "track_id").distinct()
             .join(tracks.select("track_id", "album_id"), "track_id")
             .groupBy("customer_id", "album_id").agg(F.count("*").alias("owned_tracks"), F.collect_list("track_id").alias("owned")))
    partial = owned.join(albums, "album_id").where(
        (F.col("owned_tracks") * 100 >= F.col("n_tracks") * min_pct) & (F.col("owned_tracks") < F.col("n_tracks")))
    missing = F.filter("tracks", lambda t: ~F.array_contains("owned", t["track_id"]))
    price = F.aggregate("missing", F.lit(0).cast("decimal(38,2)"), lambda total, t: money(total + F.coalesce(t["unit_price"], F.lit(0))))
    return (partial.withColumn("missing", missing)
            .select("customer_id", "album_id", "album_title", "owned_tracks", F.col("missing.track_id").alias("missing_track_ids"),
                    price.alias("missing_price")))


ALBUM_COMPLETION_OFFERS_SQL = """
WITH t AS (SELECT t.*, a.title FROM tracks t JOIN albums a ON a.album_id = t.album_id),
o AS (SELECT DISTINCT c.customer_id, l.track_id FROM shoppers c JOIN invoices i ON i.customer_id = c.customer_id
      JOIN invoice_lines l ON l.invoice_id = i.invoice_id),
p AS (SELECT DISTINCT o.customer_id, t.album_id FROM o JOIN t ON t.track_id = o.track_id)
SELECT p.customer_id, p.album_id, t.title AS album_title, COUNT(o.track_id) AS owned_tracks,
       list(t.track_id ORDER BY t.track_id) FILTER (WHERE o.track_id IS NULL) AS missing_track_ids,
       CAST(SUM(t.unit_price) FILTER (WHERE o.track_id IS NULL) AS DECIMAL(38,2)) AS missing_price
FROM p JOIN t ON t.album_id = p.album_id LEFT JOIN o ON o.customer_id = p.customer_id AND o.track_id = t.track_id
GROUP BY 1, 2, 3 HAVING COUNT(o.track_id) < COUNT(*) AND 100 * COUNT(o.track_id) >= 50 * COUNT(*)
"""


def first_order_discount_effect(spark: SparkSession, path: str, months: int = 6) -> DataFrame:
    """How many customers came back within ``months`` months of a discounted first order, and of a full-price one.

    A first order is discounted if any of its lines cost less than the track's
    list price.  Customers whose first order has no lines, or is too recent to
    have had the time to come back, are left out.
    """
    store = Store(spark, path)
    invoices = store.invoices.where(F.col("customer_id").isNotNull()).select("customer_id", "invoice_id", "invoice_date")
    first = invoices.groupBy("customer_id").agg(F.min(F.struct("invoice_date", "invoice_id")).alias("first")).select(
        "customer_id", F.col("first.invoice_id").alias("first_id"), F.col("first.invoice_date").alias("first_date"))
    first = first.withColumn("latest", latest_sale(store.invoices)).where(complete_months(F.col("first_date"), F.col("latest")) >= months)
    second = invoices.join(first, "customer_id").where("invoice_id != first_id").groupBy("customer_id").agg(F.min("invoice_date").alias("second_date"))
    list_price = store.tracks.select("track_id", F.col("unit_price").alias("list_price"))
    lines = store.invoice_lines.join(first.select(F.col("first_id").alias("invoice_id")), "invoice_id", "left_semi").join(list_price, "track_id", "left")
    discounted = lines.groupBy(F.col("invoice_id").alias("first_id")).agg(
        F.coalesce(F.bool_or(F.col("unit_price") < F.col("list_price")), F.lit(False)).alias("discounted"))
    back = F.coalesce(complete_months(F.col("first_date"), F.col("second_date")) < months, F.lit(False))
    return (first.join(discounted, "first_id").join(second, "customer_id", "left")
            .groupBy(F.when(F.col("discounted"), "discounted").otherwise("full_price").alias("first_order"))
            .agg(F.count("*").alias("customers"), F.count_if(back).alias("returned"))
            .withColumn("returned_pct", rounded_ratio(F.col("returned"), F.col("customers"), num_scale=0, times=100)))


FIRST_ORDER_DISCOUNT_EFFECT_SQL = f"""
WITH f AS (SELECT *, (SELECT max(invoice_date) FROM invoices) AS latest FROM invoices WHERE customer_id IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id) = 1),
d AS (SELECT f.customer_id, COALESCE(bool_or(l.unit_price < t.unit_price), FALSE) AS cheap,
             EXISTS (SELECT 1 FROM invoices i WHERE i.customer_id = f.customer_id AND i.invoice_id <> f.invoice_id
                     AND {months_sql('f.invoice_date', 'i.invoice_date')} < 6) AS back
      FROM f JOIN invoice_lines l ON l.invoice_id = f.invoice_id LEFT JOIN tracks t ON t.track_id = l.track_id
      WHERE {months_sql('f.invoice_date', 'f.latest')} >= 6 GROUP BY f.customer_id, f.invoice_id, f.invoice_date)
SELECT CASE WHEN cheap THEN 'discounted' ELSE 'full_price' END AS first_order, COUNT(*) AS customers,
       COUNT(*) FILTER (WHERE back) AS returned, {ratio('COUNT(*) FILTER (WHERE back) * 100', 'COUNT(*)')} AS returned_pct
FROM d GROUP BY 1
"""
