"""Orders in which customers move from genre to genre."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.functions.money import rounded_ratio
from cadenza.operators.lines import catalog, sold_lines
from cadenza.sources.published import stored
from cadenza.sources.store import Store


def next_events(events: DataFrame, who: str, what: str, at: str, kinds: list) -> DataFrame:
    """For each time at which someone did something: when each kind of event comes next, ``who, at, next``.

    ``next`` has one time for each of ``kinds``, null where it does not come.  A
    running minimum from the latest time backwards finds them all in one pass.
    """
    later = Window.partitionBy(who).orderBy(F.desc(at)).rowsBetween(Window.unboundedPreceding, -1)
    times = events.groupBy(who, at).agg(F.collect_set(what).alias("now"))
    found = F.array(*(F.min(F.when(F.array_contains("now", kind), F.col(at))).over(later) for kind in kinds))
    return times.select(who, at, found.alias("next"))


def longer_sequences(frequent: DataFrame) -> DataFrame:
    """Sequences that are in ``frequent`` both without their end and without their start.

    ``frequent`` has ``id, sequence, followers``; columns here: ``id`` and
    ``before`` (followers) of the sequence without its end, ``sequence, last``.
    """
    last = F.element_at("end", -1)
    fits = F.slice("end", F.lit(1), F.size("end") - 1) == F.slice("sequence", F.lit(2), F.size("sequence") - 1)
    return (frequent.join(frequent.select(F.col("sequence").alias("end")), fits & (last != F.col("sequence")[0]))
            .select("id", F.col("followers").alias("before"), F.array_append("sequence", last).alias("sequence"), last.alias("last")))


def with_frequent_parts(longer: DataFrame, frequent: DataFrame) -> DataFrame:
    """Sequences of ``longer`` that are in ``frequent`` whichever one of their events is left out.

    Whoever follows a sequence also follows what is left without one event, so no other sequence can be frequent.
    """
    parts = F.transform("sequence", lambda left_out: F.filter("sequence", lambda kind: kind != left_out))
    return (longer.select("*", F.explode(parts).alias("part"))
            .join(frequent.select(F.col("sequence").alias("part")), "part", "left_semi")
            .groupBy(longer.columns).agg(F.count("*").alias("parts")).where(F.col("parts") == F.size("sequence")).drop("parts"))


def frequent_sequences(events: DataFrame, who: str, what: str, at: str, min_pct: int) -> DataFrame:
    """Sequences of two or more different ``what`` that at least ``min_pct`` percent of all ``who`` follow.

    Columns: ``sequence, followers, before``, the last for the sequence without its end.

    Whoever follows a sequence can do so by taking the earliest next event each
    time, so one time per person and sequence is all there is to remember.
    Sequences grow by one event a round; one is only tried where it is frequent
    without any one of its events.  People's rows hold a sequence's number, not
    its events, and meet the longer sequences only after they have met the
    person's next events.  There are few kinds of events: their list and no more
    passes through the driver.
    """
    first = stored(events.groupBy(who, what).agg(F.min(at).alias(at)), "first-events")
    everyone = first.select(who).distinct().count()
    often = F.col("followers") * 100 >= min_pct * everyone
    single = stored(first.where(F.col(what).isNotNull()).groupBy(what).agg(F.count("*").alias("followers")).where(often), "frequent")
    kinds = [row[0] for row in single.select(what).orderBy(what).collect()]
    if not kinds:
        return single.select(F.array(what).alias("sequence"), "followers", F.col("followers").alias("before"))
    place = lambda kind: F.array_position(F.array(*map(F.lit, kinds)), F.col(kind))
    frequent = single.select(place(what).alias("id"), F.array(what).alias("sequence"), "followers")
    reached = first.join(single.select(what), what, "left_semi").select(who, place(what).alias("id"), at)
    following = stored(next_events(events.join(single.select(what), what, "left_semi"), who, what, at, kinds), "next-events")

    def worth_trying(frequent: DataFrame) -> DataFrame:
        longer = with_frequent_parts(longer_sequences(frequent), frequent)
        return stored(longer.select("*", place("last").cast("int").alias("place"), F.monotonically_increasing_id().alias("number")), "longer-sequences")

    found, longer = [], worth_trying(frequent)
    while not found or not longer.isEmpty():
        going_on = reached.join(longer.select("id"), "id", "left_semi").join(following, [who, at])
        reached = stored(going_on.join(longer.select("id", "number", "place"), "id")
                         .select(who, F.col("number").alias("id"), F.element_at("next", F.col("place")).alias(at))
                         .where(F.col(at).isNotNull()), "reached")
        followers = reached.groupBy(F.col("id").alias("number")).agg(F.count("*").alias("followers")).where(often)
        frequent = stored(longer.drop("id").join(followers, "number").select(F.col("number").alias("id"), "sequence", "followers", "before"), "frequent")
        found.append(frequent.select("sequence", "followers", "before"))
        longer = worth_trying(frequent)
    return reduce(DataFrame.unionByName, found)


def genre_sequences(spark: SparkSession, path: str, min_pct: int = 10) -> DataFrame:
    """Orders of two or more different genres that at least ``min_pct`` percent of customers follow.

    A customer follows them with purchases at ever later times, whatever it buys
    in between; genres bought at the same time are in no order.  ``next_pct``
    says how many of those who came to the last genre but one went on to the last.
    """
    store = Store(spark, path)
    invoices = store.invoices.where(F.col("customer_id").isNotNull()).select("invoice_id", "customer_id", "invoice_date")
    bought = (sold_lines(store, invoices).join(catalog(store, genre=True), "track_id").select("customer_id", "genre_name", "invoice_date").distinct())
    found = frequent_sequences(stored(bought, "bought-genres"), "customer_id", "genre_name", "invoice_date", min_pct)
    return found.select(F.col("sequence").alias("genres"), F.col("followers").alias("customers"),
                        rounded_ratio(F.col("followers"), F.col("before"), num_scale=0, times=100).alias("next_pct"))
