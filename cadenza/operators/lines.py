"""Invoice lines: de-duplication and labelling through the catalog.

Two rules shape every line-level analysis:

* The raw lines repeat some rows as exact copies, so each ``invoice_line_id``
  counts once.  Rows are dealt out by line id, which spreads even a huge
  invoice over all tasks, and only then grouped: nearly every line has an id of
  its own, so grouping while reading would save no rows, but hold all lines of
  a file's row group in one task's memory.
* Each inner join to a catalog table drops lines whose reference dangles, so
  callers ask only for the dimensions their analysis requires.

Revenue analyses sum lines per ``track_id`` before touching the catalog: one
hit track can sit on a tenth of all lines, and a map-side partial aggregate
absorbs that skew, whereas a line-level join on ``track_id`` would funnel the
hot key into one task.  Joins of lines to invoices on ``invoice_id`` are
sort-merge joins at scale, where adaptive execution splits the partition of
an oversized invoice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import line_amount
from cadenza.sources.store import Store


def unique_lines(lines: DataFrame) -> DataFrame:
    """Lines with each ``invoice_line_id`` once (copies are equal in every column)."""
    # A stream deals its rows out itself, as its state is kept by line id.
    dealt = lines if lines.isStreaming else lines.repartition("invoice_line_id")
    return dealt.dropDuplicates(["invoice_line_id"])


def catalog(store: Store, album: bool = False, artist: bool = False, genre: bool = False) -> DataFrame:
    """Tracks with the labels asked for; tracks missing any of them drop.

    Columns: ``track_id`` and, as requested, ``album_id, album_title``,
    ``artist_id, artist_name`` (needs ``album``), ``genre_id, genre_name``.
    The joins run on dimension tables only, before any fact rows arrive.
    """
    tracks = store.tracks.select("track_id", "album_id", "genre_id")
    cols = ["track_id"]
    if album or artist:
        albums = store.albums.select("album_id", F.col("title").alias("album_title"), "artist_id")
        tracks = tracks.join(albums, "album_id")
        cols += ["album_id", "album_title"]
        if artist:
            artists = store.artists.select("artist_id", F.col("name").alias("artist_name"))
            tracks = tracks.join(artists, "artist_id")
            cols += ["artist_id", "artist_name"]
    if genre:
        genres = store.genres.select("genre_id", F.col("name").alias("genre_name"))
        tracks = tracks.join(genres, "genre_id")
        cols += ["genre_id", "genre_name"]
    return tracks.select(cols)


def sold_lines(store: Store, invoices: DataFrame | None = None) -> DataFrame:
    """Unique lines whose invoice exists, with the invoice columns of ``invoices``.

    ``invoices`` defaults to just ``invoice_id``; pass a filtered or narrowed
    invoice frame to restrict lines (for example to one billing country) and
    to carry invoice columns such as ``customer_id``.
    """
    inv = store.invoices.select("invoice_id") if invoices is None else invoices
    return unique_lines(store.invoice_lines).join(inv, "invoice_id")


def revenue_by_track(lines: DataFrame, *keys: str) -> DataFrame:
    """Sum line revenue per ``track_id`` (and ``keys``): ``revenue``, ``units``, ``lines``."""
    return lines.groupBy("track_id", *keys).agg(
        F.sum(line_amount()).alias("revenue"),
        F.sum("quantity").alias("units"),
        F.count("*").alias("lines"),
    )
