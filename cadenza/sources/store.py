"""The eight store tables: declared schemas and validated reads.

A store folder holds one Parquet dataset per table (``{path}/{table}.parquet``),
as the store's database hands them over.  ``read_table`` checks that every
declared column is present with a compatible type and returns the columns in
declared order and type; Parquet column pruning and filter pushdown still reach
the scan because the projection is a plain ``select``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.session import fit_tasks
from cadenza.sources.files import is_complete, stored_bytes

MONEY = T.DecimalType(10, 2)

SCHEMAS: dict[str, T.StructType] = {
    "genres": T.StructType([
        T.StructField("genre_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "employees": T.StructType([
        T.StructField("employee_id", T.LongType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("reports_to", T.LongType()),
        T.StructField("hire_date", T.TimestampNTZType()),
        T.StructField("country", T.StringType()),
        T.StructField("email", T.StringType()),
    ]),
    "artists": T.StructType([
        T.StructField("artist_id", T.LongType()),
        T.StructField("name", T.StringType()),
    ]),
    "albums": T.StructType([
        T.StructField("album_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("artist_id", T.LongType()),
    ]),
    "tracks": T.StructType([
        T.StructField("track_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("album_id", T.LongType()),
        T.StructField("genre_id", T.LongType()),
        T.StructField("composer", T.StringType()),
        T.StructField("milliseconds", T.LongType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("unit_price", MONEY),
    ]),
    "shoppers": T.StructType([
        T.StructField("customer_id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("company", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("postal_code", T.StringType()),
        T.StructField("fax", T.StringType()),
        T.StructField("support_rep_id", T.LongType()),
    ]),
    "invoices": T.StructType([
        T.StructField("invoice_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("invoice_date", T.TimestampNTZType()),
        T.StructField("billing_address", T.StringType()),
        T.StructField("billing_city", T.StringType()),
        T.StructField("billing_state", T.StringType()),
        T.StructField("billing_country", T.StringType()),
        T.StructField("billing_postal_code", T.StringType()),
        T.StructField("total", MONEY),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]),
    "invoice_lines": T.StructType([
        T.StructField("invoice_line_id", T.LongType()),
        T.StructField("invoice_id", T.LongType()),
        T.StructField("track_id", T.LongType()),
        T.StructField("unit_price", MONEY),
        T.StructField("quantity", T.IntegerType()),
    ]),
}

TABLES = tuple(SCHEMAS)

# Types a stored column may have for each declared type; anything else is an error.
_COMPATIBLE = {
    T.LongType(): (T.LongType, T.IntegerType, T.ShortType, T.ByteType),
    T.IntegerType(): (T.IntegerType, T.ShortType, T.ByteType),
    T.StringType(): (T.StringType,),
    T.TimestampNTZType(): (T.TimestampNTZType,),
    MONEY: (T.DecimalType,),
}


class SchemaError(ValueError):
    """A stored table lacks a declared column or holds it with a foreign type."""


def _fits(stored: T.DataType, declared: T.DataType) -> bool:
    """False for a decimal type with more digits on either side of the point than ``declared`` keeps."""
    return not isinstance(declared, T.DecimalType) or (
        stored.scale <= declared.scale and stored.precision - stored.scale <= declared.precision - declared.scale)


def table_path(path: str, table: str) -> str:
    return f"{path.rstrip('/')}/{table}.parquet"


def check_schema(table: str, actual: T.StructType) -> None:
    """Raise SchemaError unless ``actual`` carries every declared column of ``table``."""
    found = {f.name.lower(): f.dataType for f in actual.fields}
    for field in SCHEMAS[table].fields:
        stored = found.get(field.name.lower())
        if stored is None:
            raise SchemaError(f"{table}: missing column {field.name}")
        if not isinstance(stored, _COMPATIBLE[field.dataType]) or not _fits(stored, field.dataType):
            raise SchemaError(f"{table}.{field.name}: stored as {stored.simpleString()}, "
                              f"declared {field.dataType.simpleString()}")


def conform(table: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` against the declared schema and project to it."""
    check_schema(table, df.schema)
    cols: list[Column] = []
    for field in SCHEMAS[table].fields:
        stored = df.schema[field.name].dataType if field.name in df.columns else None
        col = F.col(field.name)
        cols.append(col if stored == field.dataType else col.cast(field.dataType).alias(field.name))
    return df.select(cols)


# Source folder and time of the snapshots that this process reads, by snapshot folder.
_SNAPSHOTS: dict[str, tuple[str, str]] = {}


def _stored_files(spark: SparkSession, source: str, before: str) -> list[tuple[str, int, int]]:
    """Per table the number and total size of the files last changed before ``before``."""
    found = []
    for table in TABLES:
        files = spark.read.format("binaryFile").option("modifiedBefore", before).load(table_path(source, table))
        found.append((table, *files.agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()))
    return found


def fix_snapshot(spark: SparkSession, source: str, target: str) -> None:
    """Make ``target`` stand for the tables in ``source`` as they are now.

    Only a time is stored: files that appear later are left out of every read.
    Every further call compares the files' number and total size with those
    of the first one and raises if an old file was changed or has vanished.
    """
    folder = f"{target.rstrip('/')}/_snapshot"
    if not is_complete(spark, folder):
        before = f"{dt.datetime.now(dt.timezone.utc) + dt.timedelta(milliseconds=1):%Y-%m-%dT%H:%M:%S.%f}Z"
        rows = [(source, before, *row) for row in _stored_files(spark, source, before)]
        (spark.createDataFrame(rows, "source string, before string, table string, files long, size long").coalesce(1)
         .write.mode("overwrite").parquet(folder))
    rows = spark.read.parquet(folder).collect()
    now = {table: (files, size) for table, files, size in _stored_files(spark, rows[0].source, rows[0].before)}
    for row in rows:
        if now[row.table] != (row.files, row.size):
            raise ValueError(f"{row.table}: a file changed or vanished since the run began; start a new run")
    _SNAPSHOTS[target.rstrip("/")] = rows[0].source, rows[0].before


def raw_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """One store table under ``path`` with all its stored columns.

    Where ``path`` is a snapshot (``fix_snapshot``), its source is read as it stood then.
    """
    source, before = _SNAPSHOTS.get(path.rstrip("/"), (path, None))
    reader = spark.read.option("modifiedBefore", before) if before else spark.read
    frame = reader.parquet(table_path(source, table))
    fit_tasks(spark, stored_bytes(spark, table_path(source, table)))
    return frame


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read one store table under ``path`` with its declared schema."""
    return conform(table, raw_table(spark, path, table))


class Store:
    """Lazy handles on the store tables under one folder.

    Each attribute is read on first use, so an analysis only touches the
    tables it needs.  Reading is lazy: no Spark job runs here.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.path, name)
        return self._cache[name]

    @property
    def genres(self) -> DataFrame:
        return self.table("genres")

    @property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @property
    def artists(self) -> DataFrame:
        return self.table("artists")

    @property
    def albums(self) -> DataFrame:
        return self.table("albums")

    @property
    def tracks(self) -> DataFrame:
        return self.table("tracks")

    @property
    def shoppers(self) -> DataFrame:
        return self.table("shoppers")

    @property
    def invoices(self) -> DataFrame:
        return self.table("invoices")

    @property
    def invoice_lines(self) -> DataFrame:
        """Raw lines, exact copies included; most analyses want ``operators.lines.unique_lines``."""
        return self.table("invoice_lines")
