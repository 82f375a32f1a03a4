"""A tiny made-up store whose rows hit the awkward cases the real extract rarely shows.

Non-buyers, a customer billed abroad, invoices without lines or shopper
country, tracks without album or genre, same-named artists, same-titled
albums, month-end dates and exact ties.  All names and values are invented
for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from cadenza.sources.store import SCHEMAS, table_path

_ARROW = {
    "bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"), "decimal(10,2)": pa.decimal128(10, 2),
}


def _d(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _money(text: str | None) -> Decimal | None:
    return None if text is None else Decimal(text)


ROWS = {
    "genres": [(1, "Rock"), (2, "Jazz"), (3, "Pop")],
    "employees": [(1, "Boss", "Bea", "GM", None, _d("2010-01-01"), "USA", "bea@x.test"),
                  (2, "Aide", "Al", "Agent", 1, _d("2012-01-01"), "USA", "al@x.test")],
    "artists": [(1, "Alpha"), (2, "Beta"), (3, "Alpha")],
    "albums": [(1, "First", 1), (2, "Hits", 2), (3, "Hits", 3)],
    "tracks": [(1, "One", 1, 1, "Kim"), (2, "Two", 1, 1, None), (3, "Three", 2, 2, "Lee"),
               (4, "Four", 3, 3, "Lee"), (5, "Five", None, 1, None), (6, "Six", 1, 2, "Kim"),
               (7, "Seven", 2, None, None)],
    "shoppers": [(1, "Ann", "Ash", "Acme", "CA", "USA", "111"), (2, "Bo", "Birch", None, "NY", "USA", None),
                 (3, "Cy", "Cedar", None, None, "France", None), (4, "Di", "Dale", None, None, "France", "444"),
                 (5, "Ed", "Elm", None, "TX", "USA", None), (6, "Flo", "Fir", "Zed", None, "Brazil", None)],
    "invoices": [(1, 1, "2017-01-31", "Fresno", "CA", "USA", "5.00"), (2, 1, "2020-12-31", "Fresno", "CA", "USA", "2.00"),
                 (3, 2, "2018-03-30", "Albany", "NY", "USA", "2.00"), (4, 2, "2020-09-30", "Paris", None, "France", "2.00"),
                 (5, 3, "2017-11-30", "Paris", None, "France", "1.00"), (6, 3, "2020-06-30", "Paris", None, "France", "1.00"),
                 (7, 4, "2020-01-31", "Lyon", None, "France", "1.00"), (8, 4, "2020-02-29", "Lyon", None, "France", "1.05"),
                 (9, 6, "2020-08-31", None, None, None, "3.00")],
    "invoice_lines": [(1, 1, "1.00", 1), (1, 2, "1.00", 1), (1, 3, "1.00", 2), (1, 4, "1.00", 1), (2, 5, "1.00", 1),
                      (2, 7, "1.00", 1), (3, 1, "1.00", 2), (4, 6, "2.00", 1), (5, 3, "1.00", 1), (6, 4, "1.00", 1),
                      (7, 1, "1.00", 1), (9, 2, "1.00", 3)],
}

#: The same catalog and shoppers with a repeated line, a refund, a null price, an unknown track, invoices of no and
#: of an unknown customer, and one recorded five days after its sale.
AWKWARD_ROWS = ROWS | {
    "invoices": [(1, 1, "2020-01-10", "Fresno", "CA", "USA", "3.00"), (2, None, "2020-01-20", "Fresno", "CA", "USA", "2.00"),
                 (3, 99, "2020-02-10", "Albany", "NY", "USA", "1.00"),
                 (4, 1, "2020-03-10", "Fresno", "CA", "USA", "4.00", "2020-03-15"),
                 (5, 3, "2020-03-20", "Paris", None, "France", "1.00")],
    "invoice_lines": [(1, 1, "1.00", 2), (1, 3, "1.00", 1), (2, 1, "1.00", 2), (3, 2, "1.00", 1), (4, 1, "1.00", -1),
                      (4, 3, None, 1), (4, 4, "5.00", 1), (5, 4, "1.00", 1), (5, 88, "9.00", 1), (1, 1, "1.00", 2)],
}


def _records(rows: list[tuple], table: str) -> list[tuple]:
    if table == "tracks":
        return [(*r, 1000, 2000, Decimal("0.99")) for r in rows]
    if table == "shoppers":
        return [(i, f, last, co, f"{f.lower()}@x.test", "Town", st, c, None, fax, 2)
                for i, f, last, co, st, c, fax in rows]
    if table == "invoices":
        return [(i, c, _d(d), "Street 1", city, st, country, None, _money(t), _d((*recorded, d)[0]))
                for i, c, d, city, st, country, t, *recorded in rows]
    if table == "invoice_lines":
        # An equal row is a copy and has the id of the first.
        return [(rows.index(r) + 1, r[0], r[1], _money(r[2]), r[3]) for r in rows]
    return rows


def write_edge_store(folder: str, rows: dict[str, list[tuple]] = ROWS) -> str:
    """Write the eight tables of ``rows`` under ``folder`` and return it."""
    os.makedirs(folder, exist_ok=True)
    for table, schema in SCHEMAS.items():
        fields = [pa.field(f.name, _ARROW[f.dataType.simpleString()]) for f in schema.fields]
        columns = list(zip(*_records(rows[table], table)))
        arrays = [pa.array(list(col), type=field.type) for col, field in zip(columns, fields)]
        pq.write_table(pa.Table.from_arrays(arrays, schema=pa.schema(fields)), table_path(folder, table))
    return folder
