"""Pieces of DuckDB SQL shared by the reference queries that test the analyses.

The reference queries state what each analysis returns in plain SQL, so that
tests can check the Spark plans against an independent engine.
"""

from __future__ import annotations


def ratio(num: str, den: str) -> str:
    """DuckDB text for ``num / den`` rounded half away from zero to 2 places.

    Both arguments must be whole-number expressions (money in cents, counts),
    so the rounding is exact; the result is DECIMAL(38,2), null for a zero
    divisor.
    """
    n = f"CAST({num} AS HUGEINT)"
    d = f"CAST(NULLIF({den}, 0) AS HUGEINT)"
    return (f"CAST(CAST(sign({n}) * sign({d}) * ((200 * abs({n}) + abs({d})) // (2 * abs({d})))"
            f" AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))")


def cents(money: str) -> str:
    """Whole cents of a money expression."""
    return f"CAST(({money}) * 100 AS HUGEINT)"


def complete_months(start: str, end: str) -> str:
    """DuckDB text for complete months from ``start`` to ``end``."""
    return (f"(12 * (year({end}) - year({start})) + month({end}) - month({start})"
            f" - CASE WHEN day({end}) * 86400000000 + epoch_us({end}) - epoch_us(date_trunc('day', {end}))"
            f" < day({start}) * 86400000000 + epoch_us({start}) - epoch_us(date_trunc('day', {start}))"
            f" THEN 1 ELSE 0 END)")


# White space of any script in DuckDB's regular expressions: separators plus control blanks.
SQL_SPACE = r"[\t\n\x{0B}\f\r\x{85}\pZ]"


def sql_trim(column: str) -> str:
    """DuckDB text for ``column`` without surrounding white space."""
    return f"regexp_replace({column}, '^{SQL_SPACE}+|{SQL_SPACE}+$', '', 'g')"


UNIQUE_LINES = "SELECT DISTINCT ON (invoice_line_id) * FROM invoice_lines"
