"""Text clean-up shared by the audits and the cleaned tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A Java regular expression with Unicode-aware \s: the white space around a value.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def unicode_trim(col: Column) -> Column:
    """``col`` without leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def folded(col: Column) -> Column:
    """``col`` in the form in which values that differ only in case or surrounding white space are equal."""
    return F.lower(unicode_trim(col))
