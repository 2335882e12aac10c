"""Canonical forms of free text: fare classes, seat numbers and passenger names."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The three fare classes in their canonical spelling.
FARE_CLASSES = ("Economy", "Comfort", "Business")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space of any kind (spaces, tabs, newlines, wide spaces)."""
    return F.regexp_replace(_col(col), r"(?U)^\s+|\s+\z", "")


def canonical_fare(col: Column | str, other: str | None = "Other") -> Column:
    """Trim, match ignoring case to a fare class and return its canonical spelling.

    Unrecognised values, NULL included, become ``other`` (pass ``None`` for NULL).
    """
    key = F.lower(strip_ws(col))
    expr = None
    for fare in FARE_CLASSES:
        cond = key == F.lit(fare.lower())
        expr = F.when(cond, F.lit(fare)) if expr is None else expr.when(cond, F.lit(fare))
    return expr.otherwise(F.lit(other) if other is not None else F.lit(None).cast("string"))


def normal_seat(col: Column | str) -> Column:
    """Seat number with white space trimmed and letters upper-cased: ``12c `` gives ``12C``."""
    return F.upper(strip_ws(col))


def name_normal_form(col: Column | str) -> Column:
    """Upper-cased NFC form of a name with runs of white space collapsed and ends trimmed."""
    return F.upper(F.regexp_replace(strip_ws(_nfc(_col(col))), r"(?U)\s+", " "))


def _nfc(c: Column) -> Column:
    # Spark SQL has no Unicode normalisation function, so NFC runs as a
    # vectorised pandas UDF over Arrow batches, only on the name column.
    return _nfc_udf(c)


@F.pandas_udf(StringType())
def _nfc_udf(s: pd.Series) -> pd.Series:
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)
