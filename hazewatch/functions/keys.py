"""Deterministic surrogate keys.

A key is the MD5 digest of the canonical text of its columns joined by a
separator, with an explicit marker for NULL, so ``(NULL, x)`` and
``(x, NULL)`` differ. Keys are computed from the row alone: building the
fact needs no lookup in the dimensions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_MARKER = "\\N"
SEPARATOR = "|"


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 hex key over the canonical text of ``cols`` (timestamps, decimals, strings)."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit(NULL_MARKER)) for c in cols]
    return F.md5(F.concat_ws(SEPARATOR, *parts))


def date_key(ts: Column | str = "measurement_time") -> Column:
    """Key of a snapshot time (``dim_date.date_pk``)."""
    return surrogate_key(ts)


def location_key(latitude: Column | str = "latitude", longitude: Column | str = "longitude") -> Column:
    """Key of a coordinate pair (``dim_location.location_pk``); co-located stations share it."""
    return surrogate_key(latitude, longitude)


def reading_key(ts: Column | str, latitude: Column | str, longitude: Column | str) -> Column:
    """Key of a fact row: snapshot time and coordinates."""
    return surrogate_key(ts, latitude, longitude)


# The same keys in DuckDB SQL, for oracle queries over the same tables.
def duckdb_key_sql(*exprs: str) -> str:
    parts = ", ".join(f"coalesce(CAST({e} AS VARCHAR), '{NULL_MARKER}')" for e in exprs)
    return f"md5(concat_ws('{SEPARATOR}', {parts}))"
