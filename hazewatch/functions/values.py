"""Parsing and exact arithmetic helpers: readings, snapshot times and means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Numeric reading text is parsed into this type. Spark's string-to-number
# cast already strips surrounding white space (ASCII space and control
# characters), so ' 45 ' parses as 45.
READING_TYPE = "decimal(38,18)"

# Day-first snapshot time with two-digit day and month, as the feed sends it.
SNAPSHOT_TIME_PATTERN = r"^(\d{2})-(\d{2})-(\d{4}) (\d{2}):(\d{2}):([0-5]\d)\z"


def parse_reading(text: Column) -> Column:
    """Number held by a reading text, or NULL when it is not a number."""
    return text.try_cast(READING_TYPE)


def round_number(value: Column) -> Column:
    """Number rounded half away from zero to a long; 0 when NULL."""
    return F.coalesce(F.round(value, 0).try_cast("long"), F.lit(0).cast("long"))


def rounded_reading(text: Column) -> Column:
    """Reading text rounded half away from zero; 0 when missing or not a number.

    The missing-reading sentinel ``NA`` is not a number, so it gives 0 too.
    """
    return round_number(parse_reading(text))


def snapshot_time(text: Column) -> Column:
    """Parse ``dd-MM-yyyy HH:mm:ss`` (two-digit day and month) into TIMESTAMP_NTZ; NULL otherwise.

    Built from the matched parts, so the session time zone never shifts it.
    """

    def part(i: int) -> Column:
        return F.regexp_extract(text, SNAPSHOT_TIME_PATTERN, i).try_cast("int")

    made = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6))
    return F.when(text.rlike(SNAPSHOT_TIME_PATTERN), made)


def scaled_mean_expr(sum_col: str, count_col: str, scale: int) -> Column:
    """Mean ``sum / count`` in units of 10**-scale, rounded half away from zero, as a long.

    Exact: the rounding is done with integral division on decimals, so no
    intermediate rounding can push a value over a half.
    """
    unit = 10**scale
    s = f"CAST({sum_col} AS DECIMAL(38,0))"
    n = f"CAST({count_col} AS DECIMAL(38,0))"
    q = f"((abs({s}) * {2 * unit} + {n}) div ({n} * 2))"
    return F.expr(f"CASE WHEN {s} < 0 THEN -{q} ELSE {q} END")


def scaled_to_decimal(units: Column, scale: int, precision: int = 22) -> Column:
    """Long count of 10**-scale units as ``DECIMAL(precision, scale)``, exactly."""
    step = F.lit(10**-scale).cast(f"decimal({scale + 1},{scale})") if scale else F.lit(1)
    return (units.cast("decimal(20,0)") * step).cast(f"decimal({precision},{scale})")


def decimal_to_scaled(value: Column, scale: int) -> Column:
    """``DECIMAL(p, scale)`` as a long count of 10**-scale units (exact)."""
    return (value * F.lit(10**scale)).cast("long")
