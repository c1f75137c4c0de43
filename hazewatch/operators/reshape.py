"""Reshaping operators: newest file per snapshot, record flattening, measure pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, LOCATION_COLUMNS, TS, AirQualitySpec
from hazewatch.functions.values import parse_reading, round_number
from hazewatch.operators.joins import bounded_broadcast, cut_lineage

LINEAGE_COLUMNS = ("_stg_file_name", "_stg_file_load_ts", "_stg_file_md5", "_copy_data_ts")
STATION_KEYS = (TS, *LOCATION_COLUMNS)


def kept_files(bronze: DataFrame) -> DataFrame:
    """The bronze row kept for each snapshot time: ``index_record_ts, kept_id, kept_file_name``.

    Order: latest ``_stg_file_load_ts`` (NULL loses), then greatest file name,
    then greatest digest; rows tied on all three are copies and the one with
    the greatest id stands for them. Only lineage columns are read, so the
    documents themselves never cross the shuffle; partial aggregation keeps a
    snapshot with very many files from landing in one task.
    """
    order = F.struct(
        F.col("_stg_file_load_ts").isNotNull().alias("has_ts"),
        F.col("_stg_file_load_ts"),
        F.col("_stg_file_name"),
        F.col("_stg_file_md5"),
        F.col("id"),
    )
    best = (
        bronze.where(F.col(TS).isNotNull())
        .groupBy(TS)
        .agg(F.max(order).alias("best"))
    )
    return best.select(TS, F.col("best.id").alias("kept_id"), F.col("best._stg_file_name").alias("kept_file_name"))


def latest_documents(bronze: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Bronze rows that win their snapshot (see ``kept_files``), whole rows.

    The winners (one id per snapshot time) are semi-joined back; that list is
    bounded by the number of snapshot times, and broadcast when small enough.
    """
    winners = cut_lineage(kept_files(bronze).select(F.col("kept_id").alias("id")))
    return bronze.join(bounded_broadcast(winners, spec.broadcast_max_rows), "id", "left_semi")


def superseded(bronze: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Bronze rows that lose to a newer file for the same snapshot, with the file that replaced them."""
    kept = cut_lineage(kept_files(bronze))
    rows = bronze.where(F.col(TS).isNotNull()).select("id", TS, "_stg_file_name", "_stg_file_load_ts")
    return (
        rows.join(bounded_broadcast(kept, spec.broadcast_max_rows), TS, "inner")
        .where(F.col("id") != F.col("kept_id"))
        .select("id", TS, "_stg_file_name", "_stg_file_load_ts", "kept_file_name")
    )


def flatten_records(documents: DataFrame, payload: str = "json_data") -> DataFrame:
    """One typed reading row per element of each document's ``records`` array.

    Every reading takes its document's snapshot time, never its own
    ``last_update``. Text fields keep JSON strings verbatim and render JSON
    numbers as plain decimal text; coordinates are read from strings or
    numbers, NULL when absent or not numeric. Empty arrays give nothing.
    """
    doc = F.col(payload)
    if dict(documents.dtypes)[payload] == "string":
        doc = F.parse_json(doc)
    exploded = documents.select(
        TS,
        *LINEAGE_COLUMNS,
        F.explode(F.try_variant_get(doc, "$.records", "array<variant>")).alias("rec"),
    )

    def text(field: str):
        value = F.try_variant_get(F.col("rec"), f"$.{field}", "string")
        # numbers written with an exponent render as 1000.0 or 1.0E-7; only those, not strings of that form, are spelled out
        kind = F.schema_of_variant(F.try_variant_get(F.col("rec"), f"$.{field}", "variant"))
        plain = F.regexp_replace(value.try_cast("decimal(38,18)").cast("string"), r"\.?0+$", "")
        plain = F.coalesce(plain, value.try_cast("decimal(38,0)").cast("string"), value)
        return F.when(value.rlike(r"^-?[0-9]+(\.0|\.[0-9]+E-?[0-9]+)$") & (kind != "STRING"), plain).otherwise(value)

    def number(field: str):
        value = F.try_variant_get(F.col("rec"), f"$.{field}", "decimal(12,7)")
        boolean = F.try_variant_get(F.col("rec"), f"$.{field}", "string").isin("true", "false")
        return F.when(~boolean, value)

    return exploded.select(
        TS,
        text("country").alias("country"),
        text("state").alias("state"),
        text("city").alias("city"),
        text("station").alias("station"),
        number("latitude").alias("latitude"),
        number("longitude").alias("longitude"),
        text("pollutant_id").alias("pollutant_id"),
        text("max_value").alias("pollutant_max"),
        text("min_value").alias("pollutant_min"),
        text("avg_value").alias("pollutant_avg"),
        *LINEAGE_COLUMNS,
    )


def pivot_measures(
    readings: DataFrame,
    mode: str = "text",
    spec: AirQualitySpec = DEFAULT_SPEC,
    keys: tuple[str, ...] = STATION_KEYS,
) -> DataFrame:
    """Long readings to one row per snapshot and location with the seven measures.

    One aggregation (one shuffle) with a conditional aggregate per measure;
    a reading feeds the measure whose id equals its lower-cased
    ``pollutant_id`` exactly. ``mode='text'`` picks the greatest reading
    text (so '9' beats '100' and 'NA' beats digits), then rounds it;
    ``mode='numeric'`` picks the greatest numeric reading. Missing or
    non-numeric choices give 0. Group keys compare exactly, NULL equal.
    """
    if mode == "text":
        grouped = text_maxima(readings, spec, keys)
        value = parse_reading
    elif mode == "numeric":
        pid = F.lower(F.col("pollutant_id"))
        aggs = [
            F.max(F.when(pid == F.lit(m.pollutant_id), parse_reading(F.col("pollutant_avg")))).alias(m.column)
            for m in spec.measures
        ]
        grouped = readings.groupBy(*keys).agg(*aggs)

        def value(c):
            return c

    else:
        raise ValueError(f"unknown pivot mode {mode!r}")
    return grouped.select(
        *[F.col(k) for k in keys],
        *[round_number(value(F.col(m.column))).alias(m.column) for m in spec.measures],
    )


def text_maxima(
    readings: DataFrame,
    spec: AirQualitySpec = DEFAULT_SPEC,
    keys: tuple[str, ...] = STATION_KEYS,
) -> DataFrame:
    """Greatest reading text per group and measure, before rounding.

    A maximum is mergeable: the maxima of two sets of readings, grouped
    again with ``merge_text_maxima``, equal the maxima of their union. An
    incremental job keeps these rows as its state.

    A maximum of texts needs sorted rows. They are shuffled by group first, so
    that a task sorts one shuffle partition, not all rows of a large file split.
    """
    pid = F.lower(F.col("pollutant_id"))
    aggs = [F.max(F.when(pid == F.lit(m.pollutant_id), F.col("pollutant_avg"))).alias(m.column) for m in spec.measures]
    return readings.select(*keys, "pollutant_id", "pollutant_avg").repartition(*keys).groupBy(*keys).agg(*aggs)


def merge_text_maxima(maxima: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC,
                      keys: tuple[str, ...] = STATION_KEYS) -> DataFrame:
    """Combine rows of ``text_maxima`` that share a group."""
    return maxima.repartition(*keys).groupBy(*keys).agg(*[F.max(c).alias(c) for c in spec.measure_columns])


def station_rows_from_maxima(maxima: DataFrame, spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Station measures from per-group text maxima: round, then ``_`` to space in ``state``."""
    rounded = maxima.select(
        *STATION_KEYS, *[round_number(parse_reading(F.col(c))).alias(c) for c in spec.measure_columns]
    )
    return normalize_label(rounded).select(TS, *LOCATION_COLUMNS, *spec.measure_columns)


def normalize_label(df: DataFrame, column: str = "state", old: str = "_", new: str = " ") -> DataFrame:
    """Replace every ``old`` with ``new`` in a label column (after grouping, so spellings stay apart)."""
    return df.withColumn(column, F.replace(F.col(column), F.lit(old), F.lit(new)))


def station_rows(readings: DataFrame, mode: str = "text", spec: AirQualitySpec = DEFAULT_SPEC) -> DataFrame:
    """Station measures: pivot of long readings, then ``_`` to space in ``state``."""
    return normalize_label(pivot_measures(readings, mode, spec)).select(
        TS, *LOCATION_COLUMNS, *spec.measure_columns
    )
