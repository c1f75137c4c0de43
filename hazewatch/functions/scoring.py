"""Air-quality scoring as native column expressions.

These replace per-row Python scoring with expressions that stay inside
whole-stage codegen:

* ``prominent_pollutant`` -- label of the largest measure.
* ``coverage_gate``       -- 0..3 count of particulate and gas coverage.
* ``truncate_or_zero``    -- truncation toward zero, NULL as 0.
* ``station_index``       -- index of a station row (truncated measures).
* ``rollup_index``        -- index of an averaged row (unrounded measures).
* ``band_color`` / ``marker_radius`` -- map styling of an index.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from hazewatch.config import DEFAULT_SPEC, AirQualitySpec


def _cols(values) -> list[Column]:
    return [F.col(v) if isinstance(v, str) else v for v in values]


def prominent_pollutant(measures: dict[str, Column] | None = None, spec: AirQualitySpec = DEFAULT_SPEC) -> Column:
    """Label of the largest measure; NULL counts as 0 and the earliest measure wins ties.

    ``measures`` maps measure column names to the expressions to compare
    (defaults to the columns of the same names).
    """
    exprs = measures or {c: F.col(c) for c in spec.measure_columns}
    values = [(F.coalesce(exprs[m.column], F.lit(0)), m.label) for m in spec.measures]
    top = F.greatest(*[v for v, _ in values])
    out = None
    for value, label in values:
        out = F.when(value == top, F.lit(label)) if out is None else out.when(value == top, F.lit(label))
    return out.otherwise(F.lit(spec.measures[0].label))


def coverage_gate(measures: dict[str, Column] | None = None, spec: AirQualitySpec = DEFAULT_SPEC) -> Column:
    """1 if a particulate measure is above 0, plus the non-NULL non-zero gases, capped at ``gas_cap``."""
    exprs = measures or {c: F.col(c) for c in spec.measure_columns}
    pm = F.lit(False)
    for c in spec.particulates:
        pm = pm | F.coalesce(exprs[c] > 0, F.lit(False))
    gas_count = F.lit(0)
    for c in spec.gases:
        gas_count = gas_count + F.when(exprs[c].isNotNull() & (exprs[c] != 0), 1).otherwise(0)
    return pm.cast("int") + F.least(F.lit(spec.gas_cap), gas_count)


def truncate_or_zero(c: Column) -> Column:
    """Truncate toward zero into a long; NULL gives 0."""
    return F.coalesce(c.cast("long"), F.lit(0).cast("long"))


def station_index(measures: dict[str, Column] | None = None, spec: AirQualitySpec = DEFAULT_SPEC) -> Column:
    """Index of a station row: the largest truncated measure when the gate is met, else 0."""
    exprs = measures or {c: F.col(c) for c in spec.measure_columns}
    top = F.greatest(*[truncate_or_zero(exprs[c]) for c in spec.measure_columns])
    return F.when(coverage_gate(exprs, spec) >= spec.gate_required, top).otherwise(F.lit(0).cast("long"))


def rollup_index(
    means: dict[str, Column],
    gate_inputs: dict[str, Column] | None = None,
    spec: AirQualitySpec = DEFAULT_SPEC,
) -> Column:
    """Index of an averaged row: the largest unrounded mean when the gate is met, else 0.

    ``gate_inputs`` are the values the gate looks at; for city-hour rows those
    are the means rounded to integers, while the index itself stays unrounded.
    """
    gate = coverage_gate(gate_inputs or means, spec)
    top = F.greatest(*[means[c] for c in spec.measure_columns])
    return F.when(gate >= spec.gate_required, top).otherwise(F.lit(0))


def band_color(index: Column, spec: AirQualitySpec = DEFAULT_SPEC) -> Column:
    """RGBA colour of the band holding the index (inclusive upper bounds)."""
    out = None
    default = None
    for upper, rgba in spec.color_bands:
        color = F.array(*[F.lit(v) for v in rgba])
        if upper is None:
            default = color
            continue
        cond = index <= F.lit(upper)
        out = F.when(cond, color) if out is None else out.when(cond, color)
    return out.otherwise(default)


def marker_radius(index: Column, spec: AirQualitySpec = DEFAULT_SPEC) -> Column:
    """Map marker radius: ``max(radius_floor, radius_per_unit * index)``."""
    return F.greatest(F.lit(spec.radius_floor).cast("long"), (index * spec.radius_per_unit).cast("long"))


def register_sql_functions(spark: SparkSession, spec: AirQualitySpec = DEFAULT_SPEC) -> None:
    """Expose the scoring functions to SQL users as temporary SQL functions.

    ``CREATE TEMPORARY FUNCTION ... RETURN`` bodies are SQL expressions, so
    they run inside codegen without a Python worker.
    """
    args = ", ".join(f"{m.column.split('_')[0]} DOUBLE" for m in spec.measures)
    names = [m.column.split("_")[0] for m in spec.measures]
    greatest = "greatest(" + ", ".join(f"coalesce({n}, 0)" for n in names) + ")"
    case = " ".join(f"WHEN coalesce({n}, 0) = {greatest} THEN '{m.label}'" for n, m in zip(names, spec.measures))
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION prominent_index({args}) RETURNS STRING RETURN CASE {case} END")
    pm = " OR ".join(f"coalesce({n} > 0, false)" for n, m in zip(names, spec.measures) if m.column in spec.particulates)
    gas = " + ".join(
        f"CASE WHEN {n} IS NOT NULL AND {n} != 0 THEN 1 ELSE 0 END"
        for n, m in zip(names, spec.measures)
        if m.column in spec.gases
    )
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION three_sub_index_criteria({args}) RETURNS INT "
        f"RETURN CAST(({pm}) AS INT) + least({spec.gas_cap}, {gas})"
    )
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION get_int(x DOUBLE) RETURNS BIGINT RETURN coalesce(CAST(x AS BIGINT), 0)")
