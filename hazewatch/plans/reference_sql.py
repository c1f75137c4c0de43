"""Reference SQL (DuckDB dialect) stating what the batch jobs compute.

Each constant is a stand-alone query over views named after the input
tables (``aqi_readings``, ``station_measures``, ``bronze_snapshots``,
``landed_files``). The test suite runs them in DuckDB and compares the
Spark jobs' results with them; DuckDB shares no code with Spark, so an
agreement is an independent check of the semantics. Means use exact
integer arithmetic (half away from zero), as the Spark jobs do.
"""

from __future__ import annotations

from hazewatch.config import DEFAULT_SPEC
from hazewatch.functions.keys import duckdb_key_sql
from hazewatch.plans.jobs import DEFAULT_CITY, DEFAULT_STATE

_M = [m.column for m in DEFAULT_SPEC.measures]  # pm25_avg, pm10_avg, so2_avg, no2_avg, nh3_avg, co_avg, o3_avg
_WIDE = DEFAULT_SPEC.stored_measure_order  # pm10_avg first in the scored tables
_LABELS = [m.label for m in DEFAULT_SPEC.measures]
_GASES = DEFAULT_SPEC.gases


def _q(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def _prominent(vals: dict[str, str]) -> str:
    top = "greatest(" + ", ".join(f"coalesce({vals[c]}, 0)" for c in _M) + ")"
    whens = " ".join(f"WHEN coalesce({vals[c]}, 0) = {top} THEN '{lab}'" for c, lab in zip(_M, _LABELS))
    return f"CASE {whens} END"


def _gate(vals: dict[str, str]) -> str:
    pm = f"CASE WHEN coalesce({vals['pm25_avg']}, 0) > 0 OR coalesce({vals['pm10_avg']}, 0) > 0 THEN 1 ELSE 0 END"
    gas = " + ".join(f"CASE WHEN {vals[c]} IS NOT NULL AND {vals[c]} <> 0 THEN 1 ELSE 0 END" for c in _GASES)
    return f"(({pm}) + least(2, {gas}))"


def _station_aqi(vals: dict[str, str]) -> str:
    top = "greatest(" + ", ".join(f"coalesce(CAST(trunc({vals[c]}) AS BIGINT), 0)" for c in _M) + ")"
    return f"CAST(CASE WHEN {_gate(vals)} >= 3 THEN {top} ELSE 0 END AS BIGINT)"


_SELF = {c: c for c in _M}
_IDS = {m.column: m.pollutant_id for m in DEFAULT_SPEC.measures}


def _station_rows(numeric: bool) -> str:
    def num(e: str) -> str:
        return f"TRY_CAST(regexp_replace({e}, '^\\s+|\\s+$', '', 'g') AS DECIMAL(38,18))"

    if numeric:
        picks = ",\n  ".join(
            f"max(CASE WHEN lower(pollutant_id) = '{_IDS[c]}' THEN {num('pollutant_avg')} END) AS {c}" for c in _M
        )
        finals = ",\n  ".join(f"coalesce(CAST(round({c}) AS BIGINT), 0) AS {c}" for c in _M)
    else:
        picks = ",\n  ".join(
            f"max(CASE WHEN lower(pollutant_id) = '{_IDS[c]}' THEN pollutant_avg END) AS {c}" for c in _M
        )
        finals = ",\n  ".join(f"coalesce(CAST(round({num(c)}) AS BIGINT), 0) AS {c}" for c in _M)
    return f"""
SELECT index_record_ts, country, replace(state, '_', ' ') AS state, city, station, latitude, longitude,
  {finals}
FROM (
  SELECT index_record_ts, country, state, city, station, latitude, longitude,
  {picks}
  FROM aqi_readings
  GROUP BY index_record_ts, country, state, city, station, latitude, longitude
) g"""


STATION_MEASURES = _station_rows(numeric=False)
STATION_MEASURES_NUMERIC = _station_rows(numeric=True)

AQI_WIDE = f"""
SELECT index_record_ts,
  CAST(year(index_record_ts) AS INT) AS aqi_year, CAST(month(index_record_ts) AS INT) AS aqi_month,
  CAST(quarter(index_record_ts) AS INT) AS aqi_quarter, CAST(day(index_record_ts) AS INT) AS aqi_day,
  CAST(hour(index_record_ts) AS INT) AS aqi_hour,
  country, state, city, station, latitude, longitude, {", ".join(_WIDE)},
  {_prominent(_SELF)} AS prominent_pollutant, {_station_aqi(_SELF)} AS aqi
FROM station_measures"""

_DATE_PK = duckdb_key_sql("measurement_time")
_LOC_PK = duckdb_key_sql("latitude", "longitude")

DIM_DATE = f"""
SELECT {_DATE_PK} AS date_pk, measurement_time,
  CAST(year(measurement_time) AS INT) AS aqi_year, CAST(month(measurement_time) AS INT) AS aqi_month,
  CAST(quarter(measurement_time) AS INT) AS aqi_quarter, CAST(day(measurement_time) AS INT) AS aqi_day,
  CAST(hour(measurement_time) + 1 AS INT) AS aqi_hour
FROM (SELECT DISTINCT index_record_ts AS measurement_time FROM station_measures) t"""

DIM_LOCATION = f"""
SELECT {_LOC_PK} AS location_pk, latitude, longitude, country, state, city, station
FROM (SELECT DISTINCT latitude, longitude, country, state, city, station FROM station_measures) l"""

AIR_QUALITY_FACT = f"""
SELECT {duckdb_key_sql("index_record_ts", "latitude", "longitude")} AS aqi_pk,
  {duckdb_key_sql("index_record_ts")} AS date_fk, {_LOC_PK} AS location_fk,
  {", ".join(_WIDE)}, {_prominent(_SELF)} AS prominent_pollutant, {_station_aqi(_SELF)} AS aqi
FROM station_measures"""

LOCATION_KEY_COLLISIONS = """
SELECT latitude, longitude, count(*) AS location_count,
  list_sort(list(DISTINCT station) FILTER (WHERE station IS NOT NULL)) AS stations
FROM (SELECT DISTINCT latitude, longitude, country, state, city, station FROM station_measures) l
GROUP BY latitude, longitude
HAVING count(*) >= 2"""


def _half_away(num: str, den: str) -> str:
    """Integer quotient num/den rounded half away from zero (den > 0)."""
    return f"(CASE WHEN {num} < 0 THEN -((2 * abs({num}) + {den}) // (2 * {den})) ELSE (2 * {num} + {den}) // (2 * {den}) END)"


def _hour_units(source: str, time: str) -> str:
    """Per (time, city) group: means in millionths (exact, half away from zero)."""
    sums = ", ".join(f"sum({c})::HUGEINT AS s_{c}" for c in _M)
    units = ", ".join(f"{_half_away(f's_{c} * 1000000', 'n')} AS {c}" for c in _M)
    return f"""
SELECT {time} AS t, country, state, city, {units}
FROM (SELECT {time}, country, state, city, count(*)::HUGEINT AS n, {sums}
      FROM {source} GROUP BY {time}, country, state, city) g"""


_STAR_PAIRS = """
(SELECT s.index_record_ts, l.country, l.state, l.city, {m}
 FROM station_measures s
 JOIN (SELECT DISTINCT latitude, longitude, country, state, city, station FROM station_measures) l
   ON s.latitude IS NOT DISTINCT FROM l.latitude AND s.longitude IS NOT DISTINCT FROM l.longitude) p""".format(
    m=", ".join(f"s.{c}" for c in _M)
)


def _hour_rows(units_sql: str) -> str:
    dec = {c: f"CAST(CAST({c} AS DECIMAL(22,0)) * 0.000001::DECIMAL(7,6) AS DECIMAL(22,6))" for c in _M}
    rounded = {c: _half_away(c, "1000000") for c in _M}
    top = "greatest(" + ", ".join(dec[c] for c in _M) + ")"
    return f"""
SELECT t AS measurement_time, country, state, city, {", ".join(f"{dec[c]} AS {c}" for c in _WIDE)},
  {_prominent(rounded)} AS prominent_pollutant,
  CAST(CASE WHEN {_gate(rounded)} >= 3 THEN {top} ELSE 0 END AS DECIMAL(22,6)) AS aqi
FROM ({units_sql}) u"""


def _day_rows(hour_units_sql: str) -> str:
    means = ", ".join(f"CAST({_half_away(f'sum({c})::HUGEINT', 'count(*) * 1000000')} AS BIGINT) AS {c}" for c in _M)
    return f"""
SELECT measurement_date, country, state, city, {", ".join(_WIDE)},
  {_prominent(_SELF)} AS prominent_pollutant, {_station_aqi(_SELF)} AS aqi
FROM (SELECT CAST(t AS DATE) AS measurement_date, country, state, city, {means}
      FROM ({hour_units_sql}) h GROUP BY CAST(t AS DATE), country, state, city) d"""


CITY_HOUR_ROLLUP = _hour_rows(_hour_units(_STAR_PAIRS, "index_record_ts"))
CITY_DAY_ROLLUP = _day_rows(_hour_units(_STAR_PAIRS, "index_record_ts"))
CITY_DAILY_AQI = _day_rows(_hour_units(f"({STATION_MEASURES}) sm", "index_record_ts"))

CITY_HOUR_TOP100 = f"""
SELECT * FROM ({CITY_HOUR_ROLLUP}) r
ORDER BY country ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, measurement_time ASC NULLS LAST
LIMIT 100"""

CITY_DAY_TOP100 = f"""
SELECT * FROM ({CITY_DAY_ROLLUP}) r
ORDER BY country ASC NULLS LAST, state ASC NULLS LAST, city ASC NULLS LAST, measurement_date ASC NULLS LAST
LIMIT 100"""

STATE_OPTIONS = """
SELECT DISTINCT state FROM station_measures ORDER BY state ASC NULLS LAST"""

CITY_OPTIONS = f"""
SELECT DISTINCT city FROM station_measures WHERE state = {_q(DEFAULT_STATE)} ORDER BY city DESC NULLS FIRST"""

STATION_OPTIONS = f"""
SELECT DISTINCT station FROM station_measures
WHERE state = {_q(DEFAULT_STATE)} AND city = {_q(DEFAULT_CITY)} ORDER BY station DESC NULLS FIRST"""

DATE_OPTIONS = """
SELECT DISTINCT CAST(index_record_ts AS DATE) AS measurement_date FROM station_measures
ORDER BY measurement_date DESC"""

_TREND_ALL = f"""
SELECT CAST(s.index_record_ts AS DATE) AS measurement_date, CAST(hour(s.index_record_ts) AS INT) AS hour,
  l.state, l.city, l.station,
  CAST(l.latitude AS DECIMAL(10,7)) AS latitude, CAST(l.longitude AS DECIMAL(10,7)) AS longitude,
  {", ".join(f"s.{c}" for c in _M)},
  {_prominent({c: f"s.{c}" for c in _M})} AS prominent_pollutant,
  {_station_aqi({c: f"s.{c}" for c in _M})} AS aqi,
  s.index_record_ts AS measurement_time
FROM station_measures s
JOIN (SELECT DISTINCT latitude, longitude, country, state, city, station FROM station_measures) l
  ON s.latitude IS NOT DISTINCT FROM l.latitude AND s.longitude IS NOT DISTINCT FROM l.longitude"""

STATION_TREND_ALL = f"SELECT * EXCLUDE (measurement_time) FROM ({_TREND_ALL}) a"

# Opening selection of the station page: the first (non-NULL) station listed
# for the default city, on that station's latest day.
_SELECTED = f"""
(SELECT max(station) AS station FROM station_measures
 WHERE state = {_q(DEFAULT_STATE)} AND city = {_q(DEFAULT_CITY)})"""
_SELECTED_DAY = f"""
(SELECT max(CAST(index_record_ts AS DATE)) FROM station_measures
 WHERE state = {_q(DEFAULT_STATE)} AND city = {_q(DEFAULT_CITY)} AND station = {_SELECTED})"""

STATION_TREND = f"""
SELECT * EXCLUDE (measurement_date, measurement_time) FROM ({_TREND_ALL}) a
WHERE state = {_q(DEFAULT_STATE)} AND city = {_q(DEFAULT_CITY)} AND station = {_SELECTED}
  AND measurement_date = {_SELECTED_DAY}
ORDER BY measurement_time"""

STATION_CHART_SERIES = f"""
SELECT hour, aqi, {", ".join(_M)}, CAST(latitude AS DOUBLE) AS latitude, CAST(longitude AS DOUBLE) AS longitude
FROM ({STATION_TREND}) t"""

_BANDS = " ".join(
    f"WHEN aqi <= {upper} THEN [{', '.join(str(v) for v in rgba)}]::INT[]"
    for upper, rgba in DEFAULT_SPEC.color_bands
    if upper is not None
)
_LAST_BAND = ", ".join(str(v) for v in DEFAULT_SPEC.color_bands[-1][1])

_MAP_ALL = f"""
SELECT c.measurement_date, c.state, c.city, CAST(r.latitude AS DOUBLE) AS latitude,
  CAST(r.longitude AS DOUBLE) AS longitude, c.aqi,
  CASE {_BANDS} ELSE [{_LAST_BAND}]::INT[] END AS color,
  CAST(greatest(2000, c.aqi * 150) AS BIGINT) AS radius
FROM ({CITY_DAY_ROLLUP}) c
JOIN (
  SELECT * FROM (
    SELECT {_LOC_PK} AS location_pk, latitude, longitude, country, state, city,
      rank() OVER (PARTITION BY country, state, city ORDER BY {_LOC_PK}) AS rnk
    FROM (SELECT DISTINCT latitude, longitude, country, state, city, station FROM station_measures) l
  ) x WHERE rnk = 1
) r ON c.country = r.country AND c.state = r.state AND c.city = r.city"""

STATE_MAP_ALL = _MAP_ALL

STATE_MAP = f"""
SELECT city, latitude, longitude, aqi, color, radius FROM ({_MAP_ALL}) m
WHERE state = {_q(DEFAULT_STATE)}
  AND measurement_date = (SELECT max(CAST(index_record_ts AS DATE)) FROM station_measures
                          WHERE state = {_q(DEFAULT_STATE)})"""

SUPERSEDED_FILES = """
WITH ranked AS (
  SELECT id, index_record_ts, _stg_file_name, _stg_file_load_ts,
    row_number() OVER (PARTITION BY index_record_ts
      ORDER BY _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST,
               _stg_file_md5 DESC NULLS LAST, id DESC) AS rn,
    first_value(_stg_file_name) OVER (PARTITION BY index_record_ts
      ORDER BY _stg_file_load_ts DESC NULLS LAST, _stg_file_name DESC NULLS LAST,
               _stg_file_md5 DESC NULLS LAST, id DESC) AS kept_file_name
  FROM bronze_snapshots WHERE index_record_ts IS NOT NULL
)
SELECT id, index_record_ts, _stg_file_name, _stg_file_load_ts, kept_file_name FROM ranked WHERE rn > 1"""

# Query name -> reference SQL, for the queries whose result is fixed by the data.
BY_QUERY = {
    "station_measures": STATION_MEASURES,
    "station_measures_numeric": STATION_MEASURES_NUMERIC,
    "aqi_wide": AQI_WIDE,
    "dim_date": DIM_DATE,
    "dim_location": DIM_LOCATION,
    "air_quality_fact": AIR_QUALITY_FACT,
    "location_key_collisions": LOCATION_KEY_COLLISIONS,
    "city_hour_rollup": CITY_HOUR_ROLLUP,
    "city_day_rollup": CITY_DAY_ROLLUP,
    "city_daily_aqi": CITY_DAILY_AQI,
    "city_hour_top100": CITY_HOUR_TOP100,
    "city_day_top100": CITY_DAY_TOP100,
    "state_options": STATE_OPTIONS,
    "city_options": CITY_OPTIONS,
    "station_options": STATION_OPTIONS,
    "date_options": DATE_OPTIONS,
    "station_trend": STATION_TREND,
    "station_trend_all": STATION_TREND_ALL,
    "station_chart_series": STATION_CHART_SERIES,
    "state_map": STATE_MAP,
    "state_map_all": STATE_MAP_ALL,
    "superseded_files": SUPERSEDED_FILES,
}

_NONZERO = ", ".join(f"sum(CASE WHEN coalesce({c}, 0) <> 0 THEN 1 ELSE 0 END) AS n_{c}" for c in _M)
_SHARES = ", ".join(f"CAST(n_{c} AS DOUBLE) / snapshots AS {c.replace('_avg', '_share')}" for c in _M)

STATION_COVERAGE = f"""
SELECT measurement_date, country, state, city, station, latitude, longitude, snapshots, {_SHARES},
  CAST(n_gated AS DOUBLE) / snapshots AS gated_share
FROM (
  SELECT CAST(index_record_ts AS DATE) AS measurement_date, country, state, city, station, latitude, longitude,
    count(*) AS snapshots, {_NONZERO},
    sum(CASE WHEN {_gate(_SELF)} >= 3 THEN 1 ELSE 0 END) AS n_gated
  FROM station_measures
  GROUP BY CAST(index_record_ts AS DATE), country, state, city, station, latitude, longitude
) g"""

CITY_DAY_SPREAD = f"""
SELECT c.measurement_date, c.country, c.state, c.city, c.aqi AS city_aqi, c.prominent_pollutant,
  s.max_station_aqi, CAST(coalesce(s.published_stations, 0) AS BIGINT) AS published_stations
FROM ({CITY_DAY_ROLLUP}) c
LEFT JOIN (
  SELECT CAST(index_record_ts AS DATE) AS measurement_date, country, state, city,
    max({_station_aqi(_SELF)}) AS max_station_aqi,
    count(DISTINCT CASE WHEN {_station_aqi(_SELF)} > 0
      THEN {{'station': station, 'latitude': latitude, 'longitude': longitude}} END) AS published_stations
  FROM station_measures GROUP BY CAST(index_record_ts AS DATE), country, state, city
) s ON c.measurement_date IS NOT DISTINCT FROM s.measurement_date AND c.country IS NOT DISTINCT FROM s.country
   AND c.state IS NOT DISTINCT FROM s.state AND c.city IS NOT DISTINCT FROM s.city"""

BY_QUERY["station_coverage"] = STATION_COVERAGE
BY_QUERY["city_day_spread"] = CITY_DAY_SPREAD

_ARC = """2 * 6371 * asin(sqrt(least(1, power(sin(radians(n.latitude - l.latitude) / 2), 2)
  + cos(radians(l.latitude)) * cos(radians(n.latitude)) * power(sin(radians(n.longitude - l.longitude) / 2), 2))))"""
_LABELS = ", ".join(f"('{m.label}', {i})" for i, m in enumerate(DEFAULT_SPEC.measures, 1))
_HOURLY = ", ".join(f"nullif(max({c}), 0)" for c in _M)

# Compares every station with every other one, so it is for small networks.
NEIGHBOUR_CHECK = f"""
WITH l AS (
  SELECT row_number() OVER () AS id, * FROM (
    SELECT DISTINCT country, state, city, station, latitude, longitude FROM station_measures) d
), near AS (
  SELECT * FROM (
    SELECT l.id, n.id AS other, round({_ARC}, 9) AS distance_km,
      row_number() OVER (PARTITION BY l.id ORDER BY round({_ARC}, 9), n.country NULLS LAST, n.state NULLS LAST,
        n.city NULLS LAST, n.station NULLS LAST, n.latitude, n.longitude) AS rn
    FROM l JOIN l n ON l.id <> n.id
    WHERE l.latitude IS NOT NULL AND l.longitude IS NOT NULL AND n.latitude IS NOT NULL AND n.longitude IS NOT NULL) r
  WHERE rn = 1
), h AS (
  SELECT l.id, date_trunc('hour', index_record_ts) AS hour, [{_HOURLY}] AS v
  FROM station_measures s JOIN l ON (s.country, s.state, s.city, s.station, s.latitude, s.longitude)
    IS NOT DISTINCT FROM (l.country, l.state, l.city, l.station, l.latitude, l.longitude)
  GROUP BY l.id, date_trunc('hour', index_record_ts)
), p AS (
  SELECT a.id, label, a.v[i] AS x, b.v[i] AS y
  FROM near JOIN h a ON a.id = near.id JOIN h b ON b.id = near.other AND b.hour = a.hour
  CROSS JOIN (VALUES {_LABELS}) m(label, i) WHERE a.v[i] IS NOT NULL AND b.v[i] IS NOT NULL
)
SELECT l.country, l.state, l.city, l.station, l.latitude, l.longitude, m.label AS pollutant,
  n.city AS neighbour_city, n.station AS neighbour_station, near.distance_km,
  count(p.x) AS shared_hours, CAST(round(avg(p.x - p.y), 6) AS DECIMAL(22,6)) AS mean_difference,
  CASE WHEN count(DISTINCT p.x) > 1 AND count(DISTINCT p.y) > 1 THEN round(corr(p.x, p.y), 6) END AS correlation
FROM near JOIN l ON l.id = near.id JOIN l n ON n.id = near.other
CROSS JOIN (VALUES {_LABELS}) m(label, i) LEFT JOIN p ON p.id = l.id AND p.label = m.label
GROUP BY ALL"""
