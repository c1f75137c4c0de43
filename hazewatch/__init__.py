"""hazewatch: Spark-native pipelines for hourly air-quality snapshot feeds.

The package lands polled feed documents, loads them into an append-only
bronze table, keeps the newest file per snapshot, flattens and pivots the
readings, scores an air-quality index, builds a star schema with city
rollups and answers the dashboard queries -- all as DataFrame / Spark SQL /
Structured Streaming jobs.

Layout:

* ``functions``  -- Column -> Column building blocks (scoring, keys, parsing).
* ``operators``  -- DataFrame -> DataFrame operators (pivot, dimensions, rollups).
* ``sources``    -- landing area and bronze loading.
* ``plans``      -- composed jobs: full rebuild and serving queries.
* ``streaming``  -- incremental jobs over Structured Streaming.
"""

from hazewatch.config import AirQualitySpec, DEFAULT_SPEC

__all__ = ["AirQualitySpec", "DEFAULT_SPEC"]
