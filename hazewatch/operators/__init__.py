"""DataFrame -> DataFrame operators: reshaping, star schema, rollups and joins."""
