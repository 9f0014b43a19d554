-- Reference result of ingest lag in DuckDB SQL, over views named after the tables.
WITH r AS (
  SELECT s.symbol, max(c.open_time) AS last_open_time,
    coalesce(max(c.open_time) + 60000, any_value(s.earliest_time), 1640995200000) AS resume_time
  FROM symbols s LEFT JOIN candle_store c ON c.symbol = s.symbol GROUP BY s.symbol)
SELECT symbol, last_open_time, CAST(resume_time AS BIGINT) AS resume_time,
  CAST(greatest((SELECT max(fetched_at) FROM feed_pages) - resume_time, 0) AS BIGINT) AS behind_ms,
  CAST(CASE WHEN resume_time < (SELECT max(fetched_at) FROM feed_pages) THEN ((SELECT max(fetched_at) FROM feed_pages) - resume_time - 1) // 60000000 + 1 ELSE 0 END AS BIGINT) AS pages_needed
FROM r
