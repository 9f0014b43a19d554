-- Reference result of backfill pages in DuckDB SQL, over views named after the tables.
WITH r AS (
  SELECT s.symbol, coalesce(max(c.open_time) + 60000, any_value(s.earliest_time), 1640995200000) AS resume_time
  FROM symbols s LEFT JOIN candle_store c ON c.symbol = s.symbol GROUP BY s.symbol),
p AS (SELECT symbol, unnest(generate_series(resume_time, (SELECT max(fetched_at) FROM feed_pages) - 1, 60000000)) AS start_time FROM r WHERE resume_time < (SELECT max(fetched_at) FROM feed_pages))
SELECT symbol, CAST(start_time AS BIGINT) AS start_time,
  CAST(least(1000, ((SELECT max(fetched_at) FROM feed_pages) - start_time) // 60000 + 1) AS INTEGER) AS request_limit FROM p
