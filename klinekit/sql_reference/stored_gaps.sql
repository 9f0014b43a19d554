-- Reference result of stored gaps in DuckDB SQL, over views named after the tables.
WITH e AS (SELECT symbol, min(open_time) AS lo, max(open_time) AS hi FROM candle_store GROUP BY symbol),
k AS (SELECT symbol, open_time FROM candle_store WHERE open_time % 60000 = 0
  UNION SELECT symbol, lo // 60000 * 60000 FROM e
  UNION SELECT symbol, (hi + 59999) // 60000 * 60000 FROM e),
n AS (SELECT symbol, open_time, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS nxt FROM k)
SELECT symbol, open_time + 60000 AS gap_start, nxt - 60000 AS gap_end,
  CAST((nxt - 60000 - open_time - 60000) // 60000 + 1 AS BIGINT) AS missing_minutes
FROM n WHERE nxt - open_time > 60000
