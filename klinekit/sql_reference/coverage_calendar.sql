-- Reference result of the per-day coverage calendar in DuckDB SQL, over views named after the tables.
-- Holes are expanded to every missing minute and counted per day (brute force).
WITH k AS (SELECT DISTINCT symbol, open_time FROM candle_store),
e AS (SELECT symbol, min(open_time) AS lo, max(open_time) AS hi FROM k GROUP BY symbol),
cal AS (SELECT symbol, unnest(generate_series(CAST(floor(lo / 86400000) AS BIGINT), CAST(floor(hi / 86400000) AS BIGINT))) AS d FROM e),
s AS (SELECT symbol, CAST(floor(open_time / 86400000) AS BIGINT) AS d, count(*) AS n FROM k GROUP BY 1, 2),
n AS (SELECT symbol, open_time, lead(open_time) OVER (PARTITION BY symbol ORDER BY open_time) AS nxt FROM k),
g AS (SELECT symbol, open_time + 60000 AS gs, nxt - 60000 AS ge FROM n WHERE nxt - open_time > 60000),
m AS (SELECT symbol, gs, unnest(generate_series(gs, ge, 60000)) AS t FROM g),
h AS (SELECT symbol, CAST(floor(t / 86400000) AS BIGINT) AS d, count(*) AS missing, count(DISTINCT gs) AS holes FROM m GROUP BY 1, 2)
SELECT cal.symbol, DATE '1970-01-01' + CAST(cal.d AS INTEGER) AS day, cal.d * 86400000 AS day_start,
  CAST(coalesce(s.n, 0) AS BIGINT) AS stored_minutes, CAST(coalesce(h.missing, 0) AS BIGINT) AS missing_minutes,
  CAST(coalesce(h.holes, 0) AS BIGINT) AS hole_count
FROM cal LEFT JOIN s USING (symbol, d) LEFT JOIN h USING (symbol, d)
