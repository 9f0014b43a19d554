-- Reference result of monthly coverage in DuckDB SQL, over views named after the tables.
WITH k AS (SELECT DISTINCT symbol, open_time FROM candle_store)
SELECT symbol, CAST(strftime(make_timestamp(open_time * 1000), '%Y%m') AS INTEGER) AS month,
  count(*) AS n_minutes, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
  CAST((max(open_time) - min(open_time)) // 60000 + 1 - count(*) AS BIGINT) AS missing_minutes
FROM k GROUP BY 1, 2
