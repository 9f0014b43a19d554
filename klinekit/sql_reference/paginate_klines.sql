-- Reference result of paginate klines in DuckDB SQL, over views named after the tables.
WITH k AS (SELECT DISTINCT symbol, open_time FROM candle_store),
o AS (SELECT symbol, open_time, (row_number() OVER (PARTITION BY symbol ORDER BY open_time) - 1) // 1000 + 1 AS page_no FROM k),
p AS (SELECT symbol, CAST(page_no AS INTEGER) AS page_no, min(open_time) AS first_open_time, max(open_time) AS last_open_time,
  count(*) AS row_count FROM o GROUP BY 1, 2)
SELECT symbol, page_no, CAST(CASE WHEN page_no = 1 THEN NULL ELSE lag(last_open_time) OVER (PARTITION BY symbol ORDER BY page_no) + 1 END AS BIGINT) AS page_start,
  first_open_time, last_open_time, row_count FROM p
