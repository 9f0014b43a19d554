-- Reference result of available range in DuckDB SQL, over views named after the tables.
WITH e AS (SELECT s.symbol, min(c.open_time) AS lo, max(c.open_time) AS hi
  FROM symbols s LEFT JOIN candle_store c ON c.symbol = s.symbol GROUP BY s.symbol)
SELECT symbol, lo AS min_open_time, hi AS max_open_time, strftime(make_timestamp((lo - ((lo % 1000) + 1000) % 1000) * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' AS min_time_human, strftime(make_timestamp((hi - ((hi % 1000) + 1000) % 1000) * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' AS max_time_human FROM e
