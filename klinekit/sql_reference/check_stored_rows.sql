-- Reference result of check stored rows in DuckDB SQL, over views named after the tables.
WITH c AS (
  SELECT c.*, count(*) OVER (PARTITION BY c.symbol, c.open_time) AS copies, s.symbol IS NOT NULL AS known
  FROM candle_store c LEFT JOIN symbols s ON s.symbol = c.symbol),
v AS (SELECT symbol, open_time, list_filter([
    CASE WHEN copies > 1 THEN 'key_repeated' END,
    CASE WHEN NOT known THEN 'symbol_unknown' END,
    CASE WHEN open_time % 60000 <> 0 THEN 'not_minute' END,
    CASE WHEN close_time IS NULL OR close_time <> open_time + 59999 THEN 'close_time_mismatch' END,
    CASE WHEN month IS NULL OR month <> CAST(strftime(make_timestamp(open_time * 1000), '%Y%m') AS INTEGER) THEN 'month_mismatch' END,
    CASE WHEN open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL THEN 'price_missing' END], lambda x: x IS NOT NULL) AS violations
  FROM c)
SELECT * FROM v WHERE len(violations) > 0
