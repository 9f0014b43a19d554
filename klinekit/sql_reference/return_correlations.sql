-- Reference result of return correlations in DuckDB SQL, over views named after the tables.
WITH hourly AS (
WITH minutes AS (SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore FROM candle_store
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
    volume NULLS FIRST, close_time NULLS FIRST, quote_asset_volume NULLS FIRST, number_of_trades NULLS FIRST,
    taker_buy_base_asset_volume NULLS FIRST, taker_buy_quote_asset_volume NULLS FIRST, ignore NULLS FIRST, month NULLS FIRST) = 1),
b AS (
  SELECT symbol, open_time - ((open_time % 3600000) + 3600000) % 3600000 AS bucket,
    arg_min(open, open_time) FILTER (WHERE open IS NOT NULL) AS open,
    max(high) AS high, min(low) AS low,
    arg_max(close, open_time) FILTER (WHERE close IS NOT NULL) AS close,
    CAST(coalesce(sum(volume), 0) AS DECIMAL(38,8)) AS volume,
    arg_max(close_time, open_time) FILTER (WHERE close_time IS NOT NULL) AS close_time,
    CAST(coalesce(sum(quote_asset_volume), 0) AS DECIMAL(38,8)) AS quote_asset_volume,
    CAST(coalesce(sum(number_of_trades), 0) AS BIGINT) AS number_of_trades,
    CAST(coalesce(sum(taker_buy_base_asset_volume), 0) AS DECIMAL(38,8)) AS taker_buy_base_asset_volume,
    CAST(coalesce(sum(taker_buy_quote_asset_volume), 0) AS DECIMAL(38,8)) AS taker_buy_quote_asset_volume,
    arg_max(ignore, open_time) FILTER (WHERE ignore IS NOT NULL) AS ignore
  FROM minutes GROUP BY 1, 2)
SELECT symbol, bucket AS open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades,
  taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore FROM b
WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL AND close_time IS NOT NULL AND ignore IS NOT NULL),
r AS (SELECT h.symbol, h.open_time, h.close::DOUBLE / p.close::DOUBLE - 1 AS change
  FROM hourly h JOIN hourly p ON h.symbol = p.symbol AND h.open_time = p.open_time + 3600000 WHERE p.close <> 0)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS hours,
  CASE WHEN min(a.change) <> max(a.change) AND min(b.change) <> max(b.change) THEN corr(a.change, b.change) END AS correlation
FROM r a JOIN r b ON a.open_time = b.open_time AND a.symbol < b.symbol GROUP BY ALL HAVING count(*) >= 2
