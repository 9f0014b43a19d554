-- Reference result of drop empty buckets in DuckDB SQL, over views named after the tables.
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
SELECT symbol, bucket AS hour_start, list_filter([
  CASE WHEN open IS NULL THEN 'open' END, CASE WHEN high IS NULL THEN 'high' END, CASE WHEN low IS NULL THEN 'low' END,
  CASE WHEN close IS NULL THEN 'close' END, CASE WHEN close_time IS NULL THEN 'close_time' END,
  CASE WHEN ignore IS NULL THEN 'ignore' END], lambda x: x IS NOT NULL) AS missing FROM b
WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL OR close_time IS NULL OR ignore IS NULL
