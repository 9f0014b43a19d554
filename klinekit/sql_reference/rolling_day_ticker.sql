-- Reference result of the rolling day ticker in DuckDB SQL, over views named after the tables.
WITH minutes AS (SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore FROM candle_store
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
    volume NULLS FIRST, close_time NULLS FIRST, quote_asset_volume NULLS FIRST, number_of_trades NULLS FIRST,
    taker_buy_base_asset_volume NULLS FIRST, taker_buy_quote_asset_volume NULLS FIRST, ignore NULLS FIRST, month NULLS FIRST) = 1),
t AS (SELECT symbol, open_time,
    first_value(open IGNORE NULLS) OVER day AS open, max(high) OVER day AS high, min(low) OVER day AS low,
    last_value(close IGNORE NULLS) OVER day AS close,
    CAST(coalesce(sum(volume) OVER day, 0) AS DECIMAL(38,8)) AS volume,
    CAST(coalesce(sum(quote_asset_volume) OVER day, 0) AS DECIMAL(38,8)) AS quote_asset_volume,
    CAST(coalesce(sum(number_of_trades) OVER day, 0) AS BIGINT) AS number_of_trades
  FROM minutes WINDOW day AS (PARTITION BY symbol ORDER BY open_time RANGE BETWEEN 86399999 PRECEDING AND CURRENT ROW))
SELECT *, CASE WHEN open <> 0 THEN (close::DOUBLE - open::DOUBLE) / open::DOUBLE * 100 END AS change_percent,
  CASE WHEN volume <> 0 THEN quote_asset_volume::DOUBLE / volume::DOUBLE END AS average_price
FROM t
