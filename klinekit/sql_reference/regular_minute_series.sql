-- Reference result of the regular minute series in DuckDB SQL, over views named after the tables.
WITH minutes AS (SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore FROM candle_store
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
    volume NULLS FIRST, close_time NULLS FIRST, quote_asset_volume NULLS FIRST, number_of_trades NULLS FIRST,
    taker_buy_base_asset_volume NULLS FIRST, taker_buy_quote_asset_volume NULLS FIRST, ignore NULLS FIRST, month NULLS FIRST) = 1),
span AS (SELECT symbol, min(open_time) AS lo, max(open_time) AS hi FROM minutes GROUP BY symbol),
grid AS (SELECT symbol, unnest(range((lo // 60000 + 1) * 60000, hi, 60000)) AS open_time FROM span),
missing AS (SELECT * FROM grid ANTI JOIN minutes USING (symbol, open_time)),
priced AS (SELECT m.symbol, m.open_time, p.close AS price FROM missing m
  ASOF LEFT JOIN (SELECT symbol, open_time, close FROM minutes WHERE close IS NOT NULL) p ON m.symbol = p.symbol AND m.open_time > p.open_time)
SELECT *, false AS filled FROM minutes
UNION ALL
SELECT symbol, open_time, price, price, price, price, 0, open_time + 59999, 0, 0, 0, 0, NULL, true FROM priced
