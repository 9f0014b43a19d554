-- Reference result of filter time range in DuckDB SQL, over views named after the tables.
SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore FROM candle_store
  QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY open NULLS FIRST, high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
    volume NULLS FIRST, close_time NULLS FIRST, quote_asset_volume NULLS FIRST, number_of_trades NULLS FIRST,
    taker_buy_base_asset_volume NULLS FIRST, taker_buy_quote_asset_volume NULLS FIRST, ignore NULLS FIRST, month NULLS FIRST) = 1
