-- Reference result of filter symbols in DuckDB SQL, over views named after the tables.
SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore FROM candle_store WHERE symbol IN (SELECT symbol FROM symbols)
