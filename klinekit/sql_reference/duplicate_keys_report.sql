-- Reference result of duplicate keys report in DuckDB SQL, over views named after the tables.
WITH v AS (SELECT symbol, open_time, open, high, low, close, volume, close_time, quote_asset_volume, number_of_trades, taker_buy_base_asset_volume, taker_buy_quote_asset_volume, ignore, count(*) AS n FROM candle_store GROUP BY ALL)
SELECT symbol, open_time, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_versions FROM v GROUP BY 1, 2 HAVING sum(n) > 1
