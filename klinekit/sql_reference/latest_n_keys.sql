-- Reference result of latest n keys in DuckDB SQL, over views named after the tables.
WITH k AS (SELECT DISTINCT symbol, open_time FROM candle_store)
SELECT symbol, open_time FROM k QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY open_time DESC) <= 1000
