-- Reference result of format times in DuckDB SQL, over views named after the tables.
SELECT DISTINCT open_time, strftime(make_timestamp((open_time - ((open_time % 1000) + 1000) % 1000) * 1000), '%Y-%m-%d %H:%M:%S') || ' UTC' AS label FROM candle_store
