-- Reference result of assign buckets in DuckDB SQL, over views named after the tables.
SELECT DISTINCT symbol, open_time,
  open_time - ((open_time % 3600000) + 3600000) % 3600000 AS hour_start,
  open_time - ((open_time % 86400000) + 86400000) % 86400000 AS day_start FROM candle_store
