-- Reference result of resume points in DuckDB SQL, over views named after the tables.
SELECT s.symbol, CAST(coalesce(max(c.open_time) + 60000, any_value(s.earliest_time), 1640995200000) AS BIGINT) AS resume_time
FROM symbols s LEFT JOIN candle_store c ON c.symbol = s.symbol GROUP BY s.symbol
