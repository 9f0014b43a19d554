-- Reference result of list symbols in DuckDB SQL, over views named after the tables.
SELECT symbol, "position" FROM symbols ORDER BY "position"
