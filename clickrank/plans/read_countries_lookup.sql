-- Destination lookup with clean column names (DuckDB).
SELECT * FROM countries
