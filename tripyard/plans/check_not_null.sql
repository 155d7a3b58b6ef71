-- Unioned trips without a pick-up time (DuckDB).
select * from trips_unioned where pickup_datetime is null
