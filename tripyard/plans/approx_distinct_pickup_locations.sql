-- Exact distinct pick-up locations of the yellow trips, the value the estimate approximates (DuckDB).
select cast(count(distinct PULocationID) as double) as estimate from yellow_trips
