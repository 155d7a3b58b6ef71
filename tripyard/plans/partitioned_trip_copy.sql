-- The yellow trips with their drop-off date (DuckDB).
select *, cast(tpep_dropoff_datetime as date) as dropoff_date from yellow_trips
