-- Clean trips after the latest pick-up of the fact's trips before 2020 (DuckDB).
select * from trips_clean
where pickup_datetime > (select max(pickup_datetime) from fact_trips where pickup_datetime < timestamp '2020-01-01 00:00:00')
