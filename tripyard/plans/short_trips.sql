-- Green trips in November 2020 of at most one mile (DuckDB).
select count(*) as n
from green_trips
where lpep_pickup_datetime >= timestamp '2020-11-01 00:00:00'
  and lpep_pickup_datetime < timestamp '2020-12-01 00:00:00'
  and trip_distance <= 1
