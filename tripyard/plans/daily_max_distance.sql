-- Longest green trip below 100 miles per pick-up day (DuckDB).
select cast(lpep_pickup_datetime as date) as pickup_day, max(trip_distance) as max_distance
from green_trips
where lpep_pickup_datetime is not null and trip_distance < 100
group by 1
