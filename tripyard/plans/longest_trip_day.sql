-- Pick-up day of the longest green trip below 100 miles, ties to the earliest day (DuckDB).
select pickup_day, max_distance as trip_distance
from daily_max_distance
order by max_distance desc nulls last, pickup_day asc
limit 1
