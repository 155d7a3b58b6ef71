-- Trips that the incremental fact missed, per service and pick-up month (DuckDB).
select f.service_type, cast(date_trunc('month', f.pickup_datetime) as date) as revenue_month,
    count(b.trip_id) as trips_before,
    count(*) filter (where b.trip_id is null) as late_trips,
    count(*) filter (where b.trip_id is not null and b.dropoff_datetime is distinct from f.dropoff_datetime)
        as corrected_trips,
    count(*) as trips_after
from fact_trips f left join fact_incremental_build b on f.trip_id = b.trip_id
group by 1, 2
