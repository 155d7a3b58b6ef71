-- Exact travel-time percentiles per pair of zone names and service (DuckDB).
with trips as (
    select service_type, pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime from trips_clean
    union all
    select 'FHV', pickup_location_id, dropoff_location_id, pickup_datetime, dropoff_datetime from stage_fhv
)
select p.zone as pickup_zone, d.zone as dropoff_zone, service_type, count(*) as trips,
    quantile_cont(date_diff('minute', pickup_datetime, dropoff_datetime)::double, 0.5) as median_minutes,
    quantile_cont(date_diff('minute', pickup_datetime, dropoff_datetime)::double, 0.9) as p90_minutes
from trips
join taxi_zones p on pickup_location_id = p.locationid
join taxi_zones d on dropoff_location_id = d.locationid
where dropoff_datetime > pickup_datetime
group by 1, 2, 3
