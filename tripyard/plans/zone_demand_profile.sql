-- Pick-ups per zone, weekday and hour in 2019 and 2020, idle hours included (DuckDB).
with trips as (
    select service_type, pickup_location_id, pickup_datetime from trips_clean
    union all
    select 'FHV', pickup_location_id, pickup_datetime from stage_fhv
),
counts as (
    select pickup_location_id, isodow(pickup_datetime) as weekday, hour(pickup_datetime) as hour,
        count(*) filter (where service_type = 'Green') as green_trips,
        count(*) filter (where service_type = 'Yellow') as yellow_trips,
        count(*) filter (where service_type = 'FHV') as fhv_trips
    from trips
    where pickup_datetime >= timestamp '2019-01-01' and pickup_datetime < timestamp '2021-01-01'
    group by 1, 2, 3
),
dates as (
    select isodow(day) as weekday, count(*) as dates
    from (select unnest(generate_series(date '2019-01-01', date '2020-12-31', interval 1 day)) as day)
    group by 1
)
select z.locationid as location_id, z.zone, cast(d.weekday as int) as weekday, cast(h.hour as int) as hour,
    coalesce(green_trips, 0) as green_trips, coalesce(yellow_trips, 0) as yellow_trips,
    coalesce(fhv_trips, 0) as fhv_trips,
    (coalesce(green_trips, 0) + coalesce(yellow_trips, 0) + coalesce(fhv_trips, 0)) / dates as avg_pickups
from taxi_zones z
cross join dates d
cross join (select unnest(range(24)) as hour) h
left join counts c on c.pickup_location_id = z.locationid and c.weekday = d.weekday and c.hour = h.hour
