-- What cleaning removes from the raw trips, and faulty raw values, per service and pick-up month (DuckDB).
with raw as (
    select 'Green' as service_type, lpep_pickup_datetime as pickup, lpep_dropoff_datetime as dropoff, VendorID,
        trip_distance, total_amount, PULocationID, DOLocationID, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
        ehail_fee, improvement_surcharge, congestion_surcharge
    from green_trips
    union all
    select 'Yellow', tpep_pickup_datetime, tpep_dropoff_datetime, VendorID, trip_distance, total_amount, PULocationID,
        DOLocationID, fare_amount, extra, mta_tax, tip_amount, tolls_amount, null, improvement_surcharge,
        congestion_surcharge
    from yellow_trips
),
faults as (
    select service_type, cast(date_trunc('month', pickup) as date) as pickup_month, count(*) as raw_trips,
        count(*) filter (where VendorID is null) as no_vendor,
        count(*) filter (where dropoff <= pickup) as not_after_pickup,
        count(*) filter (where trip_distance = 0) as zero_distance,
        count(*) filter (where total_amount < 0) as negative_total,
        count(*) filter (where p.locationid is null or d.locationid is null) as unknown_zone,
        count(*) filter (where total_amount::decimal(18,3) <> coalesce(fare_amount::decimal(18,3), 0)
            + coalesce(extra::decimal(18,3), 0) + coalesce(mta_tax::decimal(18,3), 0)
            + coalesce(tip_amount::decimal(18,3), 0) + coalesce(tolls_amount::decimal(18,3), 0)
            + coalesce(ehail_fee::decimal(18,3), 0) + coalesce(improvement_surcharge::decimal(18,3), 0)
            + coalesce(congestion_surcharge::decimal(18,3), 0)) as total_mismatch
    from raw
    left join taxi_zones p on try_cast(PULocationID as int) = p.locationid
    left join taxi_zones d on try_cast(DOLocationID as int) = d.locationid
    group by 1, 2
),
unioned as (
    select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month, count(*) as n
    from trips_unioned group by 1, 2
),
different as (
    select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month, count(*) as n
    from (select distinct * from trips_unioned) group by 1, 2
),
clean as (
    select service_type, cast(date_trunc('month', pickup_datetime) as date) as pickup_month, count(*) as n
    from trips_clean group by 1, 2
)
select f.service_type, f.pickup_month, raw_trips, no_vendor, coalesce(u.n - i.n, 0) as exact_repeats,
    coalesce(i.n - c.n, 0) as key_collisions, coalesce(c.n, 0) as clean_trips, not_after_pickup, zero_distance,
    negative_total, unknown_zone, total_mismatch
from faults f
left join unioned u on u.service_type = f.service_type and u.pickup_month is not distinct from f.pickup_month
left join different i on i.service_type = f.service_type and i.pickup_month is not distinct from f.pickup_month
left join clean c on c.service_type = f.service_type and c.pickup_month is not distinct from f.pickup_month
