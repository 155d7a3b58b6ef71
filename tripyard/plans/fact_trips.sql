-- Trip fact (DuckDB): clean trips with both zones and the minute-boundary duration.
select
    c.trip_id, c.vendor_id, c.service_type, c.rate_code_id,
    c.pickup_location_id, pz.borough as pickup_borough, pz.zone as pickup_zone,
    c.dropoff_location_id, dz.borough as dropoff_borough, dz.zone as dropoff_zone,
    c.pickup_datetime, c.dropoff_datetime, c.store_and_fwd_flag, c.passenger_count,
    c.trip_distance, c.trip_type,
    cast(date_diff('minute', date_trunc('minute', c.pickup_datetime), date_trunc('minute', c.dropoff_datetime)) as bigint) as trip_duration_minutes,
    c.fare_amount, c.extra, c.mta_tax, c.tip_amount, c.tolls_amount, c.ehail_fee,
    c.improvement_surcharge, c.total_amount, c.payment_type, c.payment_type_description
from trips_clean c
left join taxi_zones pz on c.pickup_location_id = pz.locationid
left join taxi_zones dz on c.dropoff_location_id = dz.locationid
