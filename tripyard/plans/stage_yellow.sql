-- Staged yellow trips (DuckDB): strictly typed columns, NULL vendors dropped.
select
    cast(VendorID as integer) as vendor_id,
    cast(RatecodeID as integer) as rate_code_id,
    cast(PULocationID as integer) as pickup_location_id,
    cast(DOLocationID as integer) as dropoff_location_id,
    tpep_pickup_datetime as pickup_datetime,
    tpep_dropoff_datetime as dropoff_datetime,
    store_and_fwd_flag,
    cast(passenger_count as integer) as passenger_count,
    cast(trip_distance as decimal(18,3)) as trip_distance,
    cast(fare_amount as decimal(18,3)) as fare_amount,
    cast(extra as decimal(18,3)) as extra,
    cast(mta_tax as decimal(18,3)) as mta_tax,
    cast(tip_amount as decimal(18,3)) as tip_amount,
    cast(tolls_amount as decimal(18,3)) as tolls_amount,
    cast(improvement_surcharge as decimal(18,3)) as improvement_surcharge,
    cast(total_amount as decimal(18,3)) as total_amount,
    cast(payment_type as integer) as payment_type
from yellow_trips
where VendorID is not null
