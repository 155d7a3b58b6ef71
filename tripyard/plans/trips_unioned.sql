-- Green and yellow staged trips stacked with a service tag (DuckDB).
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
    dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, trip_type, fare_amount,
    extra, mta_tax, tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount,
    payment_type, 'Green' as service_type
from stage_green
union all
select vendor_id, rate_code_id, pickup_location_id, dropoff_location_id, pickup_datetime,
    dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance, cast(1 as integer) as trip_type,
    fare_amount, extra, mta_tax, tip_amount, tolls_amount, cast(0 as decimal(18,3)) as ehail_fee,
    improvement_surcharge, total_amount, payment_type, 'Yellow' as service_type
from stage_yellow
