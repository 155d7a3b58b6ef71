-- Clean trips (DuckDB): surrogate key, payment label, first drop-off per dedup key.
with ranked as (
    select *, row_number() over (
        partition by vendor_id, pickup_datetime, pickup_location_id, service_type
        order by dropoff_datetime asc nulls last, rate_code_id asc nulls last,
            dropoff_location_id asc nulls last, store_and_fwd_flag asc nulls last,
            passenger_count asc nulls last, trip_distance asc nulls last, trip_type asc nulls last,
            fare_amount asc nulls last, extra asc nulls last, mta_tax asc nulls last,
            tip_amount asc nulls last, tolls_amount asc nulls last, ehail_fee asc nulls last,
            improvement_surcharge asc nulls last, total_amount asc nulls last,
            coalesce(payment_type, 0)
    ) as rn
    from trips_unioned
)
select
    md5(concat_ws('-',
        coalesce(cast(vendor_id as varchar), '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
        coalesce(cast(pickup_location_id as varchar), '_dbt_utils_surrogate_key_null_'),
        coalesce(service_type, '_dbt_utils_surrogate_key_null_'))) as trip_id,
    vendor_id, service_type, rate_code_id, pickup_location_id, dropoff_location_id,
    pickup_datetime, dropoff_datetime, store_and_fwd_flag, passenger_count, trip_distance,
    trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, ehail_fee,
    improvement_surcharge, total_amount,
    coalesce(r.payment_type, 0) as payment_type,
    coalesce(p.description, 'Unknown') as payment_type_description
from ranked r
left join payment_types p on coalesce(r.payment_type, 0) = p.payment_type
where rn = 1
