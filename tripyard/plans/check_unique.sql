-- Trip ids held by more than one unioned trip before deduplication (DuckDB).
select trip_id, count(*) as n
from (
    select md5(concat_ws('-',
        coalesce(cast(vendor_id as varchar), '_dbt_utils_surrogate_key_null_'),
        coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '_dbt_utils_surrogate_key_null_'),
        coalesce(cast(pickup_location_id as varchar), '_dbt_utils_surrogate_key_null_'),
        coalesce(service_type, '_dbt_utils_surrogate_key_null_'))) as trip_id
    from trips_unioned
)
group by trip_id
having count(*) > 1
