-- Green rows with their landing fingerprint (DuckDB).
select md5(concat(
        coalesce(cast(VendorID as varchar), ''),
        coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
        coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
        coalesce(cast(PULocationID as varchar), ''),
        coalesce(cast(DOLocationID as varchar), ''),
        coalesce(regexp_replace(cast(fare_amount as varchar), '\.0$', ''), ''),
        coalesce(regexp_replace(cast(trip_distance as varchar), '\.0$', ''), ''))) as unique_row_id,
    *
from green_trips
