-- Typed data rows of valid green delivered files with fingerprint and file order (DuckDB).
with valid_files as (
    select path from delivered_line_checks group by path having not bool_or(bad)
),
typed as (
    select d.path, d.month_key, d.line_no,
        regexp_extract(d.path, '([^/]*)$', 1) as filename,
        case when nulls[1] then null else vals[1] end as VendorID,
        cast(case when nulls[2] then null else vals[2] end as timestamp) as lpep_pickup_datetime,
        cast(case when nulls[3] then null else vals[3] end as timestamp) as lpep_dropoff_datetime,
        case when nulls[4] then null else vals[4] end as store_and_fwd_flag,
        case when nulls[5] then null else vals[5] end as RatecodeID,
        case when nulls[6] then null else vals[6] end as PULocationID,
        case when nulls[7] then null else vals[7] end as DOLocationID,
        cast(trim(case when nulls[8] then null else vals[8] end) as integer) as passenger_count,
        cast(trim(case when nulls[9] then null else vals[9] end) as double) as trip_distance,
        cast(trim(case when nulls[10] then null else vals[10] end) as double) as fare_amount,
        cast(trim(case when nulls[11] then null else vals[11] end) as double) as extra,
        cast(trim(case when nulls[12] then null else vals[12] end) as double) as mta_tax,
        cast(trim(case when nulls[13] then null else vals[13] end) as double) as tip_amount,
        cast(trim(case when nulls[14] then null else vals[14] end) as double) as tolls_amount,
        cast(trim(case when nulls[15] then null else vals[15] end) as double) as ehail_fee,
        cast(trim(case when nulls[16] then null else vals[16] end) as double) as improvement_surcharge,
        cast(trim(case when nulls[17] then null else vals[17] end) as double) as total_amount,
        cast(trim(case when nulls[18] then null else vals[18] end) as integer) as payment_type,
        cast(trim(case when nulls[19] then null else vals[19] end) as integer) as trip_type,
        cast(trim(case when nulls[20] then null else vals[20] end) as double) as congestion_surcharge
    from delivered_lines d
    join valid_files v on d.path = v.path
    where d.service = 'green' and d.line_no > 1
)
select path, month_key,
    md5(concat(
        coalesce(VendorID, ''),
        coalesce(strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S'), ''),
        coalesce(strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S'), ''),
        coalesce(PULocationID, ''),
        coalesce(DOLocationID, ''),
        coalesce(regexp_replace(cast(fare_amount as varchar), '\.0$', ''), ''),
        coalesce(regexp_replace(cast(trip_distance as varchar), '\.0$', ''), ''))) as unique_row_id,
    filename, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag, RatecodeID,
    PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax, tip_amount,
    tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type, congestion_surcharge
from typed
