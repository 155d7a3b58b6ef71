-- Yellow landing table after loading every valid delivered file in (month, path) order (DuckDB).
with ordered as (
    select *, month_key || ' ' || path as file_order from yellow_csv_rows
),
firsts as (
    select unique_row_id, min(file_order) as first_file from ordered group by unique_row_id
)
select o.unique_row_id, o.filename, o.VendorID, o.tpep_pickup_datetime, o.tpep_dropoff_datetime,
    o.passenger_count, o.trip_distance, o.RatecodeID, o.store_and_fwd_flag, o.PULocationID, o.DOLocationID,
    o.payment_type, o.fare_amount, o.extra, o.mta_tax, o.tip_amount, o.tolls_amount, o.improvement_surcharge,
    o.total_amount, o.congestion_surcharge
from ordered o
join firsts f on o.unique_row_id = f.unique_row_id and o.file_order = f.first_file
