-- Green landing table after ingesting the first green delivered file (by path) that may load twice: all of its lines once (DuckDB).
select unique_row_id, filename, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
    RatecodeID, PULocationID, DOLocationID, passenger_count, trip_distance, fare_amount, extra, mta_tax,
    tip_amount, tolls_amount, ehail_fee, improvement_surcharge, total_amount, payment_type, trip_type,
    congestion_surcharge
from green_csv_rows
where path = (select min(path) from csv_file_validation where service = 'green' and valid)
