-- Yellow landing table after ingesting the first yellow delivered file (by path) that may load twice: all of its lines once (DuckDB).
select unique_row_id, filename, VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count,
    trip_distance, RatecodeID, store_and_fwd_flag, PULocationID, DOLocationID, payment_type, fare_amount, extra,
    mta_tax, tip_amount, tolls_amount, improvement_surcharge, total_amount, congestion_surcharge
from yellow_csv_rows
where path = (select min(path) from csv_file_validation where service = 'yellow' and valid)
