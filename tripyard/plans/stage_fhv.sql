-- Staged for-hire trips (DuckDB): renamed, rows without a dispatching base dropped.
select dispatching_base_num, pickup_datetime, dropOff_datetime as dropoff_datetime,
    PUlocationID as pickup_location_id, DOlocationID as dropoff_location_id,
    SR_Flag as sr_flag, Affiliated_base_number as affiliated_base_number
from fhv_trips
where dispatching_base_num is not null
