-- Repeated (vendor, pick-up time, pick-up zone, service) keys of the unioned trips (DuckDB).
select vendor_id, pickup_datetime, pickup_location_id, service_type, count(*) as n
from trips_unioned
group by vendor_id, pickup_datetime, pickup_location_id, service_type
having count(*) > 1
