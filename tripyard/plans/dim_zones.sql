-- Zone dimension (DuckDB).
select cast(locationid as integer) as location_id, borough, zone, service_zone from taxi_zones
