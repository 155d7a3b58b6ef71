-- Fact location ids with no zone, per column (DuckDB).
select 'pickup_location_id' as column_name, pickup_location_id as location_id, count(*) as n
from fact_trips
where pickup_location_id is not null and pickup_location_id not in (select location_id from dim_zones)
group by pickup_location_id
union all
select 'dropoff_location_id', dropoff_location_id, count(*)
from fact_trips
where dropoff_location_id is not null and dropoff_location_id not in (select location_id from dim_zones)
group by dropoff_location_id
