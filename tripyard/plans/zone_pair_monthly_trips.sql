-- Trips, distance and revenue per pick-up and drop-off zone name, month and service (DuckDB).
select coalesce(pickup_zone, 'Unknown Zone') as pickup_zone, coalesce(dropoff_zone, 'Unknown Zone') as dropoff_zone,
    cast(date_trunc('month', pickup_datetime) as date) as revenue_month, service_type,
    count(*) as trips, cast(sum(trip_distance) as decimal(28,3)) as total_distance,
    cast(sum(total_amount) as decimal(28,3)) as total_amount
from fact_trips
group by 1, 2, 3, 4
