-- Revenue mart of the development target: January 2019 pick-ups only (DuckDB).
select
    coalesce(pickup_zone, 'Unknown Zone') as pickup_zone,
    cast(date_trunc('month', pickup_datetime) as date) as revenue_month,
    service_type,
    cast(sum(fare_amount) as decimal(28,3)) as revenue_monthly_fare,
    cast(sum(extra) as decimal(28,3)) as revenue_monthly_extra,
    cast(sum(mta_tax) as decimal(28,3)) as revenue_monthly_mta_tax,
    cast(sum(tip_amount) as decimal(28,3)) as revenue_monthly_tip_amount,
    cast(sum(tolls_amount) as decimal(28,3)) as revenue_monthly_tolls_amount,
    cast(sum(ehail_fee) as decimal(28,3)) as revenue_monthly_ehail_fee,
    cast(sum(improvement_surcharge) as decimal(28,3)) as revenue_monthly_improvement_surcharge,
    cast(sum(total_amount) as decimal(28,3)) as revenue_monthly_total_amount,
    count(trip_id) as total_monthly_trips,
    cast(sum(passenger_count) as double) / count(passenger_count) as avg_monthly_passenger_count,
    cast(sum(trip_distance) as double) / count(trip_distance) as avg_monthly_trip_distance
from fact_trips
where pickup_datetime >= timestamp '2019-01-01 00:00:00' and pickup_datetime < timestamp '2019-02-01 00:00:00'
group by 1, 2, 3
