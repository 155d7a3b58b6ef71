-- Fact rows against mart trip counts per service and month (DuckDB).
with f as (
    select service_type, cast(date_trunc('month', pickup_datetime) as date) as revenue_month, count(*) as n
    from fact_trips group by 1, 2
),
m as (
    select service_type, revenue_month, cast(sum(total_monthly_trips) as bigint) as n
    from monthly_zone_revenue group by 1, 2
)
select coalesce(f.service_type, m.service_type) as service_type,
    case when f.service_type is not null then f.revenue_month else m.revenue_month end as revenue_month,
    coalesce(f.n, 0) as fact_trips_n, coalesce(m.n, 0) as mart_trips_n
from f full join m on f.service_type = m.service_type and f.revenue_month is not distinct from m.revenue_month
