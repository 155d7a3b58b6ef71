-- Trips and revenue per service, year and quarter, with growth against the same quarter a year earlier (DuckDB).
with quarters as (
    select service_type, cast(year(pickup_datetime) as integer) as year,
        cast(quarter(pickup_datetime) as integer) as quarter,
        count(*) as trips, cast(sum(total_amount) as decimal(28,3)) as revenue
    from fact_trips
    where pickup_datetime is not null
    group by 1, 2, 3
)
select q.service_type, q.year, q.quarter, q.trips, q.revenue, p.revenue as prev_year_revenue,
    case when p.revenue <> 0
        then 100.0 * cast(q.revenue - p.revenue as double) / cast(p.revenue as double) end as yoy_growth_pct
from quarters q
left join quarters p on p.service_type = q.service_type and p.quarter = q.quarter and p.year = q.year - 1
