-- Green pick-up zone with the most 2020 revenue in the mart (DuckDB).
select pickup_zone, cast(sum(revenue_monthly_total_amount) as decimal(38,3)) as revenue_total_amount
from monthly_zone_revenue
where service_type = 'Green' and revenue_month >= date '2020-01-01' and revenue_month < date '2021-01-01'
group by pickup_zone
order by revenue_total_amount desc nulls last, pickup_zone asc
limit 1
