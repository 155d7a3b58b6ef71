-- Green trips of October 2019 in the mart (DuckDB).
select cast(sum(total_monthly_trips) as bigint) as n
from monthly_zone_revenue
where service_type = 'Green' and revenue_month = date '2019-10-01'
