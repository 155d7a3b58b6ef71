-- Pick-up zone with the largest total amount on 2020-11-18, ties to the first name (DuckDB).
select zone, total_amount
from daily_zone_total_amount
order by total_amount desc nulls last, zone asc
limit 1
