-- Fact payment types outside 1 to 5 with their row counts (DuckDB).
select payment_type, count(*) as n
from fact_trips
where payment_type is not null and payment_type not in (1, 2, 3, 4, 5)
group by payment_type
