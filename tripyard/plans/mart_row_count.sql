-- Rows of the monthly revenue mart (DuckDB).
select count(*) as n from monthly_zone_revenue
