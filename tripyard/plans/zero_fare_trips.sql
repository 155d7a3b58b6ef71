-- Yellow trips with a fare of exactly zero (DuckDB).
select count(*) as n from yellow_trips where fare_amount = 0
