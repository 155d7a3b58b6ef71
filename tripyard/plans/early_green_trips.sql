-- Green rows delivered in monthly files up to 2020-06 (DuckDB).
select * from green_trips where regexp_extract(filename, '_([0-9]{4}-[0-9]{2})\.csv', 1) <= '2020-06'
