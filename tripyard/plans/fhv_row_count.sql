-- For-hire trips picked up in 2019: all rows and rows with a dispatching base (DuckDB).
select count(*) as raw_rows, count(dispatching_base_num) as staged_rows
from fhv_trips
where pickup_datetime >= timestamp '2019-01-01 00:00:00' and pickup_datetime < timestamp '2020-01-01 00:00:00'
