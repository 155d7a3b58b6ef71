-- The counts every layout of the yellow trips must show (DuckDB).
with counts as (
    select count(*) as row_count, count(distinct PULocationID) as distinct_pickup_locations,
        count(*) filter (where fare_amount = 0) as zero_fare_trips
    from yellow_trips
)
select k.table_kind, c.row_count, c.distinct_pickup_locations, c.zero_fare_trips
from (values ('external'), ('stored'), ('partitioned')) as k(table_kind), counts c
