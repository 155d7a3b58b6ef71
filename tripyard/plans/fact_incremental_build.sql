-- The fact after a first build over files up to 2020-06 and an incremental run over all rows that adds the
-- trips picked up after the first fact's latest pick-up (DuckDB).
with mark as (select max(pickup_datetime) as m from fact_early),
batch as (
    select * from fact_trips
    where (select m from mark) is null or pickup_datetime > (select m from mark)
)
select * from fact_early where trip_id not in (select trip_id from batch)
union all
select * from batch
