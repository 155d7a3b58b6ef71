-- Exact total amount and trips per pick-up zone name on 2020-11-18 (DuckDB).
select z.zone, cast(sum(cast(g.total_amount as decimal(18,3))) as double) as total_amount, count(*) as trips
from green_trips g
join taxi_zones z on try_cast(g.PULocationID as integer) = z.locationid
where g.lpep_pickup_datetime >= timestamp '2020-11-18 00:00:00'
  and g.lpep_pickup_datetime < timestamp '2020-11-19 00:00:00'
group by z.zone
