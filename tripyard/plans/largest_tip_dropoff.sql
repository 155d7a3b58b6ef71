-- Drop-off zone of the best-tipped November 2020 green trip from the zone named like id 74 (DuckDB).
select dz.zone as dropoff_zone, g.tip_amount
from green_trips g
join taxi_zones pz on try_cast(g.PULocationID as integer) = pz.locationid
join taxi_zones dz on try_cast(g.DOLocationID as integer) = dz.locationid
where g.lpep_pickup_datetime >= timestamp '2020-11-01 00:00:00'
  and g.lpep_pickup_datetime < timestamp '2020-12-01 00:00:00'
  and pz.zone in (select zone from taxi_zones where locationid = 74)
order by g.tip_amount desc nulls last, dz.zone asc
limit 1
