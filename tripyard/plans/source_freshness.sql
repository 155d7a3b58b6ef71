-- Age in hours of each feed's latest pick-up at 2021-01-01 and its rating (DuckDB).
with latest as (
    select 'green' as source, max(lpep_pickup_datetime) as latest from green_trips
    union all select 'yellow', max(tpep_pickup_datetime) from yellow_trips
    union all select 'fhv', max(pickup_datetime) from fhv_trips
),
aged as (
    select source, latest,
        (epoch_us(timestamp '2021-01-01 00:00:00') - epoch_us(latest)) / 3600000000.0 as age_hours
    from latest
)
select source, latest, age_hours,
    case when latest is null then 'error' when age_hours > 48 then 'error'
         when age_hours > 24 then 'warn' else 'pass' end as status
from aged
