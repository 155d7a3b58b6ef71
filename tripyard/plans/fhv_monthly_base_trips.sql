-- For-hire trips and shared rides per pick-up month and normalized dispatching base (DuckDB).
select cast(date_trunc('month', pickup_datetime) as date) as pickup_month,
    nullif(upper(trim(dispatching_base_num)), '') as dispatching_base,
    count(*) as trips, count(*) filter (where SR_Flag = 1) as shared_trips
from fhv_trips
where dispatching_base_num is not null
group by 1, 2
