-- The relations of a published warehouse with their rows and the outcome of the data tests (DuckDB).
with relations(relation, kind, row_count) as (
    select 'taxi_zones', 'table', count(*) from taxi_zones
    union all select 'payment_types', 'table', count(*) from payment_types
    union all select 'stage_green', 'view', count(*) from stage_green
    union all select 'stage_yellow', 'view', count(*) from stage_yellow
    union all select 'stage_fhv', 'view', count(*) from stage_fhv
    union all select 'trips_unioned', 'table', count(*) from trips_unioned
    union all select 'trips_clean', 'table', count(*) from trips_clean
    union all select 'dim_zones', 'table', count(*) from dim_zones
    union all select 'fact_trips', 'table', count(*) from fact_trips
    union all select 'dim_vendors', 'table', count(*) from dim_vendors
    union all select 'monthly_zone_revenue', 'table', count(*) from monthly_zone_revenue
)
select relation, kind, row_count, count(r.test) as rules,
    count(*) filter (where r.status = 'fail') as failed_rules,
    (select case when bool_or(status = 'fail') then 'failed' else 'passed' end from check_suite) as run_status
from relations left join check_suite r on r.table_name = relation
group by relation, kind, row_count
