-- The 34 declared data tests with their failure counts (DuckDB): rows for not_null and relationships,
-- distinct offending values for unique and accepted_values, repeated groups for the combination.
with results as (
    select 'payment_types' as table_name, 'unique' as test, 'payment_type' as columns,
        (select count(*) from (select payment_type from payment_types where payment_type is not null
         group by 1 having count(*) > 1)) as failures
    union all select 'payment_types', 'not_null', 'payment_type', (select count(*) from payment_types where payment_type is null)
    union all select 'stage_green', 'not_null', 'vendor_id', (select count(*) from stage_green where vendor_id is null)
    union all select 'stage_green', 'not_null', 'pickup_datetime', (select count(*) from stage_green where pickup_datetime is null)
    union all select 'stage_yellow', 'not_null', 'vendor_id', (select count(*) from stage_yellow where vendor_id is null)
    union all select 'stage_yellow', 'not_null', 'pickup_datetime', (select count(*) from stage_yellow where pickup_datetime is null)
    union all select 'trips_clean', 'unique', 'trip_id',
        (select count(*) from (select trip_id from trips_clean where trip_id is not null group by 1 having count(*) > 1))
    union all select 'trips_clean', 'not_null', 'trip_id', (select count(*) from trips_clean where trip_id is null)
    union all select 'trips_clean', 'not_null', 'vendor_id', (select count(*) from trips_clean where vendor_id is null)
    union all select 'trips_clean', 'not_null', 'service_type', (select count(*) from trips_clean where service_type is null)
    union all select 'trips_clean', 'not_null', 'pickup_datetime', (select count(*) from trips_clean where pickup_datetime is null)
    union all select 'trips_clean', 'not_null', 'total_amount', (select count(*) from trips_clean where total_amount is null)
    union all select 'trips_clean', 'accepted_values', 'service_type',
        (select count(distinct service_type) from trips_clean where service_type not in ('Green', 'Yellow'))
    union all select 'dim_zones', 'unique', 'location_id',
        (select count(*) from (select location_id from dim_zones where location_id is not null group by 1 having count(*) > 1))
    union all select 'dim_zones', 'not_null', 'location_id', (select count(*) from dim_zones where location_id is null)
    union all select 'dim_vendors', 'unique', 'vendor_id',
        (select count(*) from (select vendor_id from dim_vendors where vendor_id is not null group by 1 having count(*) > 1))
    union all select 'dim_vendors', 'not_null', 'vendor_id', (select count(*) from dim_vendors where vendor_id is null)
    union all select 'fact_trips', 'unique', 'trip_id',
        (select count(*) from (select trip_id from fact_trips where trip_id is not null group by 1 having count(*) > 1))
    union all select 'fact_trips', 'not_null', 'trip_id', (select count(*) from fact_trips where trip_id is null)
    union all select 'fact_trips', 'not_null', 'vendor_id', (select count(*) from fact_trips where vendor_id is null)
    union all select 'fact_trips', 'not_null', 'service_type', (select count(*) from fact_trips where service_type is null)
    union all select 'fact_trips', 'not_null', 'pickup_datetime', (select count(*) from fact_trips where pickup_datetime is null)
    union all select 'fact_trips', 'not_null', 'total_amount', (select count(*) from fact_trips where total_amount is null)
    union all select 'fact_trips', 'accepted_values', 'service_type',
        (select count(distinct service_type) from fact_trips where service_type not in ('Green', 'Yellow'))
    union all select 'fact_trips', 'relationships', 'pickup_location_id',
        (select count(*) from fact_trips where pickup_location_id is not null
         and pickup_location_id not in (select location_id from dim_zones where location_id is not null))
    union all select 'fact_trips', 'relationships', 'dropoff_location_id',
        (select count(*) from fact_trips where dropoff_location_id is not null
         and dropoff_location_id not in (select location_id from dim_zones where location_id is not null))
    union all select 'fact_trips', 'accepted_values', 'payment_type',
        (select count(distinct payment_type) from fact_trips where payment_type not in (1, 2, 3, 4, 5))
    union all select 'monthly_zone_revenue', 'unique_combination', 'pickup_zone,revenue_month,service_type',
        (select count(*) from (select 1 from monthly_zone_revenue group by pickup_zone, revenue_month, service_type
         having count(*) > 1))
    union all select 'monthly_zone_revenue', 'not_null', 'pickup_zone', (select count(*) from monthly_zone_revenue where pickup_zone is null)
    union all select 'monthly_zone_revenue', 'not_null', 'revenue_month', (select count(*) from monthly_zone_revenue where revenue_month is null)
    union all select 'monthly_zone_revenue', 'not_null', 'service_type', (select count(*) from monthly_zone_revenue where service_type is null)
    union all select 'monthly_zone_revenue', 'not_null', 'revenue_monthly_total_amount',
        (select count(*) from monthly_zone_revenue where revenue_monthly_total_amount is null)
    union all select 'monthly_zone_revenue', 'not_null', 'total_monthly_trips',
        (select count(*) from monthly_zone_revenue where total_monthly_trips is null)
    union all select 'monthly_zone_revenue', 'accepted_values', 'service_type',
        (select count(distinct service_type) from monthly_zone_revenue where service_type not in ('Green', 'Yellow'))
)
select table_name, test, columns, cast(failures as bigint) as failures,
    case when failures > 0 then 'fail' else 'pass' end as status
from results
