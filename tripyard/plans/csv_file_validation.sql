-- Per delivered file: service, line count, whether it may be loaded, first bad line (DuckDB).
select path, service, count(*) as lines,
    min(case when bad then line_no end) is null as valid,
    cast(min(case when bad then line_no end) as integer) as first_bad_line
from delivered_line_checks
group by path, service
