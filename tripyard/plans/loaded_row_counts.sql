-- Rows per monthly file of the yellow and green landing tables (DuckDB).
select filename,
    regexp_extract(filename, '^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})', 1) as service,
    cast(regexp_extract(filename, '^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})', 2) as integer) as year,
    cast(regexp_extract(filename, '^(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})', 3) as integer) as month,
    count(*) as row_count
from (select filename from yellow_trips union all select filename from green_trips)
group by filename
