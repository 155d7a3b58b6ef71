-- Delivered lines split into fields (DuckDB): service from the file name, raw tokens, unquoted values and
-- NULL flags (an unquoted empty field is NULL).
with named as (
    select path, line_no, line,
        regexp_extract(path, '(^|/)(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})\.csv$', 2) as service_text,
        regexp_extract(path, '(^|/)(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})\.csv$', 3) || '-' ||
        regexp_extract(path, '(^|/)(yellow|green)_tripdata_([0-9]{4})-([0-9]{2})\.csv$', 4) as month_key
    from trip_csv_lines
),
tokens as (
    select *, nullif(service_text, '') as service,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) as toks
    from named
)
select path, line_no, line, service, month_key, toks,
    list_transform(toks, lambda t: case when length(t) >= 2 and starts_with(t, '"') and ends_with(t, '"')
        then replace(t[2:length(t) - 1], '""', '"') else t end) as vals,
    list_transform(toks, lambda t: t = '') as nulls,
    case service
        when 'yellow' then ['s','t','t','i','d','s','s','s','s','i','d','d','d','d','d','d','d','d']
        when 'green' then ['s','t','t','s','s','s','s','i','d','d','d','d','d','d','d','d','d','i','i','d']
    end as types
from tokens
