-- Whether each delivered data line is bad (DuckDB): wrong field count, malformed quoting, or a value that does
-- not convert to its column's type.
select path, line_no, service, month_key,
    line_no > 1 and (
        service is null
        or len(toks) <> len(types)
        or array_to_string(toks, ',') <> line
        or list_bool_or(list_transform(range(1, len(toks) + 1), lambda i:
            types[i] <> 's' and not nulls[i] and (
                case types[i]
                    when 'i' then not regexp_full_match(vals[i], '\s*[+-]?[0-9]+\s*')
                        or try_cast(trim(vals[i]) as integer) is null
                    when 'd' then not regexp_full_match(vals[i], '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
                        or try_cast(trim(vals[i]) as double) is null
                    when 't' then not regexp_full_match(vals[i], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        or try_cast(vals[i] as timestamp) is null
                    else false
                end)))
    ) as bad
from delivered_lines
