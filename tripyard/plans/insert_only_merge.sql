-- The 2019 yellow landing table plus the 2020-01 rows whose fingerprint it lacks (DuckDB).
with target as (
    select s.*
    from row_fingerprint s
    join (select unique_row_id, min(filename) as first_file from row_fingerprint
          where filename like 'yellow_tripdata_2019-%' group by 1) f
      on s.unique_row_id = f.unique_row_id and s.filename = f.first_file
)
select * from target
union all
select * from row_fingerprint
where filename = 'yellow_tripdata_2020-01.csv'
  and unique_row_id not in (select unique_row_id from target)
