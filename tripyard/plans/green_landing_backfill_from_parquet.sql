-- Green landing table loaded file by file in name order: rows of the first file per fingerprint (DuckDB).
select s.*
from green_fingerprint s
join (select unique_row_id, min(filename) as first_file from green_fingerprint group by 1) f
  on s.unique_row_id = f.unique_row_id and s.filename = f.first_file
