-- Distinct vendors of yellow trips dropped off from 2020-03-01 00:00:00 to 2020-03-15 00:00:00 inclusive (DuckDB).
select distinct VendorID
from yellow_trips
where tpep_dropoff_datetime between timestamp '2020-03-01 00:00:00' and timestamp '2020-03-15 00:00:00'
