-- Distinct vendors of the fact with their names (DuckDB).
select vendor_id,
    case vendor_id when 1 then 'Creative Mobile Technologies' when 2 then 'VeriFone Inc.'
        when 4 then 'Unknown/Other' end as vendor_name
from (select distinct vendor_id from fact_trips)
