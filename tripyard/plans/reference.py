"""Reference SQL for DuckDB that states what some queries return.

The ``.sql`` files beside this module are written against views named after
the raw tables (``yellow_trips``, ``green_trips``, ``taxi_zones``, ...). Files
that build on other files name them as views too; ``reference_sql`` inlines
those as common table expressions so each query is one statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent

# Which named intermediate results each SQL file reads, in build order.
_DEPENDS = {
    "trips_unioned": ["stage_green", "stage_yellow"],
    "trips_clean": ["trips_unioned"],
    "fact_trips": ["trips_clean"],
    "monthly_zone_revenue": ["fact_trips"],
    "dim_vendors": ["fact_trips"],
    "mart_row_count": ["monthly_zone_revenue"],
    "best_zone_of_year": ["monthly_zone_revenue"],
    "trips_in_month": ["monthly_zone_revenue"],
    "mart_fact_reconciliation": ["fact_trips", "monthly_zone_revenue"],
    "check_not_null": ["trips_unioned"],
    "check_unique": ["trips_unioned"],
    "check_unique_combination": ["trips_unioned"],
    "check_accepted_values": ["fact_trips"],
    "check_relationships": ["fact_trips", "dim_zones"],
    "dev_target_build": ["fact_trips"],
    "longest_trip_day": ["daily_max_distance"],
    "top_pickup_zone": ["daily_zone_total_amount"],
    "landing_backfill_from_parquet": ["row_fingerprint"],
    "green_landing_backfill_from_parquet": ["green_fingerprint"],
    "delivered_line_checks": ["delivered_lines"],
    "csv_file_validation": ["delivered_line_checks"],
    "yellow_csv_rows": ["delivered_lines", "delivered_line_checks"],
    "green_csv_rows": ["delivered_lines", "delivered_line_checks"],
    "multi_month_backfill": ["yellow_csv_rows"],
    "monthly_file_ingest": ["csv_file_validation", "yellow_csv_rows"],
    "green_monthly_file_ingest": ["csv_file_validation", "green_csv_rows"],
    "insert_only_merge": ["row_fingerprint"],
    "high_water_filter": ["fact_trips"],
    "check_suite": ["fact_trips", "dim_zones", "dim_vendors", "monthly_zone_revenue"],
    "fact_early": ["early_green_trips", "early_yellow_trips"],
    "zone_pair_monthly_trips": ["fact_trips"],
    "quarterly_revenue_growth": ["fact_trips"],
    "fact_incremental_build": ["fact_early", "fact_trips"],
    "warehouse_publish": ["check_suite", "stage_fhv"],
    "late_trip_catchup": ["fact_incremental_build"],
    "zone_travel_times": ["trips_clean", "stage_fhv"],
    "zone_demand_profile": ["trips_clean", "stage_fhv"],
    "trips_data_quality": ["trips_clean"],
}

# Named variants: another statement with some raw tables read from other named steps.
_VARIANTS = {
    "fact_early": ("fact_trips", {"green_trips": "early_green_trips", "yellow_trips": "early_yellow_trips"}),
}


def available() -> list[str]:
    """Names of all reference statements."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def _text(name: str) -> str:
    if name in _VARIANTS:
        base, tables = _VARIANTS[name]
        text = reference_sql(base)
        for raw, step in tables.items():
            text = re.sub(rf"\b{raw}\b", step, text)
        return text
    lines = (_HERE / f"{name}.sql").read_text().splitlines()
    return "\n".join(line for line in lines if not line.startswith("--")).strip().rstrip(";")


def _needs(name: str, seen: list[str]) -> list[str]:
    for dep in _DEPENDS.get(name, []):
        if dep not in _VARIANTS:
            _needs(dep, seen)
        else:
            for inner in _DEPENDS.get(dep, []):
                _needs(inner, seen)
                if inner not in seen:
                    seen.append(inner)
        if dep not in seen:
            seen.append(dep)
    return seen


def reference_sql(name: str) -> str:
    """One self-contained DuckDB statement for ``name``."""
    deps = _needs(name, [])
    body = _text(name)
    if not deps:
        return body
    ctes = ",\n".join(f"{d} as (\n{_text(d)}\n)" for d in deps)
    if body[:5].lower() == "with ":
        return f"with {ctes},\n{body[5:]}"
    return f"with {ctes}\n{body}"
