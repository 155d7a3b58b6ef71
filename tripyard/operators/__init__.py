"""Reusable relational operators over DataFrames."""

from tripyard.operators.aggregates import mean_as_double
from tripyard.operators.filters import (
    dev_window,
    filter_calendar,
    filter_not_null,
    filter_time_range,
)
from tripyard.operators.joins import checked_broadcast, join_left_default, join_zone_roles
from tripyard.operators.setops import union_all
from tripyard.operators.topk import top_k
from tripyard.operators.windows import keep_first

__all__ = [
    "checked_broadcast",
    "dev_window",
    "filter_calendar",
    "filter_not_null",
    "filter_time_range",
    "join_left_default",
    "join_zone_roles",
    "keep_first",
    "mean_as_double",
    "top_k",
    "union_all",
]
