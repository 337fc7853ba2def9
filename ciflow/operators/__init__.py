"""Reusable DataFrame operators for keyed logs."""

from ciflow.operators.as_of import as_of
from ciflow.operators.components import connected_components
from ciflow.operators.ordered import number_within_groups, ordered_slices, running_before, running_max_before
from ciflow.operators.sketches import approx_distinct, heavy_hitters, value_quantiles
from ciflow.operators.spread import spread_join

__all__ = [
    "approx_distinct",
    "as_of",
    "connected_components",
    "heavy_hitters",
    "number_within_groups",
    "ordered_slices",
    "running_before",
    "running_max_before",
    "spread_join",
    "value_quantiles",
]
