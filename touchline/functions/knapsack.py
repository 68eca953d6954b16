"""Knapsack solver for small item lists with per-group quotas and a budget."""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Context, Decimal
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Keeps values exact far beyond the range of a double, the output type for totals.
_DECIMAL_CONTEXT = Context(
    prec=10_000, Emin=-10_000, Emax=10_000, rounding="ROUND_DOWN", traps=[]
)
_SELECTION_TYPE = pa.struct({"indexes": pa.list_(pa.int32()), "points": pa.float64()})


def solve_knapsack(items: Column, quotas: Mapping[str, int], budget: int) -> Column:
    """Return the ``indexes`` and total ``points`` of the highest-scoring selection, or null if none is feasible.

    A selection must fill every quota exactly and stay within the budget. Ties are broken by lowest cost.
    Each item has a ``group``, ``points`` as a decimal string and an integer ``cost`` from 1 to ``budget``.
    """

    def solve_row(candidates: list[dict]) -> dict | None:
        exact_points = [
            Fraction(_DECIMAL_CONTEXT.create_decimal(item["points"]))
            for item in candidates
        ]
        if indexes := _select_optimal_items(candidates, exact_points, quotas, budget):
            total = sum(exact_points[index] for index in indexes)
            return {
                "indexes": indexes,
                "points": float(Decimal(total.numerator) / total.denominator),
            }
        return None

    def solve_batch(item_lists: pa.Array) -> pa.Array:
        return pa.array(
            [solve_row(item_list.as_py()) for item_list in item_lists], _SELECTION_TYPE
        )

    return arrow_udf(solve_batch, "struct<indexes: array<int>, points: double>")(items)


def _select_optimal_items(
    items: list[dict],
    exact_points: list[Fraction],
    quotas: Mapping[str, int],
    budget: int,
) -> list[int] | None:
    """Select item indexes by dynamic programming over (items selected in group, total cost), one group at a time."""
    scale = math.lcm(*(value.denominator for value in exact_points))
    points = [int(value * scale) for value in exact_points]
    lower_bound = -sum(map(abs, points))
    unreachable = 2 * lower_bound - 1
    points_by_cost = np.full(
        budget + 1, unreachable, np.int64 if lower_bound > -(2**60) else object
    )
    points_by_cost[0] = 0

    decisions: dict[str, list] = {group: [] for group in quotas}
    for group, quota in quotas.items():
        dp = np.vstack(
            [
                points_by_cost,
                np.full((quota, budget + 1), unreachable, points_by_cost.dtype),
            ]
        )
        for index, item in enumerate(items):
            if item["group"] == group:
                with_item = dp[:-1, : -item["cost"]] + points[index]
                without_item = dp[1:, item["cost"] :]
                decisions[group].append((index, with_item > without_item))
                np.maximum(without_item, with_item, out=without_item)
        points_by_cost = dp[quota]

    total_cost = int(points_by_cost.argmax())
    if points_by_cost[total_cost] < lower_bound:
        return None
    selected_indexes = []
    for group, remaining_quota in reversed(quotas.items()):
        for index, is_selected in reversed(decisions[group]):
            previous_cost = total_cost - items[index]["cost"]
            if (
                remaining_quota
                and previous_cost >= 0
                and is_selected[remaining_quota - 1, previous_cost]
            ):
                selected_indexes.append(index)
                remaining_quota = remaining_quota - 1
                total_cost = previous_cost
    return selected_indexes
