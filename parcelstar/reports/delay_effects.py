"""Estimate seller and destination effects on delivery time.

Delivery days are modelled as the overall mean plus a seller effect and a customer state effect,
fitted by least squares with a ridge penalty on every effect. There are many sellers but few states.
Given the state effects, each seller effect has a closed form. Substituting it into the normal
equations leaves a small linear system over the states, computed in a single aggregation. The
solution is exact and needs no iteration.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_list,
    count,
    lit,
    map_from_entries,
    struct,
    transform,
    zeroifnull,
)

from parcelstar.operators.relational import collect_at_most, create_small_dataframe
from parcelstar.reports.sellers import shipments
from parcelstar.session import materialize
from parcelstar.warehouse.star import with_customer

# Maximum dimension of the state-level linear system, which is solved in driver memory.
MAX_STATES = 4_096

_STATE_EFFECTS_SCHEMA = (
    "customer_state string, state_observations bigint, state_effect double"
)


def estimate_delay_effects(
    fact_orders: DataFrame,
    raw_order_items: DataFrame,
    dim_customers: DataFrame,
    penalty: float = 10.0,
) -> DataFrame:
    """Return seller and state effects as `kind`, `label`, `observations` and `effect_days`.

    The ridge `penalty` acts like that many average shipments added to every seller and state, so
    a few slow deliveries don't dominate the estimate for a low-volume seller.
    """
    if penalty <= 0:
        raise ValueError("The penalty must be positive, or the effects are not unique")
    orders = with_customer(fact_orders, dim_customers, "customer_state").select(
        "order_id", "customer_state", "actual_delivery_days"
    )
    seller_state_totals = materialize(
        shipments(orders.dropna(), raw_order_items)
        .groupBy("seller_id", "customer_state")
        .agg(
            count("*").alias("observations"),
            F.sum("actual_delivery_days").alias("days"),
        )
    )
    state_totals = seller_state_totals.groupBy("customer_state").agg(
        F.sum("observations").alias("observations"), F.sum("days").alias("days")
    )
    states = collect_at_most(state_totals, MAX_STATES, "customer states")
    total_observations = sum(state.observations for state in states)
    mean_days = sum(state.days for state in states) / max(total_observations, 1)
    seller_state_totals = seller_state_totals.withColumn(
        "excess", col("days") - mean_days * col("observations")
    )

    solution = (
        _solve_state_effects(seller_state_totals, states, mean_days, penalty)
        if states
        else []
    )
    state_effects = create_small_dataframe(
        seller_state_totals.sparkSession,
        [
            (state.customer_state, state.observations, effect)
            for state, effect in zip(states, solution)
        ],
        _STATE_EFFECTS_SCHEMA,
    )
    residual_sum = F.sum(col("excess") - col("observations") * col("state_effect"))
    seller_effects = (
        seller_state_totals.join(broadcast(state_effects), "customer_state")
        .groupBy(lit("seller").alias("kind"), col("seller_id").alias("label"))
        .agg(
            F.sum("observations").alias("observations"),
            (residual_sum / (F.sum("observations") + penalty)).alias("effect_days"),
        )
    )
    return seller_effects.union(state_effects.select(lit("state"), "*"))


def _solve_state_effects(
    seller_state_totals: DataFrame, states: list[Row], mean_days: float, penalty: float
) -> list[float]:
    """Solve the reduced linear system and return the state effects in the order of `states`."""
    state_names = [state.customer_state for state in states]
    seller_window = Window.partitionBy("seller_id")
    counts_by_state = map_from_entries(
        collect_list(struct("customer_state", "observations")).over(seller_window)
    )
    seller_stats = seller_state_totals.withColumns(
        {
            "by_state": counts_by_state,
            "seller_excess": F.sum("excess").over(seller_window),
            "share": col("observations")
            / (F.sum("observations").over(seller_window) + penalty),
        }
    )
    # Encode each seller's equation as its shipment count per state, then the right-hand side.
    counts = transform(lit(state_names), lambda name: zeroifnull(col("by_state")[name]))
    equation = array_to_vector(
        array_append(counts.cast("array<double>"), col("seller_excess"))
    )
    seller_contributions = dict(
        seller_stats.groupBy("customer_state")
        .agg(Summarizer.sum(equation, col("share")))
        .collect()
    )

    state_weights = np.diag([state.observations + penalty for state in states])
    state_residuals = [state.days - mean_days * state.observations for state in states]
    augmented_matrix = np.column_stack([state_weights, state_residuals])
    augmented_matrix -= np.array(
        [seller_contributions[name].toArray() for name in state_names]
    )
    return np.linalg.solve(augmented_matrix[:, :-1], augmented_matrix[:, -1]).tolist()
