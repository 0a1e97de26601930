"""Validate and apply link change feeds ``(change_id, src, dst, op, weight, changed_at)``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    max_by,
    struct,
    try_add,
    unix_micros,
    when,
)

from linkloom.functions.numeric import MICROS_PER_SECOND, is_finite, order_key
from linkloom.plans.ordering import running_totals, with_next
from linkloom.plans.scratch import materialize


def get_invalid_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that fail validation, each with its rejection ``reason``."""
    return feed.withColumn("reason", _rejection_reason()).filter(
        col("reason").isNotNull()
    )


def get_valid_changes(feed: DataFrame) -> DataFrame:
    """Return the changes that pass validation.

    A valid change has both endpoints and a timestamp, and deletes the link or sets a finite weight.
    """
    return feed.filter(_rejection_reason().isNull())


def is_late(seconds: int) -> Column:
    """Return whether ``logged_at`` is more than ``seconds`` after ``changed_at``.

    Lateness depends only on the row itself, not on processing time.
    """
    deadline = try_add(unix_micros("changed_at"), lit(seconds * MICROS_PER_SECOND))
    return coalesce(unix_micros("logged_at") > deadline, lit(False))


def to_link_states(feed: DataFrame) -> DataFrame:
    """What each usable change makes of its link: ``(src, dst, weight, changed_at, change_id)``.

    A deleted link has a null weight.
    """
    weight = when(col("op") == "set", col("weight")).alias("weight")
    return get_valid_changes(feed).select(
        "src", "dst", weight, "changed_at", "change_id"
    )


def latest_states(states: DataFrame) -> DataFrame:
    """Return each link's latest state by event time and change id, regardless of arrival order."""
    sort_key = order_key(unix_micros("changed_at"), "change_id").alias("order")
    latest_values = (
        max_by(name, "order").alias(name)
        for name in ("weight", "changed_at", "change_id")
    )
    return states.select("*", sort_key).groupBy("src", "dst").agg(*latest_values)


def apply_link_states(edges: DataFrame, latest: DataFrame) -> DataFrame:
    """Upsert the latest link states into ``edges``, deleting links whose new weight is null."""
    unchanged = edges.join(latest, ["src", "dst"], "left_anti").select(
        "src", "dst", "weight"
    )
    return unchanged.unionByName(
        latest.select("src", "dst", "weight").dropna(subset="weight")
    )


def build_link_history(edges: DataFrame, feed: DataFrame) -> DataFrame:
    """Build the SCD Type 2 link history ``(src, dst, version, weight, valid_from, valid_to)``.

    Each row is a period in which a link's weight was constant. ``edges`` is the snapshot before all
    changes, so its periods have a null ``valid_from``; current periods have a null ``valid_to``.
    If a link has several changes with the same timestamp, the highest ``change_id`` is used.
    """
    link_keys = ["src", "dst"]
    state_cols = ["changed_at", "weight"]
    states = to_link_states(feed)
    # Every link gets an initial row with a null timestamp, which has a weight if it is in `edges`.
    initial_states = edges.withColumn("change_id", lit(1)).unionByName(
        states.select(*link_keys, lit(0).alias("change_id")), allowMissingColumns=True
    )
    deduplicated = materialize(
        states.unionByName(initial_states, allowMissingColumns=True)
        .groupBy(*link_keys, "changed_at")
        .agg(max_by("weight", "change_id").alias("weight"))
    )
    initial_state = when(col("changed_at").isNull(), struct(*state_cols))
    transition = when(~col("next.weight").eqNullSafe(col("weight")), col("next"))
    transitions = with_next(deduplicated, state_cols, link_keys).select(
        *link_keys, inline(array_compact(array(initial_state, transition)))
    )
    periods = with_next(materialize(transitions), ["changed_at"], link_keys).dropna(
        subset="weight"
    )
    versioned = running_totals(
        materialize(periods), ["changed_at"], {"version": lit(1)}, link_keys
    )
    return versioned.selectExpr(
        *link_keys,
        "int(version) AS version",
        "weight",
        "changed_at AS valid_from",
        "next.changed_at AS valid_to",
    )


def _rejection_reason() -> Column:
    op = col("op")
    return (
        when(col("src").isNull() | col("dst").isNull(), "missing_node")
        .when(col("changed_at").isNull(), "missing_time")
        .when((op == "delete") | ((op == "set") & is_finite("weight")), None)
        .when(op == "set", "bad_weight")
        .otherwise("unknown_op")
    )
