"""Aggregate per-task links into link counts and connected components without materializing pairs.

Exact duplicates are represented by the row with the lowest id. Each task reduces its links to one
row per representative, holding the number of linked rows and the root of its local component.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from linkloom.functions.numeric import or_zero
from linkloom.operators.components import weak_components
from linkloom.plans.scratch import Scratch, materialize
from linkloom.plans.skew import lookup_join

TALLY_SCHEMA = "id bigint, links bigint, root bigint"


class LocalComponents:
    """Union-find over a task's rows. ``roots`` maps each row to the first row of its component."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        roots = self.roots
        while (unmerged := roots[left] != roots[right]).any():
            left = roots[left[unmerged]]
            right = roots[right[unmerged]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := roots[roots]) != roots).any():
                roots[:] = grandparents

    def linked_rows(self) -> np.ndarray:
        """Return the indices of rows in components with more than one member."""
        return np.flatnonzero(np.bincount(self.roots)[self.roots] > 1)


class LinkAccumulator:
    """Accumulates links between ``(id, copies)`` rows. Add each link only once across all tasks."""

    def __init__(self, rows: pa.RecordBatch | pa.Table):
        self._ids = rows["id"].to_numpy()
        self._copies = rows["copies"].to_numpy()
        self._links = np.zeros(len(rows), np.int64)
        self._groups = LocalComponents(len(rows))

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        self._groups.join(left, right)

    def rows(self) -> pa.RecordBatch:
        """Return the linked rows, with the minimum id of their local component as ``root``."""
        min_ids = self._ids.copy()
        linked = self._groups.linked_rows()
        np.minimum.at(min_ids, self._groups.roots, self._ids)
        roots = min_ids[self._groups.roots[linked]]
        columns = {"id": self._ids[linked], "links": self._links[linked], "root": roots}
        return pa.record_batch(columns)


def select_representatives(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate on non-null ``key``, returning ``(key, id, copies)`` with the minimum id."""
    by_key = rows.filter(col(key).isNotNull()).groupBy(key)
    return by_key.agg(F.min("id").alias("id"), count("*").alias("copies"))


def assign_link_groups(
    rows: DataFrame, representatives: DataFrame, key: str, tallies: DataFrame
) -> DataFrame:
    """Return ``(id, n_links, group)`` for all ``rows``, given their representatives' tallies.

    ``group`` is the minimum id in the row's connected component. Exact duplicates are linked to
    each other, and rows with a null key have no links. The result is materialized, so the inputs
    can be released.
    """
    with Scratch(rows.sparkSession) as scratch:
        merged = tallies.groupBy("id", "root").agg(F.sum("links").alias("links"))
        merged = scratch.table("tallies", merged)
        link_counts = scratch.table(
            "linked", merged.groupBy("id").agg(F.sum("links").alias("links"))
        )
        edges = merged.filter("id != root").selectExpr("id AS src", "root AS dst")
        components = weak_components(edges, link_counts.select("id")).join(
            link_counts, "id"
        )
        key_groups = (
            representatives.join(components, "id", "left")
            .select(
                key,
                (col("copies") - 1 + or_zero("links")).alias("n_links"),
                coalesce("component", "id").alias("group"),
            )
            .filter("n_links > 0")
        )
        members = lookup_join(
            rows.select("id", key), scratch.table("grouped", key_groups), [key], "left"
        )
        return materialize(
            members.select(
                "id",
                or_zero("n_links").alias("n_links"),
                coalesce("group", "id").alias("group"),
            )
        )
