"""Compute the overlap of several sets per group, either exactly or with Theta sketches.

Both methods count the members of the union (``in_any``), of the intersection (``in_all``), and
those exclusive to each set (``only_<name>``).
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    lit,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    when,
    xxhash64,
)

SET = "set_name"


def union_with_set_name(sets: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames with the same columns, adding each one's name as ``SET``."""
    tagged_dfs = (df.withColumn(SET, lit(name)) for name, df in sets.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


@dataclass(frozen=True)
class SetSketches:
    """Theta sketches per group: ``table`` has the ``by`` columns and a sketch per set in ``names``.

    A sketch retains roughly the lowest ``2 ** precision`` hashes of its set, so it is exact up to
    that size. For larger sets, each ``overlap`` estimate has a standard error of at most about
    ``in_any / sqrt(2 ** precision)``. Sketches are aggregated map-side, so even a very large group
    shuffles only one bounded sketch per task and set. The table can be stored and merged later.
    See Dasgupta et al., "A Framework for Estimating Stream Expression Cardinalities", ICDT 2016.
    """

    table: DataFrame
    by: Sequence[str]
    names: Sequence[str]
    precision: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        set_names: Sequence[str],
        by: Sequence[str],
        member_cols: Sequence[str],
        precision: int = 13,
    ) -> "SetSketches":
        """Build sketches from the output of ``union_with_set_name``.

        ``member_cols`` identify a set member and must not contain nulls.
        """
        _validate_set_names(set_names)
        hashed_df = df.select(*by, SET, xxhash64(*member_cols).alias("_hash"))
        sketches = (
            theta_sketch_agg(when(col(SET) == name, col("_hash")), precision).alias(
                name
            )
            for name in set_names
        )
        return cls(hashed_df.groupBy(*by).agg(*sketches), by, set_names, precision)

    def merged(
        self, *others: "SetSketches", by: Sequence[str] | None = None
    ) -> "SetSketches":
        """Merge with other sketches, optionally rolling up to a subset of the ``by`` columns."""
        by = self.by if by is None else by
        combined_df = reduce(
            DataFrame.unionByName, (other.table for other in others), self.table
        )
        unions = (
            theta_union_agg(name, self.precision).alias(name) for name in self.names
        )
        return SetSketches(
            combined_df.groupBy(*by).agg(*unions), by, self.names, self.precision
        )

    def overlap(self) -> DataFrame:
        """Estimate the overlap counts for each group."""
        intersection = reduce(theta_intersection, self.names)
        sketches = {"in_any": self._union(self.names), "in_all": intersection}
        for name in self.names:
            others_union = self._union([other for other in self.names if other != name])
            sketches[f"only_{name}"] = theta_difference(name, others_union)
        estimates = (
            theta_sketch_estimate(sketch).alias(name)
            for name, sketch in sketches.items()
        )
        return self.table.select(*self.by, *estimates)

    def _union(self, set_names: Sequence[str]) -> Column:
        return reduce(
            lambda a, b: theta_union(a, b, self.precision), map(col, set_names)
        )


def compute_memberships(
    df: DataFrame, set_names: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Return each distinct key with an ``in_<name>`` flag per set, using a single shuffle.

    ``df`` is the output of ``union_with_set_name``.
    """
    flags = (bool_or(col(SET) == name).alias(f"in_{name}") for name in set_names)
    return df.filter(col(SET).isin(*set_names)).groupBy(*keys).agg(*flags)


def exact_overlap(
    df: DataFrame,
    set_names: Sequence[str],
    by: Sequence[str],
    member_cols: Sequence[str],
) -> DataFrame:
    """Compute the exact counts that ``SetSketches.overlap`` estimates. Shuffles every member."""
    _validate_set_names(set_names)
    set_count = sum(col(f"in_{name}").cast("int") for name in set_names)
    exclusive_counts = (
        count_if(col(f"in_{n}") & (set_count == 1)).alias(f"only_{n}")
        for n in set_names
    )
    intersection_count = count_if(set_count == len(set_names)).alias("in_all")
    grouped = compute_memberships(df, set_names, [*by, *member_cols]).groupBy(*by)
    return grouped.agg(
        count("*").alias("in_any"), intersection_count, *exclusive_counts
    )


def _validate_set_names(set_names: Sequence[str]) -> None:
    if len(set(set_names)) != len(set_names) or len(set_names) < 2:
        raise ValueError(
            f"an overlap needs two or more sets of different names, got {set_names}"
        )
