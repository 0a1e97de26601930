"""Exact rank correlation (Kendall's tau-b), computed without enumerating pairs of items.

With the items sorted by x, a pair is discordant if the earlier item has the higher y. The y scores
are dense-ranked, and each discordant pair is counted at the first hexadecimal digit in which its
two ranks differ: among the items that share all higher digits, running totals give the number of
earlier items with a greater digit. A billion distinct scores require eight rows per item.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    get,
    inline,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from linkloom.functions.numeric import is_finite, or_zero
from linkloom.operators.consensus import as_rankings
from linkloom.plans.ordering import running_totals
from linkloom.plans.scratch import leaves_only_its_result, materialize
from linkloom.plans.skew import lookup_join

_DIGIT_BITS = 4
_HIGHEST_DIGIT = (1 << _DIGIT_BITS) - 1


@leaves_only_its_result
def kendall_tau(rows: DataFrame, x: str, y: str, by: Sequence[str] = ()) -> DataFrame:
    """Return ``tau`` and the ``items``, ``concordant`` and ``discordant`` counts per ``by`` group.

    Each row is one item. Rows with a null in ``by`` or a non-finite score are ignored. A pair tied
    in either score is neither concordant nor discordant. ``tau`` is null if either score is
    constant. A pair count that overflows bigint is null, which does not affect ``tau``.
    """
    finite_rows = rows.filter(
        is_finite(col(x).cast("double")) & is_finite(col(y).cast("double"))
    )
    scores = finite_rows.select(*by, col(x).alias("_x"), col(y).alias("_y")).dropna()
    points = materialize(
        scores.groupBy(*scores.columns).agg(F.count("*").alias("_items"))
    )
    x_counts, y_counts = (
        points.groupBy(*by, s).agg(F.sum("_items").alias("_items"))
        for s in ("_x", "_y")
    )
    y_counts = materialize(y_counts)
    y_ranks = materialize(
        running_totals(y_counts, ["_y"], {"_number": lit(1)}, by).drop("_items")
    )
    max_rank = y_ranks.agg(F.max("_number")).first()[0] or 1

    squared_count = _multiply_by_item_count(col("_items"))
    partial_counts = [
        points.select(
            *by, col("_items").alias("items"), squared_count.alias("tied_in_both")
        ),
        x_counts.select(*by, squared_count.alias("tied_in_x")),
        y_counts.select(*by, squared_count.alias("tied_in_y")),
        _count_discordant_pairs(
            lookup_join(points, y_ranks, [*by, "_y"]), by, max_rank
        ),
    ]
    counts = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), partial_counts
    )
    sums = (
        or_zero(F.sum(name)).alias(name) for name in counts.columns if name not in by
    )
    return counts.groupBy(*by).agg(*sums).select(*by, "items", *_pair_statistics())


def pairwise_agreement(vectors: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``kendall_tau`` for each pair of named ``(id, value)`` vectors over their shared ids.

    Intended for a small number of vectors. Their names appear in ``ranking_a`` and ``ranking_b``,
    in input order. A pair with no shared ids produces no row. Null ids and non-finite values are
    ignored, and duplicate ids within a vector resolve to the maximum value.
    """
    if len(vectors) < 2:
        raise ValueError(f"agreement needs two or more vectors, got {list(vectors)}")
    entries = as_rankings(vectors.values()).filter(
        col("id").isNotNull() & is_finite("score")
    )
    scores = (
        F.max(when(col("ranking") == n, col("score"))) for n in range(len(vectors))
    )
    scores_by_id = entries.groupBy("id").agg(array(*scores).alias("scores"))
    comparisons = (
        struct(
            lit(a).alias("ranking_a"),
            lit(b).alias("ranking_b"),
            col("scores")[i].alias("x"),
            col("scores")[j].alias("y"),
        )
        for (i, a), (j, b) in combinations(enumerate(vectors), 2)
    )
    score_pairs = scores_by_id.select(inline(array(*comparisons)))
    return kendall_tau(score_pairs, "x", "y", ["ranking_a", "ranking_b"])


def _multiply_by_item_count(count: Column) -> Column:
    return count.cast("decimal(19)") * col("_items").cast("decimal(18)")


def _count_discordant_pairs(
    points: DataFrame, by: Sequence[str], max_rank: int
) -> DataFrame:
    """Count each point's ``discordant`` pairs with earlier points, per digit of ``_number``."""
    shifts = lit(list(range(0, max_rank.bit_length(), _DIGIT_BITS)))
    digits = materialize(points.drop("_y")).withColumn("_shift", explode(shifts))
    digits = digits.selectExpr(
        "*",
        f"shiftright(_number, _shift + {_DIGIT_BITS}) AS _higher",
        f"int(shiftright(_number, _shift) & {_HIGHEST_DIGIT}) AS _digit",
    )
    counts_above = {
        f"_above_{n}": expr(f"IF(_digit > {n}, _items, 0)")
        for n in range(_HIGHEST_DIGIT)
    }
    cumulative = running_totals(
        digits, ["_x", "_number"], counts_above, [*by, "_shift", "_higher"]
    )
    greater_count = or_zero(get(array(*counts_above), col("_digit")))
    return cumulative.select(
        *by, _multiply_by_item_count(greater_count).alias("discordant")
    )


def _pair_statistics() -> list[Column]:
    """Build the ``concordant``, ``discordant`` and ``tau`` columns from the aggregated counts.

    The tie counts are over ordered pairs and include each item paired with itself.
    """
    ordered_pairs = col("items").cast("decimal(19)") * col("items").cast("decimal(18)")
    untied_in_x = ordered_pairs - col("tied_in_x")
    untied_in_y = ordered_pairs - col("tied_in_y")
    untied = (untied_in_x - col("tied_in_y") + col("tied_in_both")) / 2
    concordant = untied - col("discordant")
    discordant = col("discordant")
    denominator = sqrt(untied_in_x.cast("double") * untied_in_y.cast("double")) / 2
    return [
        concordant.try_cast("bigint").alias("concordant"),
        discordant.try_cast("bigint").alias("discordant"),
        try_divide((concordant - discordant).cast("double"), denominator).alias("tau"),
    ]
