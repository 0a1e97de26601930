"""Refresh a published consensus ranking as its input rankings change."""

from pyspark.sql import DataFrame

from linkloom.operators.consensus import plackett_luce
from linkloom.plans.scratch import intermediates
from linkloom.sources.published import PublishedTable


def refresh_consensus_ranking(
    rankings: DataFrame,
    items: DataFrame,
    path: str,
    weights: DataFrame | None = None,
    max_error: float = 1e-3,
) -> DataFrame:
    """Fit ``plackett_luce``, then publish and return ``(id, lists, strength, position)``.

    The fit is warm-started from the strengths last published at ``path``, if any. This saves
    iterations when little has changed, and the result is within ``max_error`` either way. The
    manifest records the number of ``iterations`` and the guaranteed ``error_bound``.
    """
    table = PublishedTable(items.sparkSession, path)
    warm_start = table.read() if table.manifest() else None
    with intermediates():
        fit = plackett_luce(
            rankings, items, max_error, weights=weights, start=warm_start
        )
        table.publish(
            fit.ranked(), iterations=fit.iterations, error_bound=fit.error_bound
        )
    return table.read()
