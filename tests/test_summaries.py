"""Tests for set overlap and cube aggregations."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from linkloom.operators.cube import Cube, link_cube
from linkloom.operators.overlap import SetSketches, exact_overlap, union_with_set_name
from linkloom.queries.comparisons import CRAWL_OVERLAP_SQL, crawl_overlap_approx
from tests.support import (
    assert_same_rows,
    collect_by_key,
    collect_sorted,
    run_sql,
    table,
    temporary_settings,
)


def test_approx_overlap_is_exact_for_small_sites(spark, odd_crawl):
    exact = run_sql(CRAWL_OVERLAP_SQL, odd_crawl)
    assert_same_rows(crawl_overlap_approx(spark, odd_crawl).toArrow(), exact)


def test_large_set_sketches_stay_within_error_and_size_bounds(spark):
    def make_set(start, end, step):
        return spark.range(start, end, step).selectExpr(
            "id", "IF(id % 7 < 5, 0, id % 7) AS part"
        )

    a = make_set(0, 400_000, 1)
    b = make_set(100_000, 900_000, 2)
    c = make_set(0, 600_000, 3)
    df = union_with_set_name({"a": a.union(a), "b": b, "c": c.filter("part != 6")})
    set_names = ["a", "b", "c"]
    exact = collect_by_key(exact_overlap(df, set_names, ["part"], ["id"]))
    hot_dfs = [set_df.filter("part = 0") for set_df in (a, b, c)]
    assert exact[0][1] == hot_dfs[0].intersect(hot_dfs[1]).intersect(hot_dfs[2]).count()
    assert exact[0][2] == hot_dfs[0].subtract(hot_dfs[1]).subtract(hot_dfs[2]).count()

    subsets = (df.filter(condition) for condition in ("id < 300000", "id > 200000"))
    first, second = (
        SetSketches.of(subset, set_names, ["part"], ["id"]) for subset in subsets
    )
    sketches = first.merged(second)
    for part, estimates in collect_by_key(sketches.overlap()).items():
        assert estimates == pytest.approx(exact[part], abs=0.04 * exact[part][0])
    totals = [sum(column) for column in zip(*exact.values())]
    assert list(sketches.merged(by=[]).overlap().first()) == pytest.approx(
        totals, abs=30_000
    )
    assert (
        sketches.table.agg(F.max(length("a"))).first()[0] < 20 * 2**sketches.precision
    )


def test_sketches_require_at_least_two_sets(spark):
    with pytest.raises(ValueError, match="two or more"):
        SetSketches.of(union_with_set_name({"a": spark.range(1)}), ["a"], [], ["id"])


def test_cube_distinguishes_null_values_from_subtotals(spark, tmp_path, capsys):
    month = datetime(2025, 3, 1, tzinfo=timezone.utc)
    edges = [
        (1, 2, -2.0, month),
        (1, 3, 1.0, None),
        (3, 3, 4.0, month),
        (2, 99, 8.0, month),
    ]
    edges = table(edges, "src bigint, dst bigint, weight double, seen_at timestamp")
    nodes = table([(1, 5), (2, 5), (3, None)], "id bigint, site_id bigint")
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}
    ):
        cube = link_cube(edges, nodes)
        cube.cells.explain()
        cube.store(tmp_path)
    assert capsys.readouterr().out.count("Expand") == 1

    loaded_cube = Cube.load(spark, tmp_path)
    assert collect_by_key(
        loaded_cube.cells.groupBy("level").sum("links")
    ) == dict.fromkeys(range(8), 3)
    for file in tmp_path.glob("*/level=0/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert collect_sorted(loaded_cube.by()) == [(3, 2, 7)]
    assert collect_sorted(loaded_cube.by("src_site")) == [(5, 2, 1, 3), (None, 1, 1, 4)]
    assert collect_sorted(loaded_cube.by("month_start")) == [
        (date(2025, 3, 1), 2, 2, 6),
        (None, 1, 1, 1),
    ]
    with pytest.raises(ValueError, match="no dimensions"):
        loaded_cube.by("year")


def test_cube_with_custom_grouping_sets_and_empty_input():
    df = table([(1, 2), (1, 3)], "a int, b int")
    aggregations = [count("*")]
    cube = Cube.of(df, ["a", "b"], aggregations, groupings=[["b"], []])
    assert collect_sorted(cube.cells) == [
        (2, None, 2, 1),
        (2, None, 3, 1),
        (3, None, None, 2),
    ]
    assert (
        collect_sorted(Cube.of(df.filter("a = 0"), ["a", "b"], aggregations).cells)
        == []
    )
