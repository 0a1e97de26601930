"""Tests for checkpoint directory cleanup."""

import pytest

from linkloom.cli import main
from linkloom.operators.components import weak_components
from linkloom.plans.scratch import checkpoint_root, intermediates, materialize
from linkloom.sources.files import Folder
from linkloom.sources.published import PublishedTable
from tests.support import collect_by_key, edge_table, node_table


@pytest.fixture
def left_behind(spark):
    """Return a function that counts new checkpoint directory entries since the test started."""
    root = Folder(spark, checkpoint_root(spark))
    entries_before = set(root.names())
    return lambda: len(set(root.names()) - entries_before)


def test_operator_removes_intermediate_checkpoints(left_behind):
    components = weak_components(nodes=node_table(range(3)), edges=edge_table([(0, 1)]))
    assert left_behind() == 1 and collect_by_key(components) == {
        0: (0, 2),
        1: (0, 2),
        2: (2, 1),
    }


def test_intermediates_scope_removes_only_its_own_checkpoints_on_failure(
    spark, left_behind
):
    existing_df = materialize(spark.range(3))
    with pytest.raises(ZeroDivisionError), intermediates():
        assert weak_components(edge_table([(0, 1)]), existing_df).count() == 3
        raise ZeroDivisionError
    assert left_behind() == 1 and existing_df.count() == 3


def test_cli_command_removes_all_its_checkpoints(
    spark, odd_crawl, tmp_path, left_behind
):
    assert main(["query", "edge_file_audit", odd_crawl, str(tmp_path)]) == 0
    assert (
        left_behind() == 0
        and PublishedTable(spark, tmp_path / "result").read().count() > 0
    )
