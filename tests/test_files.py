"""Test text file I/O, published tables, and the jobs and CLI commands that use them."""

import gzip
import math
import random
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from linkloom import PublishedTable, RankSettings, RejectedLinesError, ingest_edge_files
from linkloom.cli import main
from linkloom.jobs.merge import load_lines_into_tiles
from linkloom.jobs.ranking import rank_edge_files, rank_lines
from linkloom.operators.changes import latest_states, to_link_states
from linkloom.operators.lines import (
    audit_files,
    drop_comments,
    deduplicate_edge_lines,
    number_files,
    parse_lines,
)
from linkloom.sources.edge_files import read_lines
from linkloom.sources.rank_files import read_rank_text, write_rank_text
from linkloom.sources.tables import SCHEMAS
from tests.brute_force import SmallGraph
from tests.odd_crawl import HIGHEST, LOWEST
from tests.support import collect_by_key, collect_sorted, table, temporary_settings

COMMENTED_EDGES = """// header comment
0,1,1.0
   // indented comment
\t// tabbed comment

0,2,3e0,ignored
 1, 2, 2.0\r
0,1,5.0"""

# Synthetic invalid lines for a four-node graph, mapped to their expected rejection reasons.
BAD_LINES = {
    "src,dst,weight": "malformed",
    "0,1": "malformed",
    "1.5,2,1": "malformed",
    "0,1,NaN": "bad_weight",
    "0,1,1 // note": "bad_weight",
    "-1,0,1": "unknown_node",
    "0,4,1": "unknown_node",
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.txt").write_text(COMMENTED_EDGES)
    return tmp_path / "in"


def ingest(spark, input_dir, strict=False):
    output_path = str(input_dir.parent / "edges")
    quarantine_path = str(input_dir.parent / "quarantine")
    return ingest_edge_files(
        spark, str(input_dir), output_path, quarantine_path, spark.range(4), strict
    )


def test_invalid_lines_are_tagged_with_rejection_reason(spark):
    parsed_df = parse_lines(
        table([(text,) for text in BAD_LINES], "line_text string"), spark.range(4)
    )
    assert collect_by_key(parsed_df.select("line_text", "status")) == BAD_LINES


def expected_edge(line: str) -> tuple | None:
    """Parse a line into (src, dst, weight) with Python's int and float, or return None if invalid."""
    fields = [
        field.strip("".join(map(chr, range(33)))) for field in line.split(",")[:3]
    ]
    if len(fields) < 3 or not set("".join(fields)) <= set("0123456789+-.eE"):
        return None
    try:
        src = int(fields[0])
        dst = int(fields[1])
        weight = float(fields[2])
    except ValueError:
        return None
    in_range = (
        LOWEST <= min(src, dst) and max(src, dst) <= HIGHEST and math.isfinite(weight)
    )
    return (src, dst, weight) if in_range else None


def test_fuzzed_lines_match_python_reference_parser():
    # Generate synthetic input by inserting random characters into valid lines.
    rng = random.Random(0)
    fuzz_tokens = [*"0019+-.eE, \t\r\x00\x1f\x7f\x85\xa0_dfx/\u0663", "9" * 18, "e400"]
    lines = set()
    for _ in range(20_000):
        characters = list(rng.choice(["12,3,4.5", "0,7,1e2,x"]))
        for _ in range(rng.randint(1, 3)):
            characters.insert(rng.randint(0, len(characters)), rng.choice(fuzz_tokens))
        lines.add("".join(characters))

    parsed_df = parse_lines(table([(line,) for line in lines], "line_text string"))
    actual = collect_by_key(parsed_df.filter("status = 'valid'").drop("status"))
    assert actual == {
        line: expected_edge(line) for line in lines if expected_edge(line)
    }
    assert 1000 < len(actual) < len(lines) / 2


def test_duplicate_edges_keep_last_line_of_last_file(spark, inbox):
    (inbox / "b 50%+.txt.gz").write_bytes(gzip.compress(b"1,2,7\n1,2,0\n"))
    assert collect_sorted(ingest(spark, inbox)) == [
        (0, 1, 5, "a.txt", 2),
        (0, 2, 3, "a.txt", 1),
        (1, 2, 0, "b 50%+.txt.gz", 3),
    ]


def test_same_file_name_in_different_directories_does_not_collide(spark, tmp_path):
    for dir_name, text in {
        "a #1": "0,1,1\n0,2,1\n",
        "b\u94fe%41?": "broken\n0,1,2\n",
    }.items():
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "edges.txt").write_text(text)
    audit_df = audit_files(read_lines(spark, f"{tmp_path}/*/edges.txt"), spark.range(3))
    assert collect_by_key(audit_df.select("file_name", "first_bad_line")) == {
        "a #1/edges.txt": None,
        "b\u94fe%41?/edges.txt": 1,
    }


def test_ingest_and_change_merges_plan_as_hash_aggregates(
    spark, inbox, monkeypatch, capsys
):
    monkeypatch.setattr("linkloom.jobs.ingest.publish", lambda df, _path: df.explain())
    ingest(spark, inbox)
    latest_states(
        to_link_states(table([(1, 2, 3)], SCHEMAS["edge_changes"]).checkpoint())
    ).explain()
    plans = capsys.readouterr().out
    assert plans.count("partial_max_by") == 4 and "Sort" not in plans


def test_line_order_is_preserved_across_file_splits(spark, inbox):
    (inbox / "a.txt").write_text("".join(f"{n % 4},0,{-n}\n" for n in range(1000)))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        edges = ingest(spark, inbox)
    assert collect_sorted(edges) == [
        (n % 4, 0, -n, "a.txt", 250) for n in range(996, 1000)
    ]


def test_invalid_lines_are_quarantined_and_raise_only_in_strict_mode(
    spark, inbox, tmp_path
):
    (inbox / "bad.txt").write_text("\n".join(BAD_LINES))
    with pytest.raises(RejectedLinesError, match="7 rejected lines"):
        ingest(spark, inbox, strict=True)
    assert not (tmp_path / "edges").exists()

    assert ingest(spark, inbox).count() == 3
    quarantined = collect_sorted(PublishedTable(spark, tmp_path / "quarantine").read())
    assert quarantined == sorted(("bad.txt", *line) for line in BAD_LINES.items())


def line_table(texts):
    return table(
        [(n, "a.txt", text) for n, text in enumerate(texts)], SCHEMAS["edge_lines"]
    )


def test_rank_lines_end_to_end(spark, tmp_path):
    lines = line_table([*COMMENTED_EDGES.split("\n"), *BAD_LINES])
    ranks = rank_lines(lines, 4, 0.5, max_steps=2, quarantine_path=str(tmp_path))
    reference_graph = SmallGraph(range(4), [(0, 1, 5), (0, 2, 3), (1, 2, 2)])
    assert collect_by_key(ranks) == pytest.approx(reference_graph.pagerank(2, 0.5))
    assert (
        collect_by_key(PublishedTable(spark, tmp_path).read().drop("file_name"))
        == BAD_LINES
    )
    with pytest.raises(RejectedLinesError):
        rank_lines(lines, 4, strict=True)
    with pytest.raises(ValueError, match="node_count"):
        rank_lines(lines, 0)


def test_load_lines_into_tiles_upserts_into_block_table(tmp_path):
    load_lines_into_tiles(line_table(["0,1,5", "1,1,6", "9,9,7"]), 2, tmp_path)
    updates_df = line_table(["0,1,3", "0,1,0", f"{HIGHEST},0,1", "-1,0,1"])
    expected = [
        (0, 0, [(0, 1, 0), (1, 1, 6)]),
        (4, 4, [(1, 1, 7)]),
        (HIGHEST // 2, 0, [(1, 0, 1)]),
    ]
    assert collect_sorted(load_lines_into_tiles(updates_df, 2, tmp_path)) == expected
    assert collect_sorted(load_lines_into_tiles(updates_df, 2, tmp_path)) == expected
    with pytest.raises(RejectedLinesError):
        load_lines_into_tiles(updates_df, 2, tmp_path, strict=True)
    with pytest.raises(ValueError, match="block size 2"):
        load_lines_into_tiles(updates_df, 3, tmp_path)


def test_rank_text_round_trip_preserves_precision(spark, tmp_path):
    ranks = {LOWEST: 0.1 + 0.2, 0: 5e-324, 1: -1 / 3, 2: 1e21}
    write_rank_text(table(ranks.items(), "id bigint, rank double"), tmp_path)
    assert collect_by_key(read_rank_text(spark, tmp_path)) == ranks


def test_rank_edge_files_overwrites_output_and_ignores_stale_checkpoint(
    spark, inbox, tmp_path
):
    def run_job():
        paths = (str(inbox), str(tmp_path / "ranks"), str(tmp_path / "checkpoint"))
        return collect_by_key(rank_edge_files(spark, *paths, 4, RankSettings.fixed(3)))

    reference_graph = SmallGraph(range(4), [(0, 1, 5), (0, 2, 3), (1, 2, 2)])
    assert run_job() == pytest.approx(reference_graph.pagerank(3))
    (inbox / "a.txt").write_text("3,0,1")
    assert run_job() == pytest.approx(SmallGraph(range(4), [(3, 0)]).pagerank(3))


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    published = PublishedTable(spark, tmp_path)
    published.publish(spark.range(3))
    with pytest.raises(PySparkException):
        published.publish(spark.range(9).filter(assert_true(col("id") < 8).isNull()))
    assert published.read().count() == 3
    assert published.publish(spark.range(5)).count() == 5


def test_writer_deletes_only_its_own_superseded_versions(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not part of the table")
    PublishedTable(spark, tmp_path).publish(spark.range(1))
    writer = PublishedTable(spark, tmp_path)
    for size in (2, 3, 4):
        writer.publish(spark.range(size))
    writer.discard_superseded()
    names = sorted(path.name for path in tmp_path.iterdir())
    assert names == ["notes.txt", "v000000001", "v000000003", "v000000004"]
    assert writer.superseded_paths() == [
        f"{tmp_path}/v000000001",
        f"{tmp_path}/v000000003",
    ]


def test_rank_command_prints_output_path(inbox, tmp_path, capsys):
    paths = [
        str(inbox / "a.txt"),
        str(tmp_path / "out"),
        "--checkpoint",
        str(tmp_path / "state"),
    ]
    assert main(["rank", *paths, "--node-count", "4", "--damping", "0"]) == 0
    part_files = Path(capsys.readouterr().out.strip()).glob("part-*")
    lines = sorted(
        line for part_file in part_files for line in part_file.read_text().splitlines()
    )
    assert lines == [f"({node},0.25)" for node in range(4)]

    assert main(["rank", *paths, "--node-count", "0"]) == 2
    assert main(["rank", *paths, "--node-count", "4", "--damping", "1.5"]) == 2


def test_ingest_command_reads_nodes_from_table(spark, inbox, tmp_path, capsys):
    spark.range(2).write.parquet(str(tmp_path / "nodes"))
    command = [
        "ingest",
        str(inbox),
        str(tmp_path / "edges"),
        "--nodes",
        str(tmp_path / "nodes"),
    ]
    command += ["--quarantine", str(tmp_path / "quarantine")]
    assert main([*command, "--strict"]) == 2
    assert main(command) == 0
    assert collect_sorted(spark.read.parquet(capsys.readouterr().out.strip())) == [
        (0, 1, 5, "a.txt", 2)
    ]


def test_audit_command_fails_on_rejected_lines(spark, inbox, tmp_path):
    command = ["audit", str(inbox), str(tmp_path / "report"), "--node-count"]
    assert main([*command, "3"]) == 0
    assert main([*command, "2"]) == 1
    assert PublishedTable(spark, tmp_path / "report").read().first().first_bad_line == 6


def test_query_command_writes_all_tables_to_output_directory(
    odd_crawl, tmp_path, capsys
):
    assert main(["query", "vector_set", odd_crawl, str(tmp_path)]) == 0
    assert {path.name for path in tmp_path.iterdir()} == {"result", "vector"}
    assert main(["list"]) == 0
    assert "pagerank_file_job" in capsys.readouterr().out


def test_only_lines_starting_with_double_slash_are_comments():
    comments = [
        "//",
        "// note",
        "///1,2,3",
        "  //indented",
        "\t\r\x00//after control characters",
    ]
    non_comments = ["1,2,3 // note", "/ /", "/", "#", "\xa0//", "1\n//", "", " ", None]
    lines = table(
        enumerate(comments + non_comments), "line_id bigint, line_text string"
    )
    assert [text for _, text in collect_sorted(drop_comments(lines))] == non_comments


@pytest.mark.parametrize("listed_files", [100, 2])
def test_edge_deduplication_keeps_last_line_without_sorting(
    monkeypatch, capsys, listed_files
):
    monkeypatch.setattr("linkloom.operators.lines._MAX_LISTED_FILES", listed_files)
    rows = [
        (0, 1, 1.0, "b", LOWEST),
        (0, 1, 2.0, "a", HIGHEST),
        (0, 2, 3.0, "\U0001f517", 1),
        (0, 2, 4.0, "\uff5e", 2),
        (0, 3, 5.0, "B", -1),
        (0, 3, 6.0, "B", -2),
        (0, 3, 7.0, None, 9),
    ]
    valid_df = table(
        rows, "src bigint, dst bigint, weight double, file_name string, line_id bigint"
    )
    edges = deduplicate_edge_lines(valid_df, number_files(valid_df))
    assert collect_sorted(edges) == [(0, 1, 1), (0, 2, 3), (0, 3, 5)]
    edges.explain()
    assert "Sort" not in capsys.readouterr().out
