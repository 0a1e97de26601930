"""Tests for reading and writing Matrix Market files. All corrupt inputs are synthetic."""

import gzip
import math
import random
from pathlib import Path

import pytest

from linkloom.sources.matrix_market import (
    MatrixMarketError,
    read_matrix_market,
    write_matrix_market,
)
from linkloom.sources.published import PublishedTable
from tests.odd_crawl import HIGHEST
from tests.support import edge_table, collect_sorted, temporary_settings

BANNER = "%%MatrixMarket matrix coordinate real general"


def test_round_trip_writes_valid_part_files(spark, tmp_path):
    rng = random.Random(0)
    path = tmp_path / "matrix"
    quarantine = tmp_path / "quarantine"
    edges = [
        (11, n, rng.gauss(0, 1) * 10.0 ** rng.randint(-300, 300)) for n in range(300)
    ]
    edges += [(n, 7, n / 8) for n in range(12, 200)] + [
        (0, 0, 0.0),
        (HIGHEST - 1, 3, 5e-324),
    ]
    invalid_edges = [(-1, 0, 1.0), (0, 5, math.inf), (1, HIGHEST, 1.0), (None, 0, 1.0)]
    with temporary_settings(spark, {"spark.sql.files.maxRecordsPerFile": "10"}):
        output_dir = write_matrix_market(
            edge_table(edges + invalid_edges), path, quarantine, 100
        )
    reasons = [
        row[-1] for row in collect_sorted(PublishedTable(spark, quarantine).read())
    ]
    assert reasons == ["bad_index", "bad_weight", "bad_index", "bad_index"]

    files = list(Path(output_dir).glob("*/*/*.txt"))
    for banner, size, *lines in (file.read_text().splitlines() for file in files):
        assert (banner, size) == (BANNER, f"{HIGHEST} {HIGHEST} {len(lines)}") and len(
            lines
        ) < 200
    matrix = read_matrix_market(spark, path)
    assert (len(files), matrix.n_rows, matrix.entries) == (5, HIGHEST, len(edges))
    assert collect_sorted(matrix.edges()) == sorted(edges)

    for file in Path(output_dir).glob("*/last_row=12/*.txt"):
        file.write_text("made unreadable for the test")
    assert collect_sorted(read_matrix_market(spark, path, rows=(41, 41)).edges()) == [
        (40, 7, 5)
    ]

    write_matrix_market(edge_table([]), path, quarantine)
    empty_matrix = read_matrix_market(spark, path)
    assert (empty_matrix.cells.count(), empty_matrix.n_rows, empty_matrix.entries) == (
        0,
        0,
        0,
    )


def test_single_file_is_split_across_tasks(spark, tmp_path):
    cells = [(n % 40 + 1, n // 40 + 1, n / 4) for n in range(400)]
    lines = [BANNER, *["% a long preamble"] * 200, "", " 40\t10  400 "]
    lines += [
        f"{row} {column}\t{weight}" + "\r\n%" * (row == 9)
        for row, column, weight in cells
    ]
    (tmp_path / "m.mtx").write_text("\r\n".join(lines))
    with temporary_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        matrix = read_matrix_market(spark, tmp_path / "m.mtx")
    assert len(matrix.cells.inputFiles()) > 5
    assert (collect_sorted(matrix.cells), matrix.n_rows, matrix.n_columns) == (
        sorted(cells),
        40,
        10,
    )


def test_reads_pattern_symmetric_and_skew_symmetric_files(spark, tmp_path):
    prefix = "%%MatrixMarket MATRIX Coordinate"
    (tmp_path / "a.mtx").write_text(f"{prefix} pattern symmetric\n4 4 2\n1 1\n2 1\n")
    skew_symmetric = f"{prefix} integer skew-symmetric\n4 4 1\n4 3 -7\n"
    (tmp_path / "b.mtx.gz").write_bytes(gzip.compress(skew_symmetric.encode()))
    expected = [(1, 1, 1), (1, 2, 1), (2, 1, 1), (3, 4, 7), (4, 3, -7)]
    assert collect_sorted(read_matrix_market(spark, tmp_path).cells) == expected


@pytest.mark.parametrize(
    "message, texts",
    [
        (
            "bad banner",
            ["2 2 0", f"%\n{BANNER}\n2 2 0", BANNER.replace("real", "complex")],
        ),
        (
            "no valid size line",
            [f"{BANNER}\n{line}" for line in ("", "2 2", "2 2 0.0", "2 -2 0")],
        ),
        (
            "1 malformed",
            [
                f"{BANNER}\n2 2 1\n{line}"
                for line in (
                    "1 1",
                    "1 1 1 1",
                    "1.0 1 1",
                    "1 1 NaN",
                    "1 1 1e999",
                    f"1 {2**63} 1",
                )
            ],
        ),
        (
            "out of range",
            [f"{BANNER}\n2 2 1\n{line}" for line in ("0 1 1", "1 3 1", "-1 1 1")],
        ),
        ("entries but has", [f"{BANNER}\n2 2 1", f"{BANNER}\n2 2 1\n1 1 1\n2 2 1"]),
    ],
    ids=range(5),
)
def test_rejects_malformed_files(spark, tmp_path, message, texts):
    for index, text in enumerate([f"{BANNER}\n2 2 1\n2 2 1", *texts]):
        (tmp_path / f"{index}.mtx").write_text(text)
    with pytest.raises(
        MatrixMarketError, match=f"{len(texts)} of {len(texts) + 1} .*{message}"
    ):
        read_matrix_market(spark, tmp_path)


@pytest.mark.parametrize(
    "other, message", [("", "empty file"), (f"{BANNER}\n3 2 0", "shapes")]
)
def test_rejects_directory_with_empty_file_or_mismatched_shapes(
    spark, tmp_path, other, message
):
    (tmp_path / "a.mtx").write_text(f"{BANNER}\n2 2 0")
    (tmp_path / "b.mtx").write_text(other)
    with pytest.raises(MatrixMarketError, match=message):
        read_matrix_market(spark, tmp_path)
