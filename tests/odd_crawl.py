"""Generate a small crawl of edge-case rows. All data, including corrupted lines, is synthetic."""

import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow.parquet as pq

from linkloom.sources.tables import SCHEMAS
from tests.support import arrow_table

LOWEST, HIGHEST = -(2**63), 2**63 - 1
HOT_SOURCE = 11
HOT_TARGET = 7
ISOLATED = 500
ONLY_ZEROS = 501
LINKED_NODE_IDS = [*range(36), 63, 64, 130, -1, -64, -65, 2**53 + 1, LOWEST, HIGHEST]
INVALID_NODE_IDS = [None, 40, -7, HIGHEST - 1]
DIRTY_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -0.0, -2.5]
BASE_TIME = datetime(2025, 1, 1, tzinfo=timezone.utc)

# Synthetic edge-case and deliberately corrupted input lines.
EDGE_CASE_LINES = [
    None,
    "",
    " \t\r",
    "// comment",
    "\t //1,2,3",
    "/ 1,2,3",
    "# 1,2,3",
    "src,dst,weight",
    "1,2",
    "1,2,",
    "1,,2",
    ",,",
    "1;2;3",
    '"1","2","3"',
    "1,2,3 // note",
    "1,3,3,// note",
    "1.5,2,1",
    "1e0,2,1",
    "+3,007,.5",
    "-0,000000000000000000000004,4.",
    " 5\t,\x016 , -2E-2\r",
    "5,\r8,1",
    "5,9,1\n",
    "5,\xa06,1",
    "5,\uff16,1",
    "5,6\x7f,1",
    "5,6,1\u2028",
    "5,6,NaN",
    "5,6,Infinity",
    "5,6,1e999",
    "5,10,1e-999",
    "5,6,1d",
    "5,6,0x1p3",
    "5,6,.",
    "40,6,NaN",
    f"{HIGHEST + 1},6,1",
    f"{LOWEST},{HIGHEST},1",
    "12,13,2," + "x," * 5000,
]


def write_edge_case_crawl(output_dir: Path, seed: int = 0, **overrides: list) -> str:
    """Write the tables as Parquet, applying per-table row overrides, and return the directory."""
    for name, rows in {**_generate_tables(random.Random(seed)), **overrides}.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return str(output_dir)


def _generate_tables(rng: random.Random) -> dict[str, list]:
    def maybe_replace(value, alternatives: list, probability: float = 0.15):
        return rng.choice(alternatives) if rng.random() < probability else value

    def random_node_id():
        return maybe_replace(rng.choice(LINKED_NODE_IDS), INVALID_NODE_IDS, 0.06)

    def random_edge():
        return maybe_replace(random_node_id(), [HOT_SOURCE], 0.3), maybe_replace(
            random_node_id(), [HOT_TARGET], 0.3
        )

    def random_value():
        return maybe_replace(rng.randrange(1, 40) / 8, DIRTY_NUMBERS, 0.2)

    def duplicate_and_shuffle(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 8)
        return rng.sample(rows, len(rows))

    def random_seen_at():
        month_boundary_offset = timedelta(
            days=rng.choice([0, 31, 90]), hours=-rng.randrange(2)
        )
        return maybe_replace(BASE_TIME + month_boundary_offset, [None])

    def random_change(change_id: int):
        event_time = BASE_TIME + timedelta(
            seconds=rng.choice([0, 9000]) + 200 * rng.randrange(-9, 9)
        )
        delay = timedelta(
            seconds=maybe_replace(60, [-5, 86_400, 86_400.000001, 900_000], 0.3)
        )
        op = maybe_replace(
            "set", ["delete", "delete", "delete", None, "SET", "touch"], 0.35
        )
        return (
            change_id,
            *random_edge(),
            op,
            random_value(),
            maybe_replace(event_time, [None], 0.05),
            event_time + delay,
        )

    def random_line_item():
        order_key = maybe_replace(rng.randrange(30), [1], 0.4)
        return (
            order_key,
            maybe_replace(rng.randrange(4), [None]),
            random_node_id(),
            random_value(),
        )

    def random_cells():
        def random_offset():
            return maybe_replace(rng.choice([0, 1, 2, 7, 11, 63]), [None, -1, 64], 0.08)

        return [
            maybe_replace(
                (random_offset(), random_offset(), random_value()), [None], 0.05
            )
            for _ in range(25)
        ]

    texts = EDGE_CASE_LINES + [
        "{},{},{}".format(*random_edge(), random_value()) for _ in range(200)
    ]
    file_names = ["a.txt", "B.txt", "007", "d\xe9j\xe0 vu+100%/x=*.txt", "_hidden", ""]
    long_names = ["\u94fe\u63a5" * 10 + ".txt", "n" * 251 + ".txt"]
    lines = [(rng.choice(file_names), text) for text in duplicate_and_shuffle(texts)]
    lines += [
        ("clean.txt", "// fine"),
        ("clean.txt", "1,2,8"),
        ("mark.txt", "\ufeff14,15,1"),
    ]
    lines += [(name, f"20,{21 + n},2") for n, name in enumerate(long_names)]
    block_ids = [0, 1, -1, LOWEST // 64, HIGHEST // 64, HIGHEST]
    block_sizes = [70, 1, 64, 64, 64, 64]
    verdicts = ["good", "good", "spam", "unsure", "SPAM", None]
    review_times = [
        None,
        *(BASE_TIME + timedelta(days=days) for days in (-9, 0, 31, 200)),
    ]
    vector_names = ["score_a", "score_b", "visits"] * 5 + ["Score_A", "visits "]
    tiles = [
        (row, col, random_cells())
        for row in block_ids
        for col in block_ids
        if rng.random() < 0.6
    ]
    return {
        "graph_nodes": [
            (
                n,
                rng.choice([1, 1, 1, 2, 3, -4, None]),
                maybe_replace(f"https://{n}.example/", [None]),
            )
            for n in LINKED_NODE_IDS
        ]
        + [(ISOLATED, 9, None), (ONLY_ZEROS, 1, None)],
        "graph_edges": duplicate_and_shuffle(
            [
                (3 * seq, *random_edge(), random_value(), random_seen_at())
                for seq in range(-20, 200)
            ]
            + [(1000, ONLY_ZEROS, 1, 0.0, BASE_TIME), (1001, 3, 3, 2.0, BASE_TIME)]
        ),
        "edge_lines": [
            (n, *line)
            for n, line in zip(rng.sample(range(-99, 999), len(lines)), lines)
        ],
        "edge_changes": duplicate_and_shuffle(
            [random_change(change_id) for change_id in range(400)]
        ),
        "matrix_tiles": [
            *tiles,
            (2, 0, None),
            (3, 0, []),
            (4, 0, [(1, 1, 2.0), (1, 1, -2.0)]),
        ],
        "vector_entries": duplicate_and_shuffle(
            [
                (n, rng.choice(vector_names), random_edge()[1], random_value())
                for n in range(250)
            ]
            + [(999, "stores nothing", 1, math.nan)]
        ),
        "vector_blocks": [
            *(
                (block_id, [random_value() for _ in range(size)])
                for block_id, size in zip(block_ids, block_sizes)
            ),
            (2, None),
        ],
        "topic_targets": duplicate_and_shuffle(
            [
                (rng.choice(["arts", "Arts", ""]), random_node_id(), random_value())
                for _ in range(20)
            ]
            + [("unusable", 40, 1.0), ("unusable", 1, -1.0), ("alone", ISOLATED, 2.0)]
        ),
        "node_reviews": [
            (
                n,
                rng.choice([*LINKED_NODE_IDS, 40]),
                rng.choice(verdicts),
                review_times[n % 5],
            )
            for n in rng.sample(range(99), 45)
        ],
        "lineitem": duplicate_and_shuffle([random_line_item() for _ in range(200)]),
        "part": [(n,) for n in [*LINKED_NODE_IDS, ISOLATED]],
    }
