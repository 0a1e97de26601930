"""Fault detection and minimum-cost structural repair for conversations.

Conversations are split into segments of bounded size, and most fit in a single segment. Spark
detects each turn's fault, and only one symbol per turn is passed to the block tables. The segments
of a long conversation are repaired in parallel after their boundary state has been propagated.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_remove,
    arrays_zip,
    arrow_udf,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    element_at,
    expr,
    get,
    lag,
    lead,
    lit,
    posexplode,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    zip_with,
)

from linkloom.functions.numeric import or_zero
from linkloom.llm import repair_tables as tables
from linkloom.llm.arrays import binary_array, unpack_list_array, lengths_to_offsets
from linkloom.llm.conversations import (
    EMPTY_SHA256,
    clean_turns,
    in_segments,
    concat_sha256_by_key,
)
from linkloom.llm.repair_tables import EditCosts, block_tables
from linkloom.llm.tasks import Batches, map_batches, ship_library
from linkloom.plans.scratch import Scratch, materialize
from linkloom.validation import require_at_least_one

FAULTS = ("blank", "duplicate", "truncated")

_SEGMENT_KEY = ["conv_id", "start"]
_COUNT_COLUMNS = ("gaps", *FAULTS, "illegal", "cost")
_VALID_ROLE_PAIRS = ("su", "ua", "au")
# When sizing segments, this many bytes of text count as one additional turn.
_BYTES_PER_TURN = 4096
# Boundary state for a segment that spans an entire conversation.
_SINGLE_SEGMENT_CONTEXT = {
    "end_vector": tables.FINAL_VECTOR,
    "first_state": tables.START,
    "is_last": True,
}
_EDIT_SCRIPT_SCHEMA = "audit string, cost bigint, steps array<struct<edit string, source int, due string>>"


@dataclass(frozen=True)
class RepairResult:
    """Repaired segments of unsplit (``whole``) and split (``cut``) conversations."""

    whole: DataFrame
    cut: DataFrame

    def edits(self) -> DataFrame:
        """Return the edits as ``(conv_id, start, step, edit, turn, fault, role, text)``.

        The first three columns define the edit order. ``edit`` is K (keep), R (switch role),
        D (delete) or I (insert). The rows other than D form the repaired conversations.
        """
        segments = self.whole.select(*_SEGMENT_KEY, "edits").unionByName(
            self.cut.select(*_SEGMENT_KEY, "edits")
        )
        exploded = segments.select(
            *_SEGMENT_KEY, posexplode("edits").alias("step", "row")
        )
        return exploded.select(*_SEGMENT_KEY, "step", "row.*")

    def turns(self) -> DataFrame:
        """Return the repaired conversations as ``(conv_id, turn, role, text)``, numbered from 0.

        A conversation that is empty after repair has no rows. Text is shuffled only for split
        conversations, and only per-segment turn counts are used to compute their offsets.
        """
        turn_offset = F.sum("kept").over(
            Window.partitionBy("conv_id").orderBy("start")
        ) - col("kept")
        turn_counts = self.cut.select(
            *_SEGMENT_KEY, size(_retained_turns()).alias("kept")
        )
        split_segments = self.cut.join(
            turn_counts.select(*_SEGMENT_KEY, turn_offset.alias("first")), _SEGMENT_KEY
        )
        segments = self.whole.selectExpr("conv_id", "0L AS first", "edits")
        segments = segments.unionByName(split_segments.select(segments.columns))
        exploded = segments.select(
            "conv_id", "first", posexplode(_retained_turns()).alias("place", "row")
        )
        return exploded.selectExpr(
            "conv_id", "first + place AS turn", "row.role", "row.text"
        )

    def report(self, conversations: DataFrame | None = None) -> DataFrame:
        """Return one row per conversation, plus one per extra ``conv_id`` in ``conversations``.

        - ``gaps`` counts the missing turn numbers between the lowest and the highest;
        - ``blank``, ``duplicate`` and ``truncated`` count turns by fault;
        - ``illegal`` counts invalid role transitions between adjacent turns;
        - ``cost`` is the repair cost, and ``audit`` is the sequence of edit codes;
        - ``repaired_sha256`` is the hash of the repaired ``role:text`` lines, joined by newlines.
        """
        metrics = [*_segment_counts(), "cost", "audit"]
        digest = sha2(array_join(_format_repaired_turns(), "\n"), 256).alias(
            "repaired_sha256"
        )
        report = self.whole.select("conv_id", *metrics, digest)

        audits = sort_array(collect_list(struct("start", "audit")))["audit"]
        agg_exprs = [
            *(F.sum(n).alias(n) for n in _COUNT_COLUMNS),
            array_join(audits, "").alias("audit"),
        ]
        totals = (
            self.cut.select(*_SEGMENT_KEY, *metrics).groupBy("conv_id").agg(*agg_exprs)
        )
        lines = self.cut.select(
            *_SEGMENT_KEY, _format_repaired_turns().alias("lines")
        ).filter("size(lines) > 0")
        texts = lines.select(*_SEGMENT_KEY, array_join("lines", "\n").alias("text"))
        digests = concat_sha256_by_key(texts, *_SEGMENT_KEY, "\n").toDF(
            "conv_id", "repaired_sha256"
        )
        report = report.unionByName(totals.join(digests, "conv_id", "left"))

        if conversations is not None:
            conv_ids = (
                conversations.select(col("conv_id").cast("bigint")).dropna().distinct()
            )
            report = report.join(conv_ids, "conv_id", "full")
        defaults = dict.fromkeys(_COUNT_COLUMNS, 0) | {
            "audit": "",
            "repaired_sha256": EMPTY_SHA256,
        }
        return report.fillna(defaults).withColumn(
            "gaps", col("gaps").try_cast("bigint")
        )


def repair_conversations(
    turns: DataFrame, costs: EditCosts = EditCosts(), segment_turns: int = 1024
) -> RepairResult:
    """Make ``(conv_id, turn, role, text)`` alternate between user and assistant, at minimum cost.

    A repaired conversation is either empty or an optional system turn followed by complete
    exchanges. Roles are identified by their first letter: s, u or a. Each turn is assigned the
    first fault that applies:

    - ``blank``: its text contains only ASCII whitespace;
    - ``duplicate``: an earlier turn of the conversation has the same role and text;
    - ``truncated``: ignoring whitespace, its text does not end in one of ``.!?``.

    Blank and duplicate turns are always deleted, and inserted turns have empty text. Ties between
    minimum-cost repairs are broken by the lexicographic order of their edit codes.
    ``segment_turns`` limits the segment size and does not affect the result.

    Turns are ordered by ``turn`` (nulls first), then role, then text, so a repeated row is a
    duplicate. A null role or text is treated as empty, and texts may have any length. Rows with a
    null ``conv_id`` are dropped, other columns are ignored, and empty input yields no rows. A gap
    count that overflows bigint is reported as null.
    """
    require_at_least_one(segment_turns=segment_turns)
    ship_library(turns.sparkSession)
    columns = ["turn", "role", "text"]
    weight = f"1 + octet_length(text) div {_BYTES_PER_TURN}"
    segments = in_segments(
        clean_turns(turns), columns, columns, expr(weight), segment_turns
    )
    segments = materialize(segments)
    first_segment_cols = {
        "last_turn": lit(None).cast("bigint"),
        "last_initial": lit(None).cast("string"),
        "faults": _detect_faults(seen_before=array().cast("array<int>")),
    }
    context_cols = {
        name: lit(value) for name, value in _SINGLE_SEGMENT_CONTEXT.items()
    } | first_segment_cols
    whole_segments = segments.filter("is_whole").withColumns(context_cols)
    split_segments = segments.filter("NOT is_whole")
    split_segments = (
        whole_segments.limit(0)
        if split_segments.isEmpty()
        else split_segments.join(
            _build_segment_context(split_segments, costs), _SEGMENT_KEY
        )
    )
    return RepairResult(
        _repair_segments(whole_segments, costs), _repair_segments(split_segments, costs)
    )


def _turn_contents() -> Column:
    return arrays_zip("turns.role", "turns.text")


def _role_initials() -> Column:
    return transform("turns.role", lambda role: rpad(role, 1, " "))


def _detect_faults(seen_before: Column) -> Column:
    """Return each turn's fault, or null if it has none.

    ``seen_before`` holds the indices of turns that duplicate a turn in an earlier segment.
    """

    def classify_turns(contents: Column) -> Column:
        def classify_turn(content: Column, index: Column) -> Column:
            is_duplicate = array_position(contents, content) <= index
            return (
                when(~content["text"].rlike(r"[^\x20\x09-\x0D]"), "blank")
                .when(is_duplicate | array_contains(seen_before, index), "duplicate")
                .when(~content["text"].rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
            )

        return transform(contents, classify_turn)

    # Bind the contents array as a lambda argument so it is built once rather than once per turn.
    return transform(array(_turn_contents()), classify_turns)[0]


def _turn_symbols() -> Column:
    def encode_turn(initial: Column, fault: Column) -> Column:
        role = (
            when(initial == "s", tables.SYSTEM)
            .when(initial == "u", tables.USER)
            .when(initial == "a", tables.ASSISTANT)
            .otherwise(tables.OTHER)
        )
        fault_symbol = when(fault == "truncated", role + tables.TRUNCATED).otherwise(
            tables.UNUSABLE
        )
        return when(fault.isNull(), role).otherwise(fault_symbol).cast("tinyint")

    return zip_with(_role_initials(), "faults", encode_turn)


def _build_segment_context(split_segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Compute the boundary state and ``faults`` for each segment of a split conversation.

    Each segment builds a transition table over all cost vectors. A backward pass through these
    tables gives the vector at the end of each segment. A similar forward pass then propagates the
    grammar states.
    """
    window = Window.partitionBy("conv_id").orderBy("start")
    with_faults = split_segments.join(
        _find_cross_segment_duplicates(split_segments), _SEGMENT_KEY, "left"
    ).withColumn("faults", _detect_faults(col("seen")))
    segments = with_faults.select(
        *_SEGMENT_KEY,
        "faults",
        _turn_symbols().alias("symbols"),
        element_at("turns.turn", -1).alias("last_turn"),
        element_at(_role_initials(), -1).alias("last_initial"),
    )
    lag_cols = {name: lag(name).over(window) for name in ("last_turn", "last_initial")}
    segments = segments.withColumns(
        lag_cols | {"is_last": lead("start").over(window).isNull()}
    )

    def compute_first_vectors(symbols: pa.Array) -> np.ndarray:
        return block_tables(costs).first_vectors(*unpack_list_array(symbols))

    def compute_last_states(symbols: pa.Array, end_vectors: pa.Array) -> np.ndarray:
        return block_tables(costs).last_states(
            *unpack_list_array(symbols), end_vectors.to_numpy()
        )

    with Scratch(split_segments.sparkSession) as scratch:
        segments = scratch.table("runs", segments.repartition(*_SEGMENT_KEY))
        transitions = _matrix_column(compute_first_vectors, "symbols")
        segments = scratch.table(
            "runs", _propagate_state(segments, transitions, desc("start"), "end_vector")
        )
        transitions = _matrix_column(compute_last_states, "symbols", "end_vector")
        return materialize(
            _propagate_state(segments, transitions, asc("start"), "first_state").drop(
                "symbols"
            )
        )


def _find_cross_segment_duplicates(segments: DataFrame) -> DataFrame:
    """Return ``seen``: the indices in each segment where an earlier segment's turn first recurs."""
    turns = segments.select(*_SEGMENT_KEY, posexplode("turns").alias("place", "turn"))
    content_hashes = (
        unhex(sha2(f"turn.{name}", 256)).alias(name) for name in ("role", "text")
    )
    return (
        turns.groupBy(*_SEGMENT_KEY, *content_hashes)
        .agg(F.min("place").alias("place"))
        .withColumn(
            "first", F.min("start").over(Window.partitionBy("conv_id", "role", "text"))
        )
        .filter("start > first")
        .groupBy(*_SEGMENT_KEY)
        .agg(collect_list("place").alias("seen"))
    )


def _matrix_column(func: Callable[..., np.ndarray], *columns: str) -> Column:
    """Apply ``func`` to ``columns`` as an Arrow UDF and return the matrix rows as an array column."""

    def compute_list_array(*arrays: pa.Array) -> pa.Array:
        matrix = func(*arrays)
        return pa.ListArray.from_arrays(
            np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
        )

    return arrow_udf(compute_list_array, "array<smallint>")(*columns)


def _propagate_state(
    segments: DataFrame, transitions: Column, sort_order: Column, state_col: str
) -> DataFrame:
    """Add each segment's input state, where ``transitions`` maps input states to output states.

    A single task scans each conversation, but it performs only one lookup per segment.
    """

    def scan_states(batches: Batches) -> Batches:
        current_conv_id = state = None
        for batch in batches:
            (table, offsets), input_states = unpack_list_array(batch["effects"]), []
            for conv_id, offset in zip(batch["conv_id"].to_pylist(), offsets):
                input_states.append(
                    state
                    if conv_id == current_conv_id
                    else _SINGLE_SEGMENT_CONTEXT[state_col]
                )
                current_conv_id = conv_id
                state = table[offset + input_states[-1]]
            yield batch.select(_SEGMENT_KEY).append_column(
                state_col, pa.array(input_states, pa.int32())
            )

    sorted_df = segments.select(
        *_SEGMENT_KEY, transitions.alias("effects")
    ).repartition("conv_id")
    sorted_df = sorted_df.sortWithinPartitions("conv_id", sort_order)
    states_df = map_batches(
        sorted_df, scan_states, f"conv_id bigint, start bigint, {state_col} int"
    )
    return segments.join(states_df, _SEGMENT_KEY)


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Add the ``audit``, ``cost`` and ``edits`` columns to each segment."""

    def compute_edit_script(symbols: pa.Array, *context: pa.Array) -> pa.Array:
        context_arrays = (values.to_numpy(zero_copy_only=False) for values in context)
        return _scripts(
            *block_tables(costs).trace(*unpack_list_array(symbols), *context_arrays)
        )

    def apply_edit(step: Column) -> Column:
        edit = step["edit"]
        source_turn = get("turns", step["source"])
        return struct(
            edit.alias("edit"),
            source_turn["turn"].alias("turn"),
            get("faults", step["source"]).alias("fault"),
            when(edit.isin("I", "R"), step["due"])
            .otherwise(source_turn["role"])
            .alias("role"),
            coalesce(source_turn["text"], lit("")).alias("text"),
        )

    # Nondeterministic so Spark does not inline the UDF into filters on edits, where it cannot run.
    script_udf = arrow_udf(
        compute_edit_script, _EDIT_SCRIPT_SCHEMA
    ).asNondeterministic()
    with_script = segments.withColumn(
        "script", script_udf(_turn_symbols(), *_SINGLE_SEGMENT_CONTEXT)
    )
    edits = transform("script.steps", apply_edit).alias("edits")
    return with_script.select(*segments.columns, "script.audit", "script.cost", edits)


def _scripts(
    edit_codes: np.ndarray,
    expected_roles: np.ndarray,
    offsets: np.ndarray,
    costs: np.ndarray,
) -> pa.StructArray:
    """Convert ``BlockTables.trace`` output to Arrow, adding each edit's turn index in its segment."""
    is_insert = edit_codes == ord("I")
    turns_consumed = lengths_to_offsets(~is_insert)
    source_indices = turns_consumed[:-1] - np.repeat(
        turns_consumed[offsets[:-1]], np.diff(offsets)
    )
    steps = {
        "edit": binary_array(edit_codes, np.arange(len(edit_codes) + 1)).cast(
            pa.string()
        ),
        "source": pa.array(source_indices, pa.int32(), mask=is_insert),
        "due": pa.array(["user", "assistant"]).take(expected_roles - tables.USER),
    }
    scripts = {
        "audit": binary_array(edit_codes, offsets).cast(pa.string()),
        "cost": costs,
        "steps": pa.ListArray.from_arrays(
            offsets, pa.record_batch(steps).to_struct_array()
        ),
    }
    return pa.record_batch(scripts).to_struct_array()


def _segment_counts() -> list[Column]:
    """Return per-segment counts of gaps, faults and invalid role transitions."""
    turn_numbers = array_distinct(
        array_compact(array_prepend("turns.turn", col("last_turn")))
    )
    gaps = (
        array_max(turn_numbers).cast("decimal(20)")
        - array_min(turn_numbers)
        + 1
        - size(turn_numbers)
    )
    prev_initials = array_prepend(_role_initials(), col("last_initial"))
    role_pairs = zip_with(
        prev_initials, _role_initials(), lambda prev, curr: concat(prev, curr)
    )
    invalid_pairs = F.filter(role_pairs, lambda pair: ~pair.isin(*_VALID_ROLE_PAIRS))
    fault_counts = (
        size("faults") - size(array_remove("faults", fault)) for fault in FAULTS
    )
    counts = (count.cast("bigint") for count in (*fault_counts, size(invalid_pairs)))
    return [
        count.alias(name)
        for count, name in zip((or_zero(gaps), *counts), _COUNT_COLUMNS)
    ]


def _retained_turns() -> Column:
    return F.filter("edits", lambda row: row["edit"] != "D")


def _format_repaired_turns() -> Column:
    return transform(
        _retained_turns(), lambda row: concat(row["role"], lit(":"), row["text"])
    )
