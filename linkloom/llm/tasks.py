"""Helpers for running Arrow and NumPy code in Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from linkloom.llm.arrays import run_offsets
from linkloom.llm.text import text_slices
from linkloom.plans.scratch import scratch_path
from linkloom.sources.files import Folder

Batches = Iterator[pa.RecordBatch]

_shipped_contexts = WeakSet()
_ship_lock = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    package_dir = Path(__file__).resolve().parents[1]
    with _ship_lock:
        # If the package is not a directory, it came from an archive that Spark already distributes.
        if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(package_dir.rglob("*.py")):
                archive.write(source, source.relative_to(package_dir.parent))
        folder = Folder(spark, scratch_path(spark, "library"))
        zip_name = f"{package_dir.name}-tasks.zip"
        folder.write_bytes(zip_name, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(folder / zip_name)
        _shipped_contexts.add(spark.sparkContext)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int,
) -> Column:
    """Apply ``func`` to slices of ``text`` as an Arrow UDF, passing nulls as empty strings."""
    ship_library(documents.sparkSession)

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(chunk) for chunk in text_slices(texts, slice_bytes)]
        )

    return arrow_udf(apply_to_slices, return_type)(col("text").cast("string"))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to the executors and apply ``func`` with ``mapInArrow``."""
    ship_library(df.sparkSession)

    def apply_and_release_memory(batches: Batches) -> Batches:
        yield from func(batches)
        # The worker outlives the task, and NumPy cannot reuse memory retained by Arrow's pool.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(apply_and_release_memory, schema)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Ship the library and apply ``func`` with ``applyInArrow``. Callers must bound group sizes."""
    ship_library(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda tile: func(tile), schema)


def map_groups_batched(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like ``map_tiles``, but batch small groups together to amortize the per-call overhead.

    ``func`` receives a batch of complete groups, each sorted by ``order_by``, and their offsets.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        return run_offsets(*(batch[key].to_numpy() for key in keys))

    def apply_to_complete_groups(batches: Batches) -> Batches:
        pending = []
        for input_batch in batches:
            batch = pa.concat_batches([*pending, input_batch])
            complete_offsets = get_group_offsets(batch)[:-1]
            if complete_offsets[-1]:
                yield func(batch[: complete_offsets[-1]], complete_offsets)
            pending = [batch[complete_offsets[-1] :]]
        for batch in pending:
            yield func(batch, get_group_offsets(batch))

    sorted_df = df.repartition(*keys).sortWithinPartitions(*keys, *order_by)
    return map_batches(sorted_df, apply_to_complete_groups, schema)
