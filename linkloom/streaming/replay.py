"""Backfill: run a stored table through a streaming job."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    lpad,
    monotonically_increasing_id,
    pmod,
    unix_seconds,
    when,
    xxhash64,
)

from linkloom.sources.files import Folder
from linkloom.streaming.base import StreamJob
from linkloom.validation import require_at_least_one

_CHECKSUM = "_CHECKSUM"


def replay(
    df: DataFrame,
    job_factory: Callable[[], StreamJob],
    deliveries: int = 3,
    clock: str | None = None,
) -> DataFrame:
    """Stream every row of ``df`` through a job once and return the job's result.

    Rows are split into ``deliveries`` batches, randomly or by the timestamp column ``clock``. The
    batches are staged in the job's folder and moved to its inbox one at a time. The job is
    recreated for each batch and stops after it, as it would under a scheduler, so an interrupted
    replay resumes where it left off. Replaying different data into the same folder raises
    ``ValueError``.
    """
    require_at_least_one(deliveries=deliveries)
    spark, job = df.sparkSession, job_factory()
    folder = Folder(spark, f"{job.folder}/replay")
    _stage_batches(df, folder, deliveries, clock)
    folder.create("inbox")
    reader = spark.readStream.schema(df.schema).option("recursiveFileLookup", "true")
    if folder.names("inbox/*"):
        job.catch_up(reader.parquet(folder / "inbox"))
    for name in folder.names("staged/delivery=*"):
        folder.rename(f"staged/{name}", f"inbox/{name}")
        job.catch_up(reader.parquet(folder / "inbox"))
        job = job_factory()
    return job.result()


def _stage_batches(
    df: DataFrame, folder: Folder, num_batches: int, clock: str | None
) -> None:
    """Atomically write the batches under ``staged``, or verify the checksum if it already exists."""
    hash_sum = F.sum(xxhash64(*df.columns).cast("decimal(28)"))
    checksum = "{} rows, {}".format(*df.agg(count("*"), hash_sum).first())
    if folder.has("staged"):
        if folder.read_text(f"staged/{_CHECKSUM}") != checksum:
            raise ValueError(f"{folder.path} holds a replay of other rows")
        return
    temp_dir = f"staging-{uuid.uuid4().hex}"
    batch_index = pmod(xxhash64(monotonically_increasing_id()), lit(num_batches))
    if clock is not None:
        timestamps = df.select(unix_seconds(clock).alias("second"))
        cutoffs = timestamps.approxQuantile(
            "second", [n / num_batches for n in range(1, num_batches)], 0.001
        )
        after_cutoff_flags = (
            when(unix_seconds(clock) > cutoff, 1).otherwise(0) for cutoff in cutoffs
        )
        batch_index = sum(after_cutoff_flags, lit(0))
    # Zero-pad the index because partition directories are processed in lexicographic order.
    batch_index = lpad(batch_index, len(str(num_batches)), "0")
    df.withColumn("delivery", batch_index).write.partitionBy("delivery").parquet(
        folder / temp_dir
    )
    if not folder.names(f"{temp_dir}/delivery=*"):
        # Write one batch even for empty input, so that the job creates its tables.
        df.write.parquet(folder / f"{temp_dir}/delivery=0")
    folder.write_text(f"{temp_dir}/{_CHECKSUM}", checksum)
    folder.rename(temp_dir, "staged")
