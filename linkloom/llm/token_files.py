"""Read and write tokenized corpora as ORC files sorted by ``doc_id``.

ORC stores the token ids with integer run-length encoding. Each stripe can be read by a separate
task, and a row index with a Bloom filter on ``doc_id`` lets readers skip stripes and row groups
that do not contain the requested documents.
"""

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from linkloom.llm.identity import deduplicate_by_id
from linkloom.llm.tasks import Batches, map_batches
from linkloom.llm.tokenizer import DocumentEncoder
from linkloom.plans.ordering import running_totals

TOKENS_SCHEMA = (
    "doc_id bigint, shard int, shard_offset bigint, n_tokens bigint, ids array<int>"
)
SHARDS_SCHEMA = "shard int, shard_start bigint"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
    escape_special: bool = False,
) -> None:
    """Tokenize ``(doc_id, text)`` into a new folder, ending each document with ``end_id``.

    ``<path>/tokens`` has one file (shard) per ``doc_id`` range, with file names and rows in
    ascending order. The row index has one entry per ``row_index_stride`` documents.
    ``<path>/shards`` records each shard's offset in the global token stream. It is written last,
    so output without it is incomplete. The write fails if ``<path>/tokens`` already exists. With
    ``escape_special``, special tokens that appear literally in a text are encoded as ordinary text.

    Null or empty text is encoded as just ``end_id``, and long texts are never split across rows.
    Rows with a null id are dropped, and duplicate ids are deduplicated by keeping the maximum text.
    Other columns are ignored. Empty input produces output that reads back as an empty DataFrame.
    """
    spark = documents.sparkSession
    encoder = DocumentEncoder(spark, tokenizer_path, end_id, escape_special)

    def tokenize_shard(batches: Batches) -> Batches:
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        for batch in batches:
            for doc_ids, ids, offsets in encoder.encode(batch):
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "shard": np.full(len(doc_ids), shard, np.int32),
                        "shard_offset": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(offsets, ids.view("<i4")),
                    }
                )
                tokens_written += len(ids)

    texts = documents.select("doc_id", col("text").cast("string"))
    partitioned = deduplicate_by_id(texts, "doc_id", "text").repartitionByRange(
        "doc_id"
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
        # Rows are large, so the writer must check the stripe size more often than the default.
        "orc.rows.between.memory.checks": 100,
    }
    tokens = map_batches(
        partitioned.sortWithinPartitions("doc_id"), tokenize_shard, TOKENS_SCHEMA
    )
    tokens.write.options(**orc_options).orc(f"{path}/tokens")

    shard_sizes = (
        _read_tokens(spark, path).groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    )
    shard_ends = running_totals(shard_sizes, ["shard"], {"end": "size"})
    shard_ends.selectExpr("shard", "end - size AS shard_start").coalesce(1).write.orc(
        f"{path}/shards"
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)``, where ``start`` is the global token offset.

    Filters on ``doc_id`` are pushed down to the ORC indexes, and ``ids`` is read only if selected.
    """
    # Safe to broadcast: one row per file is smaller than the file listing Spark keeps for any scan.
    shards = broadcast(spark.read.schema(SHARDS_SCHEMA).orc(f"{path}/shards"))
    joined = _read_tokens(spark, path).join(shards, "shard")
    return joined.selectExpr(
        "doc_id", "shard_start + shard_offset AS start", "n_tokens", "ids"
    )


def _read_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(TOKENS_SCHEMA).orc(f"{path}/tokens")
