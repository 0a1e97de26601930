"""Read edge-list text files as ordered lines, and write lines or edges back as text."""

import re
from itertools import takewhile
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    sha2,
    shiftleft,
    shiftright,
    when,
)

from linkloom.functions.edge_text import format_edge
from linkloom.functions.numeric import order_key
from linkloom.sources.files import Folder
from linkloom.sources.published import PublishedTable

# Subdirectories created by ``write_lines``: the file name mapping and the text part files.
_NAMES = "laid-out-names"
_PARTS = "laid-out-parts"
_GLOB_CHAR_PATTERN = re.compile(r"[*?\[{]")
# ``monotonically_increasing_id`` stores the row number within a partition in its lowest 33 bits.
_ROW_BITS = 33
_LOW_OFFSET_BITS = 30


class EdgeFiles:
    """Reader for the text files under a path, which may be a file, a directory or a glob.

    Files are named by their path relative to the last non-glob directory in ``path``, so files with
    the same name in different directories stay distinct. A directory created by ``write_lines`` is
    read under the original file names. Only the file listing is broadcast, and Spark already holds
    that in memory for any scan.
    """

    def __init__(self, spark: SparkSession, path: str):
        reader = spark.read.option("lineSep", "\n")
        folder = Folder(spark, path)
        if folder.has(_NAMES):
            self._text = reader.option("recursiveFileLookup", "true").text(
                folder / _PARTS
            )
            names_by_dir = dict(spark.read.parquet(folder / _NAMES).collect())
            files = [
                (names_by_dir[uri.split("/")[-2]], uri)
                for uri in self._text.inputFiles()
            ]
        else:
            self._text = reader.text(str(path))
            segments = folder.absolute_path().split("/")
            depth = len(
                list(
                    takewhile(lambda seg: not _GLOB_CHAR_PATTERN.search(seg), segments)
                )
            )
            files = [
                (_get_relative_path(uri, depth), uri) for uri in self._text.inputFiles()
            ]
        # Part numbers can exceed their five-digit padding, so sort by URI length before URI.
        files.sort(key=lambda entry: (entry[0], len(entry[1]), entry[1]))
        parts = {
            "part": pa.array(range(len(files)), pa.int64()),
            "file_name": pa.array([name for name, _ in files], pa.string()),
            "uri": pa.array(
                [uri.replace(":///", ":/") for _, uri in files], pa.string()
            ),
        }
        self._parts = broadcast(spark.createDataFrame(pa.table(parts)))

    def lines(self) -> DataFrame:
        """Return ``(file_name, line_id, line_text, part)``, with ``part`` in file name order.

        Large files are split across tasks, so ``line_id`` is not a line number but a fixed-width
        sort key that orders lines by file name and then by position. Lines are split on line
        feeds; a preceding carriage return is kept as trailing whitespace.
        """
        raw_df = self._text.select(
            replace("_metadata.file_path", lit(":///"), lit(":/")).alias("uri"),
            col("_metadata.file_block_start").alias("offset"),
            (monotonically_increasing_id() % 2**_ROW_BITS).alias("row"),
            col("value").alias("line_text"),
        )
        unlisted_error = raise_error(
            concat(lit("a file that was not listed: "), col("uri"))
        )
        part = coalesce("part", unlisted_error)
        line_id = order_key(
            shiftleft(part, _ROW_BITS) + shiftright("offset", _LOW_OFFSET_BITS),
            shiftleft(col("offset") % 2**_LOW_OFFSET_BITS, _ROW_BITS) + col("row"),
        )
        joined_df = raw_df.join(self._parts, "uri", "left")
        return joined_df.select(
            "file_name", line_id.alias("line_id"), "line_text", "part"
        )

    def with_names(self, df: DataFrame) -> DataFrame:
        """Replace the ``part`` column with the corresponding ``file_name``."""
        return df.join(self._parts.drop("uri"), "part").drop("part")


def _get_relative_path(uri: str, depth: int) -> str:
    segments = unquote(urlsplit(uri).path).split("/")
    return "/".join(segments[min(depth, len(segments) - 1) :])


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``EdgeFiles`` under ``path`` as ``(file_name, line_id, line_text)``."""
    return EdgeFiles(spark, path).lines().drop("part")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write lines as text files under the new directory ``path``, in ``line_id`` order.

    Each file becomes a directory of ordered part files, so very large files are written in parallel.
    Directories are named by a hash of the file name and a mapping table stores the original names,
    which can therefore have any length and characters. Lines are normalized to parse the same when
    read back: nulls become blank lines, line feeds become spaces, and a leading byte order mark is
    prefixed with a space to preserve it.
    """
    text = replace(coalesce("line_text", lit("")), lit("\n"), lit(" "))
    escaped_text = when(text.startswith("\ufeff"), concat(lit(" "), text)).otherwise(
        text
    )
    name_hash = sha2("file_name", 256)
    (
        lines.select(name_hash.alias("file"), "line_id", escaped_text.alias("value"))
        .repartitionByRange("file", "line_id")
        .sortWithinPartitions("file", "line_id")
        .drop("line_id")
        .write.partitionBy("file")
        .text(f"{path}/{_PARTS}")
    )
    names_df = lines.select("file_name").distinct()
    mapping_df = names_df.select(
        concat(lit("file="), name_hash).alias("folder"), "file_name"
    )
    mapping_df.write.parquet(f"{path}/{_NAMES}")


def write_edge_text(edges: DataFrame, path: str) -> str:
    """Publish edges as ``src,dst,weight`` lines, and return the folder that holds the files."""
    table = PublishedTable(edges.sparkSession, path, "text")
    table.publish(edges.select(format_edge("src", "dst", "weight").alias("value")))
    return table.paths()[0]
