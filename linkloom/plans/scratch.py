"""Store intermediate results in the shared checkpoint directory, so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans.introspect import checkpoint_folder
from linkloom.sources.files import Folder

_intermediates: ContextVar["list[Scratch] | None"] = ContextVar(
    "intermediates", default=None
)


def checkpoint_root(spark: SparkSession, fallback: str | None = None) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Where the session names no folder, ``fallback`` is used, and failing that a temporary folder
    if Spark runs on this machine alone. That one is removed when the program ends.
    """
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None) or fallback
        if checkpoint_dir is None:
            if context.master.split("[")[0] != "local":
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="linkloom-")
            atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        context.setCheckpointDir(checkpoint_dir)
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the checkpoint directory."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, to truncate lineage and give Spark its size."""
    return Scratch(df.sparkSession).table("table", df)


@contextmanager
def intermediates() -> Iterator[None]:
    """On exit from the ``with`` block, delete the data stored by jobs started inside it.

    This includes the final states of their loops, so write out any results before the block ends.
    """
    scratches: list[Scratch] = []
    token = _intermediates.set(scratches)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for scratch in scratches:
            scratch.release_all()


def leaves_only_its_result(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result eagerly and delete its larger intermediate tables.

    One of the job's arguments must be a DataFrame or a SparkSession.
    """

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        values = (*args, *kwargs.values())
        df_or_spark = next(
            value for value in values if isinstance(value, (DataFrame, SparkSession))
        )
        result_scratch = Scratch(
            df_or_spark.sparkSession
            if isinstance(df_or_spark, DataFrame)
            else df_or_spark
        )
        with intermediates():
            return result_scratch.table("result", job(*args, **kwargs))

    return wrapper


class Scratch:
    """A store of named intermediate results, where reusing a name replaces the previous result.

    A loop that saves every step under the same name therefore needs storage for only two steps.
    The DataFrame of a replaced or released result can no longer be read. When used as a context
    manager, the store releases all its results on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._root = Folder(spark, checkpoint_root(spark))
        self._entries: dict[str, str] = {}
        if (scratches := _intermediates.get()) is not None:
            scratches.append(self)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info) -> None:
        self.release_all()

    def table(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and return a DataFrame that reads it back."""
        path = scratch_path(self._spark, name)
        df.write.parquet(path)
        self._replace(name, path)
        return self._spark.read.schema(df.schema).parquet(path)

    def path(self, name: str) -> str:
        """Register and return a new path for the caller to write to."""
        path = scratch_path(self._spark, name)
        self._replace(name, path)
        return path

    def checkpoint(self, name: str, df: DataFrame) -> DataFrame:
        """Checkpoint ``df``. Unlike Parquet, this preserves partitioning and sort order."""
        checkpointed_df = df.checkpoint()
        self._replace(name, checkpoint_folder(checkpointed_df))
        return checkpointed_df

    def release(self, name: str) -> None:
        """Delete the result stored under ``name``, if there is one."""
        if name in self._entries:
            self._root.remove(self._entries.pop(name))

    def release_all(self) -> None:
        for name in list(self._entries):
            self.release(name)

    def _replace(self, name: str, path: str) -> None:
        self.release(name)
        self._entries[name] = path.rsplit("/", 1)[-1]
