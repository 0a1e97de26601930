"""Helpers for building small test DataFrames and comparing results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override Spark SQL settings for the duration of a ``with`` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def arrow_table(rows, schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(rows, schema: str) -> DataFrame:
    return SparkSession.active().createDataFrame(arrow_table(rows, schema), schema)


def edge_table(edges) -> DataFrame:
    """Build an edge DataFrame from ``(src, dst[, weight])`` tuples. The weight defaults to 1."""
    return table(
        [(*edge, 1)[:3] for edge in edges], "src bigint, dst bigint, weight double"
    )


def node_table(ids) -> DataFrame:
    return table([(node,) for node in ids], "id bigint")


def vector_table(entries: dict) -> DataFrame:
    return table(entries.items(), "id bigint, value double")


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect all rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(x is None, x) for x in row]
    )


def collect_by_key(df: DataFrame) -> dict:
    """Collect a dict from the first column (must be unique) to the remaining value or tuple."""
    rows = df.collect()
    result = {row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows}
    assert len(result) == len(rows)
    return result


def collect_by_pair(df: DataFrame) -> dict:
    """Collect a dict from the first two columns (must be a unique composite key) to the third."""
    first_key_col, second_key_col, value_col = df.columns
    return collect_by_key(
        df.selectExpr(f"struct({first_key_col}, {second_key_col})", value_col)
    )


def run_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    pd.testing.assert_frame_equal(
        _to_sorted_pandas(actual), _to_sorted_pandas(expected), rtol=1e-9, atol=1e-13
    )


def _to_sorted_pandas(pa_table: pa.Table) -> pd.DataFrame:
    pdf = pa_table.to_pandas(integer_object_nulls=True, date_as_object=False)
    datetime_cols = pdf.select_dtypes(["datetime", "datetimetz"]).columns
    pdf = pdf.astype(dict.fromkeys(datetime_cols, "int64"))
    sort_cols = sorted(pdf.columns, key=lambda name: pdf[name].dtype.kind == "f")
    return pdf.sort_values(sort_cols).reset_index(drop=True)
