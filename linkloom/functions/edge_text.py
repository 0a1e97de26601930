"""The edge-list line format: ``src,dst,weight``, extra fields ignored, ``//`` comment lines."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, split, when

from linkloom.functions.numeric import ColumnOrName, as_column

# Field separator and comment marker for edge-list files.
SEPARATOR = ","
COMMENT_MARKER = "//"

# Padding is any character up to U+0020.
_PADDING = r"[\x00-\x20]*+"
_INTEGER = rf"{_PADDING}[+-]?[0-9]++{_PADDING}"
_DECIMAL = rf"{_PADDING}[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_PADDING}"
_ID_PAIR_PREFIX = rf"\A{_INTEGER}{SEPARATOR}{_INTEGER}{SEPARATOR}"


def is_blank(line: ColumnOrName) -> Column:
    line = as_column(line)
    return line.isNull() | line.rlike(rf"\A{_PADDING}\z")


def is_comment(line: ColumnOrName) -> Column:
    line = as_column(line)
    return line.isNotNull() & line.rlike(rf"\A{_PADDING}{COMMENT_MARKER}")


def classify_line(line: ColumnOrName) -> Column:
    """Classify a line as ``valid``, ``bad_weight``, ``blank``, ``comment`` or ``malformed``.

    Only syntax is checked. Spark's casts ignore padding but also accept "1d", "0x1p3" and "NaN", so
    this check must run before casting. A valid line, the common case, needs only one regex match.
    """
    line = as_column(line)
    return (
        when(line.rlike(rf"{_ID_PAIR_PREFIX}{_DECIMAL}(?:{SEPARATOR}|\z)"), "valid")
        .when(line.rlike(_ID_PAIR_PREFIX), "bad_weight")
        .when(is_blank(line), "blank")
        .when(is_comment(line), "comment")
        .otherwise("malformed")
    )


def split_fields(line: ColumnOrName) -> Column:
    """Split a line into its first three fields, followed by any unsplit remainder."""
    return split(line, SEPARATOR, 4)


def format_edge(src: ColumnOrName, dst: ColumnOrName, weight: ColumnOrName) -> Column:
    """Serialize an edge as a line that round-trips to exactly the same values."""
    return concat_ws(
        SEPARATOR, *(as_column(col).cast("string") for col in (src, dst, weight))
    )
