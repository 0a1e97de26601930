"""Cutting Arrow arrays of texts into slices and words, inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from linkloom.llm.arrays import lengths_to_offsets, row_slices

MAX_SLICE_ROWS = 4096


def text_slices(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Consecutive whole texts, null as empty, of up to ``max_bytes`` unless one text is longer.

    Working memory thus follows ``max_bytes`` and the longest text, and not the size of a batch.
    """
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    for rows in row_slices(offsets, max_bytes, MAX_SLICE_ROWS):
        yield texts[rows]


def as_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Python strings, in which bytes that are not UTF-8 become replacement characters."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


class Words(NamedTuple):
    """The words of some texts. Text i is ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split at ASCII white space."""
        split = pc.ascii_split_whitespace(texts)
        parts = split.flatten()
        is_word = pc.binary_length(parts).to_numpy() > 0
        coded = parts.filter(is_word).dictionary_encode()
        offsets = lengths_to_offsets(is_word)[split.offsets.to_numpy()]
        return cls(coded.dictionary, coded.indices.to_numpy(), offsets)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash for each word of each text."""
        distinct = map(xxhash.xxh3_64_intdigest, as_bytes(self.distinct))
        return np.fromiter(distinct, np.uint64, len(self.distinct)).take(self.codes)
