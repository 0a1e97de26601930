"""Tokenize text with a ``tokenizers`` file, caching each distinct word's ids per Python worker."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from linkloom.llm.arrays import binary_array, unpack_binary_array
from linkloom.llm.text import as_bytes, as_strings, text_slices

ID_TYPE = np.dtype("<u4")

_SLICE_BYTES = 2 << 20
_CACHED_WORDS = 600_000
_LONGEST_CACHED_WORD = 32
# A full cache accepts no new words. It is cleared after this many misses, in case the corpus
# has switched to another language.
_MISSES_PER_CACHE = 8 * _CACHED_WORDS

# Normalizer and pre-tokenizer configs for byte-level BPE and lowercase word BPE. Neither produces
# tokens that span the boundaries found by ``_find_word_starts``.
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOWER_CASE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_BYTE_BPE = (None, {**_BYTE_LEVEL, "use_regex": True})
_WORD_BPE = (
    {"type": "Sequence", "normalizers": _LOWER_CASE},
    {"type": "Sequence", "pretokenizers": _WORD_SPLIT},
)

# In both configs, a run of Latin-1 letters is one pre-token and can go directly to the BPE model.
# The pattern matches UTF-8 bytes: C3 leads U+00C0 to U+00FF, all letters except U+00D7 and U+00F7.
_PLAIN_WORD = r"\A ?(?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+\z"
# Byte-level vocabularies map non-printable bytes to code points starting at U+0100.
_UNPRINTED_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_SPELLINGS = [
    0x100 + _UNPRINTED_BYTES.index(byte) if byte in _UNPRINTED_BYTES else byte
    for byte in range(256)
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR, or pass the folder that holds {name}")
    return os.path.join(directory, name)


class DocumentEncoder:
    """Encodes documents on the executors and appends ``end_id`` to each.

    The tokenizer file is read on the driver and broadcast. The tokenizer adds no special tokens.
    A special token that appears literally in a document is encoded as its id, unless
    ``escape_special`` treats it as ordinary text to prevent control token injection.
    """

    def __init__(
        self, spark: SparkSession, path: str, end_id: int, escape_special: bool = False
    ):
        encoder = CachingEncoder(Path(path).read_text("utf-8"), escape_special)
        # A worker retains the broadcast value, and thus the cache, until it runs another job's task.
        self._encoder = spark.sparkContext.broadcast(encoder)
        self._end_id = end_id

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the ``doc_id`` values, flattened token ids and offsets for each slice of a batch."""
        encoder, start_row = self._encoder.value, 0
        for texts in text_slices(batch["text"], _SLICE_BYTES):
            ids, offsets = encoder.encode(texts)
            terminated_ids = np.insert(ids, offsets[1:], self._end_id)
            yield batch["doc_id"].slice(
                start_row, len(texts)
            ), terminated_ids, offsets + np.arange(len(offsets))
            start_row += len(texts)


class CachingEncoder:
    """Produces the same ids as the tokenizer, several times faster, using a per-word cache.

    Texts are split into words only if the tokenizer config guarantees that the ids are unchanged.
    """

    def __init__(self, tokenizer_json: str, escape_special: bool = False):
        self._definition = tokenizer_json
        self._escape_special = escape_special
        self._cache: dict[bytes, bytes] = {}
        self._misses = 0

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = self._escape_special
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _normalise_plain(self) -> Callable[[str], str] | None:
        return _plain_word_normaliser(json.loads(self._definition))

    @cached_property
    def _token_signs(self) -> set[int]:
        """The non-letter bytes in added tokens. A text must not be split before any of them."""
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        return set(re.sub("[A-Za-z]", "", "".join(added_tokens)).encode())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        data, text_offsets = unpack_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._normalise_plain:
            is_boundary[3:-1] |= _find_word_starts(data, self._token_signs)
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        encoded = pa.array(self._look_up(as_bytes(words.dictionary)), pa.large_binary())
        id_bytes, word_offsets = unpack_binary_array(encoded.take(words.indices))
        offsets = (
            word_offsets[np.searchsorted(boundaries, text_offsets)] // ID_TYPE.itemsize
        )
        return id_bytes.view(ID_TYPE), offsets

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if self._misses > _MISSES_PER_CACHE:
            self._cache, self._misses = {}, 0
        encoded = list(map(self._cache.get, words))
        miss_indices = [index for index, ids in enumerate(encoded) if ids is None]
        uncached_words = [words[index] for index in miss_indices]
        self._misses += len(uncached_words)
        for index, word, ids in zip(
            miss_indices, uncached_words, self._tokenize(uncached_words)
        ):
            encoded[index] = ids
            if len(self._cache) < _CACHED_WORDS and len(word) <= _LONGEST_CACHED_WORD:
                self._cache[word] = ids
        return encoded

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        """Tokenize one word per call, to avoid the tokenizer's thread pool in a single-core task."""
        words = pa.array(words, pa.large_binary())
        is_plain = np.zeros(len(words), bool)
        ids = []
        offsets = [0]
        if self._normalise_plain:
            is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            for tokens in map(
                self._tokenizer.model.tokenize, self._spell(words.filter(is_plain))
            ):
                ids += [token.id for token in tokens]
                offsets.append(len(ids))
        for word in as_strings(words.filter(~is_plain)):
            ids += self._tokenizer.encode(word, add_special_tokens=False).ids
            offsets.append(len(ids))
        plain_first = binary_array(np.array(ids, ID_TYPE), np.array(offsets))
        indices = (
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )
        return as_bytes(plain_first.take(indices))

    def _spell(self, plain_words: pa.Array) -> list[str]:
        """Normalize words and map them to the byte-level BPE alphabet, as one newline-joined batch."""
        lines = self._normalise_plain(
            b"\n".join([*as_bytes(plain_words), b""]).decode()
        )
        code_points = np.array(_BYTE_SPELLINGS, "<u4").take(
            np.frombuffer(lines.encode(), np.uint8)
        )
        return (
            code_points.tobytes()
            .decode("utf-32-le")
            .split(chr(_BYTE_SPELLINGS[ord("\n")]))[:-1]
        )


def _plain_word_normaliser(config: dict) -> Callable[[str], str] | None:
    """Return the normalizer for plain words, or None if texts cannot safely be split into words."""
    pipeline = (config["normalizer"], config["pre_tokenizer"])
    # Added tokens must be unaffected by whitespace splits and must not look like plain words.
    has_unsafe_tokens = any(
        any(token[option] for option in ("normalized", "rstrip", "single_word"))
        or not re.fullmatch(r"(?![A-Za-z]*\Z)[!-~]+", token["content"])
        for token in config["added_tokens"]
    )
    if (
        has_unsafe_tokens
        or config["model"].get("dropout")
        or pipeline not in (_BYTE_BPE, _WORD_BPE)
    ):
        return None
    return (
        str if pipeline == _BYTE_BPE else lambda words: words.replace(" ", "").lower()
    )


def _find_word_starts(data: np.ndarray, added_token_bytes: set[int]) -> np.ndarray:
    """Return a mask over ``data[3:]`` of the bytes that are guaranteed to start a pre-token.

    These are spaces and line feeds that follow non-whitespace, and ASCII non-letters that follow an
    ASCII letter and are not in ``added_token_bytes``. Non-ASCII whitespace has the UTF-8 lead byte
    C2, E1, E2 or E3.
    """
    current = data[3:]
    prev1 = data[2:-1]
    prev2 = data[1:-2]
    prev3 = data[:-3]
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_letter = ((data | 0x20) >= ord("a")) & ((data | 0x20) <= ord("z"))
    after_letters = is_letter[2:-1] & ~is_letter[3:] & (current < 0x80)
    for byte in added_token_bytes:
        after_letters &= current != byte
    return after_letters | (
        after_non_space & ((current == ord(" ")) | (current == ord("\n")))
    )
