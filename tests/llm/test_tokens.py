"""Test tokenization, packing and token files against a reference tokenizer and exhaustive search."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer, pre_tokenizers

from linkloom.llm import tokenizer as tokenizer_module
from linkloom.llm.bin_completion import (
    best_fit_decreasing,
    bin_count_lower_bound,
    pack_items,
)
from linkloom.llm.packing import pack_documents
from linkloom.llm.token_files import read_token_files, write_token_files
from linkloom.llm.tokenizer import CachingEncoder, resolve_tokenizer_path
from tests.llm.corpus import documents, reference_token_ids, prose, with_clashes
from tests.support import collect_sorted, temporary_settings

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"

# Fragments whose boundaries are edge cases for splitting text into words.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x00\x7f\x85\xa0\u1680\u2003\u2028\u3000\u0301\u0338",
    *"aZ7.,'=<!×ßÀÿİΣя链😀",
    *[
        "  ",
        " the",
        "Été",
        "'s",
        "'ll",
        "'T",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "text|>",
    ],
]


@cache
def encoders(vocabulary):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(vocabulary))
    return (
        CachingEncoder(
            Path(resolve_tokenizer_path(vocabulary)).read_text(encoding="utf-8")
        ),
        tokenizer,
    )


def assert_same_ids(caching_encoder, tokenizer, texts):
    ids, offsets = caching_encoder.encode(pa.array(texts, pa.string()))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_per_word_encoding_matches_full_text_encoding(vocabulary, texts):
    assert_same_ids(*encoders(vocabulary), texts)


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
def test_encoding_matches_reference_for_latin_characters_inside_words(vocabulary):
    texts = [f"{char} a{char}b {char}Z" for char in map(chr, range(0x180))]
    assert_same_ids(*encoders(vocabulary), texts)


@pytest.mark.parametrize("vocabulary", [WORD_BPE, BYTE_BPE])
def test_special_tokens_map_to_their_ids_unless_escaped(vocabulary):
    caching_encoder, tokenizer = encoders(vocabulary)
    escaping_encoder = CachingEncoder(tokenizer.to_str(), escape_special=True)
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        texts = [
            f"one {token.content} two",
            f"a{token.content * 2}'s {token.content.upper()}",
        ]
        assert_same_ids(caching_encoder, tokenizer, texts)
        assert caching_encoder.encode(pa.array(texts))[0].tolist().count(token_id) == 3
        assert token_id not in escaping_encoder.encode(pa.array(texts))[0]


def test_ids_match_reference_with_full_cache_and_unrecognized_tokenizer(monkeypatch):
    monkeypatch.setattr(tokenizer_module, "_CACHED_WORDS", 5)
    monkeypatch.setattr(tokenizer_module, "_MISSES_PER_CACHE", 60)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    for prefix_space in (False, True):
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=prefix_space
        )
        caching_encoder = CachingEncoder(tokenizer.to_str())
        for seed in range(4):
            assert_same_ids(
                caching_encoder, tokenizer, [prose(seed), prose(seed, lang="south")]
            )


def min_bin_packing(sizes, capacity):
    """Return the optimal bin count, using a subset DP that minimizes (bin count, last bin load)."""
    dp = [(1, 0)]
    for subset in range(1, 1 << len(sizes)):
        predecessors = (
            (dp[subset ^ 1 << i], size)
            for i, size in enumerate(sizes)
            if subset >> i & 1
        )
        dp.append(
            min(
                (n, load + s) if load + s <= capacity else (n + 1, s)
                for (n, load), s in predecessors
            )
        )
    return dp[-1][0]


def test_bin_completion_is_optimal_even_when_best_fit_is_not():
    rng, num_improved = random.Random(0), 0
    for _ in range(700):
        low, high = rng.choice([(1, 100), (15, 55), (20, 40)])
        sizes = [rng.randint(low, high) for _ in range(rng.randint(1, 11))]
        bins = pack_items(sizes, 100, max_steps=10**6)
        assert sorted(item for bin_items in bins for item in bin_items) == list(
            range(len(sizes))
        )
        assert all(sum(sizes[item] for item in bin_items) <= 100 for bin_items in bins)
        assert (
            bin_count_lower_bound(sizes, 100)
            <= len(bins)
            == min_bin_packing(sizes, 100)
        )
        num_improved += len(bins) < len(best_fit_decreasing(sizes, 100))
    assert num_improved >= 10


@pytest.mark.parametrize("max_steps", [0, 300, 30_000])
def test_step_limited_search_packs_all_items_and_is_no_worse_than_best_fit(max_steps):
    sizes = random.Random(1).choices(range(200, 500), k=300)
    bins = pack_items(sizes, 1000, max_steps)
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(300))
    assert all(sum(sizes[item] for item in bin_items) <= 1000 for bin_items in bins)
    assert len(bins) <= len(best_fit_decreasing(sizes, 1000))


def test_search_uses_fewer_bins_when_best_fit_packs_poorly():
    sizes = random.Random(0).choices(range(1025, 2049), k=5000)
    bins = pack_items(sizes, 4096, max_steps=50 * len(sizes))
    assert sorted(item for bin_items in bins for item in bin_items) == list(range(5000))
    assert all(sum(sizes[item] for item in bin_items) <= 4096 for bin_items in bins)
    assert len(bins) <= 2000 < 2070 < len(best_fit_decreasing(sizes, 4096))


EDGE_CASE_ROWS = [
    (100, None),
    (101, ""),
    (-5, " \n"),
    (2**62, prose(0, 30_000)),
    (None, "no id"),
]
EDGE_CASE_ROWS += [(102, "twice"), (102, "twice"), (102, "<|endoftext|>")]
ROWS = [(n, prose(n, 1 + 3 * n)) for n in range(60)] + EDGE_CASE_ROWS


@pytest.mark.parametrize("pool_tokens", [1 << 23, 10_000])
def test_packed_pieces_reconstruct_documents_and_fill_sequences(pool_tokens):
    packed_rows = pack_documents(
        with_clashes(documents(ROWS)),
        resolve_tokenizer_path(WORD_BPE),
        1,
        256,
        pool_tokens,
    ).collect()
    expected = Counter(
        (doc_id, start // 256, start, tuple(ids[start : start + 256]))
        for (doc_id, _), ids in zip(
            ROWS, reference_token_ids(WORD_BPE, [text for _, text in ROWS], 1)
        )
        for start in range(0, len(ids), 256)
    )
    actual = (
        (p.doc_id, p.piece, p.start, tuple(np.frombuffer(p.ids, "<u4")))
        for p in packed_rows
    )
    assert Counter(actual) == expected
    sequence_lengths = defaultdict(int)
    for piece in packed_rows:
        assert (piece.offset, piece.length) == (
            sequence_lengths[piece.sequence_id],
            len(piece.ids) // 4,
        )
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 256
    num_pools = len({sequence_id >> 32 for sequence_id in sequence_lengths})
    assert len(sequence_lengths) <= sum(sequence_lengths.values()) / 256 + 2 * num_pools


def test_packing_is_independent_of_input_row_order(spark):
    def pack_and_collect(rows):
        return collect_sorted(
            pack_documents(
                documents(rows), resolve_tokenizer_path(WORD_BPE), 1, 256, 2000
            )
        )

    single_partition_conf = {
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "8",
    }
    with temporary_settings(spark, single_partition_conf):
        assert pack_and_collect(ROWS) == pack_and_collect(ROWS[::-1])


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            with_clashes(documents(ROWS)), tmp_path, resolve_tokenizer_path(BYTE_BPE), 2
        )
    texts = {doc_id: text for doc_id, text in reversed(ROWS) if doc_id is not None}
    doc_ids = sorted(texts)
    ids = reference_token_ids(BYTE_BPE, [texts[doc_id] for doc_id in doc_ids], 2)
    starts = accumulate(map(len, ids), initial=0)
    stored_df = read_token_files(spark, tmp_path)
    assert collect_sorted(stored_df) == list(zip(doc_ids, starts, map(len, ids), ids))

    files = sorted(tmp_path.glob("tokens/*.orc"))
    assert len(files) > 1
    assert [
        n for file in files for n in orc.read_table(file)["doc_id"].to_pylist()
    ] == doc_ids
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_files(
            documents(ROWS), tmp_path, resolve_tokenizer_path(BYTE_BPE), 2
        )


def test_point_lookup_scans_only_candidate_row_groups(spark, tmp_path):
    docs_df = spark.range(6000).selectExpr(
        "id * 2 AS doc_id", "repeat(sha1(string(id)), 2) AS text"
    )
    write_token_files(
        docs_df, tmp_path, resolve_tokenizer_path(BYTE_BPE), 2, stripe_bytes=1 << 16
    )
    assert max(orc.ORCFile(file).nstripes for file in tmp_path.glob("tokens/*.orc")) > 1

    def count_scanned_rows(doc_id):
        result_df = spark.read.orc(f"{tmp_path}/tokens").filter(f"doc_id = {doc_id}")
        assert len(result_df.collect()) == 1 - doc_id % 2
        scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(5000) <= 1000
    # ID 5001 is absent but within a row group's min/max range, so only the Bloom filter can prune it.
    assert count_scanned_rows(5001) == 0


def test_empty_input_produces_no_pieces_or_tokens(spark, tmp_path):
    assert (
        pack_documents(documents([]), resolve_tokenizer_path(WORD_BPE), 1).collect()
        == []
    )
    write_token_files(documents([]), tmp_path, resolve_tokenizer_path(BYTE_BPE), 2)
    assert read_token_files(spark, tmp_path).collect() == []
