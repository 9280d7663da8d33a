"""Reference and round-trip tests for tokenization, Huffman coding and the token store."""

import json
import zlib
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from clippulse.llm import plans, tokenizing
from clippulse.llm.arrays import lengths_to_offsets
from clippulse.llm.huffman import HuffmanCode, code_lengths
from clippulse.llm.token_store import TokenStore
from clippulse.llm.tokenizing import TokenEncoder, get_token_id_dtype, tokenize
from tests.helpers import assert_rows, configured, to_sorted_rows
from tests.llm.corpus import (
    DOCS,
    EDGE_CASE_ROWS,
    random_text,
    records,
    with_clashing_columns,
)

TOKENS = "doc_id bigint, ids binary"
MANY_SHARDS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_reference_encoder(name):
    tokenizer = Tokenizer.from_file(plans.tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encode():
    return make_reference_encoder(plans.BYTE_TOKENIZER)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(plans.tokenizer_path(plans.BYTE_TOKENIZER), 2)


def unpack_token_ids(data, dtype="<u4"):
    return np.frombuffer(data, dtype).tolist()


FRAGMENTS = [
    *" \n\t\r'.s1é漢😂\x00\x1c\x85\xa0 　",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), min_size=1)
)
@settings(deadline=None, max_examples=1000)
def test_chunked_encoding_matches_reference_tokenizer(encoder, encode, texts):
    assert [
        unpack_token_ids(ids, "<u2") for ids in encoder(pa.array(texts)).to_pylist()
    ] == [encode(text) for text in texts]


@pytest.mark.parametrize("name", [plans.BYTE_TOKENIZER, "word_bpe_49k.json"])
def test_each_tokenizer_matches_reference_when_cache_is_full(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHE_BYTES", 1000)
    encoder = TokenEncoder(plans.tokenizer_path(name), 2)
    encode = make_reference_encoder(name)
    for text in (random_text(0, 900), "It's  2 o'clock.\n", random_text(0, 900), ""):
        assert unpack_token_ids(encoder(pa.array([text]))[0].as_py(), "<u2") == encode(
            text
        )


@given(st.lists(st.integers(0, 1000), min_size=1, max_size=6), st.integers(3, 5))
@settings(deadline=None)
def test_code_lengths_are_optimal_within_max_length(counts, max_length):
    lengths = code_lengths(np.array(counts), max_length).tolist()
    nonzero_counts = list(filter(None, counts))
    optimal_cost = min(
        np.dot(nonzero_counts, candidate)
        for candidate in product(range(1, max_length + 1), repeat=len(nonzero_counts))
        if sum(0.5**length for length in candidate) <= 1
    )
    assert [length > 0 for length in lengths] == [count > 0 for count in counts]
    assert (
        max(lengths) <= max_length
        and sum(0.5**length for length in lengths if length) <= 1
    )
    assert np.dot(counts, lengths) == optimal_cost


def test_rejects_insufficient_max_length_and_id_without_codeword():
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, int), 2)
    with pytest.raises(ValueError, match="no code word"):
        HuffmanCode(np.uint8([1, 0]), 4).encode(np.array([1]), lengths_to_offsets([1]))


def test_huffman_code_is_canonical():
    # Ordered by length and then token ID, the codewords are 1: 0, 3: 10, 0: 110 and 2: 111.
    encoded = HuffmanCode(np.uint8([3, 1, 3, 2]), 2).encode(
        np.arange(4), lengths_to_offsets([4])
    )
    assert encoded.data.tolist() == [0b110_0_111_1, 0b0_0000000]
    assert encoded.checkpoints.tolist() == [0, 4]


@given(
    st.lists(st.lists(st.integers(0, 39), max_size=50), min_size=1, max_size=5),
    st.sampled_from([6, 11, 24]),
    st.integers(1, 9),
)
@settings(deadline=None, max_examples=300)
def test_rows_round_trip_and_blocks_decode_independently(rows, max_length, block_size):
    code = HuffmanCode(code_lengths(2 ** np.arange(40), max_length), block_size)
    ids = [token_id for row in rows for token_id in row]
    counts = np.array(list(map(len, rows)))
    encoded = code.encode(np.array(ids, np.uint16), lengths_to_offsets(counts))
    assert (
        code.lengths.max() == max_length
        and code.decode(encoded, counts).tolist() == ids
    )
    for block, bit_offset in enumerate(encoded.checkpoints[: encoded.block_bounds[1]]):
        expected = rows[0][block * block_size :][:block_size]
        decoded = code.decode_blocks(
            encoded.data[bit_offset // 8 :],
            bit_offset[None] % 8,
            np.array([len(expected)]),
        )
        assert decoded.tolist() == expected


@pytest.mark.parametrize("vocabulary_size", [1, 300, 70_000])
def test_shards_are_sorted_and_support_range_reads(
    spark, frame, tmp_path, vocabulary_size
):
    rng = np.random.default_rng(0)
    docs = [rng.integers(vocabulary_size, size=rng.integers(40)) for _ in range(100)]
    dtype = get_token_id_dtype(vocabulary_size)
    rows = [(n, docs[n].astype(dtype).tobytes()) for n in rng.permutation(100)]
    with configured(spark, MANY_SHARDS):
        TokenStore.write(
            frame(TOKENS, rows), str(tmp_path), vocabulary_size, block_ids=8
        )
    files = sorted(Path(tmp_path, "documents").glob("*.parquet"))
    stored_doc_ids = [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and stored_doc_ids == list(range(100))

    store = TokenStore(spark, str(tmp_path))
    token_stream = np.concatenate(docs).tolist()
    assert len(store) == len(token_stream)
    for start, end in [(0, len(token_stream) + 5), (13, 14), (333, 1001), (50, 50)]:
        slices = records(store.read_range(start, end).orderBy("start"))
        assert (
            unpack_token_ids(b"".join(row["ids"] for row in slices))
            == token_stream[start:end]
        )


def test_handles_edge_case_rows_and_long_text(frame, tmp_path, encode):
    rows = [*EDGE_CASE_ROWS, (9, random_text(0, 300_000))]
    encoder = TokenEncoder(plans.tokenizer_path(plans.BYTE_TOKENIZER), 2)
    tokens_df = tokenize(with_clashing_columns(frame(DOCS, rows)), encoder)
    store = TokenStore.write(tokens_df, str(tmp_path), encoder.vocabulary_size)
    stored_rows = records(store.read().orderBy("start"))
    assert [row["doc_id"] for row in stored_rows] == [None, 1, 2, 3, 4, 4, 5, 5, 9]
    assert sorted(unpack_token_ids(row["ids"]) for row in stored_rows) == sorted(
        encode(text) for _, text in rows
    )
    assert [row["start"] for row in stored_rows[1:]] == [
        *accumulate(row["n_tokens"] for row in stored_rows[:-1])
    ]
    assert stored_rows[-1]["n_bytes"] < 1.3 * stored_rows[-1]["n_tokens"]


def test_empty_store_is_readable_and_cannot_be_overwritten(frame, tmp_path):
    assert TokenStore.write(frame(TOKENS, []), str(tmp_path), 10).read().collect() == []
    with pytest.raises(AnalysisException, match="already exists"):
        TokenStore.write(frame(TOKENS, [(1, None)]), str(tmp_path), 10)
    assert json.loads(Path(tmp_path, "header.json").read_text())["shard_ids"] == [0]


def test_plan_output_matches_reference_tokenizer(spark, archive, encode):
    expected, start = [], 0
    for doc_id, text in to_sorted_rows(
        plans.load(spark, archive, "documents").select("doc_id", "text")
    ):
        ids = encode(text)
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4"))))
        start += len(ids)
    with configured(spark, MANY_SHARDS):
        assert_rows(plans.stored_token_ids(spark, archive).drop("n_bytes"), expected)
