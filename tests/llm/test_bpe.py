"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
import os
from hashlib import sha256
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from readingpacks.llm import bpe, jobs
from readingpacks.llm.pieces import SPLIT_PATTERN, pretokenize
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents
from tests.support import read_table, tuples


def load_reference_encoding(file_name: str) -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], file_name).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        file_name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def tokenizer():
    return jobs.load_tokenizer()


@pytest.fixture(scope="module")
def expected():
    return load_reference_encoding(jobs.RANK_FILE).encode_ordinary


def test_pretokenize_returns_expected_pieces_and_offsets():
    pieces, offsets = pretokenize(pa.array(["I'll go  2x!'s\n\n é ", "", "'re"]))
    assert (
        b"|".join(pieces.to_pylist()).decode() == "I|'ll| go| | 2|x|!'|s|\n\n| é| |'re"
    )
    assert offsets.tolist() == [0, 11, 11, 12]


@settings(deadline=None)
@given(
    st.lists(
        st.text() | st.text("'''strevmld  \n\t　\x85\x1cé1٣!😀"),
        min_size=1,
        max_size=20,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, expected, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert token_ids.to_pylist() == list(map(expected, texts))
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_ties_merge_leftmost_at_and_above_each_bucket_width(tokenizer, expected):
    rng = Random(1)
    lengths = [width + offset for width in bpe.MATRIX_WIDTHS for offset in (0, 1)] + [
        20_000
    ]
    texts = [
        "".join(rng.choices(alphabet, k=length))
        for length in lengths
        for alphabet in ("a", "=-", "etaoin")
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(map(expected, texts))


def test_multilingual_rank_file_matches_tiktoken():
    file_name = "byte_bpe_multi_50k.tiktoken"
    texts = ["Größenwahn übrigens", "日本語のテキスト", "<|endoftext|>"]
    multilingual_tokenizer = bpe.Tokenizer.from_file(
        Path(os.environ["TOKENIZER_DIR"], file_name)
    )
    assert multilingual_tokenizer.encode(
        pa.array(texts)
    ).to_pylist() == load_reference_encoding(file_name).encode_ordinary_batch(texts)


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256"):
        bpe.Tokenizer({b"a": 0})


def test_edge_case_rows_round_trip(spark, tokenizer, expected):
    texts = [*EDGE_CASE_TEXTS, "twice", "twice", "no id"]
    ids = [*range(len(EDGE_CASE_TEXTS)), 9, 9, None]
    encoded_df = bpe.encode(documents(spark, texts, ids), tokenizer)
    assert column(encoded_df, "token_ids") == [expected(text or "") for text in texts]
    assert column(bpe.decode(encoded_df, tokenizer), "decoded") == [
        (text or "").encode() for text in texts
    ]
    assert bpe.round_trip(documents(spark, []), tokenizer).count() == 0


def test_unknown_ids_decode_as_replacement_characters(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(0, [64, -1, None, 10**9]), (1, None)], "doc_id long, token_ids array<int>"
    )
    assert column(bpe.decode(encoded_df, tokenizer), "decoded") == [
        "a���".encode(),
        b"",
    ]


def test_token_report_hashes_token_ids_and_decoded_bytes(spark, sample, expected):
    def build_expected_row(doc: dict) -> tuple:
        ids = np.array(expected(doc["text"]), "<u4")
        return (
            doc["doc_id"],
            len(ids),
            sha256(ids).hexdigest(),
            sha256(doc["text"].encode()).hexdigest(),
        )

    assert tuples(jobs.token_report(spark, sample)) == sorted(
        map(build_expected_row, read_table(sample, "documents"))
    )
