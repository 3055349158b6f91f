"""Tests that word-level BPE encoding and decoding match the tokenizers library on full texts."""

import os
from collections import Counter
from hashlib import sha256
from pathlib import Path
from random import Random
from string import ascii_lowercase
from unittest import mock

import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer

from readingpacks.llm import jobs, word_bpe
from readingpacks.llm.arrays import BYTES_PER_SLICE
from tests.llm.corpus import EDGE_CASE_TEXTS, column, documents, generate_text
from tests.support import read_table, tuples

# Synthetic fragments covering edge cases in normalisation, special tokens and the split pattern.
TEXT_FRAGMENTS = [
    *(
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
        "<|startoftext|>",
        "<|",
        "|>",
        "</w>",
        "'s",
        "'LL",
        "'",
        "it's",
        "...",
    ),
    *(
        "İ",
        "ΑΣ",
        "ß",
        "e",
        "J",
        "\u0301",
        "\u030c",
        "\u0338",
        "\u1100",
        "\u1161",
        "2023",
        "½",
        "😀",
        "\x00",
        "\ufeff",
    ),
    *(
        " ",
        " ",
        "\n",
        "\t",
        "\v",
        "\f",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "\u2028",
        "\u3000",
        "\u200b",
    ),
]


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_word_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.WORD_VOCABULARY_FILE))
    )


def test_edge_case_and_random_texts_match_library_across_chunks(
    spark, vocabulary, library, monkeypatch
):
    monkeypatch.setattr(word_bpe, "MAX_BYTES_PER_CHUNK", 60_000)
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "x" * 50_000,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=12)) for _ in range(1500)),
    ]
    texts += [
        "".join(chr(rng.randrange(0x3000)) for _ in range(40)) for _ in range(300)
    ]
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    encoded_df = word_bpe.encode(documents(spark, texts), vocabulary)
    assert column(encoded_df, "token_ids") == expected
    assert column(
        word_bpe.decode(encoded_df, vocabulary), "decoded"
    ) == library.decode_batch(expected, False)


def test_each_word_is_requested_once_per_chunk_and_encoded_once(vocabulary, library):
    texts = [
        f"the {generate_text(Random(seed), 300, vocabulary=50)} the"
        for seed in range(6)
    ]
    compressed = word_bpe._compress_rows(pa.array(texts))
    chunks = [
        pa.table({"chunk": [i] * 2, "packed": compressed[2 * i :][:2]})
        for i in range(3)
    ]
    requests = pa.concat_tables(
        word_bpe._build_shard_requests(chunk, n_shards=4) for chunk in chunks
    )
    counts = Counter(
        word
        for words in requests["words"].to_pylist()
        for word in zstandard.decompress(words).split()
    )
    assert counts[b"the"] == max(counts.values()) == len(chunks)

    spy = mock.Mock(wraps=library)
    with mock.patch.object(word_bpe, "Tokenizer", **{"from_str.return_value": spy}):
        for shard in range(4):
            batches = requests.filter(pa.compute.field("shard") == shard).to_batches(1)
            list(
                word_bpe._encode_shard_requests(
                    iter(batches), vocabulary.definition, vocabulary.word_end
                )
            )
    assert sorted(call.args[0] for call in spy.encode.call_args_list) == sorted(
        set(" ".join(texts).split())
    )


def test_worker_memory_stays_bounded_across_shards(vocabulary):
    rng = Random(0)
    words = " ".join("".join(rng.choices(ascii_lowercase, k=16)) for _ in range(10_000))
    request = pa.record_batch(
        {
            "chunk": [0],
            "shard": [0],
            "words": word_bpe._compress_rows(pa.array([words])),
        }
    )

    def measure_rss_bytes_after(n_shards: int) -> int:
        for _ in range(n_shards):
            list(
                word_bpe._encode_shard_requests(
                    iter([request]), vocabulary.definition, vocabulary.word_end
                )
            )
        return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    baseline_rss = measure_rss_bytes_after(3)
    assert measure_rss_bytes_after(15) - baseline_rss < 25 << 20


def test_large_batch_is_decoded_in_bounded_slices(vocabulary):
    batch = pa.array([[49407] * 1000] * 1000, pa.list_(pa.int32()))
    text_slices = list(word_bpe._decode_in_slices(iter([batch]), vocabulary.pieces))
    assert max(text_slice.nbytes for text_slice in text_slices) <= BYTES_PER_SLICE
    assert (
        pa.concat_arrays(text_slices).to_pylist()
        == [" ".join(["<|endoftext|>"] * 1000)] * 1000
    )


def test_preserves_null_and_duplicate_doc_ids(spark, vocabulary):
    encoded_df = word_bpe.encode(
        documents(spark, ["A cat", "A cat", "dog", None], [7, 7, None, None]),
        vocabulary,
    )
    expected = [
        (None, ""),
        (None, "dog</w>"),
        (7, "a</w> cat</w>"),
        (7, "a</w> cat</w>"),
    ]
    assert tuples(word_bpe.decode(encoded_df, vocabulary)) == expected


def test_decode_handles_invalid_ids_without_shuffle_and_preserves_other_columns(
    spark, vocabulary
):
    rows = [
        (1, None, "p", "old"),
        (2, [], "q", "old"),
        (3, [320, None, -1, 2**40, 49407], "r", "old"),
    ]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, token_ids array<long>, piece string, decoded string"
    )
    decoded_df = word_bpe.decode(encoded_df, vocabulary)
    assert tuples(decoded_df) == [
        (1, "p", ""),
        (2, "q", ""),
        (3, "r", "a</w> \ufffd \ufffd \ufffd <|endoftext|>"),
    ]
    assert "Exchange" not in decoded_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        tuples(
            word_bpe.decode(
                word_bpe.encode(documents(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_rejects_whitespace_preserving_vocabulary():
    with pytest.raises(ValueError, match="white space"):
        word_bpe.WordVocabulary.from_file(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
        )


def test_token_report_matches_library_on_sample_corpus(spark, sample, library):
    def to_expected(row: dict) -> tuple:
        ids = library.encode(row["text"] or "", add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), library.decode(ids, skip_special_tokens=False)
        return (
            row["doc_id"],
            len(ids),
            *(sha256(text.encode()).hexdigest() for text in texts),
        )

    assert tuples(jobs.word_token_report(spark, sample)) == sorted(
        map(to_expected, read_table(sample, "documents"))
    )
