"""Tests for exact deduplication with the hash index, including hash collisions and bucket splits."""

from collections import defaultdict
from hashlib import sha256
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import length, shiftleft

from readingpacks.llm import exact
from readingpacks.llm.__main__ import main
from readingpacks.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_or_cross_join,
    run_corpus_sql,
    documents,
    ascii_lower,
    generate_text,
)
from tests.support import assert_same_table, scans_of, stopping_at, tuples


def expected_groups(texts: list) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[ascii_lower(text)].append(doc_id)
    return sorted(
        (
            doc_id,
            ids[-1],
            len(ids),
            doc_id == ids[-1],
            sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_handles_hash_collisions_and_large_duplicate_groups(
    spark, tmp_path, as_if_large, monkeypatch
):
    monkeypatch.setattr(
        exact, "text_hash", lambda text: shiftleft(length(text).cast("long") % 4, 60)
    )
    rng = Random(0)
    texts = [*EDGE_CASE_TEXTS * 2, "É", "é", "ONE", "one ", *["Crowd", "crowD"] * 50]
    texts += [generate_text(rng, 1, 90) for _ in range(200)]
    rng.shuffle(texts)
    result_df = exact.TextIndex(spark, str(tmp_path), bucket_bytes=16_000).insert(
        documents(spark, texts)
    )
    assert tuples(result_df) == expected_groups(texts)
    assert_no_python_or_cross_join(result_df)
    records_df = spark.read.parquet(f"{tmp_path}/*-part/records")
    assert min(records_df.agg(F.max("chain"), F.max("overflow")).first()) > 1


def test_index_grows_across_batches_and_recovers_from_interrupted_write(
    spark, tmp_path
):
    rng = Random(1)
    texts = [generate_text(rng, 1, 400) for _ in range(600)] + ["crowd"] * 60
    rng.shuffle(texts)
    texts += ["CROWD", texts[0]]

    def insert_and_verify(start: int, end: int) -> exact.HashDirectory:
        index = exact.TextIndex(spark, str(tmp_path), bucket_bytes=2000)
        result_df = index.insert(documents(spark, texts[start:end], range(start, end)))
        assert tuples(result_df) == expected_groups(texts[:end])[start:]
        return index.directory()

    assert insert_and_verify(0, 10).depth == 0
    with stopping_at("part.done"):
        insert_and_verify(10, 660)
    assert insert_and_verify(10, 660).depth >= 5
    directory = insert_and_verify(660, 662)
    slots = tuples(directory.slots.rows, "slot", "bucket", "local_depth", "generation")
    assert [slot for slot, *_ in slots] == list(range(2**directory.depth))
    assert (
        1 <= len({bucket for _, bucket, _, generation in slots if generation == 2}) <= 4
    )


def test_fully_rewritten_generation_is_not_scanned(spark, tmp_path):
    index = exact.TextIndex(spark, str(tmp_path))
    index.insert(documents(spark, ["a", "b"]))
    assert index.obsolete() == []
    index.insert(documents(spark, ["A"], [2]))
    assert index.obsolete() == [f"{tmp_path}/00000001-part"]
    with scans_of(spark, "text") as scans:
        result_df = index.insert(documents(spark, ["a", "B"], [3, 4]))
    assert tuples(result_df, "doc_id", "group_size") == [(3, 3), (4, 2)]
    assert "00000002-part" in "".join(scans) and "00000001-part" not in "".join(scans)


def test_insert_is_idempotent_for_same_batch_id(spark, tmp_path):
    index = exact.TextIndex(spark, str(tmp_path))
    docs_df = documents(spark, ["a", "b"])
    assert (
        tuples(index.insert(docs_df, batch_id=1))
        == tuples(index.insert(docs_df, batch_id=1))
        == expected_groups("ab")
    )


def test_handles_null_and_duplicate_ids(spark):
    result_df = exact.find_exact_duplicates(
        documents(spark, ["a", "A", "a", "b"], [None, 3, 3, None])
    )
    expected = [
        (None, None, 1, True),
        (None, 3, 3, False),
        (3, 3, 3, False),
        (3, 3, 3, True),
    ]
    assert tuples(result_df, "doc_id", "keep_id", "group_size", "kept") == expected


def test_empty_input_returns_no_rows(spark):
    assert tuples(exact.find_exact_duplicates(documents(spark, []))) == []


def test_cli_output_matches_reference_sql_on_sample_corpus(spark, sample, tmp_path):
    main(["exact_copies", "--data", sample, "--result", f"{tmp_path}/result"])
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result").toArrow(),
        run_corpus_sql(sample, EXACT_DUPLICATES_SQL),
    )
