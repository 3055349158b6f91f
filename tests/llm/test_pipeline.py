"""Tests that each pipeline stage is applied to the output of the previous stage."""

from collections import Counter
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from corpus_pipeline import POSITION_COLUMN
from readingpacks.llm import jobs
from readingpacks.llm.mixing import DOCS_PER_BLOCK
from readingpacks.scale.lineage import stage_to_parquet
from tests.llm.corpus import make_document_table, documents, edited, generate_text
from tests.support import records, tuples


def write_corpus(path, docs: pa.Table, labels: dict[int, int]) -> str:
    pq.write_table(docs, path / "documents.parquet")
    columns = {
        "doc_id": pa.array(labels.keys(), pa.int64()),
        "quality": pa.array(labels.values(), pa.int32()),
    }
    pq.write_table(pa.table(columns), path / "labels.parquet")
    return str(path)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = Random(0)
    texts = dict(enumerate(generate_text(rng, 120) for _ in range(200)))
    # Add synthetic low-quality texts, an exact duplicate, a near-duplicate, a very long text, and null and empty texts.
    texts |= {
        200 + i: generate_text(rng, 80).upper().replace(" ", "!! ") for i in range(40)
    }
    texts |= {
        300: texts[1].capitalize(),
        301: edited(rng, texts[2], 1) + " end",
        302: generate_text(rng, 30_000, 10**4),
    }
    texts |= {303: None, 304: ""}
    ids = [*texts, 5]
    sources = [["hot", "hot", "hot", "hot", "a", None][doc_id % 6] for doc_id in ids]
    labels = {doc_id: int(doc_id < 200) for doc_id in range(160, 240)}
    data_dir = write_corpus(
        tmp_path,
        make_document_table([texts[doc_id] for doc_id in ids], ids, sources),
        labels,
    )

    tables = [jobs.table(spark, data_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        tables.append(stage_to_parquet(stage(spark, tables[-1], data_dir)))
    assert all(table.dtypes == tables[0].dtypes for table in tables[:-2])
    assert tables[-2].dtypes == [*tables[0].dtypes, (POSITION_COLUMN, "bigint")]
    assert tuples(tables[-1], POSITION_COLUMN, "doc_id") == tuples(
        tables[-2], POSITION_COLUMN, "doc_id"
    )
    _, high_quality_ids, exact_deduped_ids, near_deduped_ids, mixed_ids, encoded_ids = (
        [doc_id for (doc_id,) in tuples(table, "doc_id")] for table in tables
    )
    assert high_quality_ids == sorted([*range(200), 5, 300, 301, 302])
    assert exact_deduped_ids == sorted(set(high_quality_ids) - {1})
    assert near_deduped_ids == sorted(set(exact_deduped_ids) - {301})
    counts_before, counts_after = (
        Counter(source for (source,) in tuples(table, "source"))
        for table in tables[3:5]
    )
    # The weights are 12, 5 and 5 blocks. The hot source gets two extra slots before an exhausted small source is scheduled.
    assert counts_after == {**counts_before, "hot": 14 * DOCS_PER_BLOCK} and set(
        mixed_ids
    ) < set(near_deduped_ids)
    assert encoded_ids == mixed_ids
    tokens = tables[-1].toArrow()
    decoded = (
        jobs.load_tokenizer().decode(tokens["token_ids"].combine_chunks()).to_pylist()
    )
    assert decoded == [
        texts[doc_id].encode() for doc_id in tokens["doc_id"].to_pylist()
    ]


def test_deduplication_stages_handle_null_texts_and_ids(spark):
    docs = documents(spark, [None, "", "a", "a", "a"], [1, 2, None, 3, 3])
    assert tuples(corpus_pipeline.drop_exact_copies(spark, docs, ""), "doc_id") == [
        (None,),
        (2,),
        (3,),
    ]
    assert tuples(corpus_pipeline.drop_near_copies(spark, docs, ""), "doc_id") == [
        (None,),
        (1,),
        (2,),
        (3,),
    ]


def test_quality_stage_handles_null_and_duplicate_ids(spark, tmp_path):
    good_text = generate_text(Random(1), 50)
    data_dir = write_corpus(tmp_path, make_document_table([]), {1: 1})
    docs = documents(
        spark, [good_text, good_text, good_text, None, ""], [1, 1, None, None, 2]
    )
    assert tuples(
        corpus_pipeline.keep_good_quality(spark, docs, data_dir), "doc_id"
    ) == [(None,), (1,), (1,)]


def test_mixture_order_is_preserved_after_parquet_round_trip(spark, as_if_large):
    ids = [None, None, 7, 7, *range(92)]
    sources = ["a", "b", None] * 32
    docs = documents(
        spark, [f"from {source}" for source in sources], ids, sources
    ).selectExpr("*", f"0 AS {POSITION_COLUMN}")
    mixed = stage_to_parquet(corpus_pipeline.mix_to_target_weights(spark, docs, ""))
    assert len(mixed.inputFiles()) > 1 and tuples(mixed, "doc_id") == tuples(
        docs, "doc_id"
    )
    tokens = (
        corpus_pipeline.encode_tokens(spark, mixed, "")
        .toArrow()
        .sort_by(POSITION_COLUMN)
    )
    assert tokens[POSITION_COLUMN].to_pylist() == list(range(96))
    round_robin_texts = [
        text
        for text in (b"from None", b"from a", b"from b")
        for _ in range(DOCS_PER_BLOCK)
    ]
    assert (
        jobs.load_tokenizer().decode(tokens["token_ids"].combine_chunks()).to_pylist()
        == round_robin_texts * 4
    )


def test_empty_input(spark, tmp_path):
    tokens = corpus_pipeline.run(
        spark, write_corpus(tmp_path, make_document_table([]), {})
    )
    assert (
        tokens.columns == ["doc_id", POSITION_COLUMN, "token_ids", "n_tokens"]
        and records(tokens) == []
    )
