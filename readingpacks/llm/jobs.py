"""Jobs that run the operators on the tables in a data directory, with production settings.

Each job takes a SparkSession and a directory containing ``documents.parquet`` (``doc_id``, ``text``, ``source``) and,
where needed, ``labels.parquet`` (``doc_id``, ``quality``), ``embeddings.parquet`` (``vec_id``, ``embedding``),
``benchmark.parquet`` (``item_id``, ``text``) or ``conversations.parquet`` (``conv_id``, ``turn``, ``role``, ``text``).
Results are compact reports: long outputs appear as SHA-256 digests in lower-case hex, so runs are cheap to compare.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    count,
    crc32,
    expr,
    lit,
    replace,
    sha2,
    size,
    substr,
    substring_index,
    to_json,
)

from readingpacks.llm import bpe, pii, secrets, word_bpe
from readingpacks.llm.columns import count_spans_of_kind, format_spans
from readingpacks.llm.conversations import repair_conversations, summarize_repairs
from readingpacks.llm.embeddings import find_near_duplicate_vectors
from readingpacks.llm.exact import find_exact_duplicates
from readingpacks.llm.jaccard import find_near_duplicate_groups
from readingpacks.llm.licenses import find_licenses
from readingpacks.llm.lines import drop_repeated_lines
from readingpacks.llm.mixing import mix_sources, compute_tempered_weights
from readingpacks.llm.quality import QualityModel, fit_quality_model, score_quality
from readingpacks.llm.search import ranked_search
from readingpacks.llm.seed_findings import build_seed_findings

MIN_QUALITY = 0.3
N_FOLDS = 5
RANK_FILE = "byte_bpe_50k.tiktoken"
WORD_VOCABULARY_FILE = "word_bpe_49k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % N_FOLDS == 0, lit(False)
    )


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train a quality model on ``docs``, excluding the labels of the 20% holdout set."""
    return fit_quality_model(
        docs, table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.Tokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, or from ``$TOKENIZER_DIR`` by default."""
    return bpe.Tokenizer.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE)
    )


def load_word_vocabulary(tokenizer_dir: str | None = None) -> word_bpe.WordVocabulary:
    """Load the production vocabulary with end-of-word markers from the same directory as :func:`load_tokenizer`."""
    return word_bpe.WordVocabulary.from_file(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], WORD_VOCABULARY_FILE)
    )


def _build_span_report(findings: DataFrame, base_kinds: tuple[str, ...]) -> DataFrame:
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.kind.isin(*base_kinds))
    return findings.select(
        "doc_id",
        *(count_spans_of_kind(spans, kind).alias(f"n_{kind}") for kind in base_kinds),
        sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality ``score``, ``predicted`` label (1 for good) and ``held_out`` flag."""
    docs = table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model(spark, docs, data_dir))
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scores.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret counts by base kind, a digest of those spans, and all detected spans."""
    docs = table(spark, data_dir, "documents")
    return _build_span_report(
        secrets.find_secrets(docs, secrets.fit_secret_model(build_seed_findings(docs))),
        secrets.BASE_KINDS,
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII counts by base kind, a digest of those spans, and all detected spans."""
    return _build_span_report(
        pii.find_pii(table(spark, data_dir, "documents")), pii.BASE_KINDS
    )


def token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's token count and digests of its token ids and decoded bytes."""
    return bpe.round_trip(
        table(spark, data_dir, "documents"), load_tokenizer(tokenizer_dir)
    ).select(
        "doc_id",
        expr("octet_length(packed_ids) DIV 4").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def word_token_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's subword token count and digests of its decimal token ids and decoded text."""
    vocabulary = load_word_vocabulary(tokenizer_dir)
    # to_json writes all ids into one buffer, whereas a cast would fill the heap with one string per id.
    comma_separated_ids = substring_index(substr(to_json("token_ids"), lit(2)), "]", 1)
    decimal_ids = replace(comma_separated_ids, lit(","), lit(" "))
    encoded = word_bpe.encode(table(spark, data_dir, "documents"), vocabulary).select(
        "*",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(decimal_ids, 256).alias("ids_sha256"),
    )
    decoded = word_bpe.decode(encoded, vocabulary)
    return decoded.withColumn("decoded_sha256", sha2("decoded", 256)).drop("decoded")


def conversation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each conversation's validation errors, its minimum-cost repair edits, and a digest of the result."""
    return summarize_repairs(
        repair_conversations(table(spark, data_dir, "conversations"))
    )


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matching documents for each benchmark item, to check for benchmark contamination."""
    return ranked_search(
        table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected ``licenses`` (sorted and comma-separated) and highest containment score."""
    docs = table(spark, data_dir, "documents")
    # Add a null-license row for every id so that documents without a license still appear in the report.
    matches = find_licenses(docs).unionByName(
        docs.select("doc_id"), allowMissingColumns=True
    )
    return matches.groupBy("doc_id").agg(
        count("license").alias("n_licenses"),
        array_join(array_sort(collect_list("license")), ",").alias("licenses"),
        F.max("containment").alias("containment"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one kept from its group of exact duplicates."""
    return find_exact_duplicates(table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using Jaccard similarity >= 0.75 on five-word shingles."""
    return find_near_duplicate_groups(table(spark, data_dir, "documents"))


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and near-duplicate group, using cosine similarity >= 0.9."""
    return find_near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines seen in earlier documents, and report total and dropped line counts and a text digest per document."""
    cleaned = drop_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in a data mixture whose tempered weights downweight large sources."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source")
    return (
        mix_sources(docs, compute_tempered_weights(docs))
        .select("document.*", "*")
        .drop("document")
    )
