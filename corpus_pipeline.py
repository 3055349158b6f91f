"""Pipeline from raw documents to token ids: quality filter, exact and near deduplication, source mixing, tokenization.

Each stage consumes the output of the previous one. All but the last pass every input column through unchanged, and
empty input produces empty output. Texts are never truncated, regardless of length.

Row order is not preserved when files are read back, so the mixture order is carried in the ``mixture_position`` column
from the mixing stage to the result. Sort or shard the result by that column to train in mixture order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from readingpacks.llm import bpe, jobs
from readingpacks.llm.exact import find_exact_duplicates
from readingpacks.llm.jaccard import find_near_duplicate_groups
from readingpacks.llm.mixing import mix_sources, compute_tempered_weights
from readingpacks.llm.quality import quality_score
from readingpacks.llm.rows import deduplicate_by_key, without
from readingpacks.scale.lineage import ScratchSpace, stage_to_parquet

POSITION_COLUMN = "mixture_position"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null texts and texts with no words are dropped. Scores depend only on the text, so null or duplicate ids have no
    effect on whether a row is kept.
    """
    return docs.filter(
        quality_score(spark, jobs.train_quality_model(spark, docs, sf_dir))
        >= jobs.MIN_QUALITY
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact duplicates, keeping the largest id for each text.

    Rows are first deduplicated by id. Rows with a null id are all kept.
    """
    docs = deduplicate_by_key(docs)
    return without(docs, find_exact_duplicates(docs).filter(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the smallest id in each group.

    Rows are first deduplicated by id. Rows with a null id or no words are never treated as near-duplicates.
    """
    docs = deduplicate_by_key(docs)
    return without(
        docs,
        find_near_duplicate_groups(docs).filter(col("doc_id") != col("component_id")),
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample with tempered weights to downweight large sources, and add or overwrite ``mixture_position``.

    Positions are unique even for null or duplicate ids. A null source is treated as a separate source.
    """
    mixture = mix_sources(
        docs.drop(POSITION_COLUMN), compute_tempered_weights(docs)
    ).filter("selected")
    return mixture.select("document.*", col("position").alias(POSITION_COLUMN))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row, returning ``doc_id``, ``mixture_position`` if present, ``token_ids`` and ``n_tokens``.

    Null or empty text produces no tokens.
    """
    encoded = bpe.encode(
        docs, jobs.load_tokenizer(), *{POSITION_COLUMN}.intersection(docs.columns)
    )
    return encoded.withColumn("n_tokens", size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing intermediate results to shared storage."""
    *early_stages, last_filter, encode = (stage for _, stage in STAGES)
    docs = jobs.table(spark, sf_dir, "documents")
    with ScratchSpace(spark) as scratch:
        for stage in early_stages:
            docs = scratch.stage(stage(spark, docs, sf_dir))
        docs = stage_to_parquet(last_filter(spark, docs, sf_dir))
    return encode(spark, docs, sf_dir)
