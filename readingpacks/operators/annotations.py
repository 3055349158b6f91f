"""Metrics for the tags volunteers assign to answers. A *vote* is a distinct (answer, tag, annotator) combination."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from readingpacks.functions.forms import filter_non_blank_responses
from readingpacks.operators.corpus import current, current_with_theme
from readingpacks.operators.geography import DISTRICT_KEYS, Registers
from readingpacks.scale.concurrency import shuffle_partitions
from readingpacks.scale.joins import (
    MeasuredFrame,
    Salting,
    broadcast_if_small,
    checkpoint_and_measure,
)
from readingpacks.scale.lineage import checkpoint, stage_to_parquet
from readingpacks.scale.ranking import top_n_per_group

ANSWER_KEYS = ["reference", "question_id"]
VOTE_KEYS = [*ANSWER_KEYS, "tag", "annotator"]

# Answers with more votes than this are treated as skewed and aggregated across tasks instead of within one.
MAX_VOTES_PER_WINDOW = 10_000
VOTES_PER_TASK = 20_000


def _distinct_votes(annotations: DataFrame) -> DataFrame:
    return annotations.select(*VOTE_KEYS).dropna().distinct()


def tag_totals(annotations: DataFrame) -> DataFrame:
    """Aggregate votes, answers, annotators and weight per question and tag, using each vote's maximum finite weight."""
    finite_weight = when(F.abs("weight") < float("inf"), col("weight"))
    votes = (
        annotations.dropna(subset=VOTE_KEYS)
        .groupBy(*VOTE_KEYS)
        .agg(coalesce(F.max(finite_weight), lit(0.0)).alias("weight"))
    )
    tag_stats = checkpoint(
        votes.groupBy("question_id", "tag").agg(
            count("*").alias("n_votes"),
            count_distinct("reference").alias("n_references"),
            count_distinct("annotator").alias("n_annotators"),
            F.sum("weight").alias("total_weight"),
        )
    )
    question_weights = broadcast_if_small(
        tag_stats.groupBy("question_id").agg(
            F.sum("total_weight").alias("question_weight")
        )
    )
    return tag_stats.join(question_weights, "question_id").select(
        *tag_stats.columns,
        try_divide("total_weight", "question_weight").alias("weight_share"),
    )


def top_tags(
    annotations: DataFrame, contributions: DataFrame, registers: Registers, n: int = 3
) -> DataFrame:
    """Return the top ``n`` tags by contribution count for each district and theme."""
    contribution_tags = checkpoint_and_measure(
        annotations.select("reference", "tag").dropna().distinct()
    )
    district_counts = (
        Salting(contribution_tags.rows, ["reference"], at_most=contribution_tags.n_rows)
        .join(
            contribution_tags.rows,
            current_with_theme(contributions, "postcode"),
            spread_by="tag",
        )
        .groupBy("postcode", "theme", "tag")
        .count()
        .join(registers.district_links, "postcode")
        .groupBy(*DISTRICT_KEYS, "theme", "tag")
        .agg(F.sum("count").alias("n_contributions"))
    )
    ranked_tags = top_n_per_group(
        district_counts,
        [*DISTRICT_KEYS, "theme"],
        [desc("n_contributions"), "tag"],
        n,
        "place",
    )
    return ranked_tags.select(
        *DISTRICT_KEYS, "theme", "place", "tag", "n_contributions"
    )


def consensus(annotations: DataFrame) -> DataFrame:
    """Return each annotated answer's most-voted tag and the fraction of its annotators who chose it."""
    # Grouping sets yield one row per (answer, tag) and per (answer, annotator), so one aggregation gives both counts.
    vote_counts = (
        _distinct_votes(annotations)
        .groupingSets([[*ANSWER_KEYS, "tag"], [*ANSWER_KEYS, "annotator"]], *VOTE_KEYS)
        .count()
    )
    top_tag = F.min(
        when(isnotnull("tag"), struct((-col("count")).alias("against"), "tag"))
    )
    return vote_counts.groupBy(*ANSWER_KEYS).agg(
        top_tag["tag"].alias("tag"),
        (-top_tag["against"]).alias("n_votes"),
        count("annotator").alias("n_annotators"),
        count("tag").alias("n_tags"),
        (-top_tag["against"] / count("annotator")).alias("agreement"),
    )


def coverage(annotations: DataFrame, contributions: DataFrame) -> DataFrame:
    """Compute annotation coverage per question.

    Counts all answers, those with at least one annotator, those with at least two, and orphans (annotated answer keys
    with no matching answer).
    """
    answered_question_ids = array_distinct(
        filter_non_blank_responses(col("responses"))["question_id"]
    )
    answers = current(contributions, answered_question_ids.alias("answered")).select(
        "reference",
        explode("answered").alias("question_id"),
        lit(None).cast("long").alias("annotator"),
    )
    answer_exists = col("exists")
    is_annotated = col("is_annotated")
    return (
        answers.dropna(subset=["question_id"])
        .union(annotations.dropna(subset=VOTE_KEYS).select(*ANSWER_KEYS, "annotator"))
        .groupBy(*ANSWER_KEYS)
        .agg(
            bool_or(isnull("annotator")).alias("exists"),
            isnotnull(F.min("annotator")).alias("is_annotated"),
            (F.min("annotator") < F.max("annotator")).alias("is_reviewed"),
        )
        .groupBy("question_id")
        .agg(
            count_if(answer_exists).alias("n_answers"),
            count_if(answer_exists & is_annotated).alias("n_annotated"),
            count_if(answer_exists & col("is_reviewed")).alias("n_reviewed"),
            count_if(~answer_exists).alias("n_orphans"),
        )
        .withColumn("coverage", try_divide("n_annotated", "n_answers"))
    )


def _compute_support_by_window(weighted_votes: DataFrame) -> DataFrame:
    """Compute each vote's support using window functions over votes already partitioned by answer."""
    tag_weight = F.sum("reliability").over(Window.partitionBy(*ANSWER_KEYS, "tag"))
    answer_weight = F.sum(when(col("is_first"), col("reliability"))).over(
        Window.partitionBy(*ANSWER_KEYS)
    )
    return weighted_votes.select(
        "annotator", (tag_weight / answer_weight).alias("support")
    )


def _compute_support_by_join(
    weighted_votes: DataFrame, tag_salting: Salting
) -> DataFrame:
    """Compute each vote's support by aggregating and joining back, for skewed answers whose votes span many tasks."""
    tag_weights = stage_to_parquet(
        weighted_votes.groupBy(*ANSWER_KEYS, "tag").agg(
            F.sum("reliability").alias("for_tag"),
            F.sum(when(col("is_first"), col("reliability"))).alias("firsts"),
        )
    )
    answer_weights = tag_weights.groupBy(*ANSWER_KEYS).agg(
        F.sum("firsts").alias("in_all")
    )
    support = checkpoint_and_measure(
        tag_weights.join(answer_weights, ANSWER_KEYS).selectExpr(
            *ANSWER_KEYS, "tag", "for_tag / in_all AS support"
        )
    )
    return tag_salting.look_up(weighted_votes, support, spread_by="annotator").select(
        "annotator", "support"
    )


def _split_multi_annotator_votes(
    annotations: DataFrame,
) -> tuple[DataFrame, DataFrame | None]:
    """Split votes on multi-annotator answers into regular votes, partitioned by answer, and skewed votes, if any.

    An annotator who assigned several tags counts once towards an answer's total, via the vote flagged ``is_first``.
    """
    votes = checkpoint_and_measure(_distinct_votes(annotations))
    skewed_answers = checkpoint_and_measure(
        votes.rows.groupBy(*ANSWER_KEYS)
        .agg(
            (
                (count("*") > MAX_VOTES_PER_WINDOW)
                & (F.min("annotator") < F.max("annotator"))
            ).alias("is_crowded")
        )
        .filter("is_crowded")
    )
    answer_window = Window.partitionBy(*ANSWER_KEYS)
    answer_annotator_keys = [*ANSWER_KEYS, "annotator"]
    regular_votes = (
        votes.rows.join(skewed_answers.for_join(), ANSWER_KEYS, "left_anti")
        .repartition(
            min(
                votes.n_rows // VOTES_PER_TASK + 1,
                shuffle_partitions(annotations.sparkSession),
            ),
            *ANSWER_KEYS,
        )
        .withColumn(
            "is_contested",
            F.min("annotator").over(answer_window)
            < F.max("annotator").over(answer_window),
        )
        .filter("is_contested")
        .select(
            *VOTE_KEYS,
            (
                col("tag")
                == F.min("tag").over(Window.partitionBy(*answer_annotator_keys))
            ).alias("is_first"),
        )
        .sortWithinPartitions(*ANSWER_KEYS, "tag")
    )
    if not skewed_answers.n_rows:
        return regular_votes, None
    skewed_votes = votes.rows.join(skewed_answers.for_join(), ANSWER_KEYS, "left_semi")
    first_votes = skewed_votes.groupBy(*answer_annotator_keys).agg(
        F.min("tag").alias("tag"), lit(True).alias("is_first")
    )
    return regular_votes, checkpoint(skewed_votes.join(first_votes, VOTE_KEYS, "left"))


def annotator_reliability(annotations: DataFrame, iterations: int = 10) -> DataFrame:
    """Iteratively score each annotator by mean agreement with the others, weighted by their reliability.

    Votes are shuffled by answer once, after which each iteration transfers only one score per annotator. If the scores
    are too large to broadcast, the votes are shuffled instead, with salting for high-volume annotators.
    """
    regular_votes, skewed_votes = _split_multi_annotator_votes(annotations)
    annotator_salting = Salting(annotations, ["annotator"])
    tag_salting = (
        None if skewed_votes is None else Salting(skewed_votes, [*ANSWER_KEYS, "tag"])
    )

    def update_scores(scores: MeasuredFrame | None) -> DataFrame:
        def add_reliability(votes: DataFrame) -> DataFrame:
            if scores is None:
                return votes.withColumn("reliability", lit(1.0))
            return annotator_salting.look_up(votes, scores, spread_by="reference")

        support = _compute_support_by_window(add_reliability(regular_votes))
        if skewed_votes is not None:
            support = support.union(
                _compute_support_by_join(add_reliability(skewed_votes), tag_salting)
            )
        return support.groupBy("annotator").agg(
            count("*").alias("n_votes"),
            least(avg("support"), lit(1.0)).alias("reliability"),
        )

    regular_votes.persist()
    try:
        scores = update_scores(None)
        for _ in range(iterations - 1):
            scores = update_scores(checkpoint_and_measure(scores))
        return checkpoint(scores)
    finally:
        regular_votes.unpersist()
