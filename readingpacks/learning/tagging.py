"""Tag suggestion with a sparse naive Bayes model stored as a DataFrame.

Each question has its own tags, so the model has one ``weight`` per (``question_id``, ``word``, ``tag``). Only words
significantly associated with a tag are kept, which removes noise and keeps the scoring join small.
Weights are quantized to integers so that scores do not depend on summation order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    explode_outer,
    floor,
    isnotnull,
    lit,
    log,
    map_from_entries,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from readingpacks.functions.text import extract_distinct_words
from readingpacks.scale.joins import Salting, broadcast_if_small, checkpoint_and_measure
from readingpacks.scale.lineage import checkpoint

# Significance threshold: a log-likelihood ratio of 3 corresponds to a p-value of about 1/140.
MIN_LOG_LIKELIHOOD_RATIO = 3.0
# With enough examples any difference is significant, so also require a minimum effect size (in-tag vs out-of-tag rate).
MIN_RATE_RATIO = 1.5
SMOOTHING = 3.0

_UNITS_PER_NAT = 1_000_000
# Sentinel ``word`` value for the rows that store tag priors. It never occurs as a token in an answer.
_PRIOR_KEY = ""


def _quantize_log_odds(log_odds: Column) -> Column:
    return floor(log_odds * _UNITS_PER_NAT).alias("weight")


def _log_likelihood_term(observed: Column, expected: Column) -> Column:
    return when(observed > 0, observed * log(try_divide(observed, expected))).otherwise(
        0.0
    )


def train(examples: DataFrame) -> DataFrame:
    """Train on ``question_id``, ``answer`` and ``tag``. Word counts are pooled across questions that share a tag."""
    tokenized = checkpoint(
        examples.select(
            "question_id", "tag", extract_distinct_words(col("answer")).alias("words")
        )
    )
    tag_counts = tokenized.groupBy("question_id", "tag").agg(
        count("*").alias("n_answers")
    )
    tag_totals = tag_counts.join(
        tokenized.groupBy("tag").agg(F.sum(size("words")).alias("volume")), "tag"
    )
    tag_shares = tag_totals.join(
        tag_totals.groupBy("question_id").agg(F.sum("volume").alias("total")),
        "question_id",
    ).select("question_id", "tag", try_divide("volume", "total").alias("share"))
    word_counts = (
        tokenized.select("tag", explode("words").alias("word"))
        .groupBy("tag", "word")
        .count()
    )
    word_stats = word_counts.join(broadcast_if_small(tag_shares), "tag").withColumn(
        "overall", F.sum("count").over(Window.partitionBy("question_id", "word"))
    )

    share = col("share")
    n_total = col("overall")
    n_in_tag = col("count")
    n_out_of_tag = n_total - n_in_tag
    llr = _log_likelihood_term(n_in_tag, n_total * share) + _log_likelihood_term(
        n_out_of_tag, n_total * (1 - share)
    )
    rate_ratio = (n_in_tag / share + SMOOTHING) / (
        try_divide(n_out_of_tag, 1 - share) + SMOOTHING
    )
    significant_words = word_stats.filter(
        (rate_ratio >= MIN_RATE_RATIO) & (llr >= MIN_LOG_LIKELIHOOD_RATIO)
    )
    return significant_words.select(
        "question_id", "word", "tag", _quantize_log_odds(log(rate_ratio))
    ).union(
        tag_counts.select(
            "question_id", lit(_PRIOR_KEY), "tag", _quantize_log_odds(log("n_answers"))
        )
    )


def predict(model: DataFrame, answers: DataFrame) -> DataFrame:
    """Return ``predicted_tag`` and ``confidence`` for each answer whose question is in the model."""
    answer_keys = ["reference", "response_no", "question_id"]
    is_prior = col("word") == _PRIOR_KEY
    join_keys = ["question_id", "word"]
    priors_agg = collect_list(struct("tag", "weight")).alias("priors")
    priors = broadcast_if_small(
        model.filter(is_prior).groupBy("question_id").agg(priors_agg)
    )
    word_weights = checkpoint_and_measure(model.filter(~is_prior))

    scorable_answers = answers.join(priors, "question_id", "left_semi")
    tokens = scorable_answers.select(
        *answer_keys, explode_outer(extract_distinct_words(col("answer"))).alias("word")
    )
    if word_weights.is_small:
        weighted_tokens = tokens.join(word_weights.for_join(), join_keys, "left")
    else:
        tokens = tokens.fillna({"word": _PRIOR_KEY})
        weighted_tokens = Salting(tokens, join_keys).join(
            tokens, word_weights.rows, spread_by="reference", how="left"
        )
    tag_scores = weighted_tokens.groupBy(*answer_keys, "tag").agg(
        F.sum("weight").alias("weight")
    )
    evidence = map_from_entries(
        collect_list(when(isnotnull("tag"), struct("tag", "weight")))
    )

    def compute_tag_cost(prior: Column) -> Column:
        weight = prior["weight"] + coalesce(
            try_element_at("evidence", prior["tag"]), lit(0)
        )
        return struct((-weight).alias("cost"), prior["tag"].alias("tag"))

    scored = (
        tag_scores.groupBy(*answer_keys)
        .agg(evidence.alias("evidence"))
        .join(priors, "question_id")
    )
    ranked = scored.withColumn(
        "ranking", sort_array(transform("priors", compute_tag_cost))
    )
    best = col("ranking")[0]
    sum_exp = aggregate(
        "ranking",
        lit(0.0),
        lambda acc, candidate: acc
        + exp((best["cost"] - candidate["cost"]) / _UNITS_PER_NAT),
    )
    return ranked.select(
        *answer_keys,
        best["tag"].alias("predicted_tag"),
        (1 / sum_exp).alias("confidence"),
    )
