"""Queries over stored contributions: current versions, answers and reading times."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    inline_outer,
    length,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from readingpacks.functions import forms, text
from readingpacks.functions.codes import has_theme, theme_label, extract_theme
from readingpacks.rules import DEFAULT_RULES, DrawRules
from readingpacks.scale.joins import checkpoint_and_measure
from readingpacks.scale.ranking import first_per_group

READING_HOURS_PER_YEAR = 8 * 365


def current(contributions: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``reference``, ``load_no`` and ``columns`` for the most recently loaded version of each contribution.

    ``columns`` are computed before the shuffle, so jobs that only need text metrics never shuffle the text itself.
    """
    versions = contributions.filter(col("reference").isNotNull()).select(
        "reference", "load_no", *columns
    )
    return first_per_group(versions, ["reference"], [desc("load_no")])


def get_current_forms(contributions: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate like :func:`current` while avoiding a shuffle of the text, for jobs that need it in full.

    The few references loaded more than once are identified from two narrow columns. If there are too many to
    broadcast, only the candidate duplicate rows are shuffled.
    """
    versions = contributions.filter(col("reference").isNotNull())
    load_stats = versions.groupBy("reference").agg(
        count("*").alias("n_loads"), F.max("load_no").alias("last_load")
    )
    duplicate_keys = checkpoint_and_measure(
        load_stats.filter(col("n_loads") > 1).drop("n_loads")
    )
    if duplicate_keys.is_small:
        is_superseded = (col("reference") == col("repeated")) & (
            col("load_no") < col("last_load")
        )
        latest = versions.join(
            duplicate_keys.for_join().toDF("repeated", "last_load"),
            is_superseded,
            "left_anti",
        )
    else:
        candidate_duplicates, unique_rows = duplicate_keys.sift(versions, "reference")
        latest = first_per_group(
            candidate_duplicates, ["reference"], [desc("load_no")]
        ).union(unique_rows)
    return latest.select("reference", "load_no", *columns)


def current_with_theme(contributions: DataFrame, *columns: Column | str) -> DataFrame:
    """Apply :func:`current` to contributions that have a theme, and add the ``theme`` column."""
    reference = col("reference")
    return current(contributions.filter(has_theme(reference)), *columns).withColumn(
        "theme", extract_theme(reference)
    )


def themed_references(contributions: DataFrame) -> DataFrame:
    """Return the distinct ``reference`` and ``theme`` of themed contributions, for jobs that ignore versions."""
    reference = col("reference")
    distinct_references = (
        contributions.filter(has_theme(reference)).select(reference).distinct()
    )
    return distinct_references.withColumn("theme", extract_theme(reference))


def with_size(contributions: DataFrame) -> DataFrame:
    """Add ``payload_chars`` if it is missing. Stored tables already have it, which avoids reading their text."""
    has_size = "payload_chars" in contributions.columns
    return (
        contributions
        if has_size
        else contributions.withColumn("payload_chars", forms.payload_chars())
    )


def fits(contributions: DataFrame, max_chars: int) -> Column:
    """Return a predicate for whether a contribution is short enough for a pack, using its stored size if available."""
    has_size = "payload_chars" in contributions.columns
    return (
        col("payload_chars") < max_chars
        if has_size
        else forms.is_payload_shorter_than(max_chars)
    ).alias("fits")


def get_eligible_contributions(
    contributions: DataFrame, *columns: Column | str, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Return ``reference``, ``theme`` and ``columns`` for the current contributions that are eligible for a pack."""
    flagged = current_with_theme(
        contributions, fits(contributions, rules.max_chars), *columns
    )
    return flagged.filter("fits").drop("fits", "load_no")


def get_eligible_listing(
    contributions: DataFrame, rules: DrawRules = DEFAULT_RULES
) -> DataFrame:
    """Return the same contributions as :func:`get_eligible_contributions`, with their chapter title and exact size."""
    contribution_sizes = current_with_theme(
        with_size(contributions), "postcode", "payload_chars"
    )
    return contribution_sizes.filter(col("payload_chars") < rules.max_chars).select(
        "reference",
        "theme",
        theme_label(col("theme")).alias("theme_label"),
        "postcode",
        "payload_chars",
    )


def word_count() -> Column:
    """Return the ``weighted_words`` column expression for a contribution."""
    return forms.weighted_words(col("responses")).alias("weighted_words")


def reading_times(contributions: DataFrame) -> DataFrame:
    """Return the weighted word count and reading time in minutes for each current contribution."""
    n_words = col("weighted_words")
    return current(contributions, word_count()).select(
        "reference",
        n_words,
        forms.reading_minutes(n_words).alias("reading_minutes"),
        forms.reading_label(n_words).alias("reading_label"),
    )


def reading_effort(contributions: DataFrame) -> DataFrame:
    """Return the word count and single-reader reading time per theme, plus an ``all`` row for the whole corpus."""
    themes = array(coalesce(extract_theme(col("reference")), lit("none")), lit("all"))
    word_counts = current(contributions, word_count()).select(
        explode(themes).alias("theme"), "weighted_words"
    )
    grand_total = contributions.sparkSession.range(1).select(lit("all").alias("theme"))
    n_words = coalesce(F.sum("weighted_words"), lit(0))
    hours = n_words / (forms.WORDS_PER_MINUTE * 60)
    return (
        word_counts.unionByName(grand_total, allowMissingColumns=True)
        .groupBy("theme")
        .agg(
            count("weighted_words").alias("n_contributions"),
            n_words.alias("weighted_words"),
            hours.alias("reading_hours"),
            (hours / READING_HOURS_PER_YEAR).alias("reading_years"),
        )
    )


def _explode_answers(contributions: DataFrame) -> DataFrame:
    exploded = contributions.select(
        "load_no", posexplode("responses.answer").alias("place", "answer")
    )
    return exploded.select("load_no", (col("place") + 1).alias("response_no"), "answer")


def cleaned_answers(contributions: DataFrame) -> DataFrame:
    """Clean the answers of all versions, producing one column for Latin-1 fonts and one that preserves Unicode."""
    return _explode_answers(contributions).select(
        "load_no",
        "response_no",
        text.clean_text(col("answer")).alias("latin1_text"),
        text.clean_text(col("answer"), latin1_only=False).alias("unicode_text"),
    )


def typeset_answers(contributions: DataFrame) -> DataFrame:
    """Format the answers of all versions as LaTeX, with and without a line break after each sentence."""
    return (
        _explode_answers(contributions)
        .withColumn("printable", text.printable(col("answer")))
        .select(
            "load_no", "response_no", text.capitalise(col("printable")).alias("typeset")
        )
        .withColumn("with_breaks", text.add_sentence_breaks(col("typeset")))
    )


def _answer_kind() -> Column:
    return forms.classify_answer(col("question"), col("answer"))


def explode_nonblank_answers(df: DataFrame) -> DataFrame:
    """Return one row per non-blank answer, with its ``response_no``, its ``kind`` and the form's other columns."""
    other_columns = [name for name in df.columns if name != "responses"]
    exploded = df.select(
        *other_columns, posexplode("responses").alias("place", "response")
    )
    answers = exploded.select(
        *other_columns, (col("place") + 1).alias("response_no"), "response.*"
    )
    return answers.filter(text.has_content(col("answer"))).withColumn(
        "kind", _answer_kind()
    )


def free_text_answers(contributions: DataFrame) -> DataFrame:
    """Return the free-text answers of the current contributions that have a theme."""
    reference = col("reference")
    themed_forms = get_current_forms(
        contributions.filter(has_theme(reference)),
        extract_theme(reference).alias("theme"),
        "responses",
    )
    answers = explode_nonblank_answers(themed_forms)
    return answers.filter(col("kind") == "free_text").select(
        "reference", "response_no", "theme", "answer"
    )


def classified_answers(contributions: DataFrame) -> DataFrame:
    """Classify the non-blank answers of current contributions by kind. A form with none gets one ``unanswered`` row."""
    numbered_responses = transform(
        "responses",
        lambda response, index: response.withField("response_no", index + 1),
    )
    current_forms = get_current_forms(
        contributions,
        forms.filter_non_blank_responses(numbered_responses).alias("given"),
    )
    answers = current_forms.select(
        "reference", forms.response_count(col("given")).alias("n_answers"), "given"
    ).select("reference", "n_answers", inline_outer("given"))
    return answers.select(
        "reference",
        coalesce("response_no", lit(0)).alias("response_no"),
        "question_id",
        "question",
        "answer",
        when(col("n_answers") == 0, "unanswered")
        .otherwise(_answer_kind())
        .alias("kind"),
        "n_answers",
    )


def response_rates(contributions: DataFrame) -> DataFrame:
    """Compute asked and answered counts, answer rate and answer length statistics per theme and question."""

    def measure_response(response: Column) -> Column:
        n_chars = when(
            text.has_content(response["answer"]),
            length(response["answer"]).cast("long"),
        )
        return struct(
            response["question_id"].alias("question_id"), n_chars.alias("n_chars")
        )

    response_lengths = current_with_theme(
        contributions, transform("responses", measure_response).alias("measures")
    )
    return (
        response_lengths.select("theme", inline("measures"))
        .groupBy("theme", "question_id")
        .agg(
            count("*").alias("n_asked"),
            count("n_chars").alias("n_answered"),
            (count("n_chars") / count("*")).alias("answer_rate"),
            avg("n_chars").alias("mean_chars"),
            F.max("n_chars").alias("max_chars"),
        )
    )
