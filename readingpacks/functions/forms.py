"""Column expressions for a submitted form: payload size, reading time and answer types."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat_ws,
    floor,
    length,
    lit,
    octet_length,
    regexp_count,
    struct,
    to_json,
    when,
)

from readingpacks.functions.text import has_content

# String columns of a form. Answers are stored separately in the ``responses`` column.
FORM_FIELDS = (
    "contribution_id",
    "reference",
    "title",
    "published_at",
    "author_id",
    "author_type",
    "postcode",
)

# Parameters for published reading times: reading speed, word count overhead per question, and the word pattern.
WORDS_PER_MINUTE = 150
WORDS_PER_QUESTION = 10
TOKEN_PATTERN = "[A-Za-z01]+"
UNDER_A_MINUTE_LABEL = "moins de 1"

# Short questions and the listed prompts are treated as follow-ups to the previous question.
MIN_QUESTION_CHARS = 25
FOLLOW_UP_PROMPTS = ("Si oui, de quelle manière ?",)
YES, NO = "oui", "non"

# Upper bounds on JSON size: characters per escaped byte, and key overhead per form and per response.
_JSON_CHARS_PER_BYTE = 6
_JSON_CHARS_PER_FORM = 200
_JSON_CHARS_PER_RESPONSE = 60


def response_count(responses: Column) -> Column:
    """Return the number of responses, or 0 for a null array."""
    return coalesce(array_size(responses), lit(0))


def concat_answers(responses: Column) -> Column:
    """Concatenate a form's answers into one space-separated string."""
    return concat_ws(" ", responses["answer"])


def filter_non_blank_responses(responses: Column) -> Column:
    """Return the responses with a non-blank answer, preserving their order."""
    return F.filter(responses, lambda response: has_content(response["answer"]))


def payload_chars() -> Column:
    """Return the character count of a contribution row serialised as compact JSON."""
    return length(
        to_json(struct(*FORM_FIELDS, "responses"), {"ignoreNullFields": "false"})
    ).cast("long")


def is_payload_shorter_than(max_chars: int) -> Column:
    """Check ``payload_chars() < max_chars``, using a cheap upper bound to skip serialisation for most rows."""
    text = concat_ws(
        "",
        *FORM_FIELDS,
        "responses.question_id",
        "responses.question",
        "responses.answer",
    )
    upper_bound = (
        octet_length(text).cast("long") * _JSON_CHARS_PER_BYTE
        + response_count(col("responses")).cast("long") * _JSON_CHARS_PER_RESPONSE
        + _JSON_CHARS_PER_FORM
    )
    return (upper_bound < max_chars) | (payload_chars() < max_chars)


def weighted_words(responses: Column, token_pattern: str = TOKEN_PATTERN) -> Column:
    """Count the words in all answers, adding ``WORDS_PER_QUESTION`` for each non-empty answer.

    ``token_pattern`` must not match across a space.
    """
    n_answers = response_count(
        F.filter(responses["answer"], lambda answer: answer != "")
    )
    n_tokens = regexp_count(concat_answers(responses), lit(token_pattern))
    return n_tokens.cast("long") + n_answers.cast("long") * WORDS_PER_QUESTION


def reading_minutes(n_words: Column) -> Column:
    """Estimate the reading time in minutes, rounded down."""
    return floor(n_words / WORDS_PER_MINUTE)


def to_reading_hours(minutes: Column) -> Column:
    """Convert minutes to the ``reading_hours`` shown in a pack, rounded down."""
    return floor(minutes / 60).alias("reading_hours")


def reading_label(n_words: Column) -> Column:
    """Format the reading time in minutes for display under a contribution's title."""
    return when(
        n_words > WORDS_PER_MINUTE, reading_minutes(n_words).cast("string")
    ).otherwise(UNDER_A_MINUTE_LABEL)


def parse_yes_no(answer: Column) -> Column:
    """Parse an exact, case-insensitive ``YES`` or ``NO`` as a boolean. Return null for any other answer."""
    return when(answer.rlike(rf"(?i)\A{YES}\z"), True).when(
        answer.rlike(rf"(?i)\A{NO}\z"), False
    )


def classify_answer(question: Column, answer: Column) -> Column:
    """Classify an answer as ``follow_up``, ``yes_no`` or ``free_text``, which determines its layout."""
    is_follow_up = (
        question.isNull()
        | (length(question) < MIN_QUESTION_CHARS)
        | question.isin(*FOLLOW_UP_PROMPTS)
    )
    return (
        when(is_follow_up, "follow_up")
        .when(parse_yes_no(answer).isNotNull(), "yes_no")
        .otherwise("free_text")
    )
