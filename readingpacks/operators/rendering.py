"""Render contributions and cover pages as pack text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    isnotnull,
    lit,
    size,
    struct,
    transform,
    when,
)

from readingpacks.functions import forms
from readingpacks.functions.codes import explode_themes, theme_label
from readingpacks.functions.dates import extract_date_string
from readingpacks.functions.text import (
    add_list_breaks,
    add_sentence_breaks,
    clean_text,
    escape_latex,
    render_template,
    typeset,
)
from readingpacks.templates import DEFAULT_TEMPLATE, BlockTemplate, PackTemplate

# Sort keys that put the opening before, and the closing after, the chapters, which are keyed by theme.
_OPENING, _CLOSING = "", "~"


def _typeset_response(response: Column) -> Column:
    kind = forms.classify_answer(response["question"], response["answer"])
    return struct(
        kind.alias("kind"),
        when(kind != "follow_up", typeset(response["question"])).alias("question"),
        add_sentence_breaks(typeset(response["answer"])).alias("answer"),
    )


def render_blocks(
    contributions: DataFrame, template: BlockTemplate = DEFAULT_TEMPLATE.block
) -> DataFrame:
    """Typeset each row's ``title``, ``postcode`` and ``passages``, and render them as a ``block``. No shuffle."""

    def render_answer(answer: Column) -> Column:
        fields = {"question": answer["question"], "answer": answer["answer"]}
        return (
            when(
                answer["kind"] == "follow_up",
                render_template(template.follow_up, answer=answer["answer"]),
            )
            .when(
                answer["kind"] == "yes_no", render_template(template.yes_no, **fields)
            )
            .otherwise(render_template(template.free_text, **fields))
        )

    responses = col("responses")
    formatted = contributions.withColumns(
        {
            "title": typeset(col("title")),
            "postcode": typeset(col("postcode")),
            "published_day": extract_date_string(col("published_at")),
            "weighted_words": forms.weighted_words(responses),
            "answers": transform(
                coalesce(forms.filter_non_blank_responses(responses), array()),
                _typeset_response,
            ),
        }
    ).withColumn("reading_label", forms.reading_label(col("weighted_words")))

    heading_columns = (
        "title",
        "postcode",
        "published_day",
        "reference",
        "reading_label",
    )
    heading = render_template(
        template.heading, **{name: col(name) for name in heading_columns}
    )
    body = when(
        size("answers") > 0, array_join(transform("answers", render_answer), "")
    )
    passages = flatten(
        transform("answers", lambda answer: array(answer["question"], answer["answer"]))
    )
    return formatted.withColumns(
        {
            "passages": array_compact(passages),
            "block": concat(heading, body.otherwise(template.unanswered)),
        }
    ).drop("responses", "answers")


def _escape_name(column: str) -> Column:
    """Clean and LaTeX-escape a proper name for the cover, preserving characters outside Latin-1."""
    return escape_latex(clean_text(col(column), latin1_only=False))


def recipient_cover_text(covers: DataFrame, template: PackTemplate) -> DataFrame:
    """Render each recipient's ``addressee`` and ``facts`` from their cover statistics."""
    facts = concat_ws(
        "\n",
        when(
            col("n_authors") > 0,
            render_template(template.authors, n_authors=col("n_authors")),
        ),
        when(
            isnotnull("national_label"),
            render_template(
                template.ranks,
                dept_label=col("dept_label"),
                national_label=col("national_label"),
            ),
        ),
        when(
            isnotnull("meeting_label"),
            render_template(template.meetings, meeting_label=col("meeting_label")),
        ),
    )
    addressee = render_template(
        template.recipient,
        honorific=col("honorific"),
        first_name=_escape_name("first_name"),
        last_name=_escape_name("last_name"),
    )
    return covers.select(
        "target_id", addressee.alias("addressee"), facts.alias("facts")
    )


def area_cover_text(labelled_areas: DataFrame, template: PackTemplate) -> DataFrame:
    """Render the ``addressee`` of each area with a non-null label. ``facts`` is always empty for areas."""
    addressee = when(
        col("kind") == "postcode",
        render_template(
            template.postcode,
            code=_escape_name("target_id"),
            label=add_list_breaks(_escape_name("label")),
        ),
    ).otherwise(
        render_template(
            template.department,
            code=_escape_name("target_id"),
            label=_escape_name("label"),
        )
    )
    return labelled_areas.dropna(subset=["label"]).select(
        "target_id", addressee.alias("addressee"), lit("").alias("facts")
    )


def pack_sections(
    blocks: DataFrame,
    reading_hours: DataFrame,
    cover_text: DataFrame,
    template: PackTemplate,
) -> DataFrame:
    """Return one row of ``text`` per pack section, to be written in ``chapter`` and ``place`` order.

    ``blocks`` has ``target_id``, ``theme``, ``place`` and ``block``; ``reading_hours`` has one row per pack. For
    targets missing from ``cover_text``, the addressee falls back to ``target_id``.
    """

    def build_section(df: DataFrame, chapter: Column, text: Column) -> DataFrame:
        position = col("place") if "place" in df.columns else lit(None)
        return df.select(
            "target_id",
            chapter.alias("chapter"),
            position.alias("place"),
            text.alias("text"),
        )

    theme = col("theme")
    opening = render_template(
        template.opening,
        addressee=coalesce("addressee", _escape_name("target_id")),
        facts=col("facts"),
    )
    closing = render_template(template.closing, reading_hours=col("reading_hours"))
    heading = render_template(template.chapter, theme_label=theme_label(theme))
    return (
        build_section(
            reading_hours.join(cover_text, "target_id", "left"), lit(_OPENING), opening
        )
        .union(
            build_section(
                reading_hours.select("target_id", explode_themes()), theme, heading
            )
        )
        .union(build_section(blocks, theme, col("block")))
        .union(build_section(reading_hours, lit(_CLOSING), closing))
    )
