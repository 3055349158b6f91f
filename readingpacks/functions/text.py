"""Column expressions for cleaning submitted text and escaping it for LaTeX."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    substring,
    transform,
    upper,
    when,
)

# Typographic quotes and their ASCII equivalents.
STRAIGHT_QUOTES = {"‘": "'", "’": "'", "“": '"', "”": '"'}
# HTML entities that the platform leaves in answers, in decoding order.
HTML_ENTITIES = {"&amp;": " & ", "&gt;": " > ", "&lt;": " < "}
# LaTeX special characters, and the commands for French quotes and line breaks.
LATEX_SPECIAL_CHARS = "&%$#_{}~\\"
GUILLEMETS = {"«": r" \og ", "»": r" \fg "}
LINE_BREAK = r"\newline"

_CONTROL_CHARS = r"[\x00-\x1F]"
_NOT_PRINTABLE_LATIN1 = r"[^\x20-\xFF]"
_NON_WHITESPACE = r"[^\p{Z}\x09-\x0D\x1C-\x1F\x85]"
# A match can only start at the first space of a run, which keeps the search linear in long runs.
_SPACES_BEFORE_PUNCTUATION = r" (?<!  ) *+(?=[.,])"
_APOSTROPHE = "’"
_PLAIN_TEXT_PATTERN = rf"\A[\x20-\xFF{_APOSTROPHE}&&[^{re.escape(LATEX_SPECIAL_CHARS)}{''.join(GUILLEMETS)}^]]*+\z"
_WORD = r"[\p{L}\p{M}\p{N}]+"
_LONG_WORD = r"\p{L}{4,}"
_PLACEHOLDER = re.compile(r"<<(\w+)>>")


def or_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def replace_literals(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def has_content(text: Column) -> Column:
    """Check whether the text contains a non-whitespace character. Return false for null."""
    return text.isNotNull() & text.rlike(_NON_WHITESPACE)


def extract_long_words(text: Column) -> Column:
    """Extract lower-cased words of at least four letters, which excludes most stop words."""
    return regexp_extract_all(lower(text), lit(_LONG_WORD), 0)


def extract_distinct_words(text: Column) -> Column:
    """Extract distinct lower-cased alphanumeric tokens of any length."""
    return array_distinct(regexp_extract_all(lower(text), lit(_WORD), 0))


def clean_text(text: Column, latin1_only: bool = True) -> Column:
    """Normalise quotes, remove control characters and decode HTML entities.

    With ``latin1_only``, also remove characters outside Latin-1, which the pack fonts cannot render.
    """
    normalised = replace_literals(or_empty(text), {**STRAIGHT_QUOTES, "^": " "})
    filtered = regexp_replace(
        normalised, _NOT_PRINTABLE_LATIN1 if latin1_only else _CONTROL_CHARS, ""
    )
    return replace_literals(filtered, HTML_ENTITIES)


def find_removed_characters(text: Column) -> Column:
    """Return an array of the characters that :func:`clean_text` removes, one element per occurrence."""
    return regexp_extract_all(
        text, lit(f"{_NOT_PRINTABLE_LATIN1}(?<![{''.join(STRAIGHT_QUOTES)}])"), 0
    )


def escape_latex(text: Column) -> Column:
    """Escape LaTeX special characters in cleaned text and convert French quotes to LaTeX commands."""
    return replace_literals(
        regexp_replace(text, f"[{re.escape(LATEX_SPECIAL_CHARS)}]", r"\\$0"), GUILLEMETS
    )


def printable(text: Column) -> Column:
    """Clean and escape raw text, and remove spaces before full stops and commas."""
    # Fast path: most texts only need their apostrophes normalised, which saves about a dozen passes.
    has_space_before_punct = text.contains(" .") | text.contains(" ,")
    is_plain = text.rlike(_PLAIN_TEXT_PATTERN) & ~has_space_before_punct
    sanitised = regexp_replace(
        escape_latex(clean_text(text)), _SPACES_BEFORE_PUNCTUATION, ""
    )
    return when(
        is_plain, replace_literals(text, {_APOSTROPHE: STRAIGHT_QUOTES[_APOSTROPHE]})
    ).otherwise(sanitised)


def capitalise(text: Column) -> Column:
    """Upper-case the first character unless it is the only one. ``text`` is evaluated several times."""
    capitalised = concat(upper(substring(text, 1, 1)), substr(text, lit(2)))
    return when(substring(text, 2, 1) != "", capitalised).otherwise(text)


def typeset(text: Column) -> Column:
    """Clean, escape and capitalise raw text for display in a pack."""
    # The one-element array binds the result to a lambda variable, so it is evaluated once even inside another lambda.
    return transform(array(printable(text)), capitalise)[0]


def add_sentence_breaks(text: Column) -> Column:
    """Insert a line break after each full stop that is followed by a space."""
    return replace_literals(text, {". ": f".{LINE_BREAK}\r\n"})


def add_list_breaks(text: Column) -> Column:
    """Put each item of a comma-separated list on its own line."""
    return replace_literals(text, {", ": f"{LINE_BREAK} "})


def split_template(template: str) -> list[str]:
    """Split a template into alternating literal text and placeholder names."""
    return _PLACEHOLDER.split(template)


def render_template(template: str, **fields: Column) -> Column:
    """Replace each ``<<name>>`` placeholder with the matching field. Null fields render as empty strings."""
    parts = split_template(template)
    if unknown := set(parts[1::2]) - set(fields):
        raise ValueError(
            f"template uses {sorted(unknown)}, but only {sorted(fields)} are available"
        )
    return concat_ws(
        "",
        *(
            fields[part].cast("string") if index % 2 else lit(part)
            for index, part in enumerate(parts)
        ),
    )
