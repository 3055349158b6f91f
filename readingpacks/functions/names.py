"""Column expressions for pack keys, e-mail addresses and cover page text."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_replace,
    sha2,
    split,
    substring,
    translate,
    when,
)

from readingpacks.functions.codes import POSTCODE_LENGTH
from readingpacks.functions.text import or_empty, replace_literals

EMAIL_DOMAIN = "example.org"

# ASCII replacements for ligatures that have no Unicode decomposition.
LIGATURES = {"æ": "ae", "œ": "oe"}

# Forms of address.
MASCULINE_HONORIFIC = "Monsieur le député"
FEMININE_HONORIFIC = "Madame la députée"

_LATIN_LETTERS = map(chr, (*range(0x00C0, 0x0250), *range(0x1E00, 0x1F00)))
_BASE_LETTERS = {
    letter: decomposed[0]
    for letter in _LATIN_LETTERS
    if len(decomposed := unicodedata.normalize("NFD", letter)) > 1
}


def strip_accents(text: Column) -> Column:
    """Remove precomposed and combining accents from Latin text, and expand ``LIGATURES``."""
    translated = translate(
        text, "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    return replace_literals(regexp_replace(translated, r"\p{M}", ""), LIGATURES)


def build_pack_key(last_name: Column, first_name: Column) -> Column:
    """The ``target_id`` of a representative, such as ``Le_Gall,Éloïse``."""
    return replace_literals(
        concat(or_empty(last_name), lit(","), or_empty(first_name)), {" ": "_"}
    )


def split_pack_key(target_id: Column) -> Column:
    """Split a pack key on commas into an array of names, surname first."""
    return split(replace_literals(target_id, {"_": " "}), ",")


def is_person_key(target_id: Column) -> Column:
    """Check whether a pack key identifies a person rather than an area."""
    return target_id.contains(",")


def classify_target(target_id: Column) -> Column:
    """Classify a pack key as ``recipient``, ``postcode`` or ``department`` based only on its format."""
    return (
        when(is_person_key(target_id), "recipient")
        .when(length(target_id) == POSTCODE_LENGTH, "postcode")
        .otherwise("department")
    )


def build_folder_name(target_id: Column) -> Column:
    """Build a readable, filesystem-safe folder name with a hash suffix to avoid collisions between keys."""
    slug = regexp_replace(strip_accents(target_id), "[^A-Za-z0-9]+", "_")
    return concat_ws(
        "-", substring(slug, 1, 80), substring(sha2(target_id, 256), 1, 24)
    )


def build_email_address(
    first_name: Column, last_name: Column, domain: str = EMAIL_DOMAIN
) -> Column:
    """Build ``first.last@domain``, lower-casing the names and removing their spaces and accents."""
    local_part = lower(concat(or_empty(first_name), lit("."), or_empty(last_name)))
    return concat(
        replace_literals(strip_accents(local_part), {" ": ""}), lit(f"@{domain}")
    )


def honorific(sex: Column) -> Column:
    """Return the masculine honorific if ``sex`` is ``M``, otherwise the feminine one."""
    return when(sex == "M", MASCULINE_HONORIFIC).otherwise(FEMININE_HONORIFIC)


def ordinal(rank: Column) -> Column:
    """Format a rank as a feminine French ordinal: ``1ère``, ``2e``."""
    return concat(rank.cast("string"), when(rank == 1, "ère").otherwise("e"))


def format_count(count: Column, noun: str) -> Column:
    """Format a count with its noun. Following French usage, the noun is plural only for counts above one."""
    return concat(
        count.cast("string"), when(count > 1, f" {noun}s").otherwise(f" {noun}")
    )
