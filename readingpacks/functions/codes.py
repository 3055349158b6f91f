"""Column expressions for themes, postcodes, and commune, district and department codes."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    concat,
    create_map,
    explode,
    lit,
    overlay,
    substring,
    when,
)

from readingpacks.rules import THEME_LABELS, THEMES

# Mainland postcodes sort between these prefixes. From the overseas prefix on, department codes have three characters.
FIRST_MAINLAND_PREFIX = "01"
FIRST_OVERSEAS_PREFIX = "97"

# Departments that get their own pack.
PACK_DEPARTMENTS = tuple(
    f"{number:02d}" for number in (*range(1, 96), *range(971, 975))
)

# City commune code -> postcode range or prefix, for cities whose boroughs have their own commune codes.
CITY_POSTCODE_RANGES = {"13055": ("13001", "13016"), "69123": ("69001", "69009")}
CITY_POSTCODE_PREFIXES = {"75056": "75"}

# Numeric prefix in the postal register -> equivalent letter prefixes in the district register.
OVERSEAS_PREFIXES = {
    "97": ("ZA", "ZB", "ZC", "ZD", "ZM", "ZS"),
    "98": ("ZN", "ZP", "ZX", "ZZ"),
}

# Corsican postcodes start with 20, which is not a valid department code.
CORSICA_POSTAL, CORSICA_REGISTER = "20", "2A"

POSTCODE_LENGTH = 5


def extract_theme(reference: Column) -> Column:
    """Extract the theme prefix from a reference such as ``3-1742``. Return null if it is not a known theme."""
    prefix = substring(reference, 1, 1)
    return when(prefix.isin(*THEMES), prefix)


def has_theme(reference: Column) -> Column:
    """Check whether a reference starts with a theme, using a range to allow Parquet predicate pushdown."""
    return (reference >= THEMES[0]) & (reference < chr(ord(THEMES[-1]) + 1))


def theme_label(theme: Column) -> Column:
    """Look up the chapter title for a theme."""
    return create_map(*(lit(text) for pair in THEME_LABELS.items() for text in pair))[
        theme
    ]


def explode_themes() -> Column:
    """Explode each row into one row per theme, in a column named ``theme``."""
    return explode(lit(list(THEMES))).alias("theme")


def zero_pad(code: Column, width: int) -> Column:
    """Left-pad a code with zeros to ``width``. Unlike ``lpad``, keep the rightmost characters of a longer code."""
    return substring(concat(lit("0" * width), code), -width, width)


def resolve_city_commune(commune: Column, postcode: Column) -> Column:
    """Return the parent city's commune code for a borough postcode, otherwise ``commune``."""
    by_range = (
        when(postcode.between(*bounds), city)
        for city, bounds in CITY_POSTCODE_RANGES.items()
    )
    by_prefix = (
        when(postcode.startswith(prefix), city)
        for city, prefix in CITY_POSTCODE_PREFIXES.items()
    )
    return coalesce(*by_range, *by_prefix, commune)


def postal_commune(commune: Column) -> Column:
    """Convert a commune code from the district register format to the postal register format."""
    prefix = substring(commune, 1, 2)
    overseas_codes = (
        when(prefix.isin(*letter_prefixes), overlay(commune, lit(postal_prefix), 1))
        for postal_prefix, letter_prefixes in OVERSEAS_PREFIXES.items()
    )
    return coalesce(*overseas_codes, commune)


def department_of(code: Column) -> Column:
    """Extract the department prefix from a postcode or area code. The code is not validated."""
    return when(code < FIRST_OVERSEAS_PREFIX, substring(code, 1, 2)).otherwise(
        substring(code, 1, 3)
    )


def to_register_department(code: Column) -> Column:
    """Map a postal department code to its code in the department register."""
    return when(code == CORSICA_POSTAL, CORSICA_REGISTER).otherwise(code)


def is_valid_postcode(postcode: Column) -> Column:
    """Check whether a postcode is exactly five ASCII digits."""
    return postcode.rlike(r"\A[0-9]{5}\z")


def get_reporting_department(postcode: Column) -> Column:
    """Return the department used in statistics, or ``none`` for a missing or malformed postcode."""
    return when(is_valid_postcode(postcode), department_of(postcode)).otherwise("none")


def get_postcode_prefixes(postcode: Column) -> Column:
    """Return a postcode's candidate area codes, so that prefix matching can use an equi-join."""
    return array_distinct(
        array(department_of(postcode), substring(postcode, 1, POSTCODE_LENGTH))
    )


def is_out_of_area(postcode: Column) -> Column:
    """Check whether a postcode sorts outside the mainland range. Return false for null."""
    return coalesce(
        ~postcode.between(FIRST_MAINLAND_PREFIX, FIRST_OVERSEAS_PREFIX), lit(False)
    )
