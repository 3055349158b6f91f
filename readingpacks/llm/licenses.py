"""Detect license notices and full license texts by MinHash retrieval and exact containment, using the DataFrame API.

A shingle is a word bigram. Overlapping windows slide over a text's shingles, and each band of a window's MinHash
signature is looked up in an index of short template segments. Candidate notices are verified inline against the
shingles around the window. A full text would be retrieved thousands of times, so its hits are counted first and it is
verified once, only in the few documents with enough hits. Other documents are never shuffled.

Licenses often resemble or quote each other, so matches superseded by a better match are dropped.
"""

from collections.abc import Iterator, Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_distinct,
    exists,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from readingpacks.llm.columns import text_or_empty
from readingpacks.llm.license_bands import (
    HASH_MASK,
    HASHES_PER_BAND,
    SHINGLE_MASK,
    SEGMENT_LENGTH,
    STRIDE,
    WINDOW,
    Band,
    choose_bands,
)
from readingpacks.llm.license_templates import TEMPLATES, LicenseTemplate
from readingpacks.llm.rows import explode_literals, create_literal_df
from readingpacks.scale.joins import checkpoint_and_measure

MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-4
# All segments of a full text are indexed, using just enough bands for this many keys, so the index fits in the cache.
KEYS_PER_TEXT = 300

# A sequence of letters and digits. A "-0" suffix is part of the word, because MIT-0 and MIT are different licenses.
_WORD_PATTERN = r"[\p{L}\p{N}]+(?:-(?<=\p{L}-)0\b)?"


def _with_shingles(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add a column with the shingle hashes of the lowercased text, in order."""
    tokenized = df.withColumn(
        "words", regexp_extract_all(lower(text), lit(_WORD_PATTERN), 0)
    )
    n_shingles = greatest(size("words") - 1, lit(0))
    first_words = F.slice("words", 1, n_shingles)
    second_words = F.slice("words", 2, n_shingles)
    return tokenized.withColumn(
        output_col, zip_with(first_words, second_words, lambda x, y: xxhash64(x, y))
    ).drop("words")


def _with_band_keys(
    df: DataFrame, last_start: Column, width: int, stride: Column, bands: list[Band]
) -> DataFrame:
    """Explode ``shingles`` into one row per window and band, with the window's ``start`` and the band's ``key``.

    Using plain expressions over exploded rows keeps this in whole-stage codegen, which avoids copying the shingles.
    """
    starts = sequence(lit(0), greatest(last_start, lit(0)), stride)
    windows = df.withColumn("start", explode(when(size("shingles") > 0, starts)))
    # Pad trailing windows by repeating the last shingle, which does not affect the minimum hash.
    positions = (least(col("start") + i, size("shingles") - 1) for i in range(width))
    members = {
        f"member{i}": col("shingles")[pos].bitwiseAND(SHINGLE_MASK)
        for i, pos in enumerate(positions)
    }

    multiplier_cols = [f"multiplier{i}" for i in range(len(bands[0]))]
    band_rows = [
        dict(zip(multiplier_cols, band), band=band_id)
        for band_id, band in enumerate(bands)
    ]
    exploded_bands = explode_literals(
        band_rows, ", ".join(f"{name} long" for name in (*multiplier_cols, "band"))
    )
    min_hashes = [
        least(*(expr(f"({member} * {name}) & {HASH_MASK}") for member in members))
        for name in multiplier_cols
    ]
    banded = windows.withColumns(members).select("*", exploded_bands)
    return banded.withColumn("key", xxhash64(*min_hashes)).drop(
        *members, *multiplier_cols
    )


def _small(df: DataFrame) -> DataFrame:
    if not (measured := checkpoint_and_measure(df)).is_small:
        raise ValueError(
            "these templates are too many to broadcast; scan for them in several calls"
        )
    return measured.for_join()


def _template_shingles(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [
        {"template": template_id, **template._asdict()}
        for template_id, template in enumerate(templates)
    ]
    df = create_literal_df(
        spark, rows, "template int, license string, text string, is_whole boolean"
    )
    key_phrase = when(col("is_whole"), "").otherwise(
        regexp_extract("text", r"\[(.*)\]", 1)
    )
    df = _with_shingles(
        _with_shingles(df, key_phrase, "key_phrase"), col("text"), "shingles"
    )
    return _small(df.drop("text").withColumn("wanted", array_distinct("shingles")))


def _index(templates_df: DataFrame, bands: list[Band]) -> DataFrame:
    """Build the band key index over all notice segments (with verification columns) and disjoint full-text segments."""
    is_whole = col("is_whole")
    n_shingles = size("shingles")
    segments = _with_band_keys(
        templates_df,
        n_shingles - SEGMENT_LENGTH,
        SEGMENT_LENGTH,
        when(is_whole, SEGMENT_LENGTH).otherwise(1),
        bands,
    )
    notice_shingles = when(~is_whole, col("wanted")).alias("wanted")
    radius = when(~is_whole, n_shingles).alias("reach")
    entries = segments.filter(
        ~is_whole | (col("band") * n_shingles < KEYS_PER_TEXT * SEGMENT_LENGTH)
    )
    return _small(
        entries.select(
            "key", "template", "is_whole", "key_phrase", notice_shingles, radius
        ).distinct()
    )


def _find_template_hits(
    docs: DataFrame, templates_df: DataFrame, bands: list[Band], min_containment: float
) -> DataFrame:
    """Return ``n_hits``, the first ``near_word`` and, for notices, ``containment`` per ``doc_id`` and ``template``."""
    shingled = _with_shingles(
        docs.select("doc_id", "text"), text_or_empty(), "shingles"
    ).drop("text")
    windows = _with_band_keys(
        shingled, size("shingles") - 1, WINDOW, lit(STRIDE), bands
    )
    context_start = greatest(col("start") - col("reach"), lit(0))
    context = F.slice(
        "shingles",
        context_start + 1,
        col("start") + WINDOW + col("reach") - context_start,
    )
    containment = when(
        ~col("is_whole"), size(array_intersect("wanted", context)) / size("wanted")
    )
    is_verified = (containment >= min_containment) & (
        size(array_except("key_phrase", context)) == 0
    )
    hits = windows.join(_index(templates_df, bands), "key").filter(
        col("is_whole") | is_verified
    )
    return hits.groupBy("doc_id", "template").agg(
        F.max(containment).alias("containment"),
        F.min("start").cast("long").alias("near_word"),
        count_distinct("key").alias("n_hits"),
    )


def _find_embedded_notices(
    template: Row, others: list[Row], min_containment: float
) -> Iterator[dict]:
    """Yield the shorter notices of other licenses that match within this template, with their containment."""
    shingles = set(template.wanted)
    for other in others:
        if (
            not other.is_whole
            and other.license != template.license
            and len(other.wanted) < len(shingles)
        ):
            containment = len(shingles.intersection(other.wanted)) / len(other.wanted)
            if containment >= min_containment and shingles.issuperset(other.key_phrase):
                yield {"template": other.template, "containment": containment}


def _min_hits(n_shingles: int, n_bands: int, min_containment: float) -> int:
    """Return a third of a full text's expected hits in the worst case, where each missing shingle breaks a segment."""
    n_intact = n_shingles * (1 / SEGMENT_LENGTH - (1 - min_containment))
    n_indexed_bands = min(n_bands, ceil(KEYS_PER_TEXT * SEGMENT_LENGTH / n_shingles))
    return ceil(
        n_intact * n_indexed_bands * (SEGMENT_LENGTH / WINDOW) ** HASHES_PER_BAND / 3
    )


def _build_template_metadata(
    spark: SparkSession, hashed: list[Row], n_bands: int, min_containment: float
) -> DataFrame:
    """Return each template's ``license``, embedded notices (``quotes``) and verification threshold (``min_hits``)."""
    metadata = [
        {
            "template": template.template,
            "license": template.license,
            "min_hits": (
                _min_hits(len(template.shingles), n_bands, min_containment)
                if template.is_whole
                else 1
            ),
            "quotes": list(_find_embedded_notices(template, hashed, min_containment)),
        }
        for template in hashed
    ]
    schema = "template int, license string, min_hits int, quotes array<struct<template int, containment double>>"
    return _small(create_literal_df(spark, metadata, schema))


def _verify_full_text_hits(
    docs: DataFrame, hits: DataFrame, templates_df: DataFrame, min_containment: float
) -> DataFrame:
    """Return the full-text ``hits`` that meet ``min_containment``, with their ``present`` and ``absent`` shingles."""
    by_document = hits.groupBy(
        xxhash64("doc_id").alias("lot"), col("doc_id").alias("candidate")
    )
    candidates = checkpoint_and_measure(
        by_document.agg(
            collect_list(struct("template", "near_word")).alias("retrieved")
        )
    )
    keyed_docs = docs.select(xxhash64("doc_id").alias("lot"), "doc_id", "text")
    candidate_docs = candidates.prefilter(keyed_docs, "lot").drop("lot")
    candidate_docs = candidate_docs.join(
        candidates.for_join(), col("doc_id").eqNullSafe(col("candidate"))
    )
    pairs = _with_shingles(candidate_docs, text_or_empty(), "own").select(
        "doc_id", "own", inline("retrieved")
    )
    compared = pairs.join(templates_df, "template").withColumn(
        "absent", array_except("wanted", "own")
    )
    containment = (size("wanted") - size("absent")) / size("wanted")
    present = array_except("wanted", "absent").alias("present")
    verified = compared.filter(containment >= min_containment)
    return verified.select(
        "doc_id",
        "template",
        "near_word",
        containment.alias("containment"),
        present,
        "absent",
    )


def _supersedes(other: Column, match: Column) -> Column:
    """Return whether ``other`` supersedes ``match``.

    This holds if ``other`` embeds the matched notice with at least the same containment, or if it is a higher-scoring
    full text and at least half of the shingles unique to ``match`` are absent from the document.
    """
    quotes = F.filter(other.quotes, lambda quote: quote.template == match.template)
    is_quoted = exists(quotes, lambda quote: quote.containment >= match.containment)
    score, other_score = (
        array_size(m.present) - array_size(m.absent) for m in (match, other)
    )
    n_present, n_absent = (
        array_size(array_except(match[name], other[name]))
        for name in ("present", "absent")
    )
    return is_quoted | coalesce(
        (other_score > score) & (n_present <= n_absent), lit(False)
    )


def _drop_superseded_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and template, drop superseded matches, and aggregate the rest by license."""
    best_matches = matches.groupBy("doc_id", "template").agg(
        max_by(struct("*"), "containment").alias("match")
    )
    doc_matches = best_matches.groupBy("doc_id").agg(
        collect_list("match").alias("matches")
    )
    retained = F.filter(
        "matches",
        lambda match: ~exists("matches", lambda other: _supersedes(other, match)),
    )
    by_license = doc_matches.select(inline(retained)).groupBy("doc_id", "license")
    return by_license.agg(
        F.max("containment").alias("containment"), F.min("near_word").alias("near_word")
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return one row per ``doc_id`` and ``license`` detected anywhere in its text, with the highest ``containment``.

    A notice matches if the text within one notice length of a window contains its entire key phrase and at least
    ``min_containment`` (inclusive) of its distinct shingles. A full license text matches if the document contains that
    fraction of its shingles. Case, punctuation and line breaks are ignored. A notice that is intact or has only word
    substitutions is missed with probability at most ``miss_probability``. A full text is retrieved through its intact
    segments. ``near_word`` is the zero-based index of a word near the first match.

    Null or empty texts produce no rows, and empty input returns an empty DataFrame. Rows with the same id, including
    null, are reported together. Long texts are scanned in full, at a cost linear in their length.
    """
    if not (0.5 <= min_containment <= 1 and 0 < miss_probability < 1):
        raise ValueError(
            "min_containment must lie between 0.5 and 1, and the miss probability between 0 and 1"
        )
    templates_df = _template_shingles(docs.sparkSession, templates)
    hashed = templates_df.collect()
    if not hashed or not all(template.shingles for template in hashed):
        raise ValueError("there must be a template, and each needs at least two words")
    notices = [template for template in hashed if not template.is_whole]
    bands = choose_bands(
        [template.shingles for template in notices or hashed[:1]],
        min_containment,
        miss_probability,
    )

    metadata = _build_template_metadata(
        docs.sparkSession, hashed, len(bands), min_containment
    )
    candidates = (
        _find_template_hits(docs, templates_df, bands, min_containment)
        .join(metadata, "template")
        .filter("n_hits >= min_hits")
    )
    is_whole = isnull("containment")
    null_array = lit(None).cast("array<long>")
    hits = checkpoint_and_measure(
        candidates.select("doc_id", "template", "near_word", "containment"),
        any_whole=bool_or(is_whole),
    )
    matches = hits.rows.filter(~is_whole).withColumns(
        {"present": null_array, "absent": null_array}
    )
    if hits.figures["any_whole"]:
        matches = matches.unionByName(
            _verify_full_text_hits(
                docs, hits.rows.filter(is_whole), templates_df, min_containment
            )
        )
    return _drop_superseded_matches(matches.join(metadata, "template"))
