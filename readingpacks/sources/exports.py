"""Parse the platform's JSON exports of submitted forms.

:mod:`readingpacks.sources.json_values` defines what counts as a valid payload. Spark's native parser handles clearly
valid payloads, which are the vast majority. Only the rest fall back to Python for validation.
"""

import json
import re
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat,
    exists,
    from_json,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    make_valid_utf8,
    posexplode_outer,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
)

from readingpacks.scale.tasks import flat_map_rows
from readingpacks.sources.json_values import (
    skip_whitespace,
    compact,
    parse,
    decode_value_at,
)
from readingpacks.sources.quarantine import rejection

# Mappings from the platform's JSON keys to column names, for forms and their responses.
FORM_KEYS = {
    "id": "contribution_id",
    "reference": "reference",
    "title": "title",
    "publishedAt": "published_at",
    "authorId": "author_id",
    "authorType": "author_type",
    "authorZipCode": "postcode",
}
RESPONSE_KEYS = {
    "questionId": "question_id",
    "questionTitle": "question",
    "formattedValue": "answer",
}

_RESPONSE_SCHEMA = f"struct<{', '.join(f'{key}: string' for key in RESPONSE_KEYS)}>"
_FORM_SCHEMA = f"struct<{', '.join(f'{key}: string' for key in FORM_KEYS)}, responses: array<{_RESPONSE_SCHEMA}>>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}
# The sentinel is generated after delivery, so no payload can spoof it.
_SENTINEL = f"fence_{uuid.uuid4().hex}"
_NUMERIC_FIELD_PATTERN = r'("(?<=[0-9A-Za-z]")\s*+:\s*+)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)'


def _wrap_with_sentinel(payload: Column, is_list: Column) -> Column:
    """Wrap the payload in a JSON object, as an array of forms followed by a sentinel.

    Spark's parser stops after the first value, so the sentinel is needed to detect trailing content.
    Numbers are quoted to prevent Spark from reformatting them.
    """
    quoted = regexp_replace(payload, _NUMERIC_FIELD_PATTERN, '$1"$2"')
    opening, closing = (when(is_list, "").otherwise(bracket) for bracket in "[]")
    return concat(
        lit(f'{{"{_SENTINEL}":['),
        opening,
        quoted,
        closing,
        lit(f',[{{"id":"{_SENTINEL}"}}]]}}'),
    )


def _parse_elements(payload: str) -> list | None:
    """The values in a payload that may be forms, or None if it is not one JSON value."""
    try:
        value = parse(payload)
    except ValueError:
        return None
    return value if isinstance(value, list) else [value]


def _extract_fields(value: object, keys: Iterable[str]) -> dict | None:
    """Extract the given non-null fields as strings, using the last value of duplicate keys.

    Return None if ``value`` is not a JSON object.
    """
    if not isinstance(value, tuple):
        return None
    fields = (
        (key, item)
        for key, item in dict(value).items()
        if key in keys and item is not None
    )
    return {
        key: item if isinstance(item, str) else compact(item)[0] for key, item in fields
    }


def _normalize_payload(payload: str | None) -> str | None:
    """Normalize a payload to a JSON array that Spark parses reliably, or return None if it is malformed."""
    if payload is None or (elements := _parse_elements(payload)) is None:
        return None
    forms = [_extract_fields(element, FORM_KEYS) for element in elements]
    for form, element in zip(forms, elements):
        if form is not None and isinstance(
            responses := dict(element).get("responses"), list
        ):
            form["responses"] = [
                _extract_fields(response, RESPONSE_KEYS) for response in responses
            ]
    return json.dumps(forms)


def _with_forms(records: DataFrame) -> DataFrame:
    """Add a parsed ``forms`` array. Non-object elements become null, and malformed payloads get a null array."""

    @arrow_udf("string")
    def normalize_payloads(payloads: pa.Array) -> pa.Array:
        return pa.array(map(_normalize_payload, payloads.to_pylist()), pa.string())

    flagged_df = records.withColumn("is_list", col("payload").rlike(r"\A\s*\["))
    wrapped = _wrap_with_sentinel(col("payload"), col("is_list"))
    parsed_df = flagged_df.withColumn(
        "typed",
        from_json(
            wrapped,
            f"{_SENTINEL} array<array<{_FORM_SCHEMA}>>, mistyped string",
            _STRICT_JSON_OPTIONS,
        ),
    )
    forms, sentinel = (get(f"typed.{_SENTINEL}", index) for index in range(2))
    is_complete = get(sentinel["id"], 0).eqNullSafe(_SENTINEL) & (
        col("is_list") | (size(forms) == 1)
    )
    is_valid = isnull("typed.mistyped") & is_complete
    fallback_payload = when(~is_valid, make_valid_utf8("payload"))
    fallback_forms = from_json(
        normalize_payloads(fallback_payload), f"array<{_FORM_SCHEMA}>"
    )
    return parsed_df.withColumn(
        "forms", when(is_valid, forms).otherwise(fallback_forms)
    )


def _alias_fields(struct_col: Column, aliases: dict[str, str]) -> list[Column]:
    return [struct_col[key].alias(name) for key, name in aliases.items()]


def read_forms(records: DataFrame, need_reference: bool = False) -> DataFrame:
    """Return one row per form in ``export_records``, with its ``exported_at``, ``record_no`` and ``document_no``.

    A payload must be an object or an array of objects. Anything else is marked as rejected, as are forms without
    a public reference when ``need_reference`` is set. For duplicate JSON keys, the last value is used.
    """
    forms = col("forms")
    is_single_value = isnotnull("forms")
    documents = (
        _with_forms(records)
        .select(
            "exported_at",
            "record_no",
            "file_name",
            when(~is_single_value | exists(forms, isnull), col("payload")).alias(
                "payload"
            ),
            is_single_value.alias("is_one_value"),
            posexplode_outer(forms).alias("place", "form"),
        )
        .filter(isnotnull("place") | ~col("is_one_value"))
    )

    form = col("form")
    reason = (
        when(~col("is_one_value"), "not one JSON value")
        .when(form.isNull(), "not an object")
        .when(lit(need_reference) & form["reference"].isNull(), "no reference")
    )
    # A large array may have many invalid elements, so store the raw payload once rather than per element.
    rejected_content = coalesce(
        to_json(form), when(coalesce("place", lit(0)) == 0, col("payload"))
    )
    return documents.select(
        "exported_at",
        "record_no",
        (col("place") + 1).alias("document_no"),
        *_alias_fields(form, FORM_KEYS),
        transform(
            form["responses"],
            lambda response: struct(*_alias_fields(response, RESPONSE_KEYS)),
        ).alias("responses"),
        rejection(reason, col("record_no"), rejected_content),
    )


def _strip_payload_fields(
    record_no: int, payload: str, field_name: str
) -> Iterator[tuple]:
    for document_no, form in enumerate(_parse_elements(payload) or (), 1):
        if isinstance(form, tuple):
            text, n_removed = compact(form, field_name)
            yield record_no, document_no, text.encode(errors="replace"), n_removed


def strip_json_field(records: DataFrame, field_name: str = "value") -> DataFrame:
    """Return each exported form as compact JSON, with ``field_name`` removed at every nesting level.

    Unknown fields must be preserved and no schema can describe them, so the JSON is traversed in Python.
    """
    stripped = flat_map_rows(
        records.dropna(subset="payload").select(
            "record_no", make_valid_utf8("payload")
        ),
        lambda record_no, payload: _strip_payload_fields(
            record_no, payload, field_name
        ),
        "record_no bigint, document_no int, document string, n_removed int",
    )
    return stripped.withColumn("document_chars", length("document").cast("long"))


def split_json_values(text: str) -> Iterator[str]:
    """Split an export file into JSON values, whether newline-delimited, pretty-printed or concatenated.

    Malformed text is also yielded, up to the next line that starts an object or array, so that it is
    quarantined downstream like any other invalid payload.
    """
    boundary_pattern = re.compile(r"\n(?=[{\[])|\Z")
    start = skip_whitespace(text, 0)
    while start < len(text):
        try:
            end = decode_value_at(text, start)[1]
        except ValueError:
            end = boundary_pattern.search(text, start).start()
        yield text[start:end]
        start = skip_whitespace(text, end)
