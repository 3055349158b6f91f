"""PII detection by anchor matching and expansion.

A single Aho-Corasick pass over the text finds the anchors: at signs, plus signs, digits, URL scheme separators, and
context keywords. Each match is dispatched to the parsers registered for that anchor. A parser inspects only the
surrounding text to find the item's bounds, then validates it. Runtime is linear in the length of the text.
"""

import ipaddress
import re
from collections import defaultdict
from collections.abc import Callable
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from readingpacks.llm.arrays import apply_text_udf

# These kinds are detected by format alone. The others also require a context keyword or a strong checksum.
BASE_KINDS = ("email", "ip", "card", "phone")

# Context keywords (cues), matched in lower, title and upper case.
SCHEME_SEPARATORS = ("://",)
PHONE_CUES = ("tel:", "sms:", "callto:", "phone", "fax", "mobile")
ACCOUNT_CUES = ("account", "acct", "routing", "passport")
SOCIAL_SECURITY_CUES = ("ssn", "social security")
STREET_CUES = (" street", " avenue", " road", " boulevard", " lane", " drive")

_MAILBOX_CHARACTERS = frozenset(ascii_letters + digits + "._%+-")
_IPV6_CHARACTERS = frozenset(hexdigits + ":")
_DIGITS = frozenset(digits)

# Patterns for the text following an anchor. Each is tried at a single position only.
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED_QUAD = re.compile(r"[0-9]++(?:\.[0-9]++){3}")
_DIGIT_GROUPS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_INTERNATIONAL_NUMBER = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_USER_INFO = re.compile(r"([^\s/?#@]++)@")
_LABEL_END = r"(?i: ?(?:number|no\.?|#))?(?: is)?[ :=]{0,3}"
_LOCAL_NUMBER = re.compile(_LABEL_END + r"(\(?[0-9][ ().0-9-]{5,22}[0-9])(?![0-9])")
_ACCOUNT_NUMBER = re.compile(_LABEL_END + r"([A-Z]{0,2}[0-9][0-9-]{4,22}[0-9])(?!\w)")
_SOCIAL_SECURITY_NUMBER = re.compile(
    _LABEL_END + r"([0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4})(?!\w)"
)
_IBAN = re.compile(
    r"(?<!\w)[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)"
)
_IPV6 = re.compile(r"(?<![\w:])[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])")
_HOUSE_NUMBER_AND_STREET = re.compile(
    r"(?<![\w.,-])[0-9]{1,5}[A-Za-z]?(?: (?:[A-Z][\w'-]*|[0-9]+(?:st|nd|rd|th))){1,3}\Z"
)
_MAX_STREET_NAME_CHARS = 64

Bounds = tuple[int, int] | None


class Anchor(NamedTuple):
    """The offsets of an anchor match. The parser has already consumed the text before the ``floor`` offset."""

    start: int
    end: int
    floor: int


class PiiParser(NamedTuple):
    """A parser for one ``kind`` of PII: its ``anchors``, a function that finds an item's bounds, and a validator."""

    kind: str
    anchors: tuple[str, ...]
    expand: Callable[[str, Anchor], Bounds]
    is_valid: Callable[[str], bool] = bool


def _find_run_start(
    text: str, pos: int, min_start: int, allowed_chars: frozenset[str]
) -> int:
    while pos > min_start and text[pos - 1] in allowed_chars:
        pos -= 1
    return pos


def _find_email_bounds(text: str, anchor: Anchor) -> Bounds:
    start = _find_run_start(text, anchor.start, anchor.floor, _MAILBOX_CHARACTERS)
    domain = _DOMAIN.match(text, anchor.end)
    return (start, domain.end()) if domain and start < anchor.start else None


def _make_anchor_matcher(pattern: re.Pattern) -> Callable[[str, Anchor], Bounds]:
    return (
        lambda text, anchor: (match := pattern.match(text, anchor.start))
        and match.span()
    )


def _make_after_cue_matcher(pattern: re.Pattern) -> Callable[[str, Anchor], Bounds]:
    return lambda text, anchor: (
        match := pattern.match(text, anchor.end)
    ) and match.span(1)


def _find_ipv6_bounds(text: str, anchor: Anchor) -> Bounds:
    match = _IPV6.match(
        text,
        _find_run_start(
            text, anchor.start, max(anchor.floor, anchor.start - 4), _IPV6_CHARACTERS
        ),
    )
    return match and match.span()


def _find_iban_bounds(text: str, anchor: Anchor) -> Bounds:
    """Match an IBAN, trimming groups until the checksum passes, since an uppercase word may follow a spaced IBAN."""
    match = _IBAN.match(text, max(anchor.floor, anchor.start - 2))
    item = match[0] if match else ""
    while item and not _is_iban(item):
        item = item.rpartition(" ")[0]
    return (match.start(), match.start() + len(item)) if item else None


def _find_street_address_bounds(text: str, anchor: Anchor) -> Bounds:
    match = _HOUSE_NUMBER_AND_STREET.search(
        text, max(anchor.floor, anchor.start - _MAX_STREET_NAME_CHARS), anchor.start
    )
    is_street_suffix = (
        text[anchor.start + 1].isupper()
        and not text[anchor.end : anchor.end + 1].isalnum()
    )
    return (match.start(), anchor.end) if match and is_street_suffix else None


def _extract_digits(item: str) -> str:
    return "".join(filter(_DIGITS.__contains__, item))


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda item: min_digits <= len(_extract_digits(item)) <= max_digits


def _is_ipv4(item: str) -> bool:
    return all(
        len(octet.lstrip("0")) <= 3 and int(octet[-3:]) <= 255
        for octet in item.split(".")
    )


def _is_ipv6(item: str) -> bool:
    try:
        return (
            ipaddress.IPv6Address(item).is_global
            and item.index(":") == 4
            and item[0] in "23"
        )
    except ValueError:
        return False


def _is_card_number(item: str) -> bool:
    """Return whether ``item`` has 13 to 19 digits and passes the Luhn check."""
    number = _extract_digits(item)
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(number)))
    return (
        13 <= len(number) <= 19
        and sum(value // 10 + value % 10 for value in weighted) % 10 == 0
    )


def _is_iban(item: str) -> bool:
    code = item.replace(" ", "")
    return (
        len(code) >= 15
        and int("".join(str(int(char, 36)) for char in code[4:] + code[:4])) % 97 == 1
    )


def _is_social_security_number(item: str) -> bool:
    number = _extract_digits(item)
    return (
        number[:3] not in ("000", "666")
        and number[0] != "9"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )


PARSERS = (
    PiiParser("email", ("@",), _find_email_bounds),
    PiiParser("ip", tuple(digits), _make_anchor_matcher(_DOTTED_QUAD), _is_ipv4),
    PiiParser(
        "card", tuple(digits), _make_anchor_matcher(_DIGIT_GROUPS), _is_card_number
    ),
    PiiParser(
        "phone",
        ("+",),
        _make_anchor_matcher(_INTERNATIONAL_NUMBER),
        _make_digit_count_validator(9, 15),
    ),
    PiiParser(
        "local_phone",
        PHONE_CUES,
        _make_after_cue_matcher(_LOCAL_NUMBER),
        _make_digit_count_validator(7, 15),
    ),
    PiiParser("ipv6", (":",), _find_ipv6_bounds, _is_ipv6),
    PiiParser("login", SCHEME_SEPARATORS, _make_after_cue_matcher(_USER_INFO)),
    PiiParser("iban", tuple(digits), _find_iban_bounds),
    PiiParser(
        "account",
        ACCOUNT_CUES,
        _make_after_cue_matcher(_ACCOUNT_NUMBER),
        _make_digit_count_validator(6, 20),
    ),
    PiiParser(
        "ssn",
        SOCIAL_SECURITY_CUES,
        _make_after_cue_matcher(_SOCIAL_SECURITY_NUMBER),
        _is_social_security_number,
    ),
    PiiParser("address", STREET_CUES, _find_street_address_bounds),
)

_SPANS_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("item", pa.string()),
        ]
    )
)


class PiiScanner:
    """Scans text for PII using a single Aho-Corasick automaton built from the anchors of all ``parsers``."""

    def __init__(self, parsers: tuple[PiiParser, ...] = PARSERS) -> None:
        parser_ids_by_anchor = defaultdict(list)
        for parser_id, parser in enumerate(parsers):
            for anchor in {
                to_case(cue)
                for cue in parser.anchors
                for to_case in (str.lower, str.title, str.upper)
            }:
                parser_ids_by_anchor[anchor].append(parser_id)
        self._parsers = parsers
        self._automaton = ahocorasick.Automaton()
        for anchor, parser_ids in parser_ids_by_anchor.items():
            self._automaton.add_word(
                anchor, (len(anchor), anchor in _DIGITS, parser_ids)
            )
        self._automaton.make_automaton()

    def spans(self, text: str) -> list[tuple[str, int, int, str]]:
        """Return ``(kind, start, end, item)`` for each match, ordered by parser and then by start offset."""
        matches = []
        consumed_offsets = [0] * len(self._parsers)
        for last_pos, (length, is_digit, parser_ids) in self._automaton.iter(text):
            if is_digit and last_pos and text[last_pos - 1] in _DIGITS:
                continue
            for parser_id in parser_ids:
                parser = self._parsers[parser_id]
                anchor = Anchor(
                    last_pos + 1 - length, last_pos + 1, consumed_offsets[parser_id]
                )
                if anchor.start >= anchor.floor and (
                    bounds := parser.expand(text, anchor)
                ):
                    consumed_offsets[parser_id] = bounds[1]
                    if parser.is_valid(text[slice(*bounds)]):
                        matches.append((parser_id, *bounds))
        return [
            (self._parsers[parser_id].kind, start, end, text[start:end])
            for parser_id, start, end in sorted(matches)
        ]


def find_pii(docs: DataFrame, parsers: tuple[PiiParser, ...] = PARSERS) -> DataFrame:
    """Return ``doc_id`` and the PII ``spans`` (``kind``, ``start``, ``end``, ``item``) in each row's full text.

    Offsets are zero-based code point indices, and ``end`` is exclusive. Spans are sorted by kind in ``parsers`` order,
    then by start. Within a kind, matches are leftmost and non-overlapping. A match that fails validation is skipped
    entirely, without retrying its substrings. Spans of different kinds may overlap.

    Null or empty text yields no spans. Rows are processed independently, so null and duplicate ids are preserved, and
    empty input yields empty output. Each text, however long, is scanned in full by a single task in linear time.
    """
    scanner = PiiScanner(parsers)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.spans(text) for text in texts.to_pylist()], _SPANS_TYPE
        )

    spans = apply_text_udf(
        scan_batch, "array<struct<kind string, start long, end long, item string>>"
    )
    return docs.select("doc_id", spans.alias("spans"))
