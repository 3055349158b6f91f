"""Lossless parsing and serialization of strict JSON at any nesting depth.

Objects are tuples of key-value pairs, which preserves key order and duplicate keys. Numbers keep their original text.
"""

import json
import re
from collections.abc import Iterator
from json.encoder import encode_basestring

_WHITE_SPACE = re.compile(r"[ \t\r\n]*")
_CLOSING = {"[": "]", "{": "}"}
_CONSTANTS = {None: "null", True: "true", False: "false"}


class Number(str):
    """A JSON number stored as its original text."""


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def skip_whitespace(text: str, pos: int) -> int:
    """Return the first non-whitespace position at or after ``pos``."""
    return _WHITE_SPACE.match(text, pos).end()


def _expect(text: str, pos: int, token: str) -> int:
    if not text.startswith(token, pos):
        raise ValueError(f"expected {token} at {pos}")
    return pos + 1


def _decode_iteratively(
    decoder: json.JSONDecoder, text: str, pos: int
) -> tuple[object, int]:
    """Decode a value like ``decoder.raw_decode``, using an explicit stack instead of recursion."""
    stack: list[tuple[str, list]] = []
    while True:
        pos = skip_whitespace(text, pos)
        if stack and stack[-1][0] == "}":
            key, pos = json.decoder.scanstring(text, _expect(text, pos, '"'))
            stack[-1][1].append(key)
            pos = skip_whitespace(text, _expect(text, skip_whitespace(text, pos), ":"))
        closing = _CLOSING.get(text[pos : pos + 1])
        if closing and not text.startswith(closing, skip_whitespace(text, pos + 1)):
            stack.append((closing, []))
            pos += 1
            continue
        value, pos = decoder.raw_decode(text, pos)
        while stack and not text.startswith(",", pos := skip_whitespace(text, pos)):
            closing, items = stack.pop()
            items.append(value)
            value = items if closing == "]" else tuple(zip(items[::2], items[1::2]))
            pos = _expect(text, pos, closing)
        if not stack:
            return value, pos
        stack[-1][1].append(value)
        pos += 1


def decode_value_at(text: str, pos: int) -> tuple[object, int]:
    """Return the JSON value starting at ``pos`` and its end position. Raise ``ValueError`` if it is malformed."""
    decoder = json.JSONDecoder(
        object_pairs_hook=tuple,
        parse_int=Number,
        parse_float=Number,
        parse_constant=_reject_constant,
    )
    try:
        return decoder.raw_decode(text, pos)
    except RecursionError:
        return _decode_iteratively(decoder, text, pos)


def parse(text: str) -> object:
    """Parse ``text`` as exactly one JSON value. Raise ``ValueError`` for any other input."""
    value, end = decode_value_at(text, skip_whitespace(text, 0))
    if skip_whitespace(text, end) < len(text):
        raise ValueError(f"text goes on at {end}")
    return value


def compact(value: object, exclude_key: str | None = None) -> tuple[str, int]:
    """Return ``value`` as compact JSON without fields named ``exclude_key``, and the number of fields removed."""
    chunks, n_removed = [], 0
    # Each stack frame holds the remaining (prefix, item) pairs of one nesting level and its closing bracket.
    stack: list[tuple[Iterator[tuple[str, object]], str]] = [(iter([("", value)]), "")]
    while stack:
        for prefix, item in stack[-1][0]:
            if isinstance(item, str):
                chunks += prefix, (
                    item if isinstance(item, Number) else encode_basestring(item)
                )
            elif isinstance(item, list):
                chunks += prefix, "["
                stack.append(
                    (
                        iter([("," * bool(i), child) for i, child in enumerate(item)]),
                        "]",
                    )
                )
                break
            elif isinstance(item, tuple):
                fields = [field for field in item if field[0] != exclude_key]
                n_removed += len(item) - len(fields)
                chunks += prefix, "{"
                children = [
                    (f"{',' * bool(i)}{encode_basestring(key)}:", child)
                    for i, (key, child) in enumerate(fields)
                ]
                stack.append((iter(children), "}"))
                break
            else:
                chunks += prefix, _CONSTANTS[item]
        else:
            chunks.append(stack.pop()[1])
    return "".join(chunks), n_removed
