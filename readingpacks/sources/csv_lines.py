"""Parse the input CSV dialect: comma-delimited, with doubled quotes and line breaks inside quoted fields.

A quote opens a quoted field only as its first character. Elsewhere outside quotes it is a literal, so counting quotes
cannot identify record boundaries.
"""

import csv
import re
import sys
from collections.abc import Iterable, Iterator

EMPTY_LINES = (b"\n", b"\r\n")

# Only LF and CRLF end a line. Mask a lone CR from the csv module with a code point that cannot occur in UTF-8.
_LONE_CR = re.compile(r"\r(?!\n)")
_HIDDEN_CR = "\ud800"

_CLOSED_FIELD = rb'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
_CLOSED_FIELDS = re.compile(rb"%s(?:,%s)*+" % (_CLOSED_FIELD, _CLOSED_FIELD))


def parse_lines(lines: Iterable[str]) -> Iterator[list[str | None]]:
    """Parse lines into CSV records, skipping empty lines. Unquoted empty fields become None."""
    csv.field_size_limit(sys.maxsize)
    masked_lines = (_LONE_CR.sub(_HIDDEN_CR, line) for line in lines)
    for fields in filter(None, csv.reader(masked_lines, quoting=csv.QUOTE_NOTNULL)):
        yield [field and field.replace(_HIDDEN_CR, "\r") for field in fields]


def ends_in_quotes(line: bytes, starts_in_quotes: bool) -> bool:
    """Return whether the line ends inside a quoted field, meaning the record continues on the next line."""
    if b'"' not in line:
        return starts_in_quotes
    return not _CLOSED_FIELDS.fullmatch(b'"' + line if starts_in_quotes else line)
