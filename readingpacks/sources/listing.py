"""Parse stored HTML pages that list local meeting reports."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import islice
from math import inf
from operator import attrgetter

from pyspark.sql import DataFrame

from readingpacks.scale.tasks import flat_map_rows
from readingpacks.sources.schemas import STORED_SCHEMAS

# CSS classes for a listing row, its cells and its town cell.
ROW_CLASS = "ligne"
CELL_CLASS = "cellule"
TOWN_CLASS = "cellule-uppercase"

# HTML void elements, which have no content and no end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)


class _Element:
    """An HTML element numbered in document order. Descendants are numbered strictly between ``number`` and ``end``."""

    def __init__(
        self, number: int, tag: str, attributes: dict[str, str | None]
    ) -> None:
        self.number, self.end = number, inf
        self.tag = tag
        self.attributes = attributes
        self.classes = (attributes.get("class") or "").split()
        self.children: list[_Element | str] = []
        self.text: str | None = None

    def settle_text(self) -> None:
        """Set ``text`` from text-only content or a single child element. It stays None for empty or mixed content."""
        if self.children and all(isinstance(child, str) for child in self.children):
            self.text = "".join(self.children)
        elif len(self.children) == 1:
            self.text = self.children[0].text

    def inside(self, elements: list["_Element"]) -> Iterator["_Element"]:
        """Return this element's descendants among ``elements``.

        Unclosed tags can nest arbitrarily deep, so this uses binary search instead of tree traversal.
        """
        start, stop = (
            bisect_left(elements, bound, key=attrgetter("number"))
            for bound in (self.number + 1, self.end)
        )
        return map(elements.__getitem__, range(start, stop))


class _LenientHtmlParser(HTMLParser):
    """A lenient tree builder: an end tag also closes any open descendants, and unmatched end tags are ignored."""

    def __init__(self, html: str) -> None:
        super().__init__()
        self.elements = [_Element(0, "#document", {})]
        self._open = self.elements.copy()
        self._n_open: Counter[str] = Counter()
        self.feed(html)
        self.close()
        for element in reversed(self.elements):
            element.settle_text()

    def of_class(self, class_name: str) -> list[_Element]:
        return [element for element in self.elements if class_name in element.classes]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = _Element(len(self.elements), tag, dict(attrs))
        self.elements.append(element)
        self._open[-1].children.append(element)
        self._open.append(element)
        self._n_open[tag] += 1
        if tag in VOID_TAGS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        n_open_before = self._n_open[tag]
        while 0 < n_open_before == self._n_open[tag]:
            closed = self._open.pop()
            closed.end = len(self.elements)
            self._n_open[closed.tag] -= 1

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def handle_comment(self, data: str) -> None:
        self.handle_startendtag("#comment", [])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do. The base class fails on unknown section types."""
        return self.parse_bogus_comment(i, report)


def parse_report_links(html: str) -> Iterator[tuple]:
    """Yield the postcode, town, date, organiser, URL and text of each report link on a page.

    Runtime is linear in the size of the page and the output.
    """
    page = _LenientHtmlParser(html)
    all_cells = page.of_class(CELL_CLASS)
    towns = page.of_class(TOWN_CLASS)
    all_links = [
        element
        for element in page.elements
        if element.tag == "a" and "href" in element.attributes
    ]
    for row in page.of_class(ROW_CLASS):
        cells = list(islice(row.inside(all_cells), 4))
        town = next(row.inside(towns), None)
        if len(cells) < 4 or town is None:
            continue
        postcode, date, links_cell, organiser = cells
        for link in links_cell.inside(all_links):
            url = (link.attributes["href"] or "").strip()
            yield postcode.text, town.text, date.text, organiser.text, url, link.text


def read_report_links(listing_pages: DataFrame) -> DataFrame:
    """Return one row per report link, with its meeting details and page position. Incomplete rows are skipped."""
    return flat_map_rows(
        listing_pages.select("fetched_at", "page_id", "html").dropna(subset=["html"]),
        lambda fetched_at, page_id, html: (
            (fetched_at, page_id, link_no, *report)
            for link_no, report in enumerate(parse_report_links(html), 1)
        ),
        STORED_SCHEMAS["meeting_docs"],
    )
