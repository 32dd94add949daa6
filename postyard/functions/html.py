"""Public name tag extraction from explorer pages.

HTML cannot be parsed with Spark expressions (nesting, comments, scripts and character
references defeat regexes, and ``xpath`` rejects real-world pages), so this is the one
place where Python runs per row: a vectorised pandas UDF around the standard library's
``html.parser``."""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Attribute value that marks the element carrying an address's public label.
NAME_TAG_LABEL = "Public Name Tag (viewable by anyone)"

# Attributes searched, in priority order: the first matching element for the first
# attribute wins over any match of a later one, whatever the document order.
NAME_TAG_ATTRIBUTES = ("data-original-title", "title")

# Element that carries the label.
NAME_TAG_ELEMENT = "span"

# Value stored when a page has no label (or an empty one).
NO_TAG = "none"


# Elements without content, which no end tag closes.
VOID_ELEMENTS = frozenset("area base br col embed hr img input link meta param source track wbr".split())


class _LabelRead(Exception):
    """The wanted label is complete; the rest of the page need not be parsed."""


class _LabelFinder(HTMLParser):
    """Collects, for each attribute, the text of the first element whose attribute
    equals the label. Comments and script/style content are not markup. An element that
    is never closed ends with the element around it."""

    def __init__(self, element: str, attributes: tuple[str, ...], label: str):
        super().__init__(convert_charrefs=True)
        self.element = element
        self.attributes = attributes
        self.label = label
        self.found: dict[str, list[str]] = {}
        self.elements: list[str] = []  # open elements, outermost first
        self.open: list[tuple[int, list[str]]] = []  # depth of a labelled element, its text parts

    def parse_marked_section(self, i, report=1):
        """``<![...`` is a comment in web pages, whatever follows."""
        return self.parse_bogus_comment(i)

    def _labelled(self, tag, attrs) -> list[list[str]]:
        values = dict(attrs) if tag == self.element else {}
        new = [a for a in self.attributes if a not in self.found and values.get(a) == self.label]
        self.found.update({a: [] for a in new})
        return [self.found[a] for a in new]

    def handle_starttag(self, tag, attrs):
        if tag in VOID_ELEMENTS:
            return
        self.elements.append(tag)
        self.open += [(len(self.elements), parts) for parts in self._labelled(tag, attrs)]

    def handle_startendtag(self, tag, attrs):
        self._labelled(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in self.elements:
            return
        while self.elements.pop() != tag:
            pass
        self.open = [(depth, parts) for depth, parts in self.open if depth <= len(self.elements)]
        if not self.open and self.attributes[0] in self.found:
            raise _LabelRead

    def handle_data(self, data):
        for _, parts in self.open:
            parts.append(data)


def extract_label(html: str | None, element: str = NAME_TAG_ELEMENT,
                  attributes: tuple[str, ...] = NAME_TAG_ATTRIBUTES,
                  label: str = NAME_TAG_LABEL) -> str | None:
    """Text of the labelled element (descendants included, references decoded, not
    trimmed); None when there is no such element, its text is empty, or the page is
    NULL or empty. The first attribute's first match wins, with no fallback when its
    text is empty."""
    if not html:
        return None
    finder = _LabelFinder(element, attributes, label)
    try:
        finder.feed(html)
        finder.close()
    except _LabelRead:
        pass
    for attribute in attributes:
        if attribute in finder.found:
            return "".join(finder.found[attribute]) or None
    return None


# Ship this module's code with the UDF, so executors need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@F.pandas_udf(StringType())
def _label_udf(html: pd.Series) -> pd.Series:
    return html.map(lambda h: extract_label(h if isinstance(h, str) else None))


def label_text(html: Column) -> Column:
    """Label text of a page, NULL when absent or empty (one Python call per page)."""
    return _label_udf(html)


def has_page(html: Column) -> Column:
    return html.isNotNull() & (html != "")


def name_tag_from(html: Column, label: Column, missing: str = NO_TAG) -> Column:
    """Stored tag: the label, ``missing`` when the page has none, NULL without a page."""
    return F.when(has_page(html), F.coalesce(label, F.lit(missing)))


def name_tag(html: Column) -> Column:
    """Public name tag of a page: its label text, ``'none'`` when there is none or it is
    empty, NULL when the page is NULL or empty."""
    return name_tag_from(html, label_text(html))
