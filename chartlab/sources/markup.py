"""HTML parsing for chart entry extraction, run on executors over Arrow batches.

Spark's XML functions reject ordinary HTML, so this step is written in Python. It only extracts
the raw text of each entry; Spark expressions in ``pages`` interpret it. A single regular
expression tokenizes each page into tags and text, and parsed tags are cached per slice of a
batch.
"""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import pyarrow as pa

# CSS classes of an entry's div and of the spans that may contain its artist credit.
ENTRY_CLASS = "o-chart-results-list-row-container"
LABEL_CLASS = "c-label"
_ELEMENT_ROLES = {("div", ENTRY_CLASS): "entry", ("span", LABEL_CLASS): "label"}

# HTML elements that have no end tag.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

ENTRY_TEXTS_TYPE = pa.struct(
    [
        ("rank_text", pa.string()),
        ("title", pa.string()),
        ("near_labels", pa.list_(pa.string())),
        ("all_labels", pa.list_(pa.string())),
    ]
)
SCANNED_PAGE_SCHEMA = pa.schema(
    [("page_id", pa.int64()), ("entries", pa.list_(ENTRY_TEXTS_TYPE))]
)

# HTML to parse per slice. Bounds memory, as parsed pages are many times larger as Python objects.
SLICE_BYTES = 1024 * 1024

# Matches an end tag, a whole script or style element, a start tag, a comment or a declaration.
# Each alternative can also stop at end of input, so truncated markup causes no backtracking.
_MARKUP_PATTERN = re.compile(
    r"""(<(?: /[a-zA-Z][^>]*+>?
            | (?i:script(?=[\s/>]).*?(?:</script(?=[\s/>])[^>]*+>?|\Z))
            | (?i:style(?=[\s/>]).*?(?:</style(?=[\s/>])[^>]*+>?|\Z))
            | [a-zA-Z][^>=]*+(?:=\s*+(?:"[^"]*+"?|'[^']*+'?|)[^>=]*+)*+>?
            | !--.*?(?:-->|\Z)
            | (?:[!?]|/(?=.))[^>]*+>?))""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG_NAME_PATTERN = re.compile(r"<(/?)([a-zA-Z][^\s/>]*)")
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/>=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]*)))?"""
)


@dataclass(slots=True)
class _Element:
    """An HTML element, stored as index ranges into the page's text nodes and labels.

    End indexes are None until it is closed, so an unclosed element extends to the end of the page.
    """

    name: str
    parent: _Element | None
    first_text: int
    first_label: int
    end_text: int | None = None
    end_label: int | None = None


def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parse batches of ``(page_id, html)`` into batches with ``SCANNED_PAGE_SCHEMA``."""
    for batch in _split_batches(batches):
        tag_parser = cache(_parse_tag)
        entries = [scan_page(page.as_py(), tag_parser) for page in batch["html"]]
        yield pa.record_batch([batch["page_id"], entries], schema=SCANNED_PAGE_SCHEMA)


def scan_page(page: str, tag_parser: Callable | None = None) -> list[tuple]:
    """Return ``(rank_text, title, near_labels, all_labels)`` for each entry, in document order.

    The rank comes from the entry's first span and the title from its first h3. ``near_labels``
    are the labels inside the title's parent. Unclosed elements end with their parent, and
    unmatched end tags are ignored.
    """
    text_nodes, labels, entries = _parse_page_structure(page, tag_parser or _parse_tag)

    def get_text(element: _Element | None) -> str | None:
        return element and "".join(text_nodes[element.first_text : element.end_text])

    def get_labels(element: _Element | None) -> list[str]:
        return label_texts[element.first_label : element.end_label] if element else []

    label_texts = [get_text(label) for label in labels]
    return [
        (get_text(span), get_text(h3), get_labels(h3 and h3.parent), get_labels(div))
        for div, span, h3 in map(dict.values, entries)
    ]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices, ending each slice once its HTML reaches ``SLICE_BYTES``."""
    for batch in batches:
        start = num_bytes = 0
        for end, page in enumerate(batch["html"], 1):
            num_bytes += page.as_buffer().size
            if num_bytes >= SLICE_BYTES or end == len(batch):
                yield batch[start:end]
                start, num_bytes = end, 0


def _parse_page_structure(
    page: str, tag_parser: Callable
) -> tuple[list[str], list[_Element], list[dict]]:
    """Return a page's text nodes, its labels, and each entry's div, first span and first h3."""
    text_nodes, labels, entries = [], [], []
    pending_by_tag = {"span": [], "h3": []}
    open_counts = defaultdict(int)
    current = _Element("page", None, 0, 0)
    tokens = _MARKUP_PATTERN.split(page)
    for (name, opens, closes, role), text in zip(
        map(tag_parser, tokens[1::2]), tokens[2::2]
    ):
        if opens:
            current = _Element(
                name, current, len(text_nodes), len(labels) + (role == "label")
            )
            open_counts[name] += 1
            while pending_by_tag.get(name):
                entry = pending_by_tag[name].pop()
                entry[name] = current if entry["div"].end_text is None else None
            if role == "label":
                labels.append(current)
            elif role == "entry":
                entries.append({"div": current, "span": None, "h3": None})
                for pending_entries in pending_by_tag.values():
                    pending_entries.append(entries[-1])
        while closes and open_counts[name]:
            current.end_text, current.end_label = len(text_nodes), len(labels)
            open_counts[current.name] -= 1
            closes = current.name != name
            current = current.parent
        if text:
            text_nodes.append(html.unescape(text).strip())
    return text_nodes, labels, entries


def _parse_tag(tag: str) -> tuple[str, bool, bool, str | None]:
    """Parse a tag into ``(name, opens_element, closes_element, role)``."""
    match = _TAG_NAME_PATTERN.match(tag)
    name = match[2].lower() if match else ""
    if (
        not match
        or not tag.endswith(">")
        or name in VOID_ELEMENTS
        or name in ("script", "style")
    ):
        return name, False, False, None
    if match[1]:
        return name, False, True, None
    attributes = _ATTRIBUTE_PATTERN.findall(tag, match.end())
    attribute_values = {key.lower(): "".join(value) for key, *value in attributes}
    classes = html.unescape(attribute_values.get("class", "")).split()
    role = next(
        (
            _ELEMENT_ROLES[name, token]
            for token in classes
            if (name, token) in _ELEMENT_ROLES
        ),
        None,
    )
    slash_ends_unquoted_value = bool(attributes) and attributes[-1][-1].endswith("/")
    return name, True, tag.endswith("/>") and not slash_ends_unquoted_value, role
