"""Tests for chart entry extraction and its audit, using synthetic and often malformed HTML."""

import re
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from chartlab.audits.captures import audit_page_extraction_job
from chartlab.sources.markup import ENTRY_CLASS, scan_page
from chartlab.sources.pages import extract_chart_entries_job
from chartlab.sources.tables import read_published
from tests import brute_force
from tests.helpers import assert_same_rows, load_rows, collect_sorted, write_tables
from tests.made_up import BASE_DATE, BASE_TIMESTAMP, make_entry_html, page

ENTRY_TAG = f'<div class="{ENTRY_CLASS}">'
LABEL_TAG = '<span class="c-label">'

FRAGMENTS = [
    *[ENTRY_TAG, LABEL_TAG, "<h3>", "</span>"] * 3,
    f"<DIV id=1 CLASS='x {ENTRY_CLASS}'>",
    f'<div class="{ENTRY_CLASS}-promo">',
    "<span data-note='a > b' class=c-label>",
    "<span data-class=c-label>",
    "<span class=c-label/>",
    '<span class="c-label"/>',
    f"<!-- {ENTRY_TAG} -->",
    f"<script>'{ENTRY_TAG}'</script>",
    "<style>h3 > b {}</style>",
    *"<div> </div> <span> </H3> <li> </li> <a> </a> <br> <br/> </br> </p>".split(),
    *["7", " Ann ", "R&amp;B", "&nbsp;", "&#x41;", "a < b", "\n"],
]


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=6, max_size=40))
def test_scanner_matches_full_html_parser(fragments):
    markup = "".join(fragments)
    assert scan_page(markup) == brute_force.extract_entry_texts(markup)


def test_scanner_handles_truncation_at_any_offset_and_ignores_partial_tags():
    markup = f"<script>x</script><!-- y -->{make_entry_html(1, 'One', 'Ann')}"
    for length in range(len(markup)):
        without_partial_tag = re.sub(r"</?[a-z][^>]*\Z", "", markup[:length])
        assert scan_page(markup[:length]) == brute_force.extract_entry_texts(
            without_partial_tag
        )


@pytest.mark.parametrize("junk", ["<a b='", "<!--", "<script ", "<", "<p>", "<i>x</b>"])
def test_scanner_stays_fast_on_repeated_malformed_markup(junk):
    start = time.process_time()
    assert len(scan_page(make_entry_html(1, "One", "Ann") + junk * 100_000)) == 1
    assert time.process_time() - start < 5


def test_rank_title_and_credit_extraction_rules(spark, tmp_path):
    entries = [
        f"<span>1</span><li><h3>R&amp;B</h3>{LABEL_TAG}<a>Ann</a> With <a>Bo</a></span></li>",
        f"<span>0</span><li><h3>Zero</h3>{LABEL_TAG}Ann</span></li>",
        f"{LABEL_TAG}3</span><li><h3>Three</h3>{LABEL_TAG}New</span></li>{LABEL_TAG}Cy</span>",
        f"<span>4</span>{LABEL_TAG}Far</span><li><h3>Four</h3><br>{LABEL_TAG}Near</li>",
        f"<span>5</span>{LABEL_TAG}Ann</span>",
        f"<span>6</span><li><h3>Six</h3>{LABEL_TAG}311</span>{LABEL_TAG}V</span></li>",
    ]
    markup = "".join(f"{ENTRY_TAG}{entry}</div>" for entry in entries)
    pages = [
        (1, "pop", BASE_DATE, BASE_TIMESTAMP, 200, markup),
        page(2, (1, "Stale", "Ann"), status=503),
    ]
    assert collect_sorted(
        extract_chart_entries_job(spark, write_tables(tmp_path, chart_pages=pages))
    ) == [
        (1, 0, 1, "R&B", "AnnWithBo"),
        (1, 2, 3, "Three", "Cy"),
        (1, 3, 4, "Four", "Near"),
    ]


def test_extraction_matches_brute_force(spark, data_dir):
    extracted = extract_chart_entries_job(spark, data_dir).collect()
    assert_same_rows(extracted, brute_force.load_page_entries(data_dir))


def test_audit_accounts_for_every_entry(spark, data_dir, tmp_path):
    counts, quarantined = Counter(), []
    for page_id, pos, *fields, by_fallback in brute_force.parse_page_entries(data_dir):
        errors = [
            reason
            for reason, value in zip(("bad_rank", "no_title", "no_artist"), fields)
            if not value
        ]
        outcomes = errors[:1] or ["kept"] + ["by_fallback"] * by_fallback
        counts.update((page_id, name) for name in ["entries", *outcomes])
        quarantined += [(page_id, pos, reason) for reason in errors[:1]]

    audit = audit_page_extraction_job(spark, data_dir, str(tmp_path))
    expected = []
    for row in load_rows(data_dir, "chart_pages"):
        entry_count, valid_count, *other_counts = (
            counts[row["page_id"], name] for name in audit.columns[2:]
        )
        status = (
            "empty"
            if not entry_count
            else "partial" if valid_count < entry_count else "ok"
        )
        if row["html"] is None or (row["http_status"] or 400) >= 400:
            status = "failed"
        expected.append(
            (row["page_id"], status, entry_count, valid_count, *other_counts)
        )
    assert_same_rows(audit.collect(), expected)
    assert_same_rows(
        read_published(spark, str(tmp_path), "quarantined_entries").collect(),
        quarantined,
    )
