"""Broken web pages and license names, made up for the tests."""

from __future__ import annotations

import random
import time

import pytest

from tidemark.llm import html_extraction, license_scan
from tidemark.llm.dom import Page
from tidemark.llm.license_scan import Detection, suppress

ARTICLE = "<article><h1>On rivers</h1><p>Rivers carry water, sand and stones from the hills, and they do so all year.</p></article>"
TEXT = "On rivers\n\nRivers carry water, sand and stones from the hills, and they do so all year."
PAGES = {
    "head without an end": f"<html><head><title>T</title><meta charset=x>{ARTICLE}",
    "title without an end": f"<head><title>Rivers<body>{ARTICLE}",
    "button without an end": f"<body><div><button>Menu</div>{ARTICLE}",
    "select without an end": f"<body><select><option>A<option>B{ARTICLE}",
    "quote in a plain value": ARTICLE.replace("<p>", "<p title=it's>"),
    "bracket in a quoted value": ARTICLE.replace("<p>", "<p title = 'a > b'>"),
    "a state among the names": ARTICLE.replace("<article>", '<div class="post comment-enabled">').replace("</article>", "</div>"),
    "tag cut off at the end": f'{ARTICLE}<div class="foo',
}


def test_broken_pages_keep_their_article(spark):
    table = spark.createDataFrame([(1, name, html) for name, html in PAGES.items()] * 2, "page_id long, url string, html string")
    found = html_extraction.extract_text(table, html_extraction.fit_elements(pages=400)).collect()
    assert {(r.url, r.text, r.n_chars) for r in found} == {(name, TEXT, len(TEXT)) for name in PAGES} and len(found) == 2 * len(PAGES)


@pytest.mark.parametrize("piece", ['<p a="', "<p a='x ", "<button>", "<a ", "<div>", "= "])
def test_a_page_of_broken_tags_takes_time_in_proportion(piece):
    start = time.process_time()
    Page(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 20


@pytest.mark.parametrize(
    "text, labels",
    [
        ("SPDX-License-Identifier: MIT", "mit"),
        ("// SPDX-License-Identifier: GPL-3.0-or-later", "gpl-3.0"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and", "mit"),
        ("under GPLv3", "gpl-3"),
        ("LGPL-2.1", "lgpl-2.1"),
        ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa-4.0"),
        ("Creative Commons Attribution-NoDerivatives", "cc-by-nd"),
        ("Licensed under the Apache License, Version 2.0", "apache-2.0"),
        ("a spdx of mits and gplx", ""),
        (None, ""),
    ],
)
def test_license_names(spark, text, labels):
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == labels and (row.score > 0) == bool(labels)


def test_suppression_equals_comparing_all_pairs():
    rng = random.Random(4)
    for _ in range(300):
        found = []
        for _ in range(rng.randint(0, 12)):
            start = rng.randint(0, 9)
            found.append(Detection(rng.choice("abc"), start, start + rng.randint(1, 6), rng.randint(1, 3), 1.0))
        kept: list[Detection] = []
        for d in sorted(found, key=lambda d: (-d.priority, d.start - d.end, d.start, d.label)):
            if not any(k.start <= d.start and d.end <= k.end for k in kept):
                kept.append(d)
        assert sorted(suppress(found)) == sorted(kept)
