"""License detection with ordered signature rules.

A signature is a regular expression over the normalised words of a text.  The
licenses, their versions and the ways to name one are short hand-written
tables; their combinations give several hundred signatures.  A signature is
tried only where its keyword occurs.  Detections that lie within one of a
higher priority, or within a longer one of the same priority, are suppressed.
"""

from __future__ import annotations

import re
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import DataFrame

from tidemark.llm.batches import map_batches, utf8

# Label, keyword, names and versions of license families, in normalised words.
FAMILIES = [
    ("apache", "apache", ("apache license", "apache software license", "apache public license"), ("1 0", "1 1", "2 0")),
    ("gpl", "general", ("gnu general public license", "general public license"), ("1", "2", "3", "2 0", "3 0")),
    ("lgpl", "lesser", ("gnu lesser general public license", "lesser general public license"), ("2", "2 1", "3", "3 0")),
    ("agpl", "affero", ("gnu affero general public license", "affero general public license"), ("1", "3", "3 0")),
    ("gpl", "gpl", ("gpl",), ("1", "2", "3", "2 0", "3 0")),
    ("lgpl", "lgpl", ("lgpl",), ("2", "2 1", "3", "2 0", "3 0")),
    ("agpl", "agpl", ("agpl",), ("1", "3", "3 0")),
    ("mpl", "mozilla", ("mozilla public license",), ("1 0", "1 1", "2 0")),
    ("mpl", "mpl", ("mpl",), ("1 0", "1 1", "2 0")),
    ("epl", "eclipse", ("eclipse public license",), ("1 0", "2 0")),
    ("cddl", "distribution", ("common development and distribution license",), ("1 0", "1 1")),
    ("eupl", "european", ("european union public licence", "european union public license"), ("1 0", "1 1", "1 2")),
    ("artistic", "artistic", ("artistic license", "perl artistic license"), ("1 0", "2 0")),
    ("osl", "open", ("open software license",), ("1 0", "2 0", "2 1", "3 0")),
    ("cc-by", "by", ("cc by",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by", "attribution", ("creative commons attribution",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "sa", ("cc by sa",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-sa", "sharealike", ("creative commons attribution sharealike",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "nc", ("cc by nc",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc", "noncommercial", ("creative commons attribution noncommercial",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "nd", ("cc by nd",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nd", "attribution", ("creative commons attribution noderivatives", "creative commons attribution noderivs"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "nc", ("cc by nc sa",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-sa", "noncommercial", ("creative commons attribution noncommercial sharealike",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "nc", ("cc by nc nd",), ("1 0", "2 0", "2 5", "3 0", "4 0")),
    ("cc-by-nc-nd", "noncommercial", ("creative commons attribution noncommercial noderivatives", "creative commons attribution noncommercial noderivs"), ("1 0", "2 0", "2 5", "3 0", "4 0")),
]
# Ways to write a name with its version.
FORMS = ("{name} version {version}", "{name} v {version}", "{name} v{version}", "{name}v{version}", "{name} {version}")
# Labels of licenses without a family above, by their names in SPDX tags.
SPDX_NAMES = {
    "mit": "mit", "isc": "isc", "bsd 2 clause": "bsd-2-clause", "bsd 3 clause": "bsd-3-clause", "zlib": "zlib",
    "unlicense": "unlicense", "cc0 1 0": "cc0", "bsl 1 0": "boost", "wtfpl": "wtfpl", "odbl 1 0": "odbl",
}
# Label, keyword, pattern and confidence of single signatures.
SINGLE = [
    ("mit", "mit", r"(?:the )?mit licen[sc]e", 0.9),
    ("mit", "sublicense", r"to use copy modify merge publish distribute sublicense and or sell copies", 1.0),
    ("mit", "permission", r"permission is hereby granted free of charge to any person obtaining a copy of this software", 1.0),
    ("isc", "permission", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee", 1.0),
    ("isc", "isc", r"(?:the )?isc licen[sc]e", 0.9),
    ("bsd", "bsd", r"(?:new |modified |simplified |revised )?bsd licen[sc]e", 0.8),
    ("bsd-2-clause", "bsd", r"bsd (?:2|two) clause(?: licen[sc]e)?|(?:2|two) clause bsd(?: licen[sc]e)?", 0.95),
    ("bsd-3-clause", "bsd", r"bsd (?:3|three) clause(?: licen[sc]e)?|(?:3|three) clause bsd(?: licen[sc]e)?", 0.95),
    ("bsd", "redistribution", r"redistribution and use in source and binary forms with or without modification", 1.0),
    ("zlib", "zlib", r"(?:the )?zlib(?: libpng)? licen[sc]e", 0.9),
    ("unlicense", "unlicense", r"(?:the )?unlicense", 0.9),
    ("unlicense", "unencumbered", r"free and unencumbered software released into the public domain", 1.0),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?", 0.9),
    ("public-domain", "domain", r"(?:in|into) the public domain", 0.7),
    ("boost", "boost", r"boost software licen[sc]e(?: version)?(?: 1 0)?", 0.95),
    ("wtfpl", "wtfpl", r"wtfpl", 0.9),
    ("gfdl", "documentation", r"(?:gnu )?free documentation licen[sc]e", 0.9),
    ("odbl", "database", r"open database licen[sc]e", 0.9),
    ("proprietary", "proprietary", r"proprietary and confidential", 0.7),
]
# Phrases that are always reported, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Words are runs of ASCII letters and digits and of all non-ASCII characters; letters A-Z are lower-cased.
_NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


class Signature(NamedTuple):
    label: str
    pattern: re.Pattern[bytes]
    priority: int
    confidence: float


class Detection(NamedTuple):
    label: str
    start: int
    end: int
    priority: int
    confidence: float


def build_signatures() -> dict[bytes, list[Signature]]:
    """All signatures by keyword; a versioned name comes before a bare one."""
    by_keyword: dict[bytes, list[Signature]] = defaultdict(list)

    def add(label: str, keyword: str, pattern: str, priority: int, confidence: float) -> None:
        compiled = re.compile(rf"(?<= )(?:{pattern})(?= )".encode())
        by_keyword[f" {keyword}".encode()].append(Signature(label, compiled, priority, confidence))

    for label, keyword, names, versions in FAMILIES:
        for name in names:
            for version in versions:
                for form in FORMS:
                    numbered = f"{label}-{version.replace(' ', '.')}"
                    add(numbered, keyword, form.format(name=name, version=version), 2, 1.0)
            add(label, keyword, name, 1, 0.8)
    for label, keyword, pattern, confidence in SINGLE:
        add(label, keyword, pattern, 2, confidence)
    for label, keyword, _names, versions in FAMILIES:
        for version in versions:
            tag = f"spdx license identifier {label.replace('-', ' ')} {version}"
            add(f"{label}-{version.replace(' ', '.')}", "spdx", tag, 3, 1.0)
    for name, label in SPDX_NAMES.items():
        add(label, "spdx", f"spdx license identifier {name}", 3, 1.0)
    return dict(by_keyword)


def suppress(found: list[Detection]) -> list[Detection]:
    """Detections without those contained in a better one: of higher priority, or longer with the same one.

    Sorted by start, a detection is contained if one before it reaches as far.
    """
    kept: list[Detection] = []
    reach: dict[int, int] = defaultdict(int)
    for d in sorted(found, key=lambda d: (d.start, -d.end, -d.priority, d.label)):
        if all(end < d.end for priority, end in reach.items() if priority >= d.priority):
            kept.append(d)
        reach[d.priority] = max(reach[d.priority], d.end)
    return kept


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and signatures of every document.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places of the fixed
    phrases), ``first_word`` and ``last_word`` (their smallest and largest
    start, counted in words; null if none), ``base_labels``, ``labels`` (the
    signatures' too) and ``score``, the highest confidence of a detection.  A
    null or empty text gives zeros, nulls and empty labels.
    """

    def scan():
        signatures = build_signatures()
        phrases = [(f" {phrase}".encode(), re.compile(rf"(?<= ){phrase}(?= )".encode()), label) for phrase, label in PHRASES.items()]

        def of_text(text: bytes) -> tuple:
            words = text.translate(_NORMAL).split()
            joined = b" " + b" ".join(words) + b" "
            places, base, found = [], set(), []
            for phrase, pattern, label in phrases:
                if phrase in joined:
                    starts = [m.start() for m in pattern.finditer(joined)]
                    places += starts
                    base |= {label} if starts else set()
            for keyword, rules in signatures.items():
                if keyword in joined:
                    found += [
                        Detection(s.label, m.start(), m.end(), s.priority, s.confidence)
                        for s in rules
                        for m in s.pattern.finditer(joined)
                    ]
            kept = suppress(found)
            at = [joined.count(b" ", 0, place) - 1 for place in (min(places), max(places))] if places else [None, None]
            score = max([d.confidence for d in kept] + [0.6] * bool(base), default=0.0)
            labels = base | {d.label for d in kept}
            return len(words), len(places), *at, ",".join(sorted(base)), ",".join(sorted(labels)), score

        def of_batch(batch):
            rows = list(map(of_text, utf8(batch.column("text"))))
            names = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
            return {"doc_id": batch.column("doc_id")} | dict(zip(names, map(list, zip(*rows)) if rows else [[]] * 7))

        return of_batch

    return map_batches(
        docs.select("doc_id", "text"),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,"
        " labels string, score double",
        scan,
    )
