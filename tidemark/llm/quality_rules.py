"""Quality rules for documents, checked as a short-circuit cascade.

Every rule can reject a document alone, so their order changes the time only.
Costs and rejection rates are estimated on a sample; the rules then run in
the order of rejections per second, and a document leaves at its first
rejection.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, texts

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
MIN_WORDS = 50
SAMPLE_ROWS = 2000

_LETTERS = re.compile(r"[^\W\d_]")
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")


class Document(NamedTuple):
    """A text with its words (maximal runs of characters other than ASCII white space)."""

    text: str
    words: list[str]

    @classmethod
    def of(cls, text: str) -> Document:
        # str.split() would also cut at other Unicode spaces.
        return cls(text, [w.decode("utf-8", "surrogatepass") for w in text.encode("utf-8", "surrogatepass").split()])


def repeated_words(words: list[str]) -> int:
    """Words in three-word windows that the text holds twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, total = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            total += i + 3 - max(covered, i)
            covered = i + 3
    return total


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def symbol_count(text: str) -> int:
    return sum(map(text.count, SYMBOLS))


# A rule says whether it rejects a document of at least MIN_WORDS words.
RULES: dict[str, Callable[[Document], bool]] = {
    "symbols": lambda d: symbol_count(d.text) > 0.3 * len(d.words),
    "exclamations": lambda d: d.text.count("!") > 0.3 * len(d.words),
    "repeated_lines": lambda d: duplicate_lines(d.text) > 0.5 * (d.text.count("\n") + 1),
    "few_distinct_words": lambda d: len(set(d.words)) < 0.1 * len(d.words) and len(set(d.words)) < 200,
    "same_word_runs": lambda d: sum(map(str.__eq__, d.words, d.words[1:])) > 0.2 * len(d.words),
    "long_words": lambda d: len(d.text) > 40 * len(d.words),
    "capitals": lambda d: 2 * len(_UPPER.findall(d.text)) > len(_LETTERS.findall(d.text)),
}


def order_rules(docs: DataFrame, rules: dict[str, Callable[[Document], bool]] = RULES) -> list[str]:
    """Names of the rules, by rejections per second on a sample of up to ``SAMPLE_ROWS`` documents."""

    def measure():
        def of_batch(batch):
            sample = [Document.of(text) for text in texts(batch.column("text"))]
            sample = [d for d in sample if len(d.words) >= MIN_WORDS]
            spent, rejected = [], []
            for rule in rules.values():
                began = time.perf_counter()
                rejected.append(sum(map(rule, sample)))
                spent.append(time.perf_counter() - began)
            return {"rule": list(rules), "seconds": spent, "rejected": rejected}

        return of_batch

    sample = docs.select("text").sample(0.02, seed=1).limit(SAMPLE_ROWS)
    measured = map_batches(sample, "rule string, seconds double, rejected long", measure)
    rates = {
        row.rule: row.rejected / max(row.seconds, 1e-9)
        for row in measured.groupBy("rule").agg(F.sum("seconds").alias("seconds"), F.sum("rejected").alias("rejected")).collect()
    }
    return sorted(rules, key=lambda name: -rates.get(name, 0.0))


def apply_rules(docs: DataFrame, rules: dict[str, Callable[[Document], bool]] = RULES) -> DataFrame:
    """Counts for each document and whether it is kept.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too short or mostly
    repetition) and ``kept``.  A null or empty text has no words and is not
    kept.  Rows with the same ``doc_id`` are judged one by one; other columns
    are left out.
    """
    order = order_rules(docs, rules)

    def judge():
        cascade = [rules[name] for name in order]

        def of_batch(batch):
            rows = []
            for text in texts(batch.column("text")):
                d = Document.of(text)
                n, repeats = len(d.words), repeated_words(d.words)
                failed = n < MIN_WORDS or 100 * repeats > 50 * n
                kept = not failed and not any(rule(d) for rule in cascade)
                chars = len(text) - sum(map(text.count, SPACES))
                rows.append((n, chars, symbol_count(text), duplicate_lines(text), repeats, failed, kept))
            names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
            return {"doc_id": batch.column("doc_id")} | dict(zip(names, map(list, zip(*rows)) if rows else [[]] * 7))

        return of_batch

    return map_batches(
        docs.select("doc_id", "text"),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        " base_failed boolean, kept boolean",
        judge,
    )
