"""Quality scores by positive-unlabelled learning.

Documents marked as good are trusted; all other web text is a mixture of good
and bad in unknown places.  The non-negative risk estimator learns from both:
the risk on bad text is that on the mixture less the share that good text has
in it, and never counts as less than nothing.  The share (class prior) is
estimated from the labelled rows.

The model is additive: each measure of a text is cut at its quantiles, and
each interval has a weight.  Texts with equal intervals count as one row with
a number of copies, and Spark sums the risk over all rows in every step.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, materialize, texts
from tidemark.llm.labels import training_labels, with_scores
from tidemark.llm.quality_rules import Document, duplicate_lines, repeated_words, symbol_count

SAMPLE_ROWS = 20_000
INTERVALS = 12
STEPS, AVERAGED = 60, 20
_UPPER = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_DIGITS = re.compile(r"[0-9]")


def measure_text(text: str) -> list[float]:
    """Measures of form: none depends on a language's words."""
    d = Document.of(text)
    n = max(len(d.words), 1)
    blocks = [d.words[i : i + 50] for i in range(0, len(d.words), 50)]
    return [
        float(np.log1p(len(d.words))),
        len(text) / n,
        len(_UPPER.findall(text)) / max(len(text), 1),
        len(_DIGITS.findall(text)) / max(len(text), 1),
        symbol_count(text) / n,
        text.count("!") / n,
        (text.count(".") + text.count(",")) / n,
        repeated_words(d.words) / n,
        sum(len(set(block)) for block in blocks) / n,
        sum(map(str.__eq__, d.words, d.words[1:])) / n,
        duplicate_lines(text) / (text.count("\n") + 1),
    ]


def _measures(docs: DataFrame, *columns: str) -> DataFrame:
    def measure():
        def of_batch(batch):
            kept = {c: batch.column(c) for c in columns}
            return kept | {"measures": [measure_text(t) for t in texts(batch.column("text"))]}

        return of_batch

    kinds = dict(docs.dtypes)
    schema = ", ".join([*(f"{c} {kinds[c]}" for c in columns), "measures array<double>"])
    return map_batches(docs.select(*columns, "text"), schema, measure)


class QualityModel:
    """Cut points of each measure (ascending) and a weight for passing each of them, with a constant last."""

    def __init__(self, cuts: np.ndarray, weights: np.ndarray):
        self.cuts, self.weights = cuts, weights

    def intervals(self, measures: np.ndarray) -> np.ndarray:
        """How many cut points each measure of each text is above."""
        found = [np.searchsorted(cuts, column, side="left") for cuts, column in zip(self.cuts, measures.T)]
        return np.stack(found, axis=1).astype(np.uint8)

    def of_intervals(self, intervals: np.ndarray) -> np.ndarray:
        passed = np.cumsum(self.weights[:-1].reshape(self.cuts.shape), axis=1)
        worth = np.column_stack([np.zeros(len(passed)), passed])
        margin = worth[np.arange(len(worth)), intervals].sum(axis=1) + self.weights[-1]
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))

    def score(self, measures: np.ndarray) -> np.ndarray:
        return self.of_intervals(self.intervals(measures))

    def sums(self, intervals: np.ndarray, values: np.ndarray) -> np.ndarray:
        """The sum of the values of all texts above each cut point, and of all texts."""
        size = self.cuts.shape[1] + 1
        of_each = np.stack([np.bincount(column, values, size) for column in intervals.T])
        above = of_each[:, ::-1].cumsum(axis=1)[:, -2::-1]
        return np.append(above.ravel(), values.sum())


def _rows(intervals: list[bytes], measures: int) -> np.ndarray:
    return np.frombuffer(b"".join(intervals), np.uint8).reshape(len(intervals), measures)


def _risk_on_web(web: DataFrame, model: QualityModel) -> np.ndarray:
    """Summed over all texts: the scores above each cut point, all scores, and the loss if all were bad.

    Each task sends one row of a few hundred numbers.
    """

    def add_up():
        def of_batch(batch):
            found, copies = _rows(batch.column("intervals").to_pylist(), len(model.cuts)), batch.column("copies").to_numpy()
            scores = model.of_intervals(found)
            return {"sums": [np.append(model.sums(found, scores * copies), -(np.log1p(-scores) * copies).sum())]}

        return of_batch

    return np.sum([r.sums for r in map_batches(web, "sums array<double>", add_up).collect()], axis=0)


def minimise_risk(trusted: np.ndarray, web: DataFrame, cuts: np.ndarray, prior: float) -> QualityModel:
    """Minimise the non-negative unbiased risk with the logistic loss.

    ``trusted`` has the intervals of each good text, ``web`` those of all
    texts (``intervals``, ``copies``).  Every step sums the risk over all of
    them.
    """
    model = QualityModel(cuts, np.zeros(cuts.size + 1))
    texts = web.agg(F.sum("copies")).first()[0]
    first, second, settled = 0.0, 0.0, []
    for step in range(1, STEPS + 1):
        good, on_web = model.of_intervals(trusted), _risk_on_web(web, model) / texts
        on_good = -prior * model.sums(trusted, 1 - good) / len(trusted)
        on_bad = on_web[:-1] - prior * model.sums(trusted, good) / len(trusted)
        risk = on_web[-1] + prior * np.log1p(-good).mean()
        # Below zero the estimate has overfitted: step back from it.
        gradient = (on_good + on_bad if risk >= 0 else -on_bad) + 1e-4 * model.weights
        first, second = 0.9 * first + 0.1 * gradient, 0.999 * second + 0.001 * gradient**2
        step_size = 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
        model = QualityModel(cuts, model.weights - step_size)
        settled.append(model.weights)
    # The steps swing around the point where the risk on bad text is zero, so their mean is nearer to it than the last.
    return QualityModel(cuts, np.mean(settled[-AVERAGED:], axis=0))


def fit_quality(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on up to ``sample_rows`` trusted documents and on all documents as unlabelled ones.

    ``labels`` has ``doc_id`` and ``quality``; held-out labels, nulls and
    values other than 0 and 1 are not read.  Without any trusted document
    every text scores 0.5.
    """
    chosen = training_labels(labels, "quality", 2 * sample_rows)
    share = chosen.agg(F.avg("label")).first()[0]
    measured = materialize(_measures(docs.select("doc_id", "text"), "doc_id"))
    good = chosen.where("label = 1").select("doc_id").limit(sample_rows)
    trusted = np.array([r.measures for r in measured.join(F.broadcast(good), "doc_id", "left_semi").collect()])
    if not share or not len(trusted):
        return QualityModel(np.zeros((len(measure_text("")), 1)), np.zeros(len(measure_text("")) + 1))
    quantiles = np.linspace(0, 1, INTERVALS + 2)[1:-1]
    spread = np.sort([*quantiles, *(1 - np.geomspace(0.002, 0.08, 6)), *np.geomspace(0.002, 0.08, 6)]).tolist()
    found = measured.agg(*(F.percentile_approx(F.col("measures")[i], spread).alias(f"m{i}") for i in range(trusted.shape[1])))
    values = np.array(found.first())
    # A value that many texts share is told apart from those below it and from those above it.
    model = QualityModel(np.sort(np.column_stack([values, np.nextafter(values, -np.inf)]), axis=1), np.zeros(0))

    def place():
        def of_batch(batch):
            measures = np.array(batch.column("measures").to_pylist()).reshape(-1, len(model.cuts))
            return {"intervals": [row.tobytes() for row in model.intervals(measures)]}

        return of_batch

    placed = map_batches(measured.select("measures"), "intervals binary", place)
    web = materialize(placed.groupBy("intervals").agg(F.count("*").alias("copies")))
    return minimise_risk(model.intervals(trusted), web, model.cuts, share)


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.3, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from the threshold) of every row.

    ``keep`` names the columns of ``docs`` that the result has too.

    A null text counts as empty and is scored like any other.  Rows with the
    same ``doc_id`` are scored one by one.
    """

    def score():
        def of_batch(batch):
            measures = np.array([measure_text(t) for t in texts(batch.column("text"))])
            return model.score(measures.reshape(-1, model.cuts.shape[0]))

        return of_batch

    return with_scores(docs, score, threshold, keep)
