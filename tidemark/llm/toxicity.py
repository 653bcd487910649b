"""Toxicity scores from class-conditional Kneser-Ney models.

Two models give the probability of an expression in toxic and in ordinary
documents.  A word is predicted from its beginnings, so that inflected forms
of one stem support each other, and the word before it from the word, so that
an insult made of ordinary words is learnt too.  As in Kneser-Ney smoothing,
an expression counts by the number of different contexts it occurs in (here:
documents), a discount is taken off each count, and what that frees is dealt
out by back-off counts.  Those come from the whole corpus and are shared by
both models, so an expression seen once says little, and one that only toxic
documents use says much.

The evidence is the difference of the two log-likelihoods, divided by the
length, and its strong parts alone, since one insult in a long text is enough.
A logistic function of them, fitted on labelled documents that each leave their
own counts out, gives the score.

The counts grow with the corpus, so they stay a table.  The most frequent
expressions, up to a fixed number, are sent to all tasks.  A filter of fixed
size tells which others have evidence; only these are looked up by a join.
Texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, materialize, texts
from tidemark.llm.labels import score_columns, training_labels

LABELLED_ROWS = 100_000
DISCOUNT = 0.9
FREQUENT = 500_000
STEMS = (4, 6, 8)  # lengths of a word's beginnings, in bytes
KINDS = ("stems", "endings", "pairs")
# Evidence that is summed over a document: of which kind, and what is taken off each expression's.
TERMS = (("stems", None), ("stems", 0.5), ("stems", 2.0), ("endings", 2.0), ("pairs", 2.0))
FILTER_BITS = 27
_SLICE = 2_000_000  # characters handled at once
_ROOT = 0

# Letters A-Z and non-ASCII characters make words; all else separates them.
_NORMAL = bytes(b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _beginning(first: np.ndarray, size) -> np.ndarray:
    """The first ``size`` (up to 8) of the 8 bytes of each word."""
    return first & (np.uint64(2**64 - 1) >> (np.uint64(64) - np.uint64(8) * np.asarray(size, np.uint64)))


@dataclass
class Words:
    """The words of some documents: their document, first 8 bytes, length, key, and the key of the word before."""

    doc: np.ndarray
    first: np.ndarray
    length: np.ndarray
    key: np.ndarray
    before: np.ndarray

    @classmethod
    def read(cls, documents: Sequence[str]) -> Words:
        parts = [text.lower().encode("utf-8", "surrogatepass").translate(_NORMAL) for text in documents]
        begins = np.cumsum([0, *(len(part) + 1 for part in parts)])
        buffer = b" ".join([b"", *parts, b" " * 16])
        letters = np.frombuffer(buffer, np.uint8) != 32
        edges = np.flatnonzero(letters[1:] != letters[:-1]) + 1
        start, length = edges[::2], edges[1::2] - edges[::2]
        eight = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        first = _beginning(eight[start], np.minimum(length, 8))
        key, longer, at = _mix(first + length.astype(np.uint64)), np.flatnonzero(length > 8), 8
        while len(longer):
            rest = _beginning(eight[start[longer] + at], np.minimum(length[longer] - at, 8))
            key[longer] = _mix(key[longer] ^ rest)
            at += 8
            longer = longer[length[longer] > at]
        doc = np.searchsorted(begins, start - 1, side="right") - 1
        before = np.where(np.r_[-1, doc[:-1]] == doc, np.r_[np.uint64(0), key[:-1]], np.uint64(0)) if len(doc) else key
        return cls(doc, first, length, key, before)

    def distinct(self, keys: np.ndarray) -> np.ndarray:
        """Positions at which each document has one of ``keys`` for the first time."""
        order = np.lexsort((self.doc, keys))
        new = np.r_[True, (keys[order][1:] != keys[order][:-1]) | (self.doc[order][1:] != self.doc[order][:-1])]
        return order[new[: len(order)]]

    def pairs(self) -> np.ndarray:
        """A key for each word with the one before it; 0 for a document's first word."""
        return np.where(self.before > 0, _mix(self.before * np.uint64(3) + self.key), np.uint64(0))


def beginnings(first: np.ndarray, length: np.ndarray, key: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each level of expressions: which words have one, its key, and the key of the one that it continues."""
    parent = np.full(len(key), _ROOT, np.uint64)
    for size in STEMS:
        some = np.flatnonzero(length > size)
        stem = _mix(_beginning(first[some], size) ^ np.uint64(size << 59))
        yield some, stem, parent[some]
        parent[some] = stem
    yield np.arange(len(key)), key, parent


def _slices(documents: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Consecutive documents of a limited total length, each with the position of the first."""
    start, size = 0, 0
    for i, text in enumerate(documents):
        if size and size + len(text) > _SLICE:
            yield start, documents[start:i]
            start, size = i, 0
        size += len(text)
    if start < len(documents):
        yield start, documents[start:]


def _summed(keys: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The position of each distinct key and the sums of its counts."""
    _, at, group = np.unique(keys, return_index=True, return_inverse=True)
    return at, [np.bincount(group, weights=c, minlength=len(at)).astype(np.int32) for c in counts]


def _word_counts(docs: DataFrame) -> DataFrame:
    """For every word the number of documents that hold it: ordinary, toxic and all."""

    def count():
        def of_batch(batch):
            labels = np.array([-1 if label is None else label for label in batch.column("label").to_pylist()])
            for start, part in _slices(texts(batch.column("text"))):
                words = Words.read(part)
                once = words.distinct(words.key)
                label = labels[start + words.doc[once]]
                at, (ordinary, toxic, total) = _summed(words.key[once], label == 0, label == 1, np.ones(len(once)))
                at = once[at]
                yield {
                    "key": words.key[at].view(np.int64), "first": words.first[at].view(np.int64), "length": words.length[at].astype(np.int32),
                    "ordinary": ordinary, "toxic": toxic, "total": total,
                }

        return of_batch

    rows = map_batches(docs.select("text", "label"), "key long, first long, length int, ordinary int, toxic int, total int", count)
    return rows.groupBy("key", "first", "length").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "total")))


def _continued(words: DataFrame) -> DataFrame:
    """Counts of all words and their beginnings: ``key``, ``parent`` and the three counts."""

    def spread():
        def of_batch(batch):
            first, key = (batch.column(c).to_numpy().view(np.uint64) for c in ("first", "key"))
            counts = [batch.column(c).to_numpy() for c in ("ordinary", "toxic", "total")]
            length = batch.column("length").to_numpy()
            for level, (some, expression, parent) in enumerate(beginnings(first, length, key)):
                if level == len(STEMS):  # whole words without a label say nothing themselves
                    told = (counts[0] + counts[1] > 0) | (length <= STEMS[0])
                    some, expression, parent = some[told], expression[told], parent[told]
                at, sums = _summed(expression, *(c[some] for c in counts))
                yield {"key": expression[at].view(np.int64), "parent": parent[at].view(np.int64)} | dict(zip(("ordinary", "toxic", "total"), sums))

        return of_batch

    rows = map_batches(words, "key long, parent long, ordinary long, toxic long, total long", spread)
    return rows.groupBy("key", "parent").agg(*(F.sum(c).alias(c) for c in ("ordinary", "toxic", "total")))


class KeyFilter:
    """A set of keys in a fixed number of bits: it may take a key for a member, but never misses one."""

    def __init__(self, keys: DataFrame):
        bit = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
        cells = keys.groupBy(F.shiftright(bit, 6).cast("int").alias("cell")).agg(
            F.bit_or(F.expr("shiftleft(1L, CAST(key & 63 AS INT))")).alias("bits")
        )
        self.cells = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        found = cells.toArrow()
        self.cells[found["cell"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)

    def has(self, keys: np.ndarray) -> np.ndarray:
        cell = (keys & np.uint64((1 << FILTER_BITS) - 1)) >> np.uint64(6)
        return (self.cells[cell] >> (keys & np.uint64(63))) & np.uint64(1) > 0


def _pair_counts(docs: DataFrame, words: DataFrame) -> DataFrame:
    """Labelled documents that hold each pair of neighbours, for pairs that several toxic ones hold.

    ``backoff`` is the number of all documents that hold the first word, whatever follows.
    """
    spark = docs.sparkSession

    def counted(rows: DataFrame, chosen=None) -> DataFrame:
        def count():
            def of_batch(batch):
                labels = batch.column("label").to_numpy()
                for start, part in _slices(texts(batch.column("text"))):
                    words = Words.read(part)
                    pairs = words.pairs()
                    once = words.distinct(pairs)
                    once = once[pairs[once] > 0]
                    if chosen is not None:
                        once = once[chosen.value.has(pairs[once])]
                    label = labels[start + words.doc[once]]
                    at, (ordinary, toxic) = _summed(pairs[once], label == 0, label == 1)
                    keys = {"key": pairs, "before": words.before, "parent": words.key}
                    yield {c: k[once][at].view(np.int64) for c, k in keys.items()} | {"ordinary": ordinary, "toxic": toxic}

            return of_batch

        found = map_batches(rows.select("text", "label"), "key long, before long, parent long, ordinary long, toxic long", count)
        return found.groupBy("key", "before", "parent").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic"))

    repeated = materialize(counted(docs.where("label = 1")).where("toxic > 1"))
    ordinary = counted(docs.where("label = 0"), spark.sparkContext.broadcast(KeyFilter(repeated)))
    both = repeated.join(ordinary.select("key", "parent", F.col("ordinary").alias("others")), ["key", "parent"], "left")
    both = both.join(words.select(F.col("key").alias("before"), F.col("total").alias("backoff")), "before")
    seen = F.coalesce("others", F.lit(0))
    return both.select("key", "parent", seen.alias("ordinary"), "toxic", (seen + F.col("toxic")).alias("total"), "backoff")


def _log_ratios(expressions: DataFrame) -> DataFrame:
    """The evidence of every stem, and of every other expression that toxic documents hold.

    Others could only count against toxicity, which no sum of evidence asks of them.
    ``ratio`` is the difference of its log-probabilities in the two models;
    ``without_ordinary`` and ``without_toxic`` leave one such document out.
    """
    left = lambda count: F.greatest(F.col(count) - DISCOUNT, F.lit(0.0))
    totals = expressions.where(F.col("parent") == _ROOT).agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("ordinary", "toxic", "total")))
    words = totals.first()["total"]
    around = expressions.where("toxic > 0").select("key", "ordinary", "toxic", "total").union(totals.select(F.lit(_ROOT).cast("long"), "ordinary", "toxic", "total"))
    kept = expressions.where("ordinary + toxic > 0").groupBy("parent").agg(F.sum(left("ordinary")).alias("kept_ordinary"), F.sum(left("toxic")).alias("kept_toxic"))
    around = around.toDF("parent", "all_ordinary", "all_toxic", "all_total").join(kept, "parent")
    some = (F.col("toxic") > 0) | ((F.col("parent") == _ROOT) & (F.col("ordinary") > 0))
    rows = expressions.where(some).join(around, "parent")
    share = F.coalesce((F.col("backoff") + 1) / (words + 2), (F.col("total") + 1) / (F.col("all_total") + 2))

    def chance(label: str, less: int) -> Column:
        there = F.greatest(F.col(f"all_{label}") - less, F.lit(1))
        own = F.greatest(F.col(label) - less - DISCOUNT, F.lit(0.0))
        freed = F.greatest(F.col(f"all_{label}") - F.col(f"kept_{label}"), F.lit(DISCOUNT))
        return (own + freed * share) / there

    def ratio(ordinary: int, toxic: int) -> Column:
        silent = (F.col("ordinary") - ordinary <= DISCOUNT) & (F.col("toxic") - toxic <= DISCOUNT)
        return F.when(silent, 0.0).otherwise(F.log(chance("toxic", toxic) / chance("ordinary", ordinary))).cast("float")

    return rows.select(
        "key", "total", ratio(0, 0).alias("ratio"), ratio(1, 0).alias("without_ordinary"), ratio(0, 1).alias("without_toxic")
    )


RATIOS = ("ratio", "without_ordinary", "without_toxic")


class Lookup:
    """The evidence of the most frequent expressions, and a filter for the others that have any."""

    def __init__(self, ratios: DataFrame, frequent: int):
        first = ratios.orderBy(F.desc("total"), "key").limit(frequent).select("key", *RATIOS).toArrow()
        keys = first["key"].to_numpy().view(np.uint64)
        order = np.argsort(keys)
        self.keys = np.r_[keys[order], np.uint64(2**64 - 1)]
        self.ratios = np.stack([np.r_[first[c].to_numpy()[order], np.float32(0)] for c in RATIOS])
        self.others = KeyFilter(ratios) if len(first) == frequent else None

    def find(self, keys: np.ndarray, variant: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
        """The known evidence of each key, and which keys must be looked up."""
        at = np.searchsorted(self.keys[:-1], keys)
        known = self.keys[at] == keys
        unknown = ~known & self.others.has(keys) if self.others else np.zeros(len(keys), bool)
        return np.where(known, self.ratios[variant, at], 0), unknown


@dataclass
class ToxicityModel:
    """The evidence of all expressions and the weights of a document's evidence (constant last)."""

    ratios: DataFrame
    lookup: object
    weights: np.ndarray


def _evidence(docs: DataFrame, model: ToxicityModel, keep: Sequence[str]) -> DataFrame:
    """``keep`` and ``evidence`` of every document: sums over its distinct words and pairs, and the number of words.

    With a column ``label``, each document leaves its own counts out.
    """
    kinds, lookup, sums = dict(docs.dtypes), model.lookup, [f"sum{i}" for i in range(len(TERMS))]

    def measure():
        def of_batch(batch):
            documents = texts(batch.column("text"))
            labels = batch.column("label").to_numpy() if "label" in kinds else None
            found, counts = np.zeros((len(sums), len(documents))), np.zeros(len(documents))
            wanted = {kind: [np.zeros(0, np.int64)] * len(documents) for kind in KINDS}
            for start, part in _slices(documents):
                words = Words.read(part)
                once, pairs = words.distinct(words.key), words.pairs()
                levels = [(once[some], key) for some, key, _ in beginnings(words.first[once], words.length[once], words.key[once])]
                both = words.distinct(pairs)
                levels.append((both[pairs[both] > 0], pairs[both][pairs[both] > 0]))
                counts += np.bincount(start + words.doc[once], minlength=len(documents))
                for kind, parts in zip(KINDS, (levels[:1], levels[1:-1], levels[-1:])):
                    doc = np.concatenate([start + words.doc[at] for at, _ in parts])
                    keys = np.concatenate([key for _, key in parts])
                    value, unknown = lookup.value.find(keys, 0 if labels is None else 1 + labels[doc])
                    for i, (of, least) in enumerate(TERMS):
                        if of == kind:
                            size = value if least is None else np.maximum(value - least, 0)
                            found[i] += np.bincount(doc, weights=size, minlength=len(documents))
                    order = np.argsort(doc[unknown], kind="stable")
                    ends = np.cumsum(np.bincount(doc[unknown], minlength=len(documents)))
                    for i, asked in enumerate(np.split(keys[unknown][order].view(np.int64), ends[:-1])):
                        if len(asked):
                            wanted[kind][i] = asked
            return {c: batch.column(c) for c in keep} | dict(zip(sums, found)) | {"words": counts} | wanted

        return of_batch

    schema = ", ".join([*(f"`{c}` {kinds[c]}" for c in keep), *(f"{c} double" for c in sums), "words double", *(f"{k} array<long>" for k in KINDS)])
    columns = dict.fromkeys([*keep, "text", *(["label"] if "label" in kinds else [])])
    rows = map_batches(docs.select(*(f"`{c}`" for c in columns)), schema, measure)
    if model.lookup.value.others:
        rows = materialize(rows).withColumn("row", F.monotonically_increasing_id())
        which = F.col("ratio") if "label" not in kinds else F.when(F.col("label") == 0, F.col("without_ordinary")).otherwise(F.col("without_toxic"))
        wanted = F.array(*(F.arrays_zip(F.array_repeat(F.lit(k), F.size(k)).alias("kind"), F.col(k).alias("key")) for k in KINDS))
        asked = rows.select("row", *(["label"] if "label" in kinds else []), F.inline(F.flatten(wanted)).alias("kind", "key"))
        value = asked.join(model.ratios, "key").select("row", "kind", which.alias("value"))
        sizes = [F.col("value") if least is None else F.greatest(F.col("value") - least, F.lit(0.0)) for _, least in TERMS]
        more = value.groupBy("row").agg(
            *(F.sum(F.when(F.col("kind") == of, size).otherwise(0.0)).alias(f"more{i}") for i, ((of, _), size) in enumerate(zip(TERMS, sizes)))
        )
        rows = rows.join(more, "row", "left").select(
            *(f"`{c}`" for c in keep), "words", *((F.col(c) + F.coalesce(F.col(f"more{i}"), F.lit(0.0))).alias(c) for i, c in enumerate(sums))
        )
    size = F.col("words") + 1
    scaled = [F.col(sums[0]) / size, *(F.log1p(c) for c in sums[1:]), F.log(size)]
    return rows.select(*(f"`{c}`" for c in keep), F.array(*scaled).alias("evidence"))


def fit_toxicity(docs: DataFrame, labels: DataFrame, labelled_rows: int = LABELLED_ROWS, frequent: int = FREQUENT) -> ToxicityModel:
    """Count the expressions of all documents, and how often up to ``labelled_rows`` labelled ones of each kind hold them.

    ``labels`` has ``doc_id`` and ``toxic``; held-out labels, nulls and
    values other than 0 and 1 are not read.  Being bounded, the labels are sent
    to the documents, so no text moves.  ``frequent`` bounds the table of
    expressions that is sent to all tasks; it changes the time only.
    """
    marks = F.broadcast(materialize(training_labels(labels, "toxic", labelled_rows)))
    marked = docs.select("doc_id", "text").join(marks, "doc_id", "left")
    words = materialize(_continued(_word_counts(marked)))
    pairs = _pair_counts(marked.where("label IS NOT NULL"), words)
    ratios = materialize(_log_ratios(words.unionByName(pairs, allowMissingColumns=True)))
    model = ToxicityModel(ratios, docs.sparkSession.sparkContext.broadcast(Lookup(ratios, frequent)), np.zeros(len(TERMS) + 2))
    rows = _evidence(marked.where("label IS NOT NULL"), model, ["label"]).toArrow()
    if len(rows):
        model.weights = _fit_logistic(np.array(rows["evidence"].to_pylist()), rows["label"].to_numpy())
    return model


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression (constant last), by Newton steps, halved while they overshoot."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, x @ w).sum() - y @ (x @ w) + ridge / 2 * w @ w

    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, x.T @ (p - y) + ridge * w)
        while loss(w - step) > loss(w) and np.abs(step).max() > 1e-9:
            step = step / 2
        w = w - step
    return w


def _scored(docs: DataFrame, model: ToxicityModel, keep: Sequence[str]) -> DataFrame:
    weights = model.weights
    margin = F.lit(float(weights[-1]))
    for i, weight in enumerate(weights[:-1]):
        margin = margin + F.col("evidence")[i] * float(weight)
    return _evidence(docs, model, keep).withColumn("score", 1 / (1 + F.exp(-margin)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` from 0 to 1 and ``predicted`` (1 from a score of 0.5) of every row.

    A null or empty text has no evidence and gets the score of such texts,
    near 0.  Texts of any length are read whole.  Rows with the same ``doc_id``
    are scored one by one.
    """
    return score_columns(_scored(docs.select("doc_id", "text"), model, ["doc_id"]), 0.5, ["doc_id"])


def without_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The documents with a score under 0.5, with all their columns.

    Only the ids and text hashes of toxic documents are joined, so a text moves
    only if these are many.
    """
    marked = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    toxic = _scored(marked, model, ["doc_id", "text_hash"]).where("score >= 0.5").select("doc_id", "text_hash").distinct()
    same = docs["doc_id"].eqNullSafe(toxic["doc_id"]) & (F.xxhash64(docs["text"]) == toxic["text_hash"])
    return docs.join(toxic, same, "left_anti")
