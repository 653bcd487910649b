"""Packing of tokenised documents into sequences of a fixed length.

Pieces of equal length are alike, so the plan is made from the histogram of
lengths alone.  A configuration says how many pieces of each length share a
sequence.  The linear program over all configurations (cover every length's
count with the fewest sequences) is solved by multiplicative weights: each
length has a price, whose weight falls as the length gets covered, and a
knapsack program finds the best configuration for the prices.  It is used a
whole number of times, as often as the uncovered pieces allow, until all are
covered.

Spark numbers the pieces of each length, and a piece's number says which
sequence and which place in it the plan has for it.
"""

from __future__ import annotations

import zlib
from array import array
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.batches import map_batches, materialize, texts
from tidemark.llm.byte_pairs import SPLIT

CAPACITY = 1024
END_OF_TEXT = 2
GROUP_ROWS = 2_000


def split_pieces(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Tokenise documents by the ranks of a byte-level vocabulary, end each with ``end_id`` and cut those longer than ``capacity``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids_crc32``.
    Of a cut document only the first piece is shorter than ``capacity``.
    """
    end = np.array([end_id], "<u4").tobytes()
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def cut():
        # Special tokens have no ranks: their strings in a text are ordinary text.
        merges = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=shared.value, special_tokens={})

        def of_batch(batch):
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), texts(batch.column("text"))):
                ids = array("I", merges.encode_ordinary(text)).tobytes() + end
                n = len(ids) // 4
                first = n if n <= capacity else n % capacity or capacity
                ends = range(first, n + 1, capacity)
                for piece, stop in enumerate(ends):
                    start = 0 if piece == 0 else stop - capacity
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
            names = ("doc_id", "piece", "start", "length", "ids_crc32")
            return dict(zip(names, map(list, zip(*rows)) if rows else [[]] * 5))

        return of_batch

    return map_batches(
        docs.select("doc_id", "text"), "doc_id long, piece int, start long, length long, ids_crc32 long", cut
    )


def best_configuration(prices: np.ndarray, capacity: int) -> np.ndarray:
    """Counts by length (index 0 unused) of the dearest set of pieces that fits, by dynamic programming.

    ``prices`` has one price for each length up to the capacity; lengths with
    a price of 0 are not used.
    """
    lengths = np.flatnonzero(prices > 0)
    price = prices[lengths]
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, int)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        value[room] = value[room - 1]
        if fits:
            totals = price[:fits] + value[room - lengths[:fits]]
            best = int(totals.argmax())
            if totals[best] > value[room]:
                value[room], choice[room] = totals[best], lengths[best]
    counts, room = np.zeros(capacity + 1, int), capacity
    while room > 0:
        if choice[room]:
            counts[choice[room]] += 1
        room -= choice[room] or 1
    return counts


def plan_sequences(demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Configurations with whole multiples that use every piece exactly once.

    Prices grow a little faster than lengths, so that long pieces, which few
    others fit beside, are used while those others last.
    """
    left, plan, lengths = demand.copy(), [], np.arange(len(demand))
    start = (lengths / capacity) ** 1.05
    while left.any():
        weights = 1 + 0.02 * np.exp(left / np.maximum(demand, 1) - 1)
        # The knapsack does not know how many pieces there are; what is too much gives way to the next best fit.
        counts = np.minimum(best_configuration(np.where(left > 0, start * weights, 0.0), capacity), left)
        room = capacity - int(counts @ lengths)
        while (fits := np.flatnonzero((left - counts)[: room + 1])).size:
            counts[fits[-1]] += 1
            room -= int(fits[-1])
        used = counts > 0
        times = int((left[used] // counts[used]).min())
        left -= times * counts
        plan.append((counts, times))
    return plan


class Slots(NamedTuple):
    """For one length: the piece numbers at which configurations begin, and where their pieces go."""

    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray


def lay_out(plan: list[tuple[np.ndarray, int]]) -> dict[int, Slots]:
    """Where the numbered pieces of each length go."""
    rows: dict[int, list[tuple[int, int, int, int]]] = {}
    taken: dict[int, int] = {}
    sequence = 0
    for counts, times in plan:
        offset = 0
        for length in np.flatnonzero(counts).tolist():
            n = int(counts[length])
            rows.setdefault(length, []).append((taken.get(length, 0), n, sequence, offset))
            taken[length] = taken.get(length, 0) + n * times
            offset += n * length
        sequence += times
    return {length: Slots(*(np.array(column) for column in zip(*found))) for length, found in rows.items()}


def number_by_length(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0 (``number``), in groups of limited size."""
    groups = -(-pieces.count() // GROUP_ROWS) or 1
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (
        dealt.groupBy("length", "_group")
        .agg(F.count("*").alias("n"))
        .select("length", "_group", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_first"))
    )
    within = Window.partitionBy("length", "_group").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("_row", F.row_number().over(within) - 1)
    return numbered.join(firsts, ["length", "_group"]).withColumn("number", F.col("_first") + F.col("_row")).drop(
        "_group", "_first", "_row"
    )


def pack_documents(docs: DataFrame, ranks: dict[bytes, int], capacity: int = CAPACITY, end_id: int = END_OF_TEXT) -> DataFrame:
    """Place every token of every document in a sequence of at most ``capacity`` tokens.

    Returns one row for each piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  A null or
    empty text is the end token alone.  Rows that share an id are packed one
    by one.
    """
    pieces = materialize(split_pieces(docs, ranks, capacity, end_id))
    demand = np.zeros(capacity + 1, int)
    for row in pieces.groupBy("length").count().collect():
        demand[row.length] = row["count"]
    slots = docs.sparkSession.sparkContext.broadcast(lay_out(plan_sequences(demand, capacity)))
    columns = ("doc_id", "piece", "start", "length", "ids_crc32")

    def place():
        def of_batch(batch):
            length, number = batch.column("length").to_numpy(), batch.column("number").to_numpy()
            sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
            for size in np.unique(length):
                rows, plan = np.flatnonzero(length == size), slots.value[int(size)]
                at = np.searchsorted(plan.first, number[rows], side="right") - 1
                copy, place = np.divmod(number[rows] - plan.first[at], plan.each[at])
                sequence[rows] = plan.sequence[at] + copy
                offset[rows] = plan.offset[at] + place * size
            return {c: batch.column(c) for c in columns} | {"sequence_id": sequence, "offset": offset}

        return of_batch

    return map_batches(
        number_by_length(pieces).select(*columns, "number"),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
        place,
    )
