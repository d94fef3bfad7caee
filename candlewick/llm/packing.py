"""Packs documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the sequence length, so the corpus enters the packing problem
as one count per length, however many documents there are. The plan is made on these counts by
linear grouping:

1. Lengths over ``small`` are sorted and cut into groups of equal cardinality, each rounded up
   to its longest member.
2. With so few sizes, the best mix of sequence fillings is a small linear programme, solved by
   column generation.
3. Real lengths take the places of the rounded ones, which frees some room, and all lengths
   that are left go where they fit best, longest first.

Documents then find their place by their number among the documents of the same length.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.bpe import ID, PIECES, Encoder, encoder_for
from candlewick.llm.frames import text_slices
from candlewick.llm.vocabulary import read_vocabulary
from candlewick.session import materialize, ship_package

SEQUENCE = 1024
END_OF_DOCUMENT = 2
GROUPS = 48
ENOUGH = 1e-3  # stop once no filling would save more than this share of a sequence


class WordEncoder(Encoder):
    """Encodes words not seen before with the tiktoken library, built from the same merges."""

    def __init__(self, encoder: Encoder):
        super().__init__(encoder.merges)
        special = set(self.merges.special.values())
        ranks = {b: i for i, b in self.merges.token_bytes.items() if i not in special}
        self.library = tiktoken.Encoding("words", pat_str=PIECES.pattern, mergeable_ranks=ranks,
                                         special_tokens={})

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.packed_id.__getitem__, self.library.encode_ordinary(text)))


@lru_cache(maxsize=2)
def word_encoder(spec: str) -> WordEncoder:
    return WordEncoder(encoder_for(spec))


def document_pieces(df: DataFrame, vocabulary: str | None = None, length: int = SEQUENCE,
                    end: int = END_OF_DOCUMENT) -> DataFrame:
    """Token ids of each document with ``end`` after them, cut to at most ``length`` tokens.

    ``df`` has doc_id and text (null: empty); other columns are left out. One row per piece:
    doc_id, piece, start, length and ``ids``, little-endian unsigned 32-bit numbers. Only the
    first piece may be shorter than ``length``.
    """
    spec = read_vocabulary(vocabulary)
    ship_package(df.sparkSession)

    def run(batches):
        encoder, last = word_encoder(spec), np.array([end], ID).tobytes()
        for rows in text_slices(batches, "text"):
            out: tuple = ([], [], [], [], [])
            for doc, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                packed = encoder.encode(text or "") + last
                total = len(packed) // ID.itemsize
                stops = range((total - 1) % length + 1, total + 1, length)
                for piece, stop in enumerate(stops):
                    start = max(0, stop - length)
                    cut = packed[start * ID.itemsize:stop * ID.itemsize]
                    for column, value in zip(out, (doc, piece, start, stop - start, cut)):
                        column.append(value)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(out, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                ["doc_id", "piece", "start", "length", "ids"])

    return df.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


@dataclass
class Run:
    """``bins`` sequences filled alike: ``items`` holds (length, first index, copies per sequence)."""

    bins: int
    free: int
    items: list[tuple[int, int, int]]


def best_filling(sizes: np.ndarray, values: np.ndarray, room: int) -> tuple[float, np.ndarray]:
    """The most valuable multiset of ``sizes`` that fits ``room`` (an unbounded knapsack)."""
    best, choice = np.zeros(room + 1), np.full(room + 1, -1)
    for r in range(int(sizes.min()), room + 1):
        fit = sizes <= r
        gain = np.where(fit, values + best[np.where(fit, r - sizes, 0)], -1.0)
        at = int(gain.argmax())
        best[r], choice[r] = (gain[at], at) if gain[at] > best[r - 1] + 1e-12 else (best[r - 1], -1)
    filling, r = np.zeros(len(sizes), int), room
    while r > 0:
        if choice[r] < 0:
            r -= 1
        else:
            filling[choice[r]] += 1
            r -= int(sizes[choice[r]])
    return best[room], filling


def fillings(sizes: np.ndarray, demand: np.ndarray, room: int) -> list[tuple[np.ndarray, int]]:
    """Fillings of a sequence with whole numbers of uses, from the optimal fractional mix.

    Uses are rounded down, so a few items stay over for the best-fit step.
    """
    basis = np.diag(room // sizes).astype(float)
    for _ in range(40 * len(sizes)):
        use = np.linalg.solve(basis, demand)
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, filling = best_filling(sizes, np.maximum(prices, 0), room)
        if value <= 1 + ENOUGH:
            break
        change = np.linalg.solve(basis, filling.astype(float))
        rising = change > 1e-9
        ratio = np.where(rising, np.maximum(use, 0) / np.where(rising, change, 1), np.inf)
        basis[:, int(ratio.argmin())] = filling
    use = np.floor(np.maximum(np.linalg.solve(basis, demand), 0) + 1e-9).astype(int)
    return [(basis[:, j].astype(int), int(n)) for j, n in enumerate(use) if n]


def plan_sequences(counts: dict[int, int], room: int = SEQUENCE, groups: int = GROUPS) -> list[tuple]:
    """Where the documents of each length go: (length, first, last, per, sequence, offset).

    Document number i of its length, first <= i < last, goes to sequence ``sequence`` +
    (i - first) // per, at ``offset`` + (i - first) % per * length. The plan's size depends on
    ``room`` and ``groups`` alone.
    """
    left = {length: n for length, n in sorted(counts.items(), reverse=True) if n}
    taken = dict.fromkeys(left, 0)
    small = room // 16
    large = [length for length in left if small < length < room]
    runs: list[Run] = []
    if large:
        share = sum(left[length] for length in large) / groups
        pools: list[list[int]] = []
        held = share
        for length in large:
            if held + left[length] > share:  # a common length is a group of its own
                pools.append([])
                held = 0
            pools[-1].append(length)
            held += left[length]
        sizes = np.array([pool[0] for pool in pools])
        demand = np.array([sum(left[length] for length in pool) for pool in pools], float)
        for filling, uses in fillings(sizes, demand, room):
            places = [pools[g] for g in np.repeat(np.arange(len(pools)), filling)]
            while uses and places:
                lengths = [next((x for x in pool if left[x]), None) for pool in places]
                if None in lengths:
                    break
                room_left = room - sum(lengths[:-1])  # real lengths leave the last place more room
                lengths[-1] = next((x for x in large if left[x] and x <= room_left), lengths[-1])
                bins = min([uses, *(left[x] // lengths.count(x) for x in lengths)])
                if not bins:  # the last few of a length: give each place its own
                    bins, lengths = 1, []
                    for pool in places:
                        x = next((x for x in pool if left[x] > lengths.count(x)), None)
                        if x is not None:
                            lengths.append(x)
                run = Run(bins, room - sum(lengths), [])
                for x in lengths:
                    run.items.append((x, taken[x], 1))
                    taken[x] += bins
                    left[x] -= bins
                runs.append(run)
                uses -= bins
    heaps: dict[int, list[int]] = {}
    for i, run in enumerate(runs):
        heaps.setdefault(run.free, []).append(i)
    for heap in heaps.values():
        heapify(heap)
    for length in left:
        while left[length]:
            free = min((f for f, heap in heaps.items() if heap and f >= length), default=None)
            if free is None:
                runs.append(Run(-(-left[length] // (room // length)), room, []))
                heappush(heaps.setdefault(room, []), len(runs) - 1)
                free = room
            run = runs[heappop(heaps[free])]
            per = min(free // length, left[length])
            bins = min(run.bins, left[length] // per)
            if bins < run.bins:
                runs.append(Run(run.bins - bins, run.free, list((x, at + bins * k, k) for x, at, k in run.items)))
                heappush(heaps[free], len(runs) - 1)
                run.bins = bins
            run.items.append((length, taken[length], per))
            run.free -= per * length
            taken[length] += per * bins
            left[length] -= per * bins
            heappush(heaps.setdefault(run.free, []), runs.index(run))
    plan, sequence = [], 0
    for run in runs:
        offset = 0
        for length, first, per in run.items:
            plan.append((length, first, first + per * run.bins, per, sequence, offset))
            offset += per * length
        sequence += run.bins
    return plan


def pack_sequences(pieces: DataFrame, length: int = SEQUENCE) -> DataFrame:
    """``pieces`` with the sequence each goes to and its offset there, gapless from 0.

    ``pieces`` has doc_id, piece and length (1 to ``length``) and should be stored, as it is
    read twice. Documents of one length are numbered in many parts, so that a common length is
    no task's burden. An empty table gives an empty result.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)).cast("int"))
    sizes = dealt.groupBy("length", "part").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(plan_sequences(counts, length),
                                 "length long, first long, last long, per long, first_sequence long, first_offset long")
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    order = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    numbered = dealt.withColumn("i", F.row_number().over(order) - 1).join(starts, ["length", "part"]) \
        .withColumn("i", F.col("i") + F.col("before"))
    at = F.col("i") - F.col("first")
    return numbered.join(F.broadcast(plan), "length").where((at >= 0) & (F.col("i") < F.col("last"))).select(
        *[c for c in pieces.columns],
        (F.col("first_sequence") + F.floor(at / F.col("per"))).alias("sequence_id"),
        (F.col("first_offset") + at % F.col("per") * F.col("length")).alias("offset"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Every piece of every document with its place and a checksum of its ids."""
    pieces = document_pieces(docs, vocabulary).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(materialize(pieces, "pieces")).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_sequences(spark, root: str, vocabulary: str | None = None) -> DataFrame:
    """Packs the whole document table into sequences of 1,024 tokens."""
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)


def packed_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """Packs ``docs`` with the default vocabulary."""
    return pack_documents(docs)
