"""Packs documents into training sequences of one length without padding.

Each task packs what it reads, some millions of tokens at a time, so nothing is shuffled and no
sequence spans two tasks. A full window of a long document is a sequence of its own. For the rest:

1. Lengths are rounded up to cells. All mixes of up to ``DEPTH`` cells that fill a sequence are known.
2. Non-negative least squares finds how often to use each mix, so that together they match the
   histogram of lengths.
3. The counts are rounded and real documents take the places. Documents left over go greedily into the
   room that rounding left: the longest that fits, else the first part of the longest.
4. The last tokens make sequences whose lengths are powers of two, which need no padding either.

Odd rows: a null text is empty and holds the end token alone, repeated rows are packed each time and an
empty table gives no rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.bpe import ID
from candlewick.llm.frames import text_slices
from candlewick.llm.packing import word_encoder
from candlewick.llm.vocabulary import read_vocabulary
from candlewick.session import ship_package

SEQUENCE = 2048
END_OF_DOCUMENT = 1
CELLS = 64          # cells in a sequence
DEPTH = 4           # documents in a mix, at most
BUFFER = 1 << 22    # tokens packed together
Part = tuple[int, int, int]  # length, document and start of a run of tokens


@lru_cache(maxsize=1)
def mixes() -> np.ndarray:
    """All ways to fill a sequence with up to ``DEPTH`` cells' lengths, a column each."""
    columns = []
    for depth in range(1, DEPTH + 1):
        for some in combinations_with_replacement(range(1, CELLS + 1), depth - 1):
            last = CELLS - sum(some)
            if last >= max(some, default=1):
                columns.append(np.bincount([*some, last], minlength=CELLS + 1))
    return np.array(columns).T


def least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The x >= 0 for which ``a @ x`` is closest to ``b``, by the active-set method."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tiny = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * len(b)):
        pull = np.where(free, 0, a.T @ (b - a @ x))
        if pull.max(initial=0) <= tiny:
            break
        free[pull.argmax()] = True
        while True:
            at = np.flatnonzero(free)
            best = np.linalg.lstsq(a[:, at], b, rcond=None)[0]
            low = best <= tiny
            if not low.any():
                x[at] = best
                break
            step = np.min(x[at][low] / np.maximum(x[at][low] - best[low], tiny))
            x[at] += step * (best - x[at])
            free[at[low & (x[at] <= tiny)]] = False
            x[~free] = 0
    return x


def fill(sequence: list[Part], room: int, rest: list[Part]) -> int:
    """Moves parts from ``rest``, sorted by length, into ``sequence`` until ``room`` is used up.

    Returns the room that stays free because ``rest`` is empty.
    """
    while room and rest:
        at = bisect_right(rest, (room, 1 << 62, 0))
        if at:
            part = rest.pop(at - 1)
        else:
            length, doc, start = rest.pop()
            part = room, doc, start
            insort(rest, (length - room, doc, start + room))
        sequence.append(part)
        room -= part[0]
    return room


def pack(lengths: list[int], room: int = SEQUENCE) -> list[list[Part]]:
    """Sequences of parts that hold every token of documents with these ``lengths`` once.

    All are ``room`` long, a power of two, but for the last few, which are smaller powers of two.
    """
    full = [[(room, doc, start)] for doc, length in enumerate(lengths) for start in range(0, length - room + 1, room)]
    parts = sorted((n % room, doc, n - n % room) for doc, n in enumerate(lengths) if n % room)
    cells: list[list[Part]] = [[] for _ in range(CELLS + 1)]
    for part in parts:
        cells[-(-part[0] * CELLS // room)].append(part)
    counts = np.array([len(c) for c in cells], float)
    usable = mixes()[:, (mixes()[counts == 0] == 0).all(axis=0)]
    packed = []
    uses = np.rint(least_squares(usable.astype(float), counts)).astype(int)
    for mix, times in zip(usable.T, uses.tolist()):
        places = np.repeat(np.arange(CELLS + 1), mix).tolist()
        for _ in range(times):
            if any(len(cells[c]) < mix[c] for c in places):
                break
            packed.append([cells[c].pop() for c in places])
    rest = sorted(part for cell in cells for part in cell)
    done = full
    while packed:
        sequence = packed.pop()
        left = fill(sequence, room - sum(n for n, _, _ in sequence), rest)
        if left:
            rest = sorted(sequence)  # no filling is left: take this one apart for the others
        else:
            done.append(sequence)
    left = sum(n for n, _, _ in rest)
    while left:
        size = min(room, 1 << (left.bit_length() - 1))
        sequence = []
        fill(sequence, size, rest)
        done.append(sequence)
        left -= size
    return done


def fill_windows(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Cuts and packs ``docs`` (doc_id, text) into sequences of ``SEQUENCE`` tokens.

    Returns a row per piece: doc_id, start, length, ids_crc32 (of its ids as little-endian unsigned
    32-bit numbers), doc_tokens, sequence_id and offset. Sequence ids are unique, not consecutive.
    """
    spec = read_vocabulary(vocabulary)
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, last = word_encoder(spec), np.array([END_OF_DOCUMENT], ID).tobytes()
        number = TaskContext.get().partitionId() << 33
        names: list = []
        texts: list[bytes] = []
        held = 0

        def packed() -> pa.RecordBatch:
            nonlocal number
            rows = []
            for sequence in pack([len(t) // ID.itemsize for t in texts]):
                offset = 0
                for length, doc, start in sequence:
                    ids = memoryview(texts[doc])[start * ID.itemsize:(start + length) * ID.itemsize]
                    rows.append((names[doc], start, length, zlib.crc32(ids), len(texts[doc]) // ID.itemsize, number, offset))
                    offset += length
                number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*rows)],
                ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

        for rows in text_slices(batches, "text"):
            for name, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                names.append(name)
                texts.append(encoder.encode(text or "") + last)
                held += len(texts[-1]) // ID.itemsize
                if held >= BUFFER:
                    yield packed()
                    names, texts, held = [], [], 0
        if texts:
            yield packed()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def filled_windows(spark, root: str, vocabulary: str | None = None) -> DataFrame:
    """Packs the whole document table."""
    return fill_windows(spark.read.parquet(f"{root}/documents.parquet"), vocabulary)
