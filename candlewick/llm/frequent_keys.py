"""Finds the keys that occur often among very many, in bounded memory.

Tasks count 64-bit keys by slices and deal them to parts. Each part keeps a Misra-Gries summary whose
capacity exceeds the part's mass over the least count, so that every frequent key survives, whatever
the order or the skew. The survivors set bits in a map of fixed size, which tasks can look into. Keys
with the same bit only add work for the exact count that should follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.words import U64
from candlewick.session import new_work_dir, remove_own_folder

MAP_BITS = 25       # a map has two to this power bits
BUFFER = 1_000_000  # counts a summary takes in at once, at least
KEY_BITS = 40        # leading bits of a key that are sent, in whole bytes
DEALT = "part int, mass long, keys binary, n binary"


def marked(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bit of each key is set."""
    at = keys >> U64(64 - MAP_BITS)
    return (bits[at >> U64(6)] >> (at & U64(63))) & U64(1) == 1


def shortened(keys: np.ndarray) -> bytes:
    return np.ascontiguousarray((keys >> U64(64 - KEY_BITS)).view(np.uint8).reshape(-1, 8)[:, :KEY_BITS // 8]).tobytes()


def restored(data: bytes) -> np.ndarray:
    """The keys that ``shortened`` took, without their last bits."""
    short = np.frombuffer(data, np.uint8).reshape(-1, KEY_BITS // 8)
    keys = np.zeros((len(short), 8), np.uint8)
    keys[:, :KEY_BITS // 8] = short
    return keys.view(U64).ravel() << U64(64 - KEY_BITS)


def dealt_keys(keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """A row of schema ``DEALT`` per part: the distinct keys, shortened, and their counts as 32-bit numbers."""
    keys, n = np.unique(keys >> U64(64 - KEY_BITS) << U64(64 - KEY_BITS), return_counts=True)
    part = (keys >> U64(64 - KEY_BITS)) % U64(parts)
    order = np.argsort(part, kind="stable")
    cuts = np.searchsorted(part[order], np.arange(1, parts, dtype=U64))
    split = np.split(keys[order], cuts), np.split(n[order], cuts)
    return pa.RecordBatch.from_arrays(
        [pa.array(range(parts), pa.int32()), pa.array([int(x.sum()) for x in split[1]], pa.int64()),
         pa.array([shortened(x) for x in split[0]], pa.binary()),
         pa.array([x.astype(np.uint32).tobytes() for x in split[1]], pa.binary())], ["part", "mass", "keys", "n"])


class Summary:
    """A Misra-Gries summary: holds at most ``capacity`` keys and undercounts none by more than ``lost``.

    ``lost`` stays below the mass counted over ``capacity``.
    """

    def __init__(self, capacity: int):
        self.capacity, self.lost, self.waiting = capacity, 0, 0
        self.keys, self.n = [np.zeros(0, U64)], [np.zeros(0, np.int64)]

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.keys.append(keys)
        self.n.append(n)
        self.waiting += len(keys)
        if self.waiting >= max(BUFFER, self.capacity):
            self.settle()

    def settle(self) -> None:
        keys, n = np.concatenate(self.keys), np.concatenate(self.n)
        order = np.argsort(keys)
        keys = keys[order]
        first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
        keys, n = keys[first], np.add.reduceat(n[order], first) if len(first) else n
        if len(keys) > self.capacity:
            cut = np.partition(n, -self.capacity - 1)[-self.capacity - 1]
            keys, n = keys[n > cut], n[n > cut] - cut
            self.lost += int(cut)
        self.keys, self.n, self.waiting = [keys], [n], 0

    def at_least(self, least: int) -> np.ndarray:
        """All keys that may have been counted ``least`` times."""
        self.settle()
        return self.keys[0][self.n[0] + self.lost >= least]


def surviving_keys(sent: DataFrame, parts: int, least: int) -> DataFrame:
    """The keys of ``sent`` (schema ``DEALT``) that may occur ``least`` times, all that do among them."""
    mass = sent.groupBy("part").agg(F.sum("mass").alias("total"))  # one row per part

    def run(batches):
        held: dict[int, Summary] = {}
        for rows in batches:
            for part, total, keys, n in zip(*(rows.column(c).to_pylist() for c in ("part", "total", "keys", "n"))):
                if part not in held:
                    held[part] = Summary(total // least + 1)
                held[part].add(restored(keys), np.frombuffer(n, np.uint32).astype(np.int64))
        for summary in held.values():
            yield pa.RecordBatch.from_arrays([pa.array(summary.at_least(least).view(np.int64))], ["key"])

    return sent.drop("mass").join(F.broadcast(mass), "part").repartition(parts, "part").mapInArrow(run, "key long")


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map of ``2 ** MAP_BITS`` bits in which those of ``keys`` are set."""
    at = F.shiftrightunsigned("key", 64 - MAP_BITS)
    found = keys.groupBy(F.shiftright(at, 6).alias("at")) \
        .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(key, {64 - MAP_BITS}) & 63 as int))")).alias("bits")).toArrow().to_pandas()
    bits = np.zeros(1 << (MAP_BITS - 6), np.int64)
    bits[found["at"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    return bits.view(U64)


def frequent_keys(sent: DataFrame, least: int) -> np.ndarray:
    """A map of the keys that may occur ``least`` times in ``sent`` (schema ``DEALT``)."""
    spark = sent.sparkSession
    path = new_work_dir(spark, "keys")
    sent.where("mass > 0").write.parquet(path)  # read twice: for the parts' masses, then for their keys
    bits = bit_map(surviving_keys(spark.read.parquet(path), int(spark.conf.get("spark.sql.shuffle.partitions")), least))
    remove_own_folder(spark, path)
    return bits
