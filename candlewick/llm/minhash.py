"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's shingle hashes fall into buckets. Of the smallest hash in each bucket the sketch
keeps the number of leading zeros and a few bits after them. Documents that agree in all
registers of a band are candidates.

Large groups are never compared pair by pair. Each member of a band's group is first compared
with one member drawn for it, which joins most near copies. Bands share a few orders to draw by, so
that a document in many bands of one large group meets few members and not one per band. Only members that are still
apart are then compared with each other: first the likeliest partners, then all the rest.
There a map of odd and even buckets bounds how far two sets differ, so that hardly any pair below
the threshold reaches the full comparison and none above it is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import text_slices, without_dropped
from candlewick.llm.links import components
from candlewick.llm.words import END_WORD, U64, mix, tokens
from candlewick.session import materialize, ship_package

BANDS, ROWS = 40, 6  # misses five in a million pairs at a similarity of 0.8
REGISTERS = BANDS * ROWS
SHINGLE, SIMILAR = 5, 80
SURE = 4.0           # standard errors by which an estimate may fall short of the threshold
SLICE = 1_000_000
DRAWS = 4            # orders in which bands draw the member that others are compared with first
BLOCK = 1024         # members of a group that one task compares with as many others
MAP_BITS = 9, 16     # least and greatest size of a parity map, as powers of two
PROBES = np.random.default_rng(11).integers(0, REGISTERS, (64, REGISTERS))
TURNS = np.random.default_rng(12).random((REGISTERS, REGISTERS)).argsort(axis=1)  # when each register asks each bucket


def shingle_sets(texts: list, size: int) -> list[np.ndarray]:
    """Sorted hashes of each text's distinct runs of ``size`` words, or of its whole sequence."""
    words, text, age = tokens(texts)
    runs = words.view(U64).copy()
    for _ in range(size - 1):
        runs[1:] = mix(runs[:-1] * U64(0xD6E8FEB86659FD93) + words[1:].view(U64))
        runs[0] = words[:1].view(U64)[0]
    ends = np.flatnonzero(words == END_WORD) if len(words) else []
    sets = []
    start = 0
    for end in ends:
        n = end - start
        if n >= size:
            sets.append(np.unique(runs[start + size - 1:end]))
        elif n:
            whole = words[start:end].view(U64)
            key = whole[:1] + U64(n)
            for w in whole[1:]:
                key = mix(key * U64(0xD6E8FEB86659FD93) + w)
            sets.append(mix(key))
        else:
            sets.append(np.zeros(0, U64))
        start = end + 1
    return sets


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers per set; empty buckets borrow from others by fixed probes."""
    lowest = np.zeros((len(sets), REGISTERS), U64)
    filled = np.zeros((len(sets), REGISTERS), bool)
    for i, hashes in enumerate(sets):
        scaled = (hashes >> U64(32)) * U64(REGISTERS)
        bucket = (scaled >> U64(32)).astype(np.int64)
        first = np.flatnonzero(np.diff(bucket, prepend=-1))
        lowest[i, bucket[first]] = mix(hashes[first]) if len(hashes) == 1 else \
            ((scaled[first] & U64(0xFFFFFFFF)) << U64(32)) | (hashes[first] & U64(0xFFFFFFFF))
        filled[i, bucket[first]] = True
    own = filled.copy()
    for probe in PROBES:
        if filled.all():
            break
        take = ~filled & own[:, probe]
        lowest = np.where(take, lowest[:, probe], lowest)
        filled |= take
    for i in np.flatnonzero(own.any(axis=1) & ~filled.all(axis=1)):  # small sets: ask all buckets in turn
        empty, full = np.flatnonzero(~filled[i]), np.flatnonzero(own[i])
        lowest[i, empty] = lowest[i, full[TURNS[np.ix_(empty, full)].argmin(axis=1)]]
    lowest[~own.any(axis=1)] = U64(0xFFFFFFFFFFFFFFFF)
    mantissa, exponent = np.frexp(lowest.astype(np.float64) + 1)
    return ((64 - exponent).clip(0, 63).astype(np.uint16) << np.uint16(10)) | \
        ((mantissa * 2 - 1) * 1023).astype(np.uint16)


def band_keys(registers: np.ndarray) -> np.ndarray:
    bands = registers.reshape(len(registers), BANDS, ROWS).astype(U64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=U64), bands.shape[:2])
    for r in range(ROWS):
        keys = mix(keys * U64(0xD6E8FEB86659FD93) + bands[:, :, r])
    return keys.view(np.int64)


def similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated Jaccard similarity, less what equal registers of different hashes add."""
    chance = 1 / (3 * 1024)
    return ((a == b).mean(axis=-1) - chance) / (1 - chance)


def parity_map(hashes: np.ndarray) -> bytes:
    """One bit for each bucket of hashes: whether an odd number fell there.

    A shingle that only one of two sets holds changes one bit at most, so their maps never
    differ in more bits than the sets do in shingles.
    """
    least, most = MAP_BITS
    bits = 1 << min(most, max(least, (4 * len(hashes)).bit_length()))
    counts = np.bincount((hashes & U64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits((counts & 1).astype(bool), bitorder="little").tobytes()


class ParityMaps:
    """Parity maps of several sets; a larger map folds to the size of a smaller one."""

    def __init__(self, maps: list[bytes]):
        self.size = np.array([len(m) // 8 for m in maps], np.int64)
        self.place = np.zeros(len(maps), np.int64)
        self.stacks = {}
        for size in np.unique(self.size):
            same = np.flatnonzero(self.size == size)
            self.place[same] = np.arange(len(same))
            self.stacks[size] = np.frombuffer(b"".join(maps[i] for i in same), U64).reshape(len(same), size)

    def differences(self, x: int, others: np.ndarray) -> np.ndarray:
        """The least number of shingles in which set ``x`` differs from each of ``others``."""
        found = np.zeros(len(others), np.int64)
        mine = self.stacks[self.size[x]][self.place[x]]
        for size in np.unique(self.size[others]):
            at = np.flatnonzero(self.size[others] == size)
            common = min(size, len(mine))
            theirs = self.stacks[size][self.place[others[at]]].reshape(len(at), -1, common)
            unlike = np.bitwise_xor.reduce(theirs, axis=1) ^ np.bitwise_xor.reduce(mine.reshape(-1, common), axis=0)
            found[at] = np.bitwise_count(unlike).sum(axis=1)
        return found


def lowest_estimate(percent: int, size: np.ndarray) -> np.ndarray:
    """The lowest estimate that sets of ``size`` shingles with the given similarity may show.

    Borrowed registers carry no news, so small sets have larger errors.
    """
    t, own = percent / 100, 0.6 * np.clip(size, 1, REGISTERS)
    return t - SURE * np.sqrt(t * (1 - t) / own)


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two checksums of the set, band keys and registers of every text."""
    ship_package(docs.sparkSession)

    def run(batches):
        for rows in text_slices(batches, "text", SLICE):
            sets = shingle_sets(rows.column("text").to_pylist(), size)
            registers = sketch(sets)
            sums = [np.add.reduce(s).view(np.int64) for s in sets]
            flips = [np.bitwise_xor.reduce(mix(s)).view(np.int64) for s in sets]
            keys = pa.array(band_keys(registers).ravel())
            yield pa.RecordBatch.from_arrays([
                rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                pa.array(sums, pa.int64()), pa.array(flips, pa.int64()),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * BANDS), keys),
                pa.array([r.tobytes() for r in registers], pa.binary())],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands", "registers"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, registers binary")


def likely_pairs(pairs: DataFrame, reps: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sketches allow the similarity."""
    side = reps.select("doc_id", "registers", "n_shingles")
    both = pairs.join(side.toDF("a", "ra", "na"), "a").join(side.toDF("b", "rb", "nb"), "b") \
        .where(F.least("na", "nb") * 100 >= F.greatest("na", "nb") * percent)

    def run(batches):
        for rows in batches:
            if rows.num_rows:
                a, b = (np.frombuffer(b"".join(rows.column(c).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                        for c in ("ra", "rb"))
                size = np.minimum(rows.column("na").to_numpy(), rows.column("nb").to_numpy())
                yield rows.filter(pa.array(similarity(a, b) >= lowest_estimate(percent, size))).select(["a", "b"])

    return both.mapInArrow(run, "a long, b long")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` whose full shingle sets are similar enough."""
    both = pairs.join(sets.toDF("a", "sa"), "a").join(sets.toDF("b", "sb"), "b")

    def run(batches):
        for rows in text_slices(batches, "sa"):
            keep = []
            for x, y in zip(rows.column("sa"), rows.column("sb")):
                x, y = np.frombuffer(x.as_buffer(), U64), np.frombuffer(y.as_buffer(), U64)
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                keep.append(100 * common >= percent * (len(x) + len(y) - common))
            yield rows.filter(pa.array(keep, pa.bool_())).select(["a", "b"])

    return both.mapInArrow(run, "a long, b long")


def pairs_apart(groups: DataFrame, members: DataFrame, percent: int, best: int | None) -> DataFrame:
    """Likely pairs of different components inside each group.

    ``groups`` has band, doc_id, component, n (members of the band's group), main (its largest
    component) and strangers (members outside that). ``members`` has doc_id, registers,
    n_shingles and parity. Strangers are compared with all members, so linked ones meet no one
    again. Both sides are split into blocks, and a task holds one block of each. A pair is looked
    at in the first band it shares. ``best`` keeps the closest partners of each stranger in each
    task; None keeps all.
    """
    blocks, shifts = (F.greatest(F.ceil(F.col(c) / BLOCK), F.lit(1)).cast("int") for c in ("n", "strangers"))
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    shift = F.pmod(F.xxhash64("doc_id", F.lit(1)), shifts).cast("int")
    apart = F.col("component") != F.col("main")
    stays = F.transform(F.sequence(F.lit(0), shifts - 1), lambda i: F.struct(own.alias("block"), i.alias("visit")))
    visits = F.transform(F.sequence(F.lit(0), blocks - 1), lambda i: F.struct(i.alias("block"), shift.alias("visit")))
    dealt = groups.select("band", "doc_id", "component", own.alias("own"), F.when(apart, shift).alias("shift"),
                          F.explode(F.when(apart, F.array_union(stays, visits)).otherwise(stays)).alias("cell")) \
        .select("band", "doc_id", "component", "own", "shift", "cell.*").join(members, "doc_id")

    def compare(table: pa.Table) -> pa.Table:
        ids, part, size = (table[c].to_numpy() for c in ("doc_id", "component", "n_shingles"))
        here = table["own"].to_numpy() == table["block"].to_numpy()
        visitors = np.flatnonzero(table["shift"].to_numpy() == table["visit"].to_numpy())
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        maps = ParityMaps(table["parity"].to_pylist())
        bands = band_keys(registers)
        this = int((bands[0] == table["band"][0].as_py()).argmax())
        found_a, found_b = [ids[:0]], [ids[:0]]
        for x in visitors:
            at = np.flatnonzero(here & (part != part[x])
                                & (np.minimum(size, size[x]) * 100 >= np.maximum(size, size[x]) * percent))
            at = at[(bands[at] == bands[x]).argmax(axis=1) == this]
            at = at[similarity(registers[at], registers[x]) >= lowest_estimate(percent, np.minimum(size[at], size[x]))]
            unlike = maps.differences(x, at)
            close = unlike * (100 + percent) <= (size[at] + size[x]) * (100 - percent)
            at, unlike = at[close], unlike[close]
            if best is not None:
                at = at[np.argsort(unlike, kind="stable")[:best]]
            found_a.append(np.minimum(ids[at], ids[x]))
            found_b.append(np.maximum(ids[at], ids[x]))
        return pa.table({"a": np.concatenate(found_a), "b": np.concatenate(found_b)})

    return dealt.groupBy("band", "block", "visit").applyInArrow(compare, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, size: int = SHINGLE, percent: int = SIMILAR) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of at least ``percent`` / 100.

    ``docs`` has doc_id and text; other columns are left out. Sets hold distinct runs of ``size``
    words. Returns doc_id, n_shingles, component_id (the smallest doc_id reachable by links) and
    kept. A text without words, or null, has an empty set and is linked with nothing. Texts with
    equal sets share one representative, so copies cost nothing further.
    """
    made = materialize(sketches(docs, size), "sketches")
    key = ["n_shingles", "set_a", "set_b"]
    classes = made.where("n_shingles > 0").groupBy(*key).agg(F.min("doc_id").alias("rep"))
    reps = materialize(made.join(classes.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"), "representatives")
    rows = reps.select("doc_id", F.posexplode("bands").alias("place", "band"))
    drawn = F.min(F.struct(F.xxhash64("doc_id", F.col("place") % DRAWS), "doc_id"))["doc_id"]
    groups = rows.groupBy("band").agg(drawn.alias("leader"), F.count("*").alias("n")).where("n > 1")
    shared = materialize(rows.join(groups, "band"), "bands")
    first = shared.where("doc_id <> leader").select(F.least("doc_id", "leader").alias("a"),
                                                    F.greatest("doc_id", "leader").alias("b")).distinct()
    tested = materialize(likely_pairs(first, reps, percent), "pairs")
    wide = shared.where("n > 2")
    needed = tested.select("a").union(tested.select("b")).union(wide.select("doc_id")).distinct().toDF("doc_id")

    def full_sets(batches):
        for part in text_slices(batches, "text", SLICE):
            made = shingle_sets(part.column("text").to_pylist(), size)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array([s.tobytes() for s in made], pa.binary()),
                 pa.array([parity_map(s) for s in made], pa.binary())], ["doc_id", "shingles", "parity"])

    texts = docs.select(F.col("doc_id").cast("long"), "text").join(needed, "doc_id", "left_semi")
    made_sets = materialize(texts.mapInArrow(full_sets, "doc_id long, shingles binary, parity binary"), "sets")
    sets = made_sets.select("doc_id", "shingles")
    members = reps.select("doc_id", "registers", "n_shingles").join(made_sets.select("doc_id", "parity"), "doc_id")
    found = materialize(components(confirmed(tested, sets, percent)), "components")
    for best in (4, None):
        part = F.coalesce("component", "doc_id")
        placed = wide.select("band", "doc_id", "n").join(found.withColumnRenamed("id", "doc_id"), "doc_id", "left") \
            .withColumn("component", part)
        split = placed.groupBy("band", "component").agg(F.count("*").alias("size")).groupBy("band") \
            .agg(F.max_by("component", F.struct("size", "component")).alias("main"),
                 (F.sum("size") - F.max("size")).alias("strangers")).where("strangers > 0")
        pairs = pairs_apart(placed.join(split, "band"), members, percent, best).join(tested, ["a", "b"], "left_anti")
        pairs = materialize(pairs, "pairs")
        if pairs.isEmpty():  # closest partners are all linked or tested: the rest may still hold links
            continue
        tested = tested.union(pairs)
        more = materialize(confirmed(pairs, sets, percent), "links")
        if not more.isEmpty():
            found = materialize(components(more.union(found.select("id", "component"))), "components")
    place = classes.join(found.withColumnRenamed("id", "rep"), "rep", "left") \
        .select(*key, F.coalesce("component", "rep").alias("component_id"))
    out = made.select("doc_id", *key).join(place, key, "left")
    component = F.coalesce("component_id", "doc_id")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def document_near_duplicates(spark, root: str) -> DataFrame:
    """Near-duplicate groups of the document table, by runs of two words."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), size=2)


def distinct_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with one document of each near-duplicate group.

    Rows may share a doc_id or have none. Texts without words belong to no group and stay.
    """
    return without_dropped(docs, near_duplicates)
