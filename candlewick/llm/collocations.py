"""Finds phrases of two to four words that occur together far more often than apart.

Counting every run of words exactly would move most of the corpus several times over, though few
runs are frequent. So for each length, from single words on:

1. Tasks send out hashes of the runs they saw, each with its count, but only runs whose two
   shorter parts may be frequent themselves.
2. Hashes are dealt to parts, and each part keeps a Misra-Gries summary. Its capacity exceeds the
   part's mass over the least count, so every frequent run survives, whatever the order or the skew.
3. The survivors set bits in a map of fixed size, which the next scan looks into.

A last scan then counts exactly, by their text, the runs whose bit is set. Clashes of hashes or
bits only add work there.

Words are runs without spaces and tabs; punctuation marks and line ends part the text, and no phrase
crosses them. A null text is empty and a null language is ``und``. Repeated documents count each
time. An empty table gives no rows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import text_slices
from candlewick.llm.frequent_keys import DEALT, dealt_keys, frequent_keys, marked
from candlewick.llm.words import END, SPACE, U64, hash_spans, mix, word_spans
from candlewick.session import materialize, ship_package

LONGEST = 4
LEAST = 30          # occurrences that make a run frequent
INSIDE = 80         # a phrase goes if a longer one around it has this percentage of its count
BEST = 2_000        # phrases reported for each language
SLICE = 3_000_000   # bytes of text counted at a time
BREAKS = b".,;:!?\n\x0b\x0c\r"
PLAIN = bytes(END if b in BREAKS else SPACE if b == 9 else b | 32 if 65 <= b <= 90 else b for b in range(256))


class Runs:
    """Runs of words in some texts, by their last word."""

    def __init__(self, rows: pa.RecordBatch):
        texts = [(t or "").encode("utf-8", "replace").translate(PLAIN) + bytes([END]) for t in rows.column("text").to_pylist()]
        self.text = b"".join(texts)
        data = np.frombuffer(self.text, np.uint8)
        self.starts, self.stops = word_spans(data)
        self.piece = np.searchsorted(np.flatnonzero(data == END), self.starts).astype(np.int32)
        names, lang = np.unique(np.array([x or "und" for x in rows.column("lang").to_pylist()], object), return_inverse=True)
        self.names = names.tolist()
        self.lang = lang[np.searchsorted(np.cumsum([len(t) for t in texts]), self.starts, side="right")].astype(np.int32)
        salts = np.array([zlib.crc32(x.encode()) for x in self.names], U64)
        self.runs = [mix(hash_spans(data, self.starts, self.stops) + salts[self.lang])]

    def of(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words from each word on; asked for in order of size."""
        while len(self.runs) < size:
            words, runs = self.runs[0], self.runs[-1]
            self.runs.append(mix(runs[:-1] * U64(0xD6E8FEB86659FD93) + words[len(self.runs):]))
        return self.runs[size - 1]

    def whole(self, size: int) -> np.ndarray:
        """Whether those words lie in one piece of text."""
        return self.piece[size - 1:] == self.piece[:len(self.piece) - size + 1]

    def phrase(self, first: int, size: int) -> str:
        text = self.text[self.starts[first]:self.stops[first + size - 1]]
        return b" ".join(text.split()).decode("utf-8", "replace")


def sent_runs(docs: DataFrame, size: int, shorter: np.ndarray | None, parts: int) -> DataFrame:
    """Runs of ``size`` words that may be frequent, counted by slices of text."""

    def run(batches):
        for rows in text_slices(batches, "text", SLICE):
            runs = Runs(rows)
            if len(runs.starts) < size:
                continue
            fit = runs.whole(size)
            if shorter is not None:
                known = marked(shorter, runs.of(size - 1))
                fit &= known[:-1] & known[1:]
            yield dealt_keys(runs.of(size)[fit], parts)

    return docs.mapInArrow(run, DEALT)


def exact_counts(docs: DataFrame, maps: dict[int, np.ndarray], least: int) -> DataFrame:
    """lang, size, phrase and n of all runs with n of at least ``least``.

    The row of size 0 holds the number of all words of a language.
    """

    def run(batches):
        for rows in text_slices(batches, "text", SLICE):
            runs = Runs(rows)
            words = np.bincount(runs.lang, minlength=len(runs.names))
            columns = [runs.names[:], [0] * len(words), [""] * len(words), words.tolist()]
            for size in range(1, LONGEST + 1):
                if len(runs.starts) < size:
                    break
                fit = np.flatnonzero(runs.whole(size) & marked(maps[size], runs.of(size)))
                _, first, n = np.unique(runs.of(size)[fit], return_index=True, return_counts=True)
                first = fit[first].tolist()
                found = [runs.names[runs.lang[i]] for i in first], [size] * len(first), [runs.phrase(i, size) for i in first], n.tolist()
                for column, values in zip(columns, found):
                    column += values
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, (pa.string(), pa.int32(), pa.string(), pa.int64()))],
                ["lang", "size", "phrase", "n"])

    return docs.mapInArrow(run, "lang string, size int, phrase string, n long") \
        .groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("size") == 0))


def frequent_phrases(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """All runs of up to ``LONGEST`` words of ``docs`` (text, lang) that occur ``least`` times in a language."""
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select("text", "lang")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    maps: dict = {}
    for size in range(1, LONGEST + 1):
        maps[size] = frequent_keys(sent_runs(docs, size, maps.get(size - 1), parts), least)
    return materialize(exact_counts(docs, maps, least), "phrases")


def collocations(docs: DataFrame, least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    A phrase is cut in two where its parts ``l`` and ``r`` explain its count ``a`` best, and scores
    2,000,000 * a / (l + r). One that mostly occurs inside a longer phrase is left out.
    """
    counts = frequent_phrases(docs, least)
    phrases = counts.where("size > 1").select("lang", "phrase", "size", F.col("n").alias("a"))
    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k")) \
        .withColumn("first", F.expr("substring_index(phrase, ' ', k)")) \
        .withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    known = counts.where("size > 0")
    scored = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]) \
        .join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]) \
        .withColumn("score", F.expr("2000000bd * cast(a as decimal(19, 0)) div cast(l + r as decimal(19, 0))")) \
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    inner = [(i, n) for n in range(2, LONGEST) for i in range(LONGEST - n + 1)]
    around = phrases.where("size > 2").select("lang", "a", F.explode(F.array_compact(F.array(*[
        F.when(F.col("size") >= i + n, F.expr(f"substring_index(substring_index(phrase, ' ', {i + n}), ' ', -{n})"))
        .alias("phrase") for i, n in inner]))).alias("phrase"), F.col("phrase").alias("longer")) \
        .where("phrase <> longer").groupBy("lang", "phrase").agg(F.max("a").alias("longest"))
    free = scored.join(around, ["lang", "phrase"], "left").where(
        f"longest is null or 100bd * longest < {INSIDE}bd * a")
    order = F.desc("cut.score"), F.desc("a"), "phrase"
    part = F.pmod(F.xxhash64("phrase"), F.lit(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")))).alias("part")
    leading = free.select("*", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))) \
        .where(F.col("rank") <= best)
    ranked = leading.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= best)
    return ranked.join(counts.where("size = 0").select("lang", "n"), "lang") \
        .select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark, root: str) -> DataFrame:
    """Phrases of the whole document table."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"))
