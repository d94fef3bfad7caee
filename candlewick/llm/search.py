"""Ranks documents for text queries by their words, exactly and without a central index.

1. One scan keeps, of every document, its length and the words that a query asks for. From this
   table come the number of documents that hold each word and the mean length.
2. Each task turns batches of it into posting lists. For a query, the short lists are summed into
   accumulators, term at a time. These then act as one more list with a known bound beside
   the long ones, which are read document at a time: documents found only in lists whose bounds
   together stay below the tenth best score are skipped.
3. A task returns its ten best documents per query, and the best of all tasks remain.

Words are maximal runs of ASCII letters and digits and of all characters beyond ASCII, with A to Z
in lower case, told apart by 64-bit hashes. All scores are whole numbers.

Odd rows: a null text holds no words, a document without an id is counted but never returned, and
queries with the same id are searched as one. A query without words, or an empty table, returns
nothing. Repeated documents are ranked side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.llm.frames import text_slices
from candlewick.llm.words import END, hash_words
from candlewick.session import materialize, ship_package

BEST = 10
QUERIES = 2_000     # searched in one pass over the documents
SHORT = 2_000       # postings that a query's short lists may hold together
WINDOW = 4_096      # documents read between two looks at the bounds
LETTERS = bytes(b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def term_hashes(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word of ``texts`` and the number of the text it is in."""
    parts = [(t or "").encode("utf-8", "replace").translate(LETTERS) + bytes([END]) for t in texts]
    words, text = hash_words(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]))
    return words.view(np.int64), text


def matched_terms(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """Each document's doc_id, number of words, and which of the sorted ``terms`` it holds how often."""
    ship_package(docs.sparkSession)

    def run(batches):
        for rows in text_slices(batches, "text"):
            words, text = term_hashes(rows.column("text").to_pylist())
            at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
            hit = terms[at] == words
            keys, times = np.unique(text[hit] * len(terms) + at[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(rows.num_rows + 1) * len(terms)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(np.bincount(text, minlength=rows.num_rows)),
                 pa.ListArray.from_arrays(offsets, pa.array((keys % len(terms)).astype(np.int32))),
                 pa.ListArray.from_arrays(offsets, pa.array(times))], ["doc_id", "size", "terms", "times"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, size long, terms array<int>, times array<long>")


def gains(times: np.ndarray, sizes: np.ndarray, documents: int, words: int) -> np.ndarray:
    """What one unit of a term's weight adds to the score of a document with ``sizes`` words."""
    if 90 * documents * int(sizes.max(initial=0)) >= 1 << 63:
        sizes = sizes.astype(object)
    length = (10 + 90 * documents * sizes // words).astype(np.int64)
    return 1_000_000_000 * times // (1_000 * times + 8 * length)


def better(best: tuple, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``BEST`` highest scores of both, equal ones by id."""
    ids, scores = np.concatenate([best[0], ids]), np.concatenate([best[1], scores])
    order = np.lexsort((ids, -scores))[:BEST]
    return ids[order], scores[order]


def search(lists: list[tuple[np.ndarray, np.ndarray]], ids: np.ndarray, best: tuple) -> tuple:
    """``best`` (ids, scores) with the documents of one batch that surpass it.

    ``lists`` has, for each term of the query, the places of its documents in ``ids``, ascending,
    and what the term adds to their scores.
    """
    lists = sorted(lists, key=lambda x: len(x[0]))
    short = int(np.searchsorted(np.cumsum([len(at) for at, _ in lists]), SHORT, side="right"))
    if short > 1:
        sums = np.zeros(len(ids), np.int64)
        for at, gain in lists[:short]:
            sums[at] += gain
        at = np.flatnonzero(sums)
        lists = [(at, sums[at]), *lists[short:]]
    lists = sorted((int(gain.max(initial=0)), k) for k, (_, gain) in enumerate(lists)), lists
    bounds, lists = np.cumsum([bound for bound, _ in lists[0]]), [lists[1][k] for _, k in lists[0]]
    for low in range(0, len(ids), WINDOW):
        least = int(best[1][-1]) if len(best[1]) == BEST else 1
        needed = int(np.searchsorted(bounds, least))  # the lists before it cannot reach ``least`` together
        if needed == len(lists):
            return best
        scores = np.zeros(min(WINDOW, len(ids) - low), np.int64)
        for at, gain in lists[needed:]:
            part = slice(*np.searchsorted(at, (low, low + WINDOW)))
            scores[at[part] - low] += gain[part]
        found = np.flatnonzero(scores)
        scores = scores[found]
        for k in reversed(range(needed)):
            hopeful = scores + bounds[k] >= least
            found, scores = found[hopeful], scores[hopeful]
            at, gain = lists[k]
            place = np.minimum(np.searchsorted(at, found + low), len(at) - 1)
            scores = scores + np.where(at[place] == found + low, gain[place], 0) if len(at) else scores
        good = scores >= least
        if good.any():
            best = better(best, ids[found[good] + low], scores[good])
    return best


def rank_block(docs: DataFrame, queries: list[tuple[object, np.ndarray]], id_type) -> DataFrame:
    """The best documents for each of ``queries`` (id, hashes of its terms)."""
    spark = docs.sparkSession
    terms = np.unique(np.concatenate([t for _, t in queries]))
    asked = [np.searchsorted(terms, t) for _, t in queries]
    held = materialize(matched_terms(docs, terms), "terms")
    documents, words = held.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(len(terms), np.int64)
    for term, df in held.select(F.explode("terms").alias("term")).groupBy("term").count().toPandas().to_numpy():
        weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        best = [none] * len(asked)
        for rows in batches:
            counts = rows.column("terms").value_lengths().to_numpy()
            doc = np.repeat(np.arange(rows.num_rows), counts)
            term, times = (rows.column(c).flatten().to_numpy() for c in ("terms", "times"))
            gain = weights[term] * gains(times, rows.column("size").to_numpy()[doc], documents, words)
            order = np.argsort(term, kind="stable")
            doc, gain = doc[order], gain[order]
            starts = np.searchsorted(term[order], np.arange(len(terms) + 1))
            ids = rows.column("doc_id").to_numpy()
            for q, of in enumerate(asked):
                lists = [(doc[a:b], gain[a:b]) for a, b in zip(starts[of], starts[of + 1]) if a < b]
                if lists:
                    best[q] = search(lists, ids, best[q])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(np.arange(len(best)), [len(ids) for ids, _ in best])),
             *[pa.array(np.concatenate([b[k] for b in best])) for k in (0, 1)]], ["query", "doc_id", "score"])

    found = held.where("doc_id is not null and size(terms) > 0").mapInArrow(run, "query long, doc_id long, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    names = spark.createDataFrame([(q, i) for q, (i, _) in enumerate(queries)], f"query long, item_id {id_type}")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST) \
        .join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The ``BEST`` highest-scoring documents of ``docs`` (doc_id, text) for each of ``items``
    (item_id, text): item_id, rank, doc_id, score.

    Items are taken ``QUERIES`` at a time, so that neither the driver nor a task ever holds more.
    """
    texts = items.groupBy("item_id").agg(F.array_join(F.collect_set("text"), " ").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    out = docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    block: list = []

    def searched(out: DataFrame) -> DataFrame:
        return out.unionByName(rank_block(docs, block, id_type)) if block else out

    for row in texts.toLocalIterator():
        terms = np.unique(term_hashes([row["text"]])[0])
        if len(terms):
            block.append((row["item_id"], terms))
        if len(block) == QUERIES:
            out, block = searched(out), []
    return searched(out)


def benchmark_documents(spark, root: str) -> DataFrame:
    """The documents closest to each benchmark item, to look for leaked test questions."""
    return rank_documents(spark.read.parquet(f"{root}/documents.parquet"),
                          spark.read.parquet(f"{root}/benchmark.parquet"))
