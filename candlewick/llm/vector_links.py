"""Near-duplicate embeddings by search on a flat, robustly pruned neighbour graph.

Vectors of one label are dealt to cells. Each has its home in the cell of its closest centre and
visits those whose centre is nearly as close. A task builds the graph of one cell. The search for a
vector's links starts at the cell's medoid and at the vector itself, and keeps going from every vector
found in range. Links are confirmed by their cosine in double precision. Those between vectors at home
in one cell are counted and grouped there; only links between cells leave the task one by one.
A sample compared with all vectors audits the recall.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.links import components
from candlewick.session import materialize, ship_package

COSINE = 0.93
CELL, CENTRES = 4096, 16
SAMPLE = 200_000  # vectors that centres are fitted on, at most
NEAR, FAR, DEGREE, ALPHA = 24, 24, 16, 1.2
AUDIT, RECALL = 200, 0.9
LINKED = "a long, b long, to_a long, to_b long, between boolean"


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision, one row each."""
    rows = np.array(pc.list_flatten(column), np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def by_label(rows: pa.RecordBatch | pa.Table) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """Each label in ``rows``, the places of its vectors and the vectors."""
    labels = np.array(rows.column("label").to_pylist(), object)
    for label in set(labels):
        at = np.flatnonzero(labels == label)
        yield label, at, matrix(rows.column("vector").take(pa.array(at)))


def split_cell(vectors: np.ndarray, n: float, rng: np.random.Generator) -> tuple | None:
    """Centres for a cell of about ``n`` vectors, of which ``vectors`` are a sample, and its parts.

    None stands for a cell that stays whole: it is small enough, or a cluster too dense to part.
    """
    count = min(CENTRES, int(2 * n / CELL) + 1, len(vectors))
    if n <= CELL or count < 2:
        return None
    centres = vectors[rng.choice(len(vectors), count, replace=False)]
    home = (vectors @ centres.T).argmax(axis=1)
    sizes = np.bincount(home, minlength=count)
    if sizes.max() > 0.9 * len(vectors):
        return None
    return centres, [split_cell(vectors[home == i], n * size / len(vectors), rng) for i, size in enumerate(sizes)]


def fit_cells(vectors: DataFrame) -> dict[str, tuple | None]:
    """Nested centres for each label with more than ``CELL`` vectors, from a sample of those."""
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > CELL)
    known = {r["label"]: r["n"] for r in sizes.collect()}
    if not known:
        return {}
    share = min(1 / 16, SAMPLE / sum(known.values()))
    sample = vectors.join(sizes, "label", "left_semi").where(F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < share * 1_000_003)
    rng = np.random.default_rng(5)
    return {label: split_cell(unit, known[label], rng)
            for label, _, unit in sorted(by_label(sample.orderBy("id").select("label", "vector").toArrow()), key=lambda x: x[0])}


def placed(cell: tuple | None, vectors: np.ndarray, at: np.ndarray, home: np.ndarray, margin: float,
           name: str = "") -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
    """The cells inside ``cell`` that the vectors ``at`` live in or visit, and who is at home there."""
    if cell is None:
        yield name, at, home
        return
    near = vectors[at] @ cell[0].T
    closest, close = near.argmax(axis=1), near >= near.max(axis=1, keepdims=True) - margin
    for i, part in enumerate(cell[1]):
        here = np.flatnonzero(close[:, i])
        if len(here):
            yield from placed(part, vectors, at[here], home[here] & (closest[here] == i), margin, f"{name}.{i}")


def deal(vectors: DataFrame, cells: dict[str, tuple | None], margin: float) -> DataFrame:
    """``vectors`` (id, label, vector, copies) once for each cell they live in or visit."""

    def run(batches):
        for part in batches:
            for label, rows, unit in by_label(part):
                for name, at, home in placed(cells.get(label), unit, np.arange(len(rows)), np.ones(len(rows), bool), margin):
                    out = part.select(["id", "label", "vector", "copies"]).take(pa.array(rows[at]))
                    yield pa.RecordBatch.from_arrays([*out.columns, pa.array([name] * len(at)), pa.array(home)],
                                                     [*out.schema.names, "cell", "home"])

    kind = vectors.schema["vector"].dataType.simpleString()
    return vectors.select("id", "label", "vector", "copies").mapInArrow(
        run, f"id long, label string, vector {kind}, copies long, cell string, home boolean")


def build_graph(vectors: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each vector: near and random ones, pruned to ``DEGREE`` diverse ones, both ways."""
    rng, n = np.random.default_rng(3), len(vectors)
    ahead, back = [], []
    for start in range(0, n, 512):
        close = vectors[start:start + 512] @ vectors.T
        top = np.argpartition(-close, min(NEAR, n - 1), axis=1)[:, :NEAR + 1]
        for row, (i, near) in enumerate(zip(range(start, n), top)):
            pool = np.unique(np.concatenate([near, rng.integers(0, n, FAR)]))
            pool = pool[pool != i]
            pool = pool[np.argsort(-close[row, pool], kind="stable")]
            apart = 1 - vectors[pool] @ vectors[pool].T
            free, kept = np.ones(len(pool), bool), []
            for k in range(len(pool)):
                if free[k] and len(kept) < DEGREE:
                    kept.append(k)
                    free &= ALPHA * apart[k] > 1 - close[row, pool]
            ahead.append(np.full(len(kept), i))
            back.append(pool[kept])
    a, b = np.concatenate(ahead), np.concatenate(back)
    edges = np.unique(np.concatenate([a * n + b, b * n + a]))
    return np.split(edges % n, np.searchsorted(edges, np.arange(1, n) * n))


def search_graph(graph: list[np.ndarray], vectors: np.ndarray, queries: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of the vectors ``queries``, found along the graph: query and hit."""
    medoid = int((vectors @ vectors.mean(axis=0)).argmax())
    found = []
    for i in queries:
        query = vectors[i]
        at, best = medoid, vectors[medoid] @ query
        while len(graph[at]):  # down the graph to where the query lies
            close = vectors[graph[at]] @ query
            if close.max() <= best:
                break
            at, best = int(graph[at][close.argmax()]), close.max()
        seen = np.zeros(len(vectors), bool)
        seen[[i, at]] = True
        edge, hits = np.unique([i, at]), [np.array([at] if best >= cosine and at != i else [], np.int64)]
        while len(edge):  # and outwards from all that is in range, with some slack
            edge = np.unique(np.concatenate([graph[e] for e in edge]))
            edge = edge[~seen[edge]]
            seen[edge] = True
            close = vectors[edge] @ query
            hits.append(edge[close >= cosine])
            edge = edge[close >= cosine - 0.05]
        found.append(np.concatenate(hits))
    return np.repeat(queries, [len(f) for f in found]), np.concatenate(found)


def lowest_linked(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places, the lowest one that links (a, b) lead to."""
    low = np.arange(n)
    while True:
        now = low.copy()
        np.minimum.at(now, a, low[b])
        np.minimum.at(now, b, low[a])
        now = now[now]
        if (now == low).all():
            return low
        low = now


def cell_links(table: pa.Table, cosine: float) -> pa.Table:
    """Links of the vectors at home in one cell, as ``LINKED``.

    A vector linked to others at home has one row: the smallest id it reaches there as b, and the number
    of vectors linked to it. Each link to a visitor is a row of its own, ``between`` cells.
    """
    table = table.sort_by("id")
    ids, copies, home = (table[c].to_numpy() for c in ("id", "copies", "home"))
    queries = np.flatnonzero(home)
    if not len(queries) or len(ids) < 2:
        return pa.table({c: pa.array([], pa.bool_() if c == "between" else pa.int64()) for c in ("a", "b", "to_a", "to_b", "between")})
    vectors = matrix(table["vector"])
    a, b = search_graph(build_graph(vectors), vectors, queries, cosine)
    a, b, visits = np.minimum(a, b), np.maximum(a, b), ~home[b]
    # Rounding may let a link be seen from one side only, so each is counted once for both.
    inner = np.unique(a[~visits] * len(ids) + b[~visits])
    x, y = np.divmod(inner, len(ids))
    linked = np.bincount(x, copies[y], len(ids)) + np.bincount(y, copies[x], len(ids))
    own, low = np.flatnonzero(linked), lowest_linked(len(ids), x, y)
    a, b = a[visits], b[visits]
    return pa.table({
        "a": np.concatenate([ids[own], ids[a]]), "b": np.concatenate([ids[low[own]], ids[b]]),
        "to_a": np.concatenate([linked[own].astype(np.int64), copies[b]]), "to_b": np.concatenate([own * 0, copies[a]]),
        "between": np.arange(len(own) + len(a)) >= len(own)})


def missed_share(vectors: DataFrame, linked: DataFrame, cosine: float) -> float:
    """Share of the links of ``AUDIT`` sampled vectors that ``linked`` lacks, by comparing with all."""
    sample = vectors.orderBy(F.xxhash64("id")).limit(AUDIT).select("id", "vector", "label").toArrow()
    probes = {label: (sample["id"].to_numpy()[at], unit) for label, at, unit in by_label(sample)}

    def compare(batches):
        for part in batches:
            for label, at, unit in by_label(part):
                if label in probes:
                    ids, probe = probes[label]
                    close = (probe @ unit.T >= cosine) & (ids[:, None] != part.column("id").to_numpy()[at])
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(close @ part.column("copies").to_numpy()[at])], ["id", "n"])

    true = vectors.select("id", "vector", "label", "copies").mapInArrow(compare, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    total, hit = true.join(linked, "id", "left").agg(F.sum("n"), F.sum(F.least("n", F.coalesce("linked", F.lit(0))))).first()
    return 1 - hit / total if total else 0.0


def link_vectors(df: DataFrame, cosine: float = COSINE) -> DataFrame:
    """Links between vectors of one label with a cosine of at least ``cosine``.

    ``df`` has vec_id, embedding and label; other columns are left out. Returns vec_id, n_links,
    component_id (smallest vec_id reachable by links) and kept. A null label, and a vector that
    is null, zero, empty or holds a null or non-finite number, link with nothing. Equal vectors
    are searched once. Vectors of different lengths should have different labels.
    """
    ship_package(df.sparkSession)
    key = ["label", "key_a", "key_b"]  # two checksums stand for a vector, which would take far more room
    rows = df.select("vec_id", F.col("embedding").alias("vector"), F.col("label").cast("string").alias("label"),
                     F.xxhash64("embedding").alias("key_a"), F.xxhash64(F.lit(1), "embedding").alias("key_b"))
    fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) \
        & F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    good = rows.where(fine)
    same = materialize(good.groupBy(*key).agg(F.min("vec_id").alias("id"), F.any_value("vector").alias("vector"), F.count("*").alias("copies")),
                       "vectors")
    cells = fit_cells(same)
    for margin in (0.05, 0.15, 2.0):
        found = materialize(deal(same, cells, margin).groupBy("label", "cell").applyInArrow(lambda table: cell_links(table, cosine), LINKED) \
                            .distinct(), "links")
        linked = found.select(F.col("a").alias("id"), F.col("to_a").alias("n")).union(found.where("between").select("b", "to_b")) \
            .groupBy("id").agg(F.sum("n").alias("linked"))
        if not cells or missed_share(same, linked, cosine) <= 1 - RECALL:
            break
    groups = components(found.select("a", "b")).withColumnRenamed("component", "component_id")
    classes = same.join(linked, "id", "left").join(groups, "id", "left").select(
        *key, (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    out = good.select("vec_id", *key).join(classes, key).select("vec_id", "n_links", "component_id") \
        .union(rows.where(~F.coalesce(fine, F.lit(False))).select("vec_id", F.lit(0).cast("long"), "vec_id"))
    return out.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def embedding_links(spark, root: str) -> DataFrame:
    """Near-duplicate links in the embedding table."""
    return link_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
