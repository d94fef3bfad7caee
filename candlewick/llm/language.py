"""Language identification with a bidirectional gated recurrent network over bytes.

The network reads windows of the lower-cased UTF-8 text in both directions and gives every
byte a probability for each language; a document's probabilities are their mean. It is trained
in NumPy by backpropagation through time on a bounded sample of labelled documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import text_slices, with_plain_names
from candlewick.session import ship_package

UNDETERMINED = "und"
LETTER = regex.compile(r"\p{L}")
WINDOW = 128
SAMPLE_PER_LANGUAGE = 300
PASSAGE = 20_000  # characters learnt from one document
FOLDS, HELD_OUT = 4, 2
MAJORITY = 0.5  # mean probability from which a text counts as written in the predicted language


def windows(text: str) -> np.ndarray:
    """The text's bytes in columns of ``WINDOW`` bytes, the last one filled up with zeros."""
    data = text.lower().encode("utf-8", "replace")
    filled = np.zeros(-(-len(data) // WINDOW) * WINDOW, np.uint8)
    filled[:len(data)] = np.frombuffer(data, np.uint8)
    return filled.reshape(-1, WINDOW)


class ByteTagger:
    """Two gated recurrent layers, one per direction, and a softmax over languages."""

    def __init__(self, languages: list[str], units: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units

        def scaled(*shape: int) -> np.ndarray:
            return rng.normal(0, 0.3, shape).astype(np.float32)

        self.weights = {"out": scaled(len(languages), 2 * units), "bias": np.zeros((len(languages), 1), np.float32)}
        for way in ("ahead", "back"):
            self.weights["in_" + way] = scaled(3 * units, 256)
            self.weights["re_" + way] = scaled(3 * units, units)

    def read(self, steps: np.ndarray, way: str, keep: list | None = None) -> np.ndarray:
        """Hidden states (time, unit, window) for bytes (time, window), read ``way``."""
        n = self.units
        enter, again = self.weights["in_" + way], self.weights["re_" + way]
        states = np.empty((len(steps), n, steps.shape[1]), np.float32)
        state = np.zeros((n, steps.shape[1]), np.float32)
        for t in range(len(steps)) if way == "ahead" else range(len(steps) - 1, -1, -1):
            given, carried = enter.take(steps[t], axis=1), again @ state
            gates = np.tanh((given[:2 * n] + carried[:2 * n]) * 0.5) * 0.5 + 0.5
            new = np.tanh(given[2 * n:] + gates[n:] * carried[2 * n:])
            if keep is not None:
                keep.append((t, state, gates, new, carried[2 * n:]))
            state = new + gates[:n] * (state - new)
            states[t] = state
        return states

    def probabilities(self, states: np.ndarray) -> np.ndarray:
        scores = self.weights["out"] @ states + self.weights["bias"]
        scores = np.exp(scores - scores.max(axis=-2, keepdims=True))
        return scores / scores.sum(axis=-2, keepdims=True)

    def label(self, steps: np.ndarray) -> np.ndarray:
        """Each window's summed probabilities (language, window) over its bytes."""
        ahead, back = self.read(steps, "ahead"), self.read(steps, "back")
        total = np.zeros((len(self.languages), steps.shape[1]), np.float32)
        for t, step in enumerate(steps):
            total += self.probabilities(np.concatenate([ahead[t], back[t]])) * (step != 0)
        return total

    def gradients(self, steps: np.ndarray, truth: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy per byte; ``truth`` is each window's language."""
        n, kept = self.units, {"ahead": [], "back": []}
        states = np.concatenate([self.read(steps, way, kept[way]) for way in kept], axis=1)
        error = self.probabilities(states)
        error[:, truth, np.arange(len(truth))] -= 1
        error *= (steps != 0)[:, None] / np.float32(steps.size)
        grads = {"out": np.einsum("tcb,thb->ch", error, states), "bias": error.sum(axis=(0, 2))[:, None]}
        down = np.einsum("ch,tcb->thb", self.weights["out"], error)
        for way, part in (("ahead", down[:, :n]), ("back", down[:, n:])):
            again = self.weights["re_" + way]
            enter_g = np.zeros((len(steps), 3 * n, steps.shape[1]), np.float32)
            again_g, carry = np.zeros_like(again), np.zeros_like(part[0])
            for t, before, gates, new, carried in reversed(kept[way]):
                carry = carry + part[t]
                keep_gate, reset = gates[:n], gates[n:]
                d_new = carry * (1 - keep_gate) * (1 - new * new)
                d_keep = carry * (before - new) * keep_gate * (1 - keep_gate)
                d_reset = d_new * carried * reset * (1 - reset)
                enter_g[t] = np.concatenate([d_keep, d_reset, d_new])
                through = np.concatenate([d_keep, d_reset, d_new * reset])
                again_g += through @ before.T
                carry = carry * keep_gate + again.T @ through
            flat = enter_g.transpose(1, 0, 2).reshape(3 * n, -1)
            grads["in_" + way] = np.stack([np.bincount(steps.ravel(), row, 256) for row in flat]).astype(np.float32)
            grads["re_" + way] = again_g
        return grads

    def fit(self, texts: list[str], labels: list[str], rounds: int = 240, batch: int = 192,
            rate: float = 0.02, seed: int = 7) -> ByteTagger:
        """Trains on windows drawn evenly over languages and from anywhere in the texts (Adam)."""
        rng = np.random.default_rng(seed)
        by_language = []
        for language in self.languages:
            cut = [windows(t) for t, label in zip(texts, labels) if label == language and t]
            by_language.append(np.concatenate(cut) if cut else np.zeros((1, WINDOW), np.uint8))
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for i in range(1, rounds + 1):
            truth = rng.integers(len(self.languages), size=batch)
            drawn = np.stack([by_language[k][rng.integers(len(by_language[k]))] for k in truth])
            for k, g in self.gradients(np.ascontiguousarray(drawn.T), truth).items():
                mean[k] = 0.9 * mean[k] + 0.1 * g
                square[k] = 0.99 * square[k] + 0.01 * g * g
                step = mean[k] / (1 - 0.9 ** i) / (np.sqrt(square[k] / (1 - 0.99 ** i)) + 1e-8)
                self.weights[k] = (self.weights[k] - rate * (1 - i / (rounds + 1)) * step).astype(np.float32)
        return self

    def predict(self, texts: list[str | None], most: int = 2048) -> tuple[list[str], list[float]]:
        """Language and mean probability of each whole text."""
        known = [i for i, t in enumerate(texts) if t and LETTER.search(t)]
        names, scores = [UNDETERMINED] * len(texts), [0.0] * len(texts)
        if not known or not self.languages:
            return names, scores
        cut = [windows(texts[i]) for i in known]
        rows = np.concatenate(cut)
        sums = np.concatenate([self.label(np.ascontiguousarray(rows[i:i + most].T))
                               for i in range(0, len(rows), most)], axis=1)
        starts = np.cumsum([0, *(len(c) for c in cut[:-1])])
        totals = np.add.reduceat(sums.astype(np.float64), starts, axis=1)
        totals /= totals.sum(axis=0)
        for i, best, column in zip(known, totals.argmax(axis=0), totals.T):
            names[i], scores[i] = self.languages[best], float(min(1.0, column[best]))
        return names, scores


def held_out(doc_id: Column) -> Column:
    """Documents never learnt from: a quarter, chosen by the checksum of their id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % FOLDS == HELD_OUT


def train_tagger(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> ByteTagger:
    """Fits the tagger on about ``per_language`` labelled documents of each language.

    Documents are drawn by a hash of their id at a rate that follows from the language's count,
    and give a passage of at most ``PASSAGE`` characters from anywhere in their text, so what the
    driver holds does not grow with the corpus. Rows without an id teach nothing.
    """
    known = docs.na.drop(subset=["doc_id", "lang", "text"])
    counts = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000_007)) / 1_000_000_007.0
    start = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1)
    passage = F.substr("text", start.cast("int") + 1, F.lit(PASSAGE))
    rate = F.lit(0.0)
    for language, n in counts.items():
        rate = F.when(F.col("lang") == language, per_language / n).otherwise(rate)
    rows = known.where(drawn < rate).select("doc_id", passage.alias("text"), "lang").collect() if counts else []
    rows.sort(key=lambda r: r["doc_id"])
    tagger = ByteTagger(sorted({r["lang"] for r in rows}))
    return tagger.fit([r["text"] for r in rows], [r["lang"] for r in rows]) if rows else tagger


def identify_language(df: DataFrame, tagger: ByteTagger) -> DataFrame:
    """``df`` (doc_id, text, ...) with lang_pred and score for every whole text.

    A null text or one without a letter gets ``und`` and score 0. Columns of the same names are
    replaced; all others are kept.
    """
    ship_package(df.sparkSession)
    kept = df.drop("lang_pred", "score")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)

    def run(batches):
        for rows in text_slices(batches, "text"):
            names, scores = tagger.predict(rows.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             [*rows.schema.names, "lang_pred", "score"])

    return kept.mapInArrow(run, schema + ", lang_pred string, score double")


def document_languages(spark, root: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    tagger = train_tagger(docs.where(~held_out(F.col("doc_id"))))
    return identify_language(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), tagger) \
        .select("doc_id", "held_out", "lang_pred", "score")


def determined_documents(spark, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has a language, with a missing ``lang`` filled in.

    A text without a letter has none, nor has one without ``lang`` whose prediction scores below
    ``MAJORITY``. Where no document has a ``lang`` to learn from, all texts with letters stay.
    """
    tagger = train_tagger(docs.where(~held_out(F.col("doc_id"))))
    if not tagger.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(with_plain_names(docs, "text", "lang"), tagger).where(F.col("lang_pred") != UNDETERMINED) \
        .where(F.col("lang").isNotNull() | (F.col("score") >= MAJORITY))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).drop("lang_pred", "score").toDF(*docs.columns)
