"""Byte-level BPE as a bounded-lookahead transducer, and its streaming decoder.

A merge list fixes how far the text after a position can still change the tokens before it.
``MergeList.lookahead`` computes that distance from the merges themselves. The encoder keeps
one window of bytes, merges it, and emits every token that ends at least that far before the
window's end; nothing that follows can change it. Working memory therefore stays constant
however long an unbroken run of letters is.

Text is first cut where merges never cross: at special tokens and at the usual word, number,
punctuation and white-space boundaries. The ids of a word seen before come from a bounded
table, which changes speed, not results.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candlewick.llm.frames import column_as, text_slices, with_columns
from candlewick.llm.vocabulary import read_vocabulary
from candlewick.session import ship_package

# The split pattern this vocabulary was made with. Python's own \s holds more characters.
PIECES = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
# A space that starts a word: merges never cross it, whatever stands on either side.
WORD_START = regex.compile(r" (?=\P{White_Space})")
SPACE_RUN = regex.compile(r" \p{White_Space}| $")
KNOWN_WORDS = 400_000
NEVER = 1 << 31
ID = np.dtype("<u4")


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the characters
    from U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class MergeList:
    """Merges in order of rank, with the token ids they give and their sufficient lookahead."""

    def __init__(self, spec: dict):
        model = spec["model"]
        symbols = byte_symbols()
        vocab = model["vocab"]
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens") or []}
        self.token_bytes = {i: bytes(symbols[c] for c in t) for t, i in vocab.items()
                            if all(c in symbols for c in t)}
        self.token_bytes |= {i: t.encode() for t, i in self.special.items()}
        self.byte_ids = [0] * 256
        for char, byte in symbols.items():
            self.byte_ids[byte] = vocab[char]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in model["merges"]]
        self.ranks = {(vocab[left], vocab[right]): rank for rank, (left, right) in enumerate(pairs)}
        self.made = [vocab[left + right] for left, right in pairs]
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """Bytes after a token boundary beyond which no text can move that boundary.

        More text can only change a merge at the window's end. That change reaches further
        left when the token it leaves or makes is the right half of a later merge, and so on
        with ever higher ranks. ``reach[t]`` is the longest such way left from a changed token
        ``t`` through the merges after the current one; one pass from the last merge to the
        first finds it.
        """
        reach: dict[int, int] = {}
        size = {t: len(b) for t, b in self.token_bytes.items()}
        longest = 0
        for (left, right), rank in reversed(self.ranks.items()):
            onward = max(reach.get(left, 0), reach.get(self.made[rank], 0))
            longest = max(longest, size[left] + onward)
            grown = max(reach.get(right, 0), size[left] + onward)
            reach[left] = onward
            reach[right] = max(grown, reach.get(right, 0))
        return longest

    def merge(self, data: bytes) -> list[int]:
        """Token ids of ``data`` taken as a whole: lowest rank first, leftmost among equals."""
        ids = [self.byte_ids[b] for b in data]
        rank = self.ranks.get
        ranks = [rank(pair, NEVER) for pair in zip(ids, ids[1:])]
        while ranks and (lowest := min(ranks)) != NEVER:
            at = ranks.index(lowest)
            ids[at:at + 2] = [self.made[lowest]]
            del ranks[at]
            if at:
                ranks[at - 1] = rank((ids[at - 1], ids[at]), NEVER)
            if at < len(ranks):
                ranks[at] = rank((ids[at], ids[at + 1]), NEVER)
        return ids

    def stream(self, data: Iterable[bytes]) -> Iterator[int]:
        """Token ids of one unbroken run that arrives in parts, emitted once they are stable."""
        window = b""
        for part in data:
            for at in range(0, len(part), self.lookahead):
                window += part[at:at + self.lookahead]
                if len(window) < 2 * self.lookahead:
                    continue
                done = 0
                for token in self.merge(window):
                    end = done + len(self.token_bytes[token])
                    if end > len(window) - self.lookahead:
                        break
                    yield token
                    done = end
                window = window[done:]
        yield from self.merge(window)


class Known(dict):
    """A bounded table that ``make`` fills: once full, only keys used since then are kept."""

    def __init__(self, make, most: int = KNOWN_WORDS):
        super().__init__()
        self.make, self.most, self.before = make, most, {}

    def __missing__(self, key):
        value = self.before.get(key)
        if value is None:
            value = self.make(key)
        if len(key) < 64:
            if len(self) >= self.most:
                self.before = dict(self)
                self.clear()
            self[key] = value
        return value


class Encoder:
    """Packs the ids of whole texts, word by word."""

    def __init__(self, merges: MergeList):
        self.merges = merges
        self.packed_id = [np.array([i], ID).tobytes() for i in range(max(merges.token_bytes) + 1)]
        self.piece = Known(self._piece)
        self.word = Known(lambda word: self._pieces(" " + word))
        self.cut = regex.compile("(" + "|".join(map(regex.escape, merges.special)) + ")") \
            if merges.special else None

    def _piece(self, piece: str) -> bytes:
        data = piece.encode("utf-8", "replace")
        short = len(data) <= 2 * self.merges.lookahead
        ids = self.merges.merge(data) if short else self.merges.stream([data])
        return b"".join(map(self.packed_id.__getitem__, ids))

    def _pieces(self, text: str) -> bytes:
        return b"".join(map(self.piece.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if self.cut and any(s in text for s in self.merges.special):
            return b"".join(self.packed_id[self.merges.special[part]]
                            if part in self.merges.special else self._ordinary(part)
                            for part in self.cut.split(text) if part)
        return self._ordinary(text)

    def _ordinary(self, text: str) -> bytes:
        words = WORD_START.split(text) if SPACE_RUN.search(text) else text.split(" ")
        return self._pieces(words[0]) + b"".join(map(self.word.__getitem__, words[1:]))


class Decoder:
    """Turns ids back into text; bytes of a character that is not complete wait for the rest."""

    def __init__(self, merges: MergeList):
        self.token_bytes = merges.token_bytes
        self.state = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self.state.decode(b"".join(map(self.token_bytes.__getitem__, ids)), final)

    def decode(self, packed: np.ndarray, block: int = 65_536) -> str:
        self.state.reset()
        parts = [self.feed(packed[i:i + block].tolist()) for i in range(0, len(packed), block)]
        return "".join(parts) + self.feed((), final=True)


@lru_cache(maxsize=2)
def encoder_for(spec: str) -> Encoder:
    """One encoder per vocabulary and Python worker."""
    return Encoder(MergeList(json.loads(spec)))


def packed_list(packed: list[bytes]) -> pa.Array:
    """A list<int> column over packed ids, without a copy per id."""
    offsets = np.zeros(len(packed) + 1, np.int32)
    np.cumsum([len(p) // ID.itemsize for p in packed], out=offsets[1:])
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))


def encode_text(df: DataFrame, vocabulary: str | None = None, text: str = "text",
                ids: str = "token_ids", decoded: str | None = None) -> DataFrame:
    """``df`` with the token ids of every whole text in column ``ids`` (array<int>).

    ``vocabulary`` is the path of a byte-level BPE file of the tokenizers library. A special
    token's own text gives its id. A null or empty text gives an empty array. With ``decoded``,
    that column gets the text decoded from the ids again, for checking a corpus. Columns with
    these names are replaced; all others are kept.
    """
    spec, schema = read_vocabulary(vocabulary), column_as(df.schema, ids, T.ArrayType(T.IntegerType()))
    if decoded:
        schema = column_as(schema, decoded, T.StringType())
    ship_package(df.sparkSession)

    def run(batches):
        encoder = encoder_for(spec)
        decoder = Decoder(encoder.merges)
        for rows in text_slices(batches, text):
            packed = [encoder.encode(t or "") for t in rows.column(text).to_pylist()]
            made = {ids: packed_list(packed)}
            if decoded:
                made[decoded] = pa.array([decoder.decode(np.frombuffer(p, ID)) for p in packed], pa.string())
            yield with_columns(rows, schema.names, made)

    return df.mapInArrow(run, schema)


def decode_ids(df: DataFrame, vocabulary: str | None = None, ids: str = "token_ids",
               text: str = "decoded") -> DataFrame:
    """``df`` with the text of ``ids`` in column ``text``; null ids give an empty text.

    Bytes that are no valid UTF-8 become U+FFFD. Special tokens are written out.
    """
    spec, schema = read_vocabulary(vocabulary), column_as(df.schema, text, T.StringType())
    ship_package(df.sparkSession)

    def run(batches):
        decoder = Decoder(encoder_for(spec).merges)
        for rows in text_slices(batches, ids):
            texts = [decoder.decode(np.array(i or [], ID)) for i in rows.column(ids).to_pylist()]
            yield with_columns(rows, schema.names, {text: pa.array(texts, pa.string())})

    return df.mapInArrow(run, schema)


def round_trip_digests(spark, root: str, vocabulary: str | None = None) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text decoded from them."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return encode_text(docs, vocabulary, decoded="decoded").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
