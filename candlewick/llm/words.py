"""Words of many texts at once, as 64-bit hashes in NumPy arrays.

A word is a run without ASCII white space, with A to Z in lower case.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

SPACE, END = 32, 10
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
U64 = np.uint64
BLOCK = 1 << 17  # bytes hashed at a time
END_WORD = np.int64(1)


def plain_bytes(text: str | None) -> bytes:
    """The text's words with one space between them."""
    return b" ".join((text or "").encode("utf-8", "replace").lower().split())


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse, one for each byte of a block."""
    up, down = np.full(BLOCK + 1, BASE, U64), np.full(BLOCK + 1, pow(BASE, -1, 1 << 64), U64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit numbers over all others, one to one."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of ``data`` starts and stops; ``SPACE`` and ``END`` close words."""
    stops = np.flatnonzero((data == SPACE) | (data == END))
    starts = np.concatenate([[0], stops[:-1] + 1]) if len(stops) else stops
    real = stops > starts
    return starts[real], stops[real]


def hash_spans(data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Hash of each word: a polynomial in its bytes, mixed.

    Sums from the start of a block give all of its words in one pass. Blocks are small, so the
    memory this takes does not depend on the length of ``data``, nor on that of a word.
    """
    up, down = powers()
    out = np.empty(len(starts), U64)
    at = 0
    while at < len(starts):
        low = starts[at]
        to = int(np.searchsorted(stops, low + BLOCK, side="right"))
        if to == at:  # one word longer than a block
            total = 0
            for i in reversed(range(low, stops[at], BLOCK)):
                part = data[i:min(i + BLOCK, stops[at])].astype(U64) + U64(1)
                total = (int((part * up[:len(part)]).sum()) + total * pow(BASE, BLOCK, 1 << 64)) % (1 << 64)
            out[at] = total
            at += 1
            continue
        block = data[low:stops[to - 1]].astype(U64) + U64(1)
        sums = np.zeros(len(block) + 1, U64)
        np.cumsum(block * up[:len(block)], out=sums[1:])
        begin = starts[at:to] - low
        out[at:to] = (sums[stops[at:to] - low] - sums[begin]) * down[begin]
        at = to
    return mix(out)


def hash_words(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word in ``data`` and the text it is in.

    ``data`` holds texts made by ``plain_bytes``, each closed by ``END``; ``ends`` holds the
    position after each text.
    """
    starts, stops = word_spans(data)
    return hash_spans(data, starts, stops), np.searchsorted(ends, stops, side="right")


def tokens(texts: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words of all texts in order, ``END_WORD`` after each text; each token's text and place."""
    parts = [plain_bytes(t) + bytes([END]) for t in texts]
    words, text = hash_words(np.frombuffer(b"".join(parts), np.uint8), np.cumsum([len(p) for p in parts]))
    every = np.concatenate([text, np.arange(len(texts))])
    order = np.argsort(every, kind="stable")
    every = every[order]
    words = np.concatenate([words.view(np.int64), np.full(len(texts), END_WORD)])[order]
    return words, every, np.arange(len(every)) - np.searchsorted(every, np.arange(len(texts)))[every]
