"""Ranked search, collocations and window filling against brute force on small odd inputs.

All texts are made up for the tests.
"""

import os
import random
import re
import zlib
from collections import Counter, defaultdict
from math import floor, log

import numpy as np
import pytest
from tokenizers import Tokenizer

from candlewick.llm import collocations, frequent_keys, search, window_filling

WORDS = ["The", "river", "stone", "OVER", "under", "light", "of", "a", "Grün", "house", "walks", "漢字", "x-ray", "it's"]
SCHEMA = "doc_id long, text string, lang string, score double, n long"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    made = [" ".join(rng.choices(WORDS, range(14, 0, -1), k=rng.randint(1, 90))) for _ in range(150)]
    made = [re.sub("a ", lambda m: rng.choice(["a, ", "a\n", "a\t ", "a "]), t) for t in made]
    made += [made[0]] * 40 + [None, "", " \t\n", "...", "!? a", "river " * 9_000, "é" * 70]
    return [(i, t, rng.choice(["en", "de", None]), 1.0, 7) for i, t in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def ranked_by_hand(rows, items):
    term = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    bags = {r[0]: Counter(term.findall(lower(r[1]))) for r in rows}
    bags = {d: b for d, b in bags.items() if b}
    size, total = len(bags), sum(sum(b.values()) for b in bags.values())
    df = Counter(t for b in bags.values() for t in b)
    out = set()
    for item, text in items:
        scores = []
        for doc, bag in bags.items():
            m = 100 - 90 + 90 * sum(bag.values()) * size // total
            score = sum(floor(1000 * log((2 * size + 2) / (2 * df[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(term.findall(lower(text))) if bag[t])
            if score > 0:
                scores.append((-score, doc))
        out |= {(item, k + 1, doc, -score) for k, (score, doc) in enumerate(sorted(scores)[:10])}
    return out


@pytest.mark.parametrize("short, window", [(2_000, 4_096), (60, 16), (0, 7)])
def test_search_finds_the_best_documents_with_ties(spark, docs, rows, monkeypatch, short, window):
    monkeypatch.setattr(search, "SHORT", short)
    monkeypatch.setattr(search, "WINDOW", window)
    monkeypatch.setattr(search, "QUERIES", 3)  # several passes over the documents
    items = [(1, "river of light"), (2, "Grün 漢字"), (3, None), (4, "nowhere"), (5, "a a A the"), (None, "x ray; it's"), (7, rows[0][1])]
    got = search.rank_documents(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert set(map(tuple, got.collect())) == ranked_by_hand(rows, items)


def test_search_of_nothing(spark, docs):
    items = spark.createDataFrame([(1, "river")], "item_id int, text string")
    assert search.rank_documents(docs.limit(0), items).count() == 0
    assert search.rank_documents(docs, items.limit(0)).count() == 0
    assert search.rank_documents(spark.createDataFrame([(None, "river", "en", 1.0, 7)], SCHEMA), items).count() == 0


def phrases_by_hand(rows, least, best):
    counts, words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lower(text)):
            w = re.findall("[^ \t]+", piece)
            words[lang or "und"] += len(w)
            counts[lang or "und"].update(tuple(w[i:i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    out = set()
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inner = {p[i:i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                 if 100 * a >= 80 * f[p[i:i + k]]}
        found = []
        for p, a in frequent.items():
            if p not in inner:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i + 1, p.decode(), -a, left, right, words[lang], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(found)[:best])}
    return out


@pytest.mark.parametrize("least, best", [(30, 2_000), (5, 40), (1, 5_000)])
def test_collocations_are_exact(docs, rows, monkeypatch, least, best):
    monkeypatch.setattr(collocations, "SLICE", 3_000)  # many summaries to merge
    monkeypatch.setattr(frequent_keys, "BUFFER", 50)
    got = collocations.collocations(docs, least, best)
    assert set(map(tuple, got.collect())) == phrases_by_hand(rows, least, best)


def test_collocations_of_nothing(docs):
    assert collocations.collocations(docs.limit(0)).count() == 0
    assert collocations.collocations(docs.where("text is null")).count() == 0


def test_summary_keeps_every_frequent_key():
    rng = np.random.default_rng(4)
    keys = np.concatenate([rng.integers(0, 5_000, 20_000), np.repeat(np.arange(30), 60)]).astype(np.uint64)
    rng.shuffle(keys)
    summary = frequent_keys.Summary(len(keys) // 40 + 1)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
        summary.settle()
    frequent = {k for k, n in Counter(keys.tolist()).items() if n >= 40}
    assert frequent <= set(summary.at_least(40).tolist())
    assert len(summary.keys[0]) <= summary.capacity and summary.lost < 40


@pytest.mark.parametrize("lengths", [[], [1], [2048], [2047], [4096, 1], [5] * 3000, [1500] * 700, [1025] * 900 + [3],
                                     [int(random.Random(i).lognormvariate(6, 1.5)) + 1 for i in range(4000)]])
def test_packing_holds_every_token_once_without_padding(lengths):
    places = defaultdict(list)
    sequences = window_filling.pack(lengths)
    for sequence in sequences:
        size = sum(n for n, _, _ in sequence)
        assert size <= 2048 and size & (size - 1) == 0
        for n, doc, start in sequence:
            places[doc].append((start, n))
    assert len(sequences) <= sum(lengths) // 2048 + 11
    for doc, length in enumerate(lengths):
        at = 0
        for start, n in sorted(places[doc]):
            assert start == at and n > 0
            at += n
        assert at == length


def test_least_squares_matches_a_known_solution():
    a = np.array([[1.0, 0, 1], [0, 1, 1], [1, 1, 0]])
    assert np.allclose(window_filling.least_squares(a, a @ [2.0, 0, 3]), [2, 0, 3])
    x = window_filling.least_squares(a, np.array([1.0, -4, 2]))
    pull = a.T @ (np.array([1.0, -4, 2]) - a @ x)
    assert (x >= 0).all() and (pull <= 1e-9).all() and np.allclose(pull * x, 0)


def test_windows_match_the_tokenizer(docs, rows, monkeypatch):
    monkeypatch.setattr(window_filling, "BUFFER", 9_000)
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in window_filling.fill_windows(docs).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == {r[0] for r in rows}
    for doc, text, *_ in rows:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted(pieces[doc], key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids)) and r.ids_crc32 == zlib.crc32(ids[at:at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 2048 and at & (at - 1) == 0
    assert window_filling.fill_windows(docs.limit(0)).count() == 0
