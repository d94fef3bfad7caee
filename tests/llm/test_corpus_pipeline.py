"""The stages one by one and together, on repeated rows, missing ids and clashing column names.

All texts and addresses below are made up for the tests.
"""

import random
from collections import Counter

import pytest

import corpus_pipeline
from candlewick.llm import exact_dedup, minhash

ENGLISH = "the river runs over stone and under light while a green house sings of old roads".split()
GERMAN = "der fluss zieht über steine und unter licht während ein grünes haus von alten wegen singt".split()
CLASHING = ["score", "lang_pred", "n_replaced", "kept", "component_id", "digest", "shared", "own_id", "length", "_0"]


def prose(rng, words, n=60):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    rows = [(i, prose(rng, w), lang) for i, (w, lang) in enumerate([(ENGLISH, "en"), (GERMAN, "de")] * 20)]
    text = [r[1] for r in rows]
    return rows + [
        (0, text[0], "en"), (0, text[0], "en"),                             # a row that occurs three times
        (1, prose(rng, GERMAN) + " anna@example.org", "de"),                # another text under a known id
        (2, text[3], "de"),                                                 # a copy under the id of another text
        (50, text[4].replace(" ", "  ", 5), "en"),                          # the longer copy stays
        (51, text[5] + " licht", "de"),                                     # a near copy
        (None, text[6], "en"), (None, prose(rng, ENGLISH), "en"),           # no ids: a copy and a text of its own
        (52, None, None), (53, "", "en"), (54, "12 34", None), (55, prose(rng, ENGLISH, 3000), None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    schema = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in CLASHING)
    return spark.createDataFrame([(i, t, lang, "web", len(t or ""), *CLASHING) for i, t, lang in rows], schema)


def plain(text):
    return "".join((text or "").split())


def test_one_row_of_each_text_stays(spark, docs, rows):
    got = exact_dedup.unique_documents(spark, docs, "")
    assert got.columns == docs.columns
    found = got.collect()
    assert Counter(plain(r.text) for r in found) == Counter({plain(t) for _, t, _ in rows})
    assert all(r[5:] == tuple(CLASHING) for r in found)
    assert 50 in {r.doc_id for r in found} and 4 not in {r.doc_id for r in found}


def test_near_copies_go_and_other_texts_under_their_ids_stay(spark, docs, rows):
    found = minhash.distinct_documents(spark, docs, "").collect()
    texts = Counter(plain(r.text) for r in found)
    near = {plain(rows[5][1]), plain(rows[5][1] + " licht")}
    assert sum(texts[t] for t in near) == 1
    assert all(texts[t] == 1 for t in {plain(t) for _, t, _ in rows} - near - {""})


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_and_take_empty_tables(spark, docs, name, stage):
    assert stage(spark, docs.limit(0), "").collect() == []
    found = stage(spark, docs, "")
    assert found.columns == docs.columns
    assert all(r[5:] == tuple(CLASHING) for r in found.collect())


def test_the_whole_pipeline(spark, docs, rows, scratch):
    docs.write.parquet(scratch + "/documents.parquet")
    pieces = corpus_pipeline.run(spark, scratch).collect()
    ids = Counter(r.doc_id for r in pieces if r.piece == 0)
    assert 52 not in ids and 53 not in ids and 54 not in ids and ids[0] == 1
    letters = {plain(t) for _, t, _ in rows if any(c.isalpha() for c in t or "")}
    assert sum(ids.values()) == len(letters) - 1  # one near copy
    placed = sorted((r.sequence_id, r.offset, r.length) for r in pieces)
    for (a, start, n), (b, following, _) in zip(placed, placed[1:]):
        assert following == (start + n if a == b else 0)
