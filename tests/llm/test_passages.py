import random

import numpy as np

from leadpulse.llm import passages


def test_planted_passages_are_found_exactly(spark):
    chance, vocabulary = random.Random(8), [f"v{i}" for i in range(5000)]
    new = lambda n: chance.choices(vocabulary, k=n)
    rows, planted = [], set()
    for i in range(60):  # invented texts; each passage of 50 to 90 words stands in two of them
        passage = new(50 + i % 41)
        for k in (0, 1):
            rows.append((2 * i + k, " ".join([*new(chance.randint(0, 80)), "left" if k else "LEFT2", *passage, "right" if k else "other", *new(chance.randint(0, 60))])))
        planted.add((2 * i, 2 * i + 1, len(passage)))
    rows += [(500, " ".join(new(200))), (501, None), (502, ""), (None, rows[0][1]), (503, " ".join(new(45))), (504, " ".join(new(10)))]
    rows += [(505, rows[-2][1] + " x"), (506, "a b " * 400), (506, "a b " * 400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(*sorted((r.doc_id, r.other_doc_id)), r.n_words) for r in passages.repeated_passages(docs).collect()}
    assert got == planted
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_of_which_many_documents_hold_a_part(spark):
    chance = random.Random(10)
    new = lambda n: [f"t{chance.randrange(9000)}" for _ in range(n)]
    rows, whole = [], set()
    for i in range(20):  # invented texts: 49 words stand in 30 of them, 56 words in two more
        passage = new(56)
        for k in range(32):
            cut = chance.randint(0, 7)
            part = passage if k < 2 else passage[cut : cut + 49]
            rows.append((100 * i + k, " ".join([*new(30), *part, *new(30)])))
        whole |= {(100 * i, 100 * i + 1, 56), (100 * i + 1, 100 * i, 56)}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {(r.doc_id, r.other_doc_id, r.n_words) for r in passages.repeated_passages(docs).collect()} == whole


def test_periodic_texts_take_few_rows(spark):
    docs = spark.createDataFrame([(1, "a b " * 200), (2, "a b " * 150)], "doc_id long, text string")
    got = passages.repeated_passages(docs).collect()
    for doc, n in ((1, 400), (2, 300)):
        spans = [(r.first_word, r.first_word + r.n_words) for r in got if r.doc_id == doc]
        assert all(any(a <= p and p + 50 <= b for a, b in spans) for p in range(n - 49)) and len(spans) < 10


def test_every_text_of_a_repeated_id_is_read(spark):
    chance = random.Random(9)
    new = lambda n: [f"u{chance.randrange(5000)}" for _ in range(n)]
    one, two = new(60), new(70)  # invented passages, each in another text of document 1
    rows = [(1, " ".join(["a", *one])), (1, " ".join(["b", *new(200), *two])), (2, " ".join(["c", *one])), (3, " ".join(["d", *two]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(*sorted((r.doc_id, r.other_doc_id)), r.n_words) for r in passages.repeated_passages(docs).collect()}
    assert got == {(1, 2, 60), (1, 3, 70)}


def test_minimisers_cover_every_stretch():
    values = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    values[100:400] = 5
    at = passages.minimisers(values, 24)
    assert np.diff(at).max() <= 24 and at[0] < 24
    assert set(passages.minimisers(values[1000:1200], 24) + 1000) <= set(at)
