import random
import re

from leadpulse.llm import near_duplicates as nd
from leadpulse.llm.components import components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    w = WORD.findall((text or "").lower())
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def plain_classes(rows):
    """Least doc_id of each component of all pairs at 0.8 or more, and links to other words."""
    sets = [(i, grams(t)) for i, t in rows]
    parent = {i: i for i, _ in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and len(a & b) >= 0.8 * len(a | b):
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    return {i: root(i) for i, _ in rows}


def invented(n):
    """Made-up texts: random words, near copies of some at several distances, chains and odd rows."""
    chance, vocabulary = random.Random(5), [f"w{i}" for i in range(3000)]
    rows = []
    for i in range(n):
        w = chance.choices(vocabulary, k=chance.randint(30, 150))
        rows.append((i, " ".join(w)))
        for c in range(chance.choice([0, 0, 3])):
            w = list(w)  # each copy changes the copy before it
            for _ in range(chance.randint(0, 4)):
                w[chance.randrange(len(w))] = chance.choice(vocabulary)
            rows.append((1000 + 10 * i + c, " ".join(w)))
    big = chance.choices(vocabulary, k=200)
    rows += [(5000 + i, " ".join([*big[: i % 150], "new", *big[i % 150 :]])) for i in range(160)]
    return [*rows, (9000, None), (9001, ""), (9002, "!"), (9003, "Two words"), (9004, "two, WORDS!"), (9005, "two")]


def test_classes_equal_all_pairs(spark):
    rows = invented(150)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, node int")
    got = {r.doc_id: r for r in nd.near_duplicate_classes(docs).collect()}
    assert {i: r.class_id for i, r in got.items()} == plain_classes(rows)
    assert got[9003].n_copies == 2 and got[9003].n_links == 0 and got[5001].n_links > 0
    kept = nd.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.class_id for r in got.values()})


def test_links_equal_all_pairs(spark):
    chance = random.Random(6)
    w = [f"w{i}" for i in range(400)]
    # Made-up near copies, more than one block of them, some too far apart for a link.
    rows = [(i, " ".join(x if chance.random() > 0.01 * (i % 3) else f"new{i}" for x in w)) for i in range(330)]
    rows += [(1000 + i, rows[i][1].upper()) for i in range(20)]
    sets = {i: grams(t) for i, t in rows}
    links = {i: sum(a != b and len(a & b) >= 0.8 * len(a | b) for b in sets.values()) for i, a in sets.items()}
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert {r.doc_id: r.n_links for r in nd.near_duplicate_classes(docs).collect()} == links
    assert len(set(links.values())) > 10


def test_repeated_and_missing_ids(spark):
    a, b = "a b c d e f g", "h i j k l m n"
    docs = spark.createDataFrame([(1, a), (1, a), (2, a), (3, b), (3, a), (None, a), (4, b)], "doc_id long, text string")
    assert {r.doc_id: r.class_id for r in nd.near_duplicate_classes(docs).collect()} == {1: 1, 2: 1, 3: 1, 4: 1}
    assert sorted(str(r.doc_id) for r in nd.one_of_each(docs).collect()) == ["1", "None"]
    assert nd.near_duplicate_classes(docs.limit(0)).count() == 0


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a int, b int")
    assert {(r.node, r.component) for r in components(edges).collect()} == {(i, 0) for i in range(41)} | {(100, 100), (101, 100)}


def test_banding_reaches_recall():
    bands, rows = nd.banding(0.8, 0.999, 144)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 144
