import hashlib

import pytest
from pyspark.sql import functions as F

from leadpulse.llm import manifest

COLUMNS = ["doc_id", "lang", "text"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climb(nodes):
    """All levels over ``nodes``, made by hashing pairs."""
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


def path(levels, slot):
    """Siblings below the top, and which side they are on."""
    found = []
    for nodes in levels[:-1]:
        other = slot ^ 1
        if other < len(nodes):
            found.append((nodes[other], other < slot))
        else:
            found.append((None, False))
        slot //= 2
    return found


def expected(docs):
    groups = {}
    for d in docs:
        groups.setdefault(d[1], []).append(d)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: climb([leaf(*d) for d in sorted(groups[g])]) for g in order}
    top = climb([trees[g][-1][0] for g in order])
    rows = {}
    for n, g in enumerate(order):
        for slot, d in enumerate(sorted(groups[g])):
            steps = path(trees[g], slot) + path(top, n)
            new = leaf(d[0], g, f"{d[2]}!")
            for other, left in steps:
                new = digest(new) if other is None else digest(other, new) if left else digest(new, other)
            rows[d[0]] = (leaf(*d), trees[g][-1][0], top[-1][0], digest(*(s for s, _ in steps if s)), new)
    return rows


@pytest.mark.parametrize("height", [1, 3, 12])
def test_manifest_matches_plain_trees(spark, height):
    sizes = {"en": 37, "de": 1, None: 8, "é": 2} if height > 1 else {"en": 5, None: 2, "de": 1}
    docs = [(i * 10 + n, lang, "t" * i) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows = spark.createDataFrame(docs, "doc_id long, lang string, text string").withColumn("came_back", F.concat("text", F.lit("!")))
    got = manifest.verified_records(rows, COLUMNS, "lang", "doc_id", {"text": "came_back"}, height).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root) for r in got} == expected(docs)
    assert len(got) == len(docs) and not any(r.verified for r in got)


def test_odd_rows_and_unchanged_records(spark):
    rows = [(1, "en", "a"), (1, "en", "a"), (1, "en", "b"), (None, "en", None), (None, None, ""), (2, "en", "long " * 50_000)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string").withColumn("root", F.lit(1)).withColumn("place", F.lit(2))
    same = manifest.build(docs.withColumn("leaf", manifest.record_digest(COLUMNS)), "lang", "doc_id")
    got = manifest.proofs(same).collect()
    assert len(got) == 6 and all(r.verified and r.root == same.root() and r.place == 2 for r in got)
    other = manifest.build(docs.filter("text != 'b'").withColumn("leaf", manifest.record_digest(COLUMNS)), "lang", "doc_id")
    assert other.root() != same.root()


def test_one_group_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "en", "a")], "doc_id long, lang string, text string")
    row = manifest.verified_records(docs, COLUMNS, "lang", "doc_id", {}).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == digest()
    assert manifest.verified_records(docs.limit(0), COLUMNS, "lang", "doc_id", {}).count() == 0
