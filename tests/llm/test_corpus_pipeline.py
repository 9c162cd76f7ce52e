"""The stages of the corpus pipeline one after the other, on a small invented corpus."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chance, path = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    vocabulary = [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]

    def prose(n=60):
        return " ".join(chance.choices(vocabulary, k=n)) + "."

    item = prose(12)
    rows = [(i, prose()) for i in range(200)]
    rows += [(i, " ".join(chance.choices(vocabulary, k=60)).upper() + "!!! " * 30) for i in range(200, 300)]
    notice = prose(8)
    rows += [(i, f"{prose()}\n{notice}\n{prose()}") for i in range(300, 304)]
    near = prose(200)
    rows += [(i, f"{near} {i}") for i in range(310, 314)]
    rows += [(320, f"{prose()} {item} {prose()}"), (330, None), (331, ""), (332, prose(9000)), (333, rows[0][1])]
    # Columns named like helpers that the stages use.
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("own") for c in ("lang", "source", "runs", "text_key", "key", "_text", "n", "band")})
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, int(i < 200)) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("q1", item)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_effect(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).cache()
        assert docs.columns == spark.read.parquet(f"{folder}/documents.parquet").columns
        assert docs.filter("runs != 'own' or key != 'own' or _text != 'own'").isEmpty()
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    good, lines, single, clean = kept.values()
    assert set(good) >= set(range(200)) and not set(good) & set(range(200, 300))
    assert [len(lines[i].split("\n")) for i in range(300, 304)] == [3, 2, 2, 2]
    assert set(single) & set(range(310, 314)) == {310} and 333 not in single
    assert set(single) - set(clean) == {320}
    packed = corpus_pipeline.pack(spark, docs, folder)
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(clean)


def test_run_returns_the_packed_rest(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    used = {}
    for r in rows:
        used[r.sequence_id] = used.get(r.sequence_id, 0) + r.length
    assert max(used.values()) <= 2048 and len({r.doc_id for r in rows if r.doc_id < 200}) == 200


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).isEmpty()
