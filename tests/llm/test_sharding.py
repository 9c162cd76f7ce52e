import numpy as np
import pytest
from pyspark.sql import functions as F

from leadpulse.llm import sharding


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, None if i % 50 == 0 else "x" * (i % 9), i % 3) for i in range(3000)]
    rows += [(7, "other text", 5), (7, "other text", 5), (None, "é" * 100_000, 1), (None, "", 2)]
    return spark.createDataFrame(rows, "doc_id long, text string, shard int")


def one_by_one(key, shards):
    """The published loop for a single key."""
    at, to = -1, 0
    while to < shards:
        at = to
        key = (key * 2862933555777941757 + 1) % (1 << 64)
        to = int((at + 1) * ((1 << 31) / ((key >> 33) + 1)))
    return at


def test_jump_matches_the_loop_and_moves_rows_only_to_new_shards():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5000).astype(np.uint64) * np.uint64(2)
    before, after = sharding.jump(keys, 16), sharding.jump(keys, 20)
    assert before.tolist() == [one_by_one(int(k), 16) for k in keys]
    assert set(after[before != after]) <= {16, 17, 18, 19}
    assert abs((before != after).mean() - 4 / 20) < 0.03
    assert np.bincount(before, minlength=16).min() > 5000 / 16 * 0.75
    assert not sharding.jump(keys, 1).any()


def test_slots_are_gapless_in_each_shard(docs):
    rows = sharding.with_slot(sharding.with_shard(docs, 16), ["doc_id", "text"]).collect()
    assert len(rows) == 3004
    slots = {}
    for r in rows:
        slots.setdefault(r.shard, []).append((r.slot, r.doc_id or -1))
    for found in slots.values():
        found.sort()
        assert [s for s, _ in found] == list(range(len(found)))
        assert [d for _, d in found] == sorted(d for _, d in found)
    assert len({r.shard for r in rows if r.doc_id == 7}) == 1


def test_dataset_grows_by_the_moved_rows_alone(spark, docs, tmp_path):
    old, new, newer = (str(tmp_path / name) for name in ("old", "new", "newer"))
    sharding.write_shards(docs, old, 4, files=2)
    sharding.append_shards(spark, [old], new, 4, 5)
    sharding.append_shards(spark, [old, new], newer, 5, 7)
    moved = spark.read.parquet(new)
    assert 0 < moved.count() < docs.count() * 0.3 and {r.shard for r in moved.select("shard").distinct().collect()} == {4}
    expected = sorted(map(repr, docs.select("doc_id", "text").collect()))
    for paths, shards in (([old], 4), ([old, new], 5), ([old, new, newer], 7)):
        rows = sharding.read_shards(spark, paths, shards)
        assert sorted(map(repr, rows.select("doc_id", "text").collect())) == expected
        assert rows.agg(F.max("shard")).first()[0] == shards - 1


def test_no_rows(docs):
    assert sharding.with_slot(sharding.with_shard(docs.limit(0)), ["doc_id"]).count() == 0
