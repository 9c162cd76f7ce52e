import struct
import zlib

import pytest
from pyspark.sql import functions as F

from leadpulse.llm import lengths, packing
from leadpulse.llm.tokens import encoder, vocabulary_path

# Invented texts: ordinary, odd and long ones.
TEXTS = [None, "", " \n", "One two. One two, three!!", "don't A'S É. é “x” ｱ <|endoftext|>", "\x1c a\x00b", "word " * 5000, "a b c"]


def plain_ids(text):
    return encoder(vocabulary_path()).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], "x"), (None, "no id", None)]
    rows += [(100 + i, "lorem ipsum " * (i % 700 + 1), "y") for i in range(900)]
    return spark.createDataFrame(rows, "doc_id long, text string, length string")


def test_pieces_are_the_tokenizers_ids(docs):
    got = {}
    for r in packing.token_pieces(docs, vocabulary_path()).filter("doc_id < 100 and doc_id != 3").orderBy("doc_id", "piece").collect():
        assert r.start == r.piece * packing.CAPACITY and len(r.ids) == 4 * r.length
        got.setdefault(r.doc_id, []).extend(struct.unpack(f"<{r.length}I", r.ids))
    assert got == {i: [*plain_ids(t), 0] for i, t in enumerate(TEXTS) if i != 3}


def test_sequences_are_gapless_whole_and_few(docs):
    rows = packing.pack_documents(docs).collect()
    whole = {r.doc_id: r for r in rows if r.piece == 0}
    assert len(rows) == sum(-(-(len(plain_ids(r.text)) + 1) // packing.CAPACITY) for r in docs.collect())
    assert whole[7].ids_crc32 == zlib.crc32(struct.pack("<4I", *plain_ids("a b c"), 0))
    by_sequence = {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= packing.CAPACITY
    assert len(by_sequence) <= sum(r.length for r in rows) / packing.CAPACITY * 1.01 + 1


def test_islands_together_lose_little(docs):
    packed = packing.pack(packing.token_pieces(docs, vocabulary_path()).drop("ids"), island_pieces=200)
    sequences, tokens = packed.agg(F.countDistinct("sequence_id"), F.sum("length")).first()
    assert sequences <= tokens / packing.CAPACITY * 1.02 + 5


def test_no_documents(docs):
    assert packing.pack_documents(docs.limit(0)).count() == 0


def test_crossover_keeps_every_piece():
    from collections import Counter

    pieces = Counter({5: 3, 4: 2, 1: 4})
    child = packing.crossover([(5, 5), (5, 4, 1), (4, 1, 1, 1)], [(5, 4, 1), (5, 4, 1), (5, 4, 1)], pieces, 10)
    assert Counter(x for b in child for x in b) == pieces
    assert max(map(sum, child)) <= 10


def test_limits_equal_direct_counts(spark, docs):
    n = [len(plain_ids(r.text)) for r in docs.collect()]
    table = {r.context_limit: r for r in lengths.limit_table(lengths.length_histogram(docs, vocabulary_path())).collect()}
    assert set(table) == set(n)
    for limit, r in table.items():
        assert r.tokens_kept == sum(min(x, limit) for x in n) and r.tokens_total == sum(n)
        assert r.longer == sum(x > limit for x in n) and r.documents == n.count(limit)
        assert r.share_whole == pytest.approx(sum(x <= limit for x in n) / len(n))


def test_no_lengths(docs):
    assert lengths.limit_table(lengths.length_histogram(docs.limit(0), vocabulary_path())).count() == 0
