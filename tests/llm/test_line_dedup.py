import random
import re

from leadpulse.llm import line_dedup as ld

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, least):
    """Texts after deleting each line inside a run of enough words that occurs earlier."""
    docs = [(i, None if t is None else t.split("\n")) for i, t in rows]
    seen, out = {}, {}
    for i, lines in docs:
        for a in range(len(lines or ())):
            for b in range(a + 1, len(lines) + 1):
                if sum(len(WORD.findall(x)) for x in lines[a:b]) >= least:
                    seen.setdefault(tuple(lines[a:b]), (i, a))
    for i, lines in docs:
        dead = set()
        for a in range(len(lines or ())):
            for b in range(a + 1, len(lines) + 1):
                if tuple(lines[a:b]) in seen and seen[tuple(lines[a:b])] < (i, a):
                    dead.update(range(a, b))
        out[i] = None if lines is None else "\n".join(x for k, x in enumerate(lines) if k not in dead)
    return out


def test_equals_plain_search(spark):
    chance = random.Random(3)
    lines = ["The.", "Of it.", "", "a b c", "A b c", "é ü", "x", "long line of many words"]  # invented lines
    rows = [(i, "\n".join(chance.choices(lines, k=chance.randint(1, 9)))) for i in range(40)]
    rows += [(50, None), (51, ""), (52, "\n\n"), (53, "\n".join(f"own {i}\nx" for i in range(400))), (54, "\n".join(f"own {i}\nx" for i in range(9)))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, runs int")
    for least in (2, 5):
        small = [r for r in rows if r[0] != 53] if least == 5 else rows[:44]
        got = ld.without_repeated_lines(docs.filter(docs.doc_id.isin([i for i, _ in small])), least).collect()
        assert {r.doc_id: r.text for r in got} == plain(small, least)


def test_repeated_rows_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "a b\nc d", "x"), (1, "a b\nc d", "x"), (2, "c d\ne", "y"), (None, "a b", "z")], "doc_id long, text string, n_lines string")
    got = ld.without_repeated_lines(docs).collect()
    assert sorted((str(r.doc_id), r.text, r.n_deleted) for r in got) == [("1", "a b\nc d", 0), ("1", "a b\nc d", 0), ("2", "e", 1), ("None", "a b", 0)]
    assert ld.without_repeated_lines(docs.limit(0)).count() == 0


def test_one_long_word_is_a_line_of_its_own(spark):
    sentence = "这一行没有空格但是是一个完整的句子。"  # "This line has no spaces but is a whole sentence."
    docs = spark.createDataFrame([(i, f"own {i}\n{sentence}\nend {i}") for i in range(3)], "doc_id long, text string")
    docs = docs.withColumn("Text_key", docs.doc_id + 5)
    got = {r.doc_id: (r.text, r.Text_key) for r in ld.without_repeated_lines(docs).collect()}
    assert got == {0: (f"own 0\n{sentence}\nend 0", 5), 1: ("own 1\nend 1", 6), 2: ("own 2\nend 2", 7)}
