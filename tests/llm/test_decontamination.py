import hashlib
import re

from leadpulse.llm import decontamination as d

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
A = "one two three four five six seven eight nine ten eleven twelve"
# Invented items and documents around their passages.
ITEMS = [("a", A), ("b", "Short item é!"), ("c", None), ("d", "..."), ("b", "Short item é!"), (None, "quite nameless"), ("e", "five six seven eight nine ten eleven twelve x y")]
DOCS = [
    (1, f"Before. {A.upper()}, after"), (2, "short, ITEM é; short item É"), (3, None), (4, ""), (5, "?!"), (6, A[:45]),
    (7, f"{A} {A} short item é " * 300), (8, "short item"), (8, "a nameless quite nameless one"), (None, A), (9, "x short"), (10, "item é"),
]


def expected(text):
    fold = lambda t: WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    w, hit, items = fold(text), set(), set()
    for name, item in ITEMS:
        iw = fold(item)
        n = min(10, len(iw))
        grams = {tuple(iw[i : i + n]) for i in range(len(iw) - n + 1)} if n else set()
        for i in range(len(w) - n + 1):
            if tuple(w[i : i + n]) in grams:
                hit.update(range(i, i + n))
                items |= {name} - {None}
    return len(w), len(hit), len(items), hashlib.sha256(",".join(sorted(items)).encode()).hexdigest(), bool(hit)


def tables(spark):
    return spark.createDataFrame(DOCS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id string, text string")


def by_id(r):
    return str(r[0]), *map(str, r[1:])


def test_report_equals_plain_search(spark, monkeypatch):
    docs, items = tables(spark)
    want = sorted(((i, *expected(t)) for i, t in DOCS), key=by_id)
    assert sorted(map(tuple, d.contamination_report(docs, items).collect()), key=by_id) == want
    monkeypatch.setattr(d, "BLOCK_WINDOWS", 2)  # several blocks give the same result
    assert sorted(map(tuple, d.contamination_report(docs, items).collect()), key=by_id) == want


def test_documents_and_spans_go(spark):
    docs, items = tables(spark)
    assert {r.doc_id for r in d.clean_documents(docs, items).collect()} == {3, 4, 5, 6, 9, 10, None}
    cut = {r.doc_id: r.text for r in d.without_passages(docs, items).collect()}
    assert cut[1] == "Before. , after" and cut[9] == "x short" and cut[3] is None and cut[8] in ("short item", "a nameless  one")


def test_empty_tables(spark):
    docs, items = tables(spark)
    assert d.contamination_report(docs.limit(0), items).count() == 0
    assert d.contamination_report(docs, items.limit(0)).filter("contaminated").count() == 0
