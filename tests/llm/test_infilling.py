import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadpulse.llm import infilling

# Invented texts: empty ones, odd line ends, marks, other scripts and a very long line.
TEXTS = [None, "", "\n", "a", "a\n", "\n\nb", "é\r\nü\n", "has <S> in it\n", "<", "日本\n語", "x" * 200_000 + "\ny\n", "a<\nS>b\n"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "k") for i, t in enumerate(TEXTS * 5)]
    rows += [(1000 + i, "".join(f"line {j}\n" * (j % 3) for j in range(i)), None) for i in range(300)]
    rows += [(5, "again\n", "k"), (None, "no id\nat all", "k")]
    return spark.createDataFrame(rows, "doc_id long, text string, form string")


def plainly(doc_id, text, seed, percent):
    """The example made step by step from a list of lines."""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    h = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted((h[0] % (len(lines) + 1), h[1] % (len(lines) + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= percent:
        return len(lines), "plain", None, None, text
    head, middle, tail = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < 50:
        return len(lines), "spm", len(head), len(middle), f"<S>{tail}<P>{head}<M>{middle}"
    return len(lines), "psm", len(head), len(middle), f"<P>{head}<S>{tail}<M>{middle}"


@pytest.mark.parametrize("percent", [100, 40])
def test_examples_match_the_plain_way_and_can_be_undone(docs, percent):
    made = infilling.infilling_examples(docs.withColumn("copy", F.col("text")), infilling.Recipe(7, percent))
    rows = made.withColumn("back", infilling.original_text(F.col("output"), F.col("form"))).collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert (r.n, r.form, r.prefix_chars, r.middle_chars, r.output) == plainly(r.doc_id, r.copy or "", 7, percent)
        assert r.back == (r.copy or "")
    assert {r.form for r in rows} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("max_error", [1, 50, infilling.MAX_ERROR])
def test_rank_index_is_exact(max_error):
    draw = np.random.default_rng(3)
    for steps in ([], [0], draw.integers(0, 90, 9000), draw.pareto(0.4, 3000).astype(np.int64) % 10**7, np.zeros(5000, np.int64)):
        offsets = np.cumsum(np.asarray(steps, np.int64))
        index = infilling.RankIndex(offsets, max_error)
        ranks = draw.permutation(len(offsets))
        assert (index[ranks] == offsets[ranks]).all()
        assert not len(offsets) or np.abs(index.residuals).max() <= max_error + 1
        assert len(index.first) <= len(offsets) // 2 + 1


def test_no_documents(docs):
    assert infilling.infilling_examples(docs.limit(0)).count() == 0
