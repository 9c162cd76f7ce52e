import random

import numpy as np

from leadpulse.llm import quality


def test_good_and_bad_documents_and_sparse_sites(spark):
    chance, vocabulary = random.Random(2), [f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(600)]
    rows, labels = [], []
    for i in range(600):  # invented texts: prose, and shouting or stuttering ones
        w = chance.choices(vocabulary, k=60)
        bad = i % 3 == 0
        text = " ".join(w) if not bad else " ".join(x.upper() + "!!" for x in w) if i % 2 else " ".join([w[0]] * 60)
        rows.append((i, text, "en", "busy" if i % 10 else f"rare{i}"))
        if i % 2 == 0 or i % 7 == 0:
            labels.append((i, int(not bad)))
    rows += [(1000, None, None, None), (1001, "", "en", "busy"), (None, "Some words", "en", "busy")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    known = spark.createDataFrame(labels, "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_quality(docs, known).collect()}
    assert len(got) == len(rows)
    assert all(got[i].keep == (i % 3 != 0) for i in range(600))
    busy, rare = got[1].host_quality, got[10].host_quality
    overall = np.mean([got[i].text_quality for i in range(600)])
    assert abs(busy - overall) < 0.1 and 0 < rare < 1
    kept = quality.good_documents(docs, known)
    assert kept.columns == docs.columns and kept.filter("doc_id < 600").count() == 400
    assert quality.score_quality(docs.limit(0), known).count() == 0
    assert quality.score_quality(docs, known.limit(0)).filter("keep").count() == len(rows)
