import random
import zlib

import pytest

from leadpulse.llm import toxicity

# Made-up sentences: threats, the same denied or reported, and harmless ones.
THREATS = """I will kill you
I'll kill you
We're going to hurt you
We will burn your house
Ich will dich töten
Ich werde euch alle töten
Ich töte dich
Je vais te tuer
Nous allons vous détruire
Te voy a matar
Voy a matarte"""
HARMLESS = """I won't kill you
I won’t kill you
I would never hurt you
I am not going to kill you
Ich will dich nicht töten
Ich töte dich nicht
Je ne vais pas te tuer
No te voy a matar
No voy a matarte
He said I will kill you
Vacuum filters kill germs before they reach you
We kill germs before they reach you
Smoking can hurt you
I want you to kill the process
I can't stop it
Je te dis que nous allons gagner"""


def written(text):
    kinds = toxicity.word_classes(text.lower())
    return [kind for kind, _ in toxicity.read_clause(toxicity.grammar(), kinds, [0.0] * len(kinds))]


@pytest.mark.parametrize("text", THREATS.splitlines())
def test_threats(text):
    assert written(text) == ["threat"]


@pytest.mark.parametrize("text", HARMLESS.splitlines())
def test_denied_reported_and_harmless(text):
    assert written(text) == []


def test_machine_writes_the_state_of_each_insult():
    machine = toxicity.grammar()

    def read(*kinds):
        return list(toxicity.read_clause(machine, ["other" if k == "insult" else k for k in kinds], [2.0 * (k == "insult") for k in kinds]))

    assert read("other", "insult") == [("plain", 2.0)]
    assert read("insult", "other", "you") == [("aimed", 2.0)]
    assert read("negation", "other", "insult", "other", "other", "insult") == [("denied", 2.0), ("plain", 2.0)]
    assert read("report", "other", "insult") == [("reported", 2.0)]
    assert read("speaker", "attack", "you", "insult") == [("aimed", 2.0), ("threat", 1.0)]


def test_composed_table_equals_its_parts_in_turn():
    table, state = toxicity.grammar()
    chance, symbols = random.Random(2), [*toxicity.CLASSES, "other", "insult", "aimed", "end"]
    steps = [toxicity.target_step, toxicity.negation_step, toxicity.report_step, toxicity.threat_step]
    states = [0, 0, 0, (0, 0, 0, 0)]
    for symbol in chance.choices(symbols, k=20_000):
        state, got = table[state, symbol]
        for i, step in enumerate(steps):
            states[i], symbol = step(states[i], symbol)
        assert got == symbol


@pytest.fixture(scope="module")
def corpus(spark):
    chance, vocabulary = random.Random(4), [f"word{i}x" for i in range(900)]
    insults = ["zorkface", "blimpet", "grubnose"]  # made-up insults
    rows, labels = [], []
    for i in range(500):
        w = chance.choices(vocabulary, k=40)
        if i % 4 == 0:
            for _ in range(3):
                w.insert(chance.randrange(40), chance.choice(insults))
        rows.append((i, " ".join(w) + "."))
        labels.append((i, int(i % 4 == 0)))
    # Made-up threats, denied or not, the last one far into a long text.
    threats = [(902, "I will kill you."), (903, "I will not kill you."), (904, "Good day. Ich will dich töten!"), (905, "A calm day. " * 40_000 + "Je vais te tuer.")]
    docs = spark.createDataFrame([*rows, (900, None), (901, ""), *threats], "doc_id long, text string")
    return docs, spark.createDataFrame(labels, "doc_id long, toxic int")


def test_documents_without_labels(corpus):
    docs, labels = corpus
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels.filter("doc_id < 300")).collect()}
    assert all(got[i].predicted == int(i % 4 == 0) for i in range(300, 500))
    assert got[900].predicted == got[901].predicted == got[903].predicted == 0
    assert got[902].predicted == got[904].predicted == got[905].predicted == 1
    assert toxicity.score_toxicity(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("kept", ["toxic = 0", "false"])
def test_labels_of_one_kind_make_nothing_toxic_but_threats(corpus, kept):
    docs, labels = corpus
    got = toxicity.score_toxicity(docs, labels.filter(kept)).filter("predicted = 1").collect()
    assert {r.doc_id for r in got} == {902, 904, 905}


def test_held_out_labels_change_nothing(spark, corpus, tmp_path):
    docs, labels = corpus
    held = [i for i in range(500) if zlib.crc32(str(i).encode()) % 5 == 0]
    flipped = labels.selectExpr("doc_id", f"if(doc_id in ({','.join(map(str, held))}), 1 - toxic, toxic) as toxic")
    scores = []
    for name, known in (("a", labels), ("b", flipped)):
        docs.write.parquet(str(tmp_path / name / "documents.parquet"))
        known.write.parquet(str(tmp_path / name / "labels.parquet"))
        rows = toxicity.toxic_documents(spark, str(tmp_path / name)).collect()
        assert {r.doc_id for r in rows if r.held_out and r.doc_id < 500} == set(held)
        scores.append({r.doc_id: r.score for r in rows})
    assert scores[0] == pytest.approx(scores[1])
