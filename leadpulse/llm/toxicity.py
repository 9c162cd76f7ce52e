"""Toxicity by a weighted grammar of clauses.

Labelled documents teach which words and word beginnings are insults, and how strong they are.
Small finite-state transducers for negation, reported speech, targets and threats each rewrite
the classes of a clause's words; composed, they are one transition table, which reads every
clause that holds an insult or a word of attack and writes what it found. A document's score is a
logistic function of what its clauses wrote, so the same word counts differently when it is
denied, quoted or aimed at somebody, and a threat counts without an insult too.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Hashable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.llm.quality import fit_logistic
from leadpulse.llm.scratch import stored
from leadpulse.llm.textarrays import Words, hash_ranges, slices, words
from leadpulse.sources.tables import read_table

#: Labelled documents of each class that the lexicon and the weights are learned from.
TRAINING_DOCUMENTS = 5_000
#: An insult stands in this many different contexts at least, and e**LEAST_WEIGHT times as
#: often in toxic documents.
LEAST_CONTEXTS, LEAST_WEIGHT = 6, 3.0
STEMS = (4, 5, 6)

#: Word classes in English, German, French and Spanish.
CLASSES = {
    "negation": "not no never cannot kein keine nie ne pas jamais aucun nunca ningún jamás",
    "nicht": "nicht",
    "report": "said says called wrote quoted sagte nannte schrieb dit écrit appelé dijo llamó escribió",
    "speaker": "i we ich wir je nous j yo voy vamos nosotros",
    "you": "you your du dein deine ihr tu ton ta tes tú usted ustedes",
    "object": "dich euch te vous os",
    "attack": "kill hurt destroy burn shoot stab murder töten töte verletzen verletze zerstören umbringen erschießen "
    "tuer détruire brûler matar destruir quemar",
    "attack you": "matarte mataros destruirte destruiros quemarte quemaros",
}
_CLASS_OF = {word: name for name, listed in CLASSES.items() for word in listed.split()}
OTHER, INSULT, AIMED, END = "other", "insult", "aimed", "end"

#: Score of a document with one threat and no insult, if no labelled document shows how threats count.
THREAT_SCORE = 0.9

KINDS = ["plain", "aimed", "denied", "reported", "threat"]
#: Words as the vector code cuts them: digits, letters and everything that isn't ASCII.
_WORD = re.compile(r"[0-9a-z\x80-\U0010FFFF]+")
_LOWER = bytes(range(0x41)) + bytes(range(0x61, 0x7B)) + bytes(range(0x5B, 0x100))
_CLAUSE_ENDS = np.isin(np.arange(256), list(b".!?;:\n"))
#: Words after a negation that it denies.
DENIED = 4
#: Words between an attack and its target after it (less one), or before it.
AFTER, BEFORE = 2, 3

State = Hashable
Step = Callable[[State, str], tuple[State, str]]
#: (state, symbol read) -> (next state, symbol written)
Table = dict[tuple[State, str], tuple[State, str]]


def tabulate(step: Step, start: State, symbols: set[str]) -> Table:
    """The transition table of all states that ``symbols`` reach from ``start``."""
    table, new = {}, [start]
    while new:
        state = new.pop()
        for symbol in symbols:
            to, written = step(state, symbol)
            table[state, symbol] = to, written
            if (to, symbol) not in table and to not in new:
                new.append(to)
    return table


def compose(first: Table, second: Table, start: State, symbols: set[str]) -> Table:
    """One transducer that writes what ``second`` makes of what ``first`` writes."""

    def step(state: State, symbol: str) -> tuple[State, str]:
        a, between = first[state[0], symbol]
        b, written = second[state[1], between]
        return (a, b), written

    return tabulate(step, start, symbols)


def target_step(aimed: int, symbol: str) -> tuple[int, str]:
    """Clauses that address somebody start with AIMED, and their insults are aimed."""
    if symbol in (AIMED, END):
        return int(symbol == AIMED), symbol
    return aimed, "aimed insult" if aimed and symbol == INSULT else symbol


def negation_step(left: int, symbol: str) -> tuple[int, str]:
    """The next words after a negation are denied."""
    if symbol in ("negation", "nicht"):
        return DENIED, symbol
    if symbol == END:
        return 0, symbol
    if left and "insult" in symbol:
        symbol = "denied insult"
    elif left and "attack" in symbol:
        symbol = OTHER
    return max(0, left - 1), symbol


def report_step(reported: int, symbol: str) -> tuple[int, str]:
    """What follows a verb of speech in the same clause is somebody else's."""
    if symbol in ("report", END):
        return int(symbol == "report"), symbol
    if reported and symbol in (INSULT, "aimed insult"):
        symbol = "reported insult"
    elif reported and "attack" in symbol:
        symbol = OTHER
    return reported, symbol


def threat_step(state: tuple[int, int, int, int], symbol: str) -> tuple[tuple[int, int, int, int], str]:
    """A speaker who attacks a target close by, before or after the verb, makes a threat at the
    end of the clause, unless a late "nicht" takes it back. Insults are written as they come."""
    speaker, before, after, threat = state
    if symbol == END:
        return (0, 0, 0, 0), "threat" if threat else ""
    hit = symbol == "attack you" or (symbol == "attack" and before) or (symbol in ("you", "object") and after)
    if symbol == "nicht":
        threat = 0
    elif speaker and hit:
        threat = 1
    speaker = int(speaker or symbol == "speaker")
    before = BEFORE if symbol == "object" else max(0, before - 1)
    after = AFTER if symbol == "attack" else max(0, after - 1)
    written = {INSULT: "plain"}.get(symbol, symbol.removesuffix(" insult") if symbol.endswith(" insult") else "")
    return (speaker, before, after, threat), written


def grammar() -> tuple[Table, State]:
    """The composed table and its start."""
    read = {*CLASSES, OTHER, INSULT, AIMED, END}
    table, start = tabulate(target_step, 0, read), 0
    for step, first in ((negation_step, 0), (report_step, 0), (threat_step, (0, 0, 0, 0))):
        written = {symbol for _, symbol in table.values()}
        start = (start, first)
        table = compose(table, tabulate(step, first, written), start, read)
    return table, start


def word_classes(clause: str) -> list[str]:
    """Class of each word of a clause in lower case, in which words are cut at apostrophes.

    "n't" is a negation. A typographic apostrophe doesn't cut a word, so its first part counts.
    """
    found = []
    for match in _WORD.finditer(clause):
        word = match.group()
        if word.endswith("n’t") or (word == "t" and clause.endswith("n'", 0, match.start())):
            found.append("negation")
        else:
            found.append(_CLASS_OF.get(word.split("’")[0], OTHER))
    return found


def terms(w: Words) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(word index, end byte, hash) of all words, then of the beginnings of longer words."""
    for size in (0, *STEMS):
        at = np.flatnonzero(w.end - w.start > size) if size else np.arange(len(w.hash))
        end = w.start[at] + size if size else w.end[at]
        yield at, end, (hash_ranges(w.data, w.start[at], end) if size else w.hash) ^ np.uint64(size)


def learn_lexicon(sample: DataFrame) -> dict[int, float]:
    """Weight of each insult, by hash, from ``text, toxic``.

    A term counts once for each word that it follows, so copies of a document don't make its
    ordinary words look toxic.
    """

    def list_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = np.array(batch.column("toxic").to_pylist(), np.int32)
            for i, _, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                before = np.concatenate([[np.uint64(0)], w.hash[:-1]]) if len(w.hash) else w.hash
                for at, _, h in terms(w):
                    columns = [h.view(np.int64), before[at].view(np.int64), toxic[i + w.text_of()[at]]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["term", "context", "toxic"])

    met = sample.select("text", "toxic").mapInArrow(list_terms, "term long, context long, toxic int").distinct()
    counts = met.groupBy("term").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
    total = sample.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    if not total[0] or not total[1]:
        return {}
    weight = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5)) - float(np.log(total[0] / total[1]))
    found = counts.filter(F.col("t") >= LEAST_CONTEXTS).select("term", weight.alias("weight")).filter(F.col("weight") >= LEAST_WEIGHT)
    # Bounded, as the sample is.
    return {r["term"]: r["weight"] for r in found.collect()}


def read_clause(machine: tuple[Table, State], kinds: list[str], weights: list[float]) -> Iterator[tuple[str, float]]:
    """What the machine writes over a clause, given the class and insult weight of each word."""
    table, state = machine
    symbols = [INSULT if weight else kind for kind, weight in zip(kinds, weights, strict=True)]
    if {"you", "object"} & set(kinds):
        state, _ = table[state, AIMED]
    for symbol, weight in zip([*symbols, END], [*weights, 1.0], strict=True):
        state, written = table[state, symbol]
        if written in KINDS:
            yield written, weight or 1.0


def clause_weights(docs: DataFrame, lexicon: dict[int, float], columns: list[str]) -> DataFrame:
    """``columns`` and ``weights``, what the clauses of each text wrote for each of ``KINDS``."""
    keys = np.sort(np.fromiter(lexicon, np.int64, len(lexicon)))
    values = np.array([lexicon[int(k)] for k in keys])
    attacks = " ".join(listed for name, listed in CLASSES.items() if name.startswith("attack"))
    attacks = next(words(data, offsets).hash for _, _, data, offsets in slices(pa.array([attacks])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = grammar()
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                w = words(data, offsets)
                weight, out = np.zeros(len(w.hash)), np.zeros((j - i, len(KINDS)))
                if len(keys):
                    for at, _, h in terms(w):
                        h = h.view(np.int64)
                        place = np.minimum(np.searchsorted(keys, h), len(keys) - 1)
                        hit = keys[place] == h  # each word is there once
                        weight[at[hit]] = np.maximum(weight[at[hit]], values[place[hit]])
                if len(found := np.flatnonzero((weight > 0) | np.isin(w.hash, attacks))):
                    text, ends = w.text_of(), np.concatenate([[0], np.cumsum(_CLAUSE_ENDS[data])])
                    clause = ends[w.start] + text  # grows with each clause and text
                    for c in np.unique(clause[found]).tolist():
                        a, b = np.searchsorted(clause, [c, c + 1]).tolist()
                        kinds = word_classes(data[w.start[a] : w.end[b - 1]].tobytes().translate(_LOWER).decode())
                        for kind, value in read_clause(machine, kinds, weight[a:b].tolist()):
                            out[text[a], KINDS.index(kind)] += value
                lists = pa.ListArray.from_arrays(pa.array(np.arange(j - i + 1) * len(KINDS), pa.int32()), pa.array(np.log1p(out).ravel()))
                yield pa.RecordBatch.from_arrays([*(batch.column(c).slice(i, j - i) for c in columns), lists], names=[*columns, "weights"])

    wanted = docs.select(*columns, "text")
    return wanted.mapInArrow(read, wanted.select(columns).schema.add("weights", T.ArrayType(T.DoubleType())))


def choose_labels(labelled: DataFrame) -> DataFrame:
    """``doc_id, toxic`` of the documents to learn from: of each class the ones with the least
    hash of their id. A first cut by hash leaves about twice as many, however many there are."""
    known = labelled.filter("toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic")).dropDuplicates(["doc_id"])
    known = known.withColumn("_h", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)))
    sizes = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    parts = []
    for toxic in (0, 1):
        cut = int(min(1.0, 2 * TRAINING_DOCUMENTS / max(1, sizes.get(toxic, 0))) * (1 << 40))
        part = known.filter((F.col("toxic") == toxic) & (F.col("_h") <= cut))
        parts.append(part.orderBy("_h", "doc_id").limit(TRAINING_DOCUMENTS))
    return parts[0].unionByName(parts[1]).drop("_h")


def score_toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id, score, predicted`` for each row of ``docs``.

    ``labelled`` (doc_id, toxic) names the documents to learn from, of which ``choose_labels``
    takes a bounded sample. Only texts count for a score. Null and empty texts score like a text
    without insults and threats. Repeated rows get equal scores, texts of any length are read
    whole, and no rows give no rows. Without labels of both kinds nothing tells insults, and
    texts without a threat share one score, low unless toxic documents are known.
    """
    chosen = choose_labels(labelled)
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "labelled")
    lexicon = learn_lexicon(sample)
    rows = clause_weights(sample, lexicon, ["toxic"]).collect()
    toxic, threat = np.array([float(r["toxic"]) for r in rows]), KINDS.index("threat")
    written = np.array([r["weights"] for r in rows]).reshape(-1, len(KINDS))
    if len(set(toxic)) == 2:
        fitted = fit_logistic(written, toxic, ridge=0.1)
    else:
        share = (toxic.sum() + 0.5) / (len(toxic) + 2)
        fitted = np.array([0.0] * len(KINDS) + [np.log(share / (1 - share))])
    if not written[:, threat].any():
        fitted[threat] = max(0.0, np.log(THREAT_SCORE / (1 - THREAT_SCORE)) - fitted[-1]) / np.log1p(1.0)
    *weights, bias = map(float, fitted)
    log_odds = sum((F.col("weights")[k] * x for k, x in enumerate(weights)), F.lit(bias))
    score = 1 / (1 + F.exp(-log_odds))
    return clause_weights(docs, lexicon, ["doc_id"]).select("doc_id", score.alias("score"), F.when(score >= 0.5, 1).otherwise(0).alias("predicted"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents. A fifth of the labels, by checksum of doc_id, is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scored = score_toxicity(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", "predicted")
