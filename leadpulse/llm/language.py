"""Language of whole texts by a small recurrent network over their bytes.

Two gated recurrent layers read each stretch of 64 bytes, one in each direction. Every byte gets
a distribution over languages; a document's is the mean over all its bytes. The network is
trained here by backpropagation through time, on a bounded sample of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadpulse.llm.textarrays import slices
from leadpulse.sources.tables import read_table

STRETCH = 64
HIDDEN = 12
#: Labelled documents of each language, and stretches of each document, that are learned from.
TRAINING_DOCUMENTS, TRAINING_STRETCHES = 400, 6
SHARES = 64
STEPS, BATCH, RATE = 250, 128, 0.02
#: Stretches that are read at once.
ROWS = 2048

UNDETERMINED = "und"


class ByteNetwork:
    """Bidirectional GRU with a softmax at every position. Byte 0 pads a stretch."""

    def __init__(self, classes: int, hidden: int = HIDDEN, seed: int = 1):
        chance = np.random.default_rng(seed)
        draw = lambda *shape, scale: (chance.standard_normal(shape) * scale).astype(np.float32)
        self.p = {"out": draw(2 * hidden, classes, scale=0.3), "bias": np.zeros(classes, np.float32)}
        for d in "fb":  # forward, backward
            self.p |= {f"in_{d}": draw(256, 3 * hidden, scale=0.3), f"gate_{d}": draw(hidden, 2 * hidden, scale=0.3), f"new_{d}": draw(hidden, hidden, scale=0.3)}

    def _read(self, x: np.ndarray, d: str, keep: bool) -> tuple[np.ndarray, list]:
        """States after each byte of x (time, row), in the order of reading."""
        inputs, gate, new = (self.p[f"{k}_{d}"] for k in ("in", "gate", "new"))
        n = new.shape[0]
        h, states, steps = np.zeros((x.shape[1], n), np.float32), np.empty((*x.shape, n), np.float32), []
        for t in range(len(x)):
            g = inputs[x[t]]
            rz = np.tanh((g[:, : 2 * n] + h @ gate) * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)
            r, z = rz[:, :n], rz[:, n:]
            hn = h @ new
            c = np.tanh(g[:, 2 * n :] + r * hn)
            if keep:
                steps.append((h, r, z, hn, c))
            h = c + z * (h - c)
            states[t] = h
        return states, steps

    def positions(self, x: np.ndarray, keep: bool = False) -> tuple:
        """Distribution over classes at each byte of x (time, row)."""
        forward, steps_f = self._read(x, "f", keep)
        backward, steps_b = self._read(x[::-1], "b", keep)
        states = np.concatenate([forward, backward[::-1]], 2)
        logits = states @ self.p["out"] + self.p["bias"]
        e = np.exp(logits - logits.max(2, keepdims=True))
        return e / e.sum(2, keepdims=True), states, steps_f, steps_b

    def _scores(self, x: np.ndarray, d: str) -> np.ndarray:
        """One direction's part of the logits at each byte of x (time, row): (time, class, row).

        Computes what ``_read`` does, without what training needs: rows lie side by side, buffers
        are reused, and each activation is 1 / (1 + exp(-v)), the tanh being 2 / (1 + exp(-2v)) - 1.
        """
        inputs, gate, new = (self.p[f"{k}_{d}"] for k in ("in", "gate", "new"))
        n = new.shape[0]
        scale = np.repeat(np.float32([-1, -2]), [2 * n, n])
        table = inputs * scale
        weights = np.ascontiguousarray((np.concatenate([gate, new], 1) * scale).T)
        out = np.ascontiguousarray(self.p["out"][:n].T if d == "f" else self.p["out"][n:].T)
        h, v = np.zeros((n, x.shape[1]), np.float32), np.empty((3 * n, x.shape[1]), np.float32)
        r, z, c = v[:n], v[n : 2 * n], v[2 * n :]
        scores = np.empty((len(x), out.shape[0], x.shape[1]), np.float32)
        for t in range(len(x)):
            g = np.take(table, x[t], axis=0).T
            np.matmul(weights, h, out=v)
            for part, more in ((v[: 2 * n], g[: 2 * n]), (c, g[2 * n :])):
                if part is c:
                    c *= r
                part += more
                np.exp(part, out=part)
                part += 1
                np.reciprocal(part, out=part)
            c *= 2
            c -= 1
            h -= c
            h *= z
            h += c
            np.matmul(out, h, out=scores[t])
        return scores

    def totals(self, x: np.ndarray) -> np.ndarray:
        """Sum of ``positions`` over the bytes of each row of x (time, row): (row, class)."""
        with np.errstate(over="ignore"):  # exp may reach infinity, whose reciprocal is 0 as it should be
            e = self._scores(x, "f") + self._scores(x[::-1], "b")[::-1]
        e += self.p["bias"][:, None]
        e -= e.max(1, keepdims=True)
        np.exp(e, out=e)
        e *= ((x > 0) / e.sum(1))[:, None]
        return e.sum(0).T

    def gradients(self, x: np.ndarray, y: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy over the bytes of x with labels y (row), and its gradients."""
        probability, states, steps_f, steps_b = self.positions(x, keep=True)
        real = (x > 0).astype(np.float32) / max(1, (x > 0).sum())
        chosen = probability[:, np.arange(len(y)), y]
        error = probability * real[:, :, None]
        error[:, np.arange(len(y)), y] -= real
        n = states.shape[2] // 2
        grads = {"out": np.tensordot(states, error, ((0, 1), (0, 1))), "bias": error.sum((0, 1))}
        back = error @ self.p["out"].T
        for d, xs, steps, into in (("f", x, steps_f, back[:, :, :n]), ("b", x[::-1], steps_b, back[::-1, :, n:])):
            gate, new = self.p[f"gate_{d}"], self.p[f"new_{d}"]
            g_gate, g_new, g_inputs = np.zeros_like(gate), np.zeros_like(new), np.empty((*x.shape, 3 * n), np.float32)
            dh = np.zeros((x.shape[1], n), np.float32)
            for t in range(len(x) - 1, -1, -1):
                h, r, z, hn, c = steps[t]
                dh = dh + into[t]
                dc = dh * (1 - z) * (1 - c * c)
                dhn = dc * r
                drz = np.concatenate([dc * hn * r * (1 - r), dh * (h - c) * z * (1 - z)], 1)
                g_inputs[t, :, : 2 * n], g_inputs[t, :, 2 * n :] = drz, dc
                g_gate += h.T @ drz
                g_new += h.T @ dhn
                dh = dh * z + drz @ gate.T + dhn @ new.T
            g_in = (xs.ravel() == np.arange(256)[:, None]).astype(np.float32) @ g_inputs.reshape(-1, 3 * n)
            grads |= {f"in_{d}": g_in, f"gate_{d}": g_gate, f"new_{d}": g_new}
        return -float((np.log(chosen + 1e-9) * real).sum()), grads

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = STEPS, seed: int = 2) -> None:
        """Adam on random batches of stretches x (row, time), classes drawn equally often."""
        chance = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        weight = 1 / np.bincount(y)[y]
        for step in range(1, steps + 1):
            rows = chance.choice(len(x), BATCH, p=weight / weight.sum())
            _, grads = self.gradients(np.ascontiguousarray(x[rows].T), y[rows])
            rate = RATE * min(1, 2 * (1 - (step - 1) / steps))
            for k, g in grads.items():
                mean[k] += 0.1 * (g - mean[k])
                square[k] += 0.01 * (g * g - square[k])
                self.p[k] -= (rate * mean[k] / (1 - 0.9**step) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)


def stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a slice cut into rows of ``STRETCH``, and each row's text."""
    n = -(-np.diff(offsets) // STRETCH)
    text = np.repeat(np.arange(len(n)), n)
    start = offsets[text] + (np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)) * STRETCH
    at = start[:, None] + np.arange(STRETCH)
    return np.where(at < offsets[text + 1][:, None], data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8), text


def train(labelled: DataFrame) -> tuple[ByteNetwork, list[str]]:
    """Fit a network on ``text, lang``: of each language the texts with the least hashes, and of
    each text stretches spread over its length."""
    known = labelled.filter("lang is not null and text is not null")
    chosen = known.select("doc_id", "lang").distinct()
    # First within shares of each language, so that no task reads more than a bounded part of a common one.
    for group in (["lang", F.pmod(F.hash("doc_id"), F.lit(SHARES))], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= TRAINING_DOCUMENTS).drop("_n")
    size = STRETCH
    spread = F.transform(F.sequence(F.lit(0), F.lit(TRAINING_STRETCHES - 1)), lambda k: F.substring("text", (F.length("text") * k / TRAINING_STRETCHES).cast("int") + 1, F.lit(size)))
    rows = known.join(chosen.select("doc_id", "lang"), ["doc_id", "lang"]).select("lang", spread.alias("parts")).collect()
    languages = sorted({r["lang"] for r in rows})
    pairs = sorted({(part, r["lang"]) for r in rows for part in r["parts"] if part.strip()})
    x = np.zeros((len(pairs), STRETCH), np.uint8)
    for row, (part, _) in zip(x, pairs, strict=True):
        cut = np.frombuffer(part.encode()[:STRETCH], np.uint8)
        row[: len(cut)] = cut
    network = ByteNetwork(max(1, len(languages)))
    if len(languages) > 1:
        network.fit(x, np.array([languages.index(lang) for _, lang in pairs]))
    return network, languages


def identify(docs: DataFrame, network: ByteNetwork, languages: list[str]) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``docs``, from all bytes of its text. A null
    text or one without letters is undetermined, with score 0."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                total = np.zeros((j - i, max(1, len(languages))))
                rows, text = stretches(data, offsets) if len(data) else (np.zeros((0, STRETCH), np.uint8), [])
                for k in range(0, len(rows), ROWS):
                    x = np.ascontiguousarray(rows[k : k + ROWS].T)
                    np.add.at(total, text[k : k + ROWS], network.totals(x))
                best = total.argmax(1)
                score = total[np.arange(j - i), best] / np.maximum(total.sum(1), 1e-9)
                named = [languages[b] if languages else UNDETERMINED for b in best]
                columns = [*(batch.column(c).slice(i, j - i) for c in ("doc_id", "letters")), pa.array(named, pa.string()), pa.array(np.minimum(score, 1.0))]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "letters", "lang_pred", "score"])

    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letters")
    read_ = docs.select(F.col("doc_id").cast("long").alias("doc_id"), letters, "text").mapInArrow(read, "doc_id long, letters boolean, lang_pred string, score double")
    return read_.select(
        "doc_id",
        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of all documents. A quarter, by checksum of doc_id, is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    network, languages = train(docs.filter(~held_out))
    return identify(docs, network, languages).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
