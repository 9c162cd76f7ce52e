"""Fill-in-the-middle examples: cut texts at line ends and move the middle to the end.

Where the lines of a slice of texts end is a rising sequence, which a few straight segments
follow within a fixed error. The rank index keeps these segments and a 16-bit residual for each
boundary, a quarter of the offsets themselves, and gives any line's end exactly.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadpulse.llm.textarrays import slices
from leadpulse.sources.tables import read_table

#: Signs before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Largest distance of a boundary from its segment; residuals fit in 16 bits.
MAX_ERROR = 32_000

NEW = (
    T.StructType()
    .add("n", T.LongType())
    .add("form", T.StringType())
    .add("prefix_chars", T.LongType())
    .add("middle_chars", T.LongType())
    .add("output", T.StringType())
)


class RankIndex:
    """Exact look-up in a rising sequence of offsets, by learned segments and residuals."""

    def __init__(self, offsets: np.ndarray, max_error: int = MAX_ERROR):
        self.first, self.base, self.slope = self._fit(offsets, max_error)
        self.residuals = np.zeros(len(offsets), np.int16)
        self.residuals[:] = offsets - self._predict(np.arange(len(offsets)))

    @staticmethod
    def _fit(offsets: np.ndarray, max_error: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Longest segments from left to right, each through its first offset.

        The slopes that keep every offset so far within the error form an interval, which only
        shrinks; the segment ends where it becomes empty.
        """
        segments, i, ahead = [], 0, 1024
        while i < len(offsets):
            rise = (offsets[i + 1 : i + ahead] - offsets[i]).astype(np.float64)
            run = np.arange(1, len(rise) + 1)
            low = np.maximum.accumulate((rise - max_error) / run)
            high = np.minimum.accumulate((rise + max_error) / run)
            fits = int(np.count_nonzero(low <= high))
            if fits == len(rise) and i + ahead < len(offsets):
                ahead *= 2
                continue
            segments.append((i, offsets[i], (low[fits - 1] + high[fits - 1]) / 2 if fits else 0.0))
            i += fits + 1
        first, base, slope = zip(*segments, strict=True) if segments else ((), (), ())
        return np.array(first, np.int64), np.array(base, np.int64), np.array(slope, np.float64)

    def _predict(self, ranks: np.ndarray) -> np.ndarray:
        segment = np.searchsorted(self.first, ranks, "right") - 1
        return self.base[segment] + np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)

    def __getitem__(self, ranks: np.ndarray) -> np.ndarray:
        return self._predict(ranks) + self.residuals[ranks]


@dataclass(frozen=True)
class Recipe:
    """Which texts are cut and how. Draws depend on ``seed`` and the document's id alone.

    ``percent_cut`` of the texts are cut, the others stay plain, as do empty texts and those
    that hold a mark. Of the cut ones ``percent_suffix_first`` start with the suffix ("spm"),
    the others with the prefix ("psm").
    """

    seed: int = 0
    percent_cut: int = 100
    percent_suffix_first: int = 50
    marks: tuple[str, str, str] = MARKS


def line_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Boundaries of all texts of a slice, and the rank of each text's first one.

    A text of n lines has n + 1 boundaries: its start and the end of each line.
    """
    breaks = np.flatnonzero(data == 0x0A) + 1
    filled = np.diff(offsets) > 0
    open_end = offsets[1:][filled & (data[offsets[1:] - 1] != 0x0A)] if len(data) else offsets[:0]
    ends = np.sort(np.concatenate([breaks, open_end]))
    before = np.searchsorted(ends, offsets, "right")  # ends up to each text's start
    at = np.insert(ends, before[:-1], offsets[:-1])
    return at, before + np.arange(len(offsets))


def _draws(seed: int, doc_ids: list) -> np.ndarray:
    """Four unsigned 32-bit draws for each document."""
    digests = (hashlib.sha256(f"{seed}:{'' if i is None else i}".encode()).digest() for i in doc_ids)
    return np.array([struct.unpack(">4I", d[:16]) for d in digests], np.int64).reshape(-1, 4)


def _cut_slice(data: np.ndarray, offsets: np.ndarray, doc_ids: list, recipe: Recipe) -> pa.RecordBatch:
    boundaries, first = line_ends(data, offsets)
    index = RankIndex(boundaries)
    n = np.diff(first) - 1
    draw = _draws(recipe.seed, doc_ids)
    cuts = np.sort(draw[:, :2] % (n + 1)[:, None], axis=1)
    cuts = index[first[:-1, None] + cuts]
    prefix, suffix, middle = (mark.encode() for mark in recipe.marks)
    buffer = data.tobytes()
    present = [mark for mark in (prefix, suffix, middle) if mark in buffer]
    form, counts, output = [], [], []
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        if start == end or draw[i, 2] % 100 >= recipe.percent_cut or any(buffer.find(mark, start, end) >= 0 for mark in present):
            form.append("plain")
            counts.append((None, None))
            output.append(buffer[start:end])
            continue
        a, b = cuts[i].tolist()
        head, body, tail = buffer[start:a], buffer[a:b], buffer[b:end]
        counts.append((len(head.decode()), len(body.decode())))
        if draw[i, 3] % 100 < recipe.percent_suffix_first:
            form.append("spm")
            output.append(b"".join((suffix, tail, prefix, head, middle, body)))
        else:
            form.append("psm")
            output.append(b"".join((prefix, head, suffix, tail, middle, body)))
    columns = [
        pa.array(n, pa.int64()),
        pa.array(form, pa.string()),
        pa.array([c[0] for c in counts], pa.int64()),
        pa.array([c[1] for c in counts], pa.int64()),
        pa.array(output, pa.binary()).cast(pa.string()),
    ]
    return pa.RecordBatch.from_arrays(columns, names=NEW.names)


def infilling_examples(docs: DataFrame, recipe: Recipe = Recipe()) -> DataFrame:
    """Each text (``doc_id, text``) as one training example: the columns of ``docs`` but for the
    text, and ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain) and
    ``output``. Columns named like these are replaced.

    Lines end after a line feed. Whole texts are cut, however long. A null text is empty, and
    an empty one stays so. Repeated rows give repeated examples; null ids draw alike.
    """
    kept = [c for c in docs.columns if c not in (*NEW.names, "text")]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column("text")):
                part = batch.slice(i, j - i)
                new = _cut_slice(data, offsets, part.column("doc_id").to_pylist(), recipe)
                old = [part.column(c) for c in kept]
                yield pa.RecordBatch.from_arrays([*old, *new.columns], names=[*kept, *NEW.names])

    schema = T.StructType([docs.schema[c] for c in kept] + NEW.fields)
    return docs.select(*kept, "text").mapInArrow(cut, schema)


def original_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from."""
    prefix, suffix, middle = marks

    def between(first: str, second: str) -> Column:
        return F.substring_index(F.substring_index(output, second, 1), first, -1)

    last = F.substring_index(output, middle, -1)
    return (
        F.when(form == "psm", F.concat(between(prefix, suffix), last, between(suffix, middle)))
        .when(form == "spm", F.concat(between(prefix, middle), last, between(suffix, prefix)))
        .otherwise(output)
    )


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checksums of every document's example and of the text restored from it."""
    examples = infilling_examples(read_table(spark, data_dir, "documents").select("doc_id", "text"), Recipe(seed=7))
    digest = F.sha2("output", 256)
    restored = F.sha2(original_text(F.col("output"), F.col("form")), 256)
    return examples.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", digest.alias("output_sha256"), restored.alias("restored_sha256")
    )
