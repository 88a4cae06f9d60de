"""Drawing the documents that read most like a target set of texts.

Runs of words are hashed into a fixed number of buckets. A bucket that is more
common in the target than in the documents gains, by the logarithm of how much;
a document's weight is the mean gain of its runs. Adding Gumbel noise to the
weights and taking the highest sums draws documents without replacement, with
chances that follow their weights.

Newlines cut texts into lines. A task looks into each distinct line once and
multiplies what it finds by the number of times the line occurs, so menus, legal
notices and copied documents cost little. Runs that cross from one line to the
next are added separately. Lines are not gathered from all tasks: moving a text
costs more than counting its words again, while a task's counts are one number
for each bucket, however large the corpus is.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.operators.ordering import with_row_index
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

LONGEST = 1  # words to a run
BUCKETS = 10_000
LEAST_WORDS = 20  # shorter documents are not drawn
PERCENT = 10
SEED = "2024"
HELD_BYTES = 16_000_000  # text of distinct lines that a task remembers at a time
HELD_RUNS = 1_000_000

# Lower-cased letters, digits and all that is not ASCII stay; of the rest only newlines do.
WORDS = bytes(b if b > 127 or chr(b).isalnum() or b == 10 else 32 for b in range(256)).lower()


class _Buckets(dict):
    """The bucket of each run of words, remembered."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: bytes) -> int:
        if len(self) > HELD_RUNS:
            self.clear()
        bucket = self[run] = zlib.crc32(run) % self.buckets
        return bucket


def _runs(words: list[bytes], longest: int) -> list[bytes]:
    """All runs of 1 to ``longest`` of the words."""
    if longest == 1:
        return words
    return words + [b" ".join(words[i : i + n]) for n in range(2, longest + 1) for i in range(len(words) - n + 1)]


def _crossing(lines: list[bytes], longest: int) -> list[bytes]:
    """The runs of words that begin in one line and end in another."""
    found: list[bytes] = []
    before: list[bytes] = []
    for line in lines if longest > 1 else ():
        words = line.split()
        near = before + words[: longest - 1]
        for first in range(len(before)):
            found += [b" ".join(near[first:last]) for last in range(len(before) + 1, min(first + longest, len(near)) + 1)]
        before = (before + words)[1 - longest :]
    return found


def bucket_counts(texts: DataFrame, text: str = "text", longest: int = LONGEST, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs of 1 to ``longest`` words of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of, totals = _Buckets(buckets), np.zeros(buckets, np.int64)
        lines: Counter[bytes] = Counter()
        size = 0

        def add(runs: list[bytes], times: int) -> None:
            np.add.at(totals, np.fromiter(map(bucket_of.__getitem__, runs), np.int64, len(runs)), times)

        def add_lines() -> None:
            by_times: dict[int, list[bytes]] = {}
            for line, times in lines.items():
                by_times.setdefault(times, []).extend(_runs(line.split(), longest))
            for times, runs in by_times.items():
                add(runs, times)
            lines.clear()

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()).to_pylist():
                own = text.translate(WORDS).split(b"\n")
                lines.update(own)
                add(_crossing(own, longest), 1)
                size += len(text)
                if size > HELD_BYTES:
                    add_lines()
                    size = 0
        add_lines()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["bucket", "runs"])

    found = (texts.select(F.col(text).alias("text")).filter("text IS NOT NULL").mapInArrow(count, "bucket long, runs long")
             .groupBy("bucket").agg(F.sum("runs").alias("runs")).collect())  # one row per bucket
    totals = np.zeros(buckets, np.int64)
    for bucket, runs in found:
        totals[bucket] = runs
    return totals


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """For each bucket, how much more common it is in the target, as a logarithm in thousandths."""
    s, t = documents.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + len(s)) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigher(gain: np.ndarray, longest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Words, runs and mean gain of each text; a line's are found once and remembered."""
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket_of, gain_of = _Buckets(len(gain)), gain.tolist()
        known: dict[bytes, tuple[int, int, int]] = {}
        size = 0

        def total(runs: list[bytes]) -> int:
            return sum(map(gain_of.__getitem__, map(bucket_of.__getitem__, runs)))

        for batch in batches:
            rows = []
            for text in batch["text"].cast(pa.binary()).to_pylist():
                lines = (text or b"").translate(WORDS).split(b"\n")
                crossing = _crossing(lines, longest)
                words, runs, gained = 0, len(crossing), total(crossing)
                for line in lines:
                    if line not in known:
                        own = line.split()
                        all_runs = _runs(own, longest)
                        known[line] = len(own), len(all_runs), total(all_runs)
                        size += len(line)
                    w, r, g = known[line]
                    words, runs, gained = words + w, runs + r, gained + g
                rows.append((words, runs, gained // runs if runs else 0))
                if size > HELD_BYTES:
                    known.clear()
                    size = 0
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))]
            yield pa.RecordBatch.from_arrays([batch["id"], *columns], ["id", "n_words", "n_features", "weight"])

    return weigh


def resample(docs: DataFrame, target: DataFrame, doc_id: str = "doc_id", text: str = "text", longest: int = LONGEST,
             buckets: int = BUCKETS, least_words: int = LEAST_WORDS, percent: int = PERCENT, seed: str = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every row of ``docs``.

    ``percent`` of the documents with at least ``least_words`` words are drawn and
    ranked from 1, by score and then by smaller id; ``rank`` is null for the rest.
    Letters A-Z count as a-z. Null and empty texts have no runs and weigh 0; the
    noise follows the seed and the id, a null id counting as ''. Repeated rows are
    drawn each on its own. Other columns are not read.
    """
    gain = gains(*(bucket_counts(df, text, longest, buckets) for df in (docs, target)))
    ids = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    id_type = ids.schema["id"].dataType.simpleString()
    weights = ids.mapInArrow(_weigher(gain, longest), f"id {id_type}, n_words long, n_features long, weight long")
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substr(hashed, F.lit(1), F.lit(8)), 16, 10).cast("double") + 0.5) / 4294967296.0
    ensure_checkpoint_dir(docs.sparkSession)
    scored = weights.select("*", (F.col("weight") + F.floor(-1000 * F.ln(-F.ln(uniform)))).alias("score"),
                            (F.col("n_words") < least_words).alias("short")).withColumn("down", -F.col("score")).checkpoint()
    drawn = scored.filter("NOT short").count() * percent // 100
    placed = with_row_index(scored, ["short", "down", "id"], "place")
    rank = F.when(~F.col("short") & (F.col("place") < drawn), F.col("place") + 1)
    return placed.select(F.col("id").alias(doc_id), "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Documents drawn for their likeness to the test items in ``benchmark``."""
    return resample(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
