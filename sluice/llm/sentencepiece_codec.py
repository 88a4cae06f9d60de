"""SentencePiece encoding and decoding with a unigram model.

A text becomes the most probable sequence of vocabulary pieces (Viterbi over
the matches of a double-array trie). Blanks are written as a mark, one mark
leads the text, and characters outside the vocabulary become byte pieces, so
decoding gives the text back. Only a text that holds the mark itself comes
back changed: its marks turn into blanks.

Pieces never run across a blank, so a text is encoded word by word and every
task remembers the words it has met, up to a fixed number.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.pieces import SPACE, Vocabulary, best_pieces, default_model
from sluice.sources.tables import read_table

WORDS_KEPT = 400_000
WORD = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")


class Codec:
    """Encodes and decodes texts with one vocabulary; remembers up to ``words_kept`` words."""

    def __init__(self, vocabulary: Vocabulary, words_kept: int = WORDS_KEPT):
        self.vocabulary, self.words_kept = vocabulary, words_kept
        self.known: dict[str, bytes] = {}

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """The piece ids of each text; an empty text has none."""
        words = [WORD.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if len(self.known) > self.words_kept:
            self.known.clear()
        new = list(set().union(*words) - self.known.keys())
        for k in range(0, len(new), 4000):
            part = new[k : k + 4000]
            ids, counts = best_pieces([w.encode() for w in part], self.vocabulary)
            row, ends = ids.tobytes(), [0, *(4 * np.cumsum(counts)).tolist()]
            self.known.update((w, row[a:b]) for w, a, b in zip(part, ends, ends[1:]))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), dtype=np.int32) for w in words]

    def decode(self, ids: np.ndarray) -> str:
        """The text that the ids stand for; broken byte sequences give replacement characters."""
        text = b"".join(map(self.vocabulary.texts.__getitem__, ids.tolist())).decode(errors="replace")
        return text.replace(SPACE, " ")[1:]


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", ids: str = "ids",
           n_ids: str = "n_ids", decodes: str = "decodes") -> DataFrame:
    """``docs`` with the piece ids of ``text``, their number, and whether they decode to the same text.

    A null text counts as empty: no ids. Columns of ``docs`` named like the new
    ones are replaced. Repeated rows stay; an empty table gives an empty result.
    """
    added = {ids: T.ArrayType(T.IntegerType(), False), n_ids: T.LongType(), decodes: T.BooleanType()}
    kept = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(vocabulary)
        for whole in batches:
            for batch in bounded(whole, kept.index(text)):
                texts = [t or "" for t in batch.column(kept.index(text)).to_pylist()]
                found = codec.encode(texts)
                sizes = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                                 pa.array(np.concatenate([np.empty(0, np.int32), *found])))
                same = pa.array([codec.decode(i) == t for i, t in zip(found, texts)], pa.bool_())
                yield pa.RecordBatch.from_arrays([*batch.columns, lists, pa.array(sizes), same],
                                                 names=[*kept, *added])

    fields = [docs.schema[c] for c in kept] + [T.StructField(c, t) for c, t in added.items()]
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, T.StructType(fields))


def bounded(batch: pa.RecordBatch, column: int, most: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The batch in slices of about ``most`` bytes of one text column, so that memory does not follow text length."""
    rows = max(1, int(batch.num_rows * most / max(1, batch.column(column).nbytes)))
    for k in range(0, batch.num_rows, rows):
        yield batch.slice(k, rows)


def encoded_documents(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """Every document's piece ids: doc_id, ids, n_ids, decodes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return encode(docs, Vocabulary.load(model_file or default_model())).drop("text")
