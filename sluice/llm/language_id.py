"""Language identification by unigram models over subword pieces.

Each language has a probability for every piece of one public vocabulary. The
probability of a word is summed over all its segmentations into pieces (the
forward algorithm), and a text is given the language under which its words are
most probable.

Training segments the words of labelled texts into their best pieces and counts
these per language. The texts are chosen by a hash of their content, so that
about ``per_language`` of each language take part, whatever the table's size;
what reaches Spark's driver is one count per language and piece.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sluice.llm.pieces import SPACE, UNKNOWN, Lattice, Vocabulary, best_pieces, default_model
from sluice.llm.sentencepiece_codec import bounded
from sluice.sources.tables import read_table

UNDETERMINED = "und"
PER_LANGUAGE = 5000
WORDS_KEPT = 200_000
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum()) + "¡¿«»“”„’‘…–—"
LONG = 100  # bytes of a word above which sums of plain probabilities could leave the range of a double
RANDOM_LETTER = np.log(1 / 40)  # log probability of each letter of a text in no language
DOUBT = 20.0  # how much likelier, as a logarithm, a text is as random letters before it counts as such
BYTE_SCALE = np.exp(2.0)  # keeps the probabilities of short words near 1 while they are summed


@dataclass
class LanguageModel:
    """``probability[piece, k]`` of every piece in ``languages[k]``; the last row is an uncovered character."""

    languages: list[str]
    probability: np.ndarray
    vocabulary: Vocabulary

    def word_scores(self, words: list[str]) -> np.ndarray:
        """The log probability of each word in each language."""
        marked = [(SPACE + w).encode() for w in words]
        long = np.array([len(w) > LONG for w in marked], dtype=bool)
        out = np.empty((len(words), len(self.languages)))
        for part in (~long, long):
            if part.any():
                out[part] = self._forward([marked[i] for i in np.flatnonzero(part)], bool(part is long))
        return out

    def _forward(self, words: list[bytes], in_logs: bool) -> np.ndarray:
        grid = Lattice.of(words, self.vocabulary.trie)
        piece = np.where(grid.piece == UNKNOWN, len(self.probability) - 1, grid.piece)
        reach = np.zeros((grid.last[-1] + 1, len(self.languages)))
        if in_logs:
            plus, times, weight = np.logaddexp, np.add, np.log(self.probability)
        else:
            plus, times, weight = np.add, np.multiply, self.probability
            reach[grid.first] = 1
        scale = np.power(BYTE_SCALE, np.arange(LONG + 1))
        for edges, heads in grid.runs():
            step = weight[piece[edges]]
            if not in_logs:
                step = step * scale[grid.target[edges] - grid.source[edges], None]
            reach[grid.target[edges][heads]] = plus.reduceat(times(reach[grid.source[edges]], step), heads, axis=0)
        if in_logs:
            return reach[grid.last]
        return np.log(reach[grid.last]) - np.log(BYTE_SCALE) * (grid.last - grid.first)[:, None]


def words_of(text: str) -> list[str]:
    """The lower-cased words of a text, cut at white space."""
    return text.lower().split()


def train(labelled: DataFrame, vocabulary: Vocabulary, text: str = "text", language: str = "lang",
          per_language: int = PER_LANGUAGE) -> LanguageModel:
    """Fit piece probabilities on rows with a text and a language; other rows are left out.

    Repeated rows count as often as they occur. Without any such row the model
    knows no language.
    """
    rows = (labelled.select(F.col(f"`{text}`").alias("text"), F.col(f"`{language}`").alias("lang"))
            .where("text is not null and lang is not null"))
    totals = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not totals:
        return LanguageModel([], np.zeros((len(vocabulary.texts) + 1, 0)), vocabulary)
    share = F.create_map(*(F.lit(x) for k, n in totals.items() for x in (k, min(1.0, per_language / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts for w in words_of(t))
                ids, sizes = best_pieces([(SPACE + w).encode() for w in words], vocabulary)
                if len(ids):
                    sums = np.bincount(ids, np.repeat(list(words.values()), sizes))
                    used = np.flatnonzero(sums)
                    yield pd.DataFrame({"lang": lang, "piece": used, "n": sums[used].astype(np.int64)})

    counts = (chosen.mapInPandas(count, "lang string, piece int, n long")
              .groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(totals)
    table = np.zeros((len(vocabulary.texts) + 1, len(languages)))
    table[counts["piece"], [languages.index(x) for x in counts["lang"]]] = counts["n"]
    prior = np.append(np.exp(np.where(vocabulary.scores < 0, vocabulary.scores, -30)), 1e-9)[:, None]
    table += 1000 * prior  # unseen pieces keep a small share, the same in every language
    return LanguageModel(languages, table / table.sum(axis=0), vocabulary)


class Identifier:
    """Predicts languages with one model; remembers the scores of up to ``words_kept`` words."""

    def __init__(self, model: LanguageModel, words_kept: int = WORDS_KEPT):
        self.model, self.words_kept = model, words_kept
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(model.languages)))
        self.letters = np.empty(0)  # of words of letters alone, and a blank

    def _learn(self, words: list[list[str]]) -> None:
        if len(self.known) > self.words_kept:
            self.known, self.scores, self.letters = {}, self.scores[:0], self.letters[:0]
        new = list(set().union(*words) - self.known.keys())
        blocks = [self.model.word_scores(new[k : k + 16_000]) for k in range(0, len(new), 16_000)]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.scores = np.concatenate([self.scores, *blocks])
        letters = [len(w) + 1 if w.strip(PUNCTUATION).isalpha() else 0 for w in new]
        self.letters = np.concatenate([self.letters, letters])

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The language of each text, its probability among the learned ones, and whether the text fits it.

        It doesn't if random letters would more probably give its words.
        """
        fits = np.ones(len(texts), dtype=bool)
        if not self.model.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.array([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)
        words = [words_of(t or "") for t in texts]
        self._learn(words)
        names, sure = [], np.zeros(len(texts))
        for k, (text, own) in enumerate(zip(texts, words)):
            if not any(map(str.isalpha, text or "")):
                names.append(UNDETERMINED)
                fits[k] = False
                continue
            rows = np.fromiter(map(self.known.__getitem__, own), dtype=np.int64, count=len(own))
            total = self.scores[rows].sum(axis=0)
            best = int(total.argmax())
            names.append(self.model.languages[best])
            sure[k] = 1 / np.exp(total - total[best]).sum()
            letters = self.letters[rows]
            fits[k] = (self.scores[rows, best] - letters * RANDOM_LETTER)[letters > 0].sum() > -DOUBT
        return names, sure, fits


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", lang_pred: str = "lang_pred",
             score: str = "score", fits: str | None = None) -> DataFrame:
    """``docs`` with the predicted language of ``text`` and its probability.

    With ``fits`` a column of that name tells whether the text is likelier in that
    language than as random letters. Where no language was learned, all texts are
    ``und``, and those with letters fit.

    A text that is null or has no letter is ``und`` with score 0; ties go to the
    language that sorts first. Columns of ``docs`` named like the new ones are
    replaced. Repeated rows stay; an empty table gives an empty result.
    """
    added = {lang_pred: T.StringType(), score: T.DoubleType()} | ({fits: T.BooleanType()} if fits else {})
    kept = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        identifier = Identifier(model)
        for whole in batches:
            for batch in bounded(whole, kept.index(text)):
                names, sure, fit = identifier.predict(batch.column(kept.index(text)).to_pylist())
                found = [pa.array(names, pa.string()), pa.array(sure), pa.array(fit)]
                yield pa.RecordBatch.from_arrays([*batch.columns, *found[: len(added)]], names=[*kept, *added])

    fields = [docs.schema[c] for c in kept] + [T.StructField(c, t) for c, t in added.items()]
    return docs.select(*(F.col(f"`{c}`") for c in kept)).mapInArrow(run, T.StructType(fields))


def _held_out(doc_id: str = "doc_id") -> F.Column:
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def language_model(docs: DataFrame, model_file: str | None = None) -> LanguageModel:
    """A model of the languages of ``docs``, learned without the fifth of them held out for tests."""
    return train(docs.where(~_held_out()), Vocabulary.load(model_file or default_model()))


def document_languages(spark: SparkSession, tables_dir: str, model_file: str | None = None) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred, score."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_model(docs, model_file)
    return identify(docs.select("doc_id", _held_out().alias("held_out"), "text"), model).drop("text")
