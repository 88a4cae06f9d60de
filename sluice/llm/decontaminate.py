"""Finding passages of test sets in training texts.

All word triples of the test items are seeds: wherever a text holds one, the
item is laid over that place and aligned word by word (Smith-Waterman). A text
leaks an item if the best alignment matches ``SIMILARITY`` of the item's words,
so copies with changed, missing or added words are found too.

How many texts hold a triple is counted first. One that many texts hold calls
for an alignment only if another triple of the item stands at about the same
offset. A copy with a fifth of its words changed still has two such triples if
the item has ``PAIRED_WORDS`` words or more; for shorter ones a single triple
always does. One change can leave a five-word item without a triple, so any two
of its word pairs near each other are a seed too. Items of under ``SHARED_WORDS`` words are too short to align; a text
leaks them if it holds all their words in a row. In scripts without blanks
between words each character is a word. Texts are never moved: every task
holds the items and reads its own texts. Test sets larger than ``BLOCK_WORDS``
words are taken in blocks of that size, one reading of the texts for each.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import reduce
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from sluice.llm.sentencepiece_codec import bounded
from sluice.sources.tables import read_table

SHARED_WORDS = 5
PAIRED_WORDS = 7
SIMILARITY = 0.8
FREQUENT = 10, 1e-4  # a triple is frequent in more texts than this, and than this share of them, besides whole copies
BLOCK_WORDS = 500_000
BLANKED = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))  # ASCII marks end words
UNSPACED = ("\u0e00-\u109f\u1780-\u17ff\u1950-\u19ff\u1a20-\u1aaf\u1b00-\u1b7f\u3005-\u3007\u3040-\u30fa\u30fc-\u30ff"
            "\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\ua980-\ua9ff\uaa60-\uaadf\uf900-\ufaff\uff66-\uff9f"
            "\U0001b000-\U0001b16f\U00020000-\U0003ffff")  # South-East Asian scripts, kana, Han
WIDE_MARKS = "\u3000-\u3004\u3008-\u3020\u3030\u30fb\uff01-\uff0f\uff1a-\uff20\uff3b-\uff40\uff5b-\uff65"
TO_CUT = re.compile(f"[{UNSPACED}{WIDE_MARKS}]")
CUT = re.compile(f"([{UNSPACED}])|[{WIDE_MARKS}]")
UNIT = 1 << 20  # alignment scores count in these, matched words in ones
MATCH, CHANGE, GAP = 2 * UNIT + 1, -UNIT, UNIT


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, without punctuation of ASCII and of scripts without blanks."""
    text = text or ""
    if not text.isascii() and TO_CUT.search(text):
        text = CUT.sub(r" \1 ", text)
    return text.lower().encode().translate(BLANKED).split()


def runs(numbers: np.ndarray, length: int = 3) -> np.ndarray:
    """The key of each ``length`` (up to 3) words in a row, -1 where one of them is in no test item (number 0)."""
    parts = [numbers[k : max(0, len(numbers) - length + 1) + k] for k in range(length)]
    return np.where(np.all([p > 0 for p in parts], axis=0), reduce(lambda key, p: key << 21 | p, parts), -1)


def between(first: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``first[i], first[i] + 1, ...``, ``counts[i]`` of them, for every i in a row."""
    return np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())


def holders(keys: np.ndarray, wanted: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where in the sorted ``keys`` each of the ``wanted`` stands, and its place, once for every time it is there."""
    low = np.searchsorted(keys, wanted)
    counts = np.searchsorted(keys, wanted, "right") - low
    return between(low, counts), np.repeat(places, counts)


@dataclass
class Items:
    """Test items as word numbers, and where their triples stand: sorted keys with item and place."""

    ids: list
    words: list[np.ndarray]
    numbers: dict[bytes, int]
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    alone: np.ndarray  # whether the triple is a seed without another one near it
    pairs: tuple[np.ndarray, np.ndarray, np.ndarray]  # word pairs of the shortest items to align: sorted keys, item, place
    short: list[tuple[int, np.ndarray, np.ndarray]]  # of each small length: the items' first words as sorted keys; items

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Items:
        """Items are known by their position, so that ids may repeat; those without words are in no text."""
        split = [words_of(t) for t in texts]
        numbers = {w: k for k, w in enumerate(sorted(set().union(*split)), 1)}
        words = [np.array([numbers[w] for w in own], dtype=np.int64) for own in split]
        found = [runs(w if len(w) >= SHARED_WORDS else w[:0]) for w in words]
        sizes = np.array([len(k) for k in found], dtype=np.int64)
        keys = np.concatenate([np.empty(0, np.int64), *found])
        order = np.argsort(keys, kind="stable")
        least = np.array([i for i, w in enumerate(words) if len(w) == SHARED_WORDS], dtype=np.int64)
        twos = np.concatenate([np.empty(0, np.int64), *(runs(words[i], 2) for i in least)])
        by_key = np.argsort(twos, kind="stable")
        pairs = (twos[by_key], np.repeat(least, SHARED_WORDS - 1)[by_key],
                 np.tile(np.arange(SHARED_WORDS - 1), len(least))[by_key])
        short = []
        for length in range(1, SHARED_WORDS):
            if own := [i for i, w in enumerate(words) if len(w) == length]:
                first = np.array([runs(words[i][:3], min(length, 3))[0] for i in own])
                short.append((length, np.sort(first), np.array(own)[np.argsort(first, kind="stable")]))
        return cls(ids, words, numbers, keys[order], np.repeat(np.arange(len(words)), sizes)[order],
                   between(np.zeros(len(sizes), np.int64), sizes)[order], np.ones(len(keys), dtype=bool), pairs, short)

    def read(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The texts' word numbers in a row, a 0 after each text; where each text begins; all triples."""
        words, begins = [], [0]
        for text in texts:
            words += words_of(text)
            words.append(b"")
            begins.append(len(words))
        numbers = np.fromiter(map(self.numbers.get, words, repeat(0)), dtype=np.int64, count=len(words))
        return numbers, np.array(begins), runs(numbers)

    def seeds(self, frequent: np.ndarray) -> Items:
        """These items, where triples that are ``frequent`` need another one near them if the item is long enough."""
        short = np.array([len(w) < PAIRED_WORDS for w in self.words], dtype=bool)
        return replace(self, alone=~frequent | short[self.item])

    def leaks(self, texts: list[str | None]) -> pd.DataFrame:
        """``row`` of the text, ``item`` and ``similarity`` for every text and item that leaks into it."""
        numbers, begins, keys = self.read(texts)
        places = np.flatnonzero(keys >= 0)
        entry, at = holders(self.keys, keys[places], places)
        pair_at, pair_item, pair_place = self._pairs(numbers)
        at, item = np.append(at, pair_at), np.append(self.item[entry], pair_item)
        lengths = np.array([len(w) for w in self.words], dtype=np.int64)[item]
        spots = pd.DataFrame({"row": np.searchsorted(begins, at, "right") - 1, "item": item,
                              "start": at - np.append(self.place[entry], pair_place), "length": lengths})
        spots = spots[self._called_for(spots, np.append(self.alone[entry], np.zeros(len(pair_at), dtype=bool)))]
        spots["near"] = spots["start"] // spots["length"]
        spots = spots.groupby(["row", "item", "near", "length"], as_index=False)["start"].agg(["min", "max"])
        spare = spots["length"] // 3 + 1
        first = np.maximum(spots["min"] - spare, begins[spots["row"]]).to_numpy()
        last = np.minimum(spots["max"] + spots["length"] + spare, begins[spots["row"] + 1] - 1).to_numpy()
        matched = np.zeros(len(spots))
        order = np.argsort(spots["length"].to_numpy(), kind="stable")
        while len(order):
            most = int(spots["length"].iloc[order[-1]])  # the longest item left sets how many fit into memory
            part, order = order[-max(1, 200_000 // most) :], order[: -max(1, 200_000 // most)]
            matched[part] = self._matched(numbers, spots["item"].to_numpy()[part], first[part], last[part])
        spots["similarity"] = matched / spots["length"]
        best = spots.groupby(["row", "item"], as_index=False)["similarity"].max()
        return pd.concat([best[best["similarity"] >= SIMILARITY], *self._whole(numbers, begins)])

    def _pairs(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where word pairs of the items too short for sure triples stand: place in the texts, item, place in it."""
        keys, items, place = self.pairs
        if not len(keys):
            return keys, items, place
        found = runs(numbers, 2)
        places = np.flatnonzero(found >= 0)
        entry, at = holders(keys, found[places], places)
        return at, items[entry], place[entry]

    def _whole(self, numbers: np.ndarray, begins: np.ndarray) -> Iterator[pd.DataFrame]:
        """The short items whose words stand in a row in a text, by length."""
        last = np.array([w[-1] if len(w) else 0 for w in self.words])
        for length, first, items in self.short:
            keys = runs(numbers, min(length, 3))
            places = np.flatnonzero(keys >= 0)
            entry, at = holders(first, keys[places], places)
            same = numbers[at + length - 1] == last[items[entry]]
            row = np.searchsorted(begins, at[same], "right") - 1
            yield pd.DataFrame({"row": row, "item": items[entry[same]], "similarity": 1.0}).drop_duplicates()

    @staticmethod
    def _called_for(spots: pd.DataFrame, alone: np.ndarray) -> np.ndarray:
        """Which spots are seeds: those ``alone``, and those with another one of the item within its length."""
        order = np.lexsort((spots["start"], spots["item"], spots["row"]))
        row, item, start, length = (spots[c].to_numpy()[order] for c in ("row", "item", "start", "length"))
        close = (row[1:] == row[:-1]) & (item[1:] == item[:-1]) & (start[1:] - start[:-1] <= length[1:])
        called = alone.copy()
        called[order[1:][close]] = called[order[:-1][close]] = True
        return called

    def _matched(self, numbers: np.ndarray, items: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """How many words of each item its best local alignment with ``numbers[first:last]`` matches."""
        places = first[:, None] + np.arange((last - first).max())
        text = np.where(places < last[:, None], numbers[np.minimum(places, len(numbers) - 1)], 0)
        item = np.full((len(items), max(len(self.words[i]) for i in items)), -1, dtype=np.int64)
        for row, i in enumerate(items):
            item[row, : len(self.words[i])] = self.words[i]
        slope = GAP * np.arange(text.shape[1])
        score = np.zeros((len(items), text.shape[1] + 1), dtype=np.int64)
        best = np.zeros(len(items), dtype=np.int64)
        for k in range(item.shape[1]):
            step = np.where(text == item[:, k, None], MATCH, CHANGE)
            now = np.maximum(np.maximum(score[:, :-1] + step, score[:, 1:] - GAP), 0)
            score[:, 1:] = np.maximum.accumulate(now + slope, axis=1) - slope
            best = np.maximum(best, score.max(axis=1))
        return best % UNIT


def _blocks(items: DataFrame) -> Iterator[DataFrame]:
    """The items in parts of about ``BLOCK_WORDS`` words, so that one part fits into a task."""
    single = F.regexp_count("text", F.lit(f"[{UNSPACED}]"))
    size = items.agg(F.sum(F.length("text") + 4 * single)).first()[0] or 0
    n = max(1, -(-size // (5 * BLOCK_WORDS)))
    for k in range(n):
        yield items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k)


def _seeded(docs: DataFrame, text: str, block: DataFrame) -> Items:
    rows = block.collect()
    items = Items.of([r["item_id"] for r in rows], [r["text"] for r in rows])
    keys = np.unique(items.keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(keys) + 1, dtype=np.int64)  # the last one counts the texts
        for whole in batches:
            for batch in bounded(whole, 0):
                _, begins, found = items.read(batch.column(0).to_pylist())
                at = np.flatnonzero(found >= 0)
                at = at[np.isin(found[at], keys)]
                row = np.searchsorted(begins, at, "right")
                once = np.unique(row * len(keys) + np.searchsorted(keys, found[at])) % max(1, len(keys))
                total += np.bincount(once, minlength=len(total))
                total[-1] += batch.num_rows
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["key", "n"])

    found = (docs.select(F.col(f"`{text}`")).mapInArrow(count, "key long, n long")
             .groupBy("key").agg(F.sum("n").alias("n")).collect())
    frequency = np.zeros(len(keys) + 1, dtype=np.int64)
    for r in found:
        frequency[r["key"]] = r["n"]
    least, share = FREQUENT
    texts_with = frequency[np.searchsorted(keys, items.keys)]
    copies = np.full(len(items.words), np.iinfo(np.int64).max)  # as many texts as hold an item's rarest triple may hold it whole
    np.minimum.at(copies, items.item, texts_with)
    return items.seeds(texts_with - copies[items.item] > max(least, share * frequency[-1]))


def _items(benchmark: DataFrame, item_id: str, item_text: str) -> DataFrame:
    return benchmark.select(F.col(f"`{item_id}`").alias("item_id"), F.col(f"`{item_text}`").alias("text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, doc_id: str = "doc_id", text: str = "text",
               item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id``, ``item_id`` and ``similarity`` for every test item that a text holds.

    Null and empty texts hold nothing and leak nothing. Items that share an id,
    or have none, and repeated rows of ``docs`` are reported each. Without rows
    on either side the result is empty.
    """
    own = docs.schema[doc_id].dataType.simpleString()
    theirs = benchmark.schema[item_id].dataType.simpleString()
    item_type = to_arrow_type(benchmark.schema[item_id].dataType)

    def scan(items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in bounded(whole, 1):
                    found = items.leaks(batch.column(1).to_pylist())
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(found["row"])),
                         pa.array([items.ids[i] for i in found["item"]], item_type),
                         pa.array(found["similarity"], pa.float64())], names=["doc_id", "item_id", "similarity"])

        return (docs.select(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
                .mapInArrow(run, f"doc_id {own}, item_id {theirs}, similarity double"))

    return reduce(DataFrame.union, (scan(_seeded(docs, text, b)) for b in _blocks(_items(benchmark, item_id, item_text))))


def without_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", item_id: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text leaks no test item, all their columns unchanged."""
    at = docs.columns.index(text)

    def keep(rows: DataFrame, items: Items) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for whole in batches:
                for batch in bounded(whole, at):
                    clean = np.ones(batch.num_rows, dtype=bool)
                    clean[items.leaks(batch.column(at).to_pylist())["row"]] = False
                    yield batch.filter(pa.array(clean))

        return rows.mapInArrow(run, docs.schema)

    return reduce(keep, (_seeded(docs, text, b) for b in _blocks(_items(benchmark, item_id, item_text))), docs)


def leaked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_leaks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
