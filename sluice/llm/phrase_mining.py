"""Finding phrases: words that stand together more often than chance.

Every phrase is counted over all texts of its language, by prefix-free parsing:

1. Texts are cut into chunks where their own characters say so, so that equal
   passages give equal chunks. Neighbouring chunks overlap by one word less than
   the longest phrase has.
2. Equal chunks become one, with the number of times it occurs. Copied
   documents and repeated passages are counted once from here on.
3. The phrases inside each distinct chunk count as often as the chunk occurs. A
   phrase belongs to the chunk that it starts in, before the overlap, so none is
   counted twice.

Most phrases are rare. A first pass over the chunks adds up word pairs in a table
of ``2 ** FILTER_BITS`` counters; a second one only counts phrases all of whose
pairs have a counter that reached the limit. Pairs that share a counter let some
rare phrases through, never a frequent one out, and the counts themselves are
exact. Corpora of many billion words fill the table: results stay the same, but
more rows are shuffled unless it is made larger.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.scratch import stored
from sluice.session import ensure_checkpoint_dir
from sluice.sources.tables import read_table

LONGEST = 3  # words
LEAST = 10  # occurrences
COVERED = 50  # percent of a phrase's occurrences inside one longer phrase that make it redundant
TOP = 2000
FILTER_BITS = 26
CHUNK_WORDS = 64  # words to a chunk, on average
MOST_CHUNK_WORDS = 1024  # where the text gives no reason to cut
BLOCK_BYTES = 8_000_000  # text counted at a time
SALTS = 64

END = b"."  # stands for every mark that ends a piece of text
ENDS = bytes(ord(END) if chr(b) in ".,;:!?\n\v\f\r" else b for b in range(256))
MIX = [np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _chunks(text: bytes, overlap: int) -> Iterator[bytes]:
    """The overlapping chunks of a text, its words and ends separated by single blanks."""
    words = text.lower().translate(ENDS).replace(END, b" . ").split()
    if not words:
        return
    line = np.frombuffer(b" ".join(words + [END] * overlap), np.uint8)
    blanks = np.flatnonzero(line == ord(" "))
    starts = np.concatenate([[0], blanks + 1])
    inner = blanks[: len(words) - 1]
    mix = np.zeros(len(inner), np.uint32)
    for step in (-3, -2, -1, 1, 2, 3):  # the characters around a blank decide whether the text is cut there
        mix = mix * np.uint32(0x01000193) + line[np.clip(inner + step, 0, len(line) - 1)]
    cuts = [0, *(np.flatnonzero((mix * np.uint32(0x9E3779B1) >> np.uint32(12)) % CHUNK_WORDS == 0) + 1).tolist(), len(words)]
    stops = np.concatenate([blanks, [len(line)]])
    line = line.tobytes()
    for a, b in zip(cuts, cuts[1:]):
        for c in range(a, b, MOST_CHUNK_WORDS):
            yield line[starts[c] : stops[min(c + MOST_CHUNK_WORDS, b) + overlap - 1]]


class _Counted:
    """Words of some chunks of one language, numbered, with the places where phrases may start."""

    def __init__(self, lang: str, chunks: list[bytes], times: list[int], overlap: int):
        self.lang = lang
        self.words = b" ".join(chunks).split(b" ")
        numbers = defaultdict(count().__next__)
        self.ids = np.fromiter(map(numbers.__getitem__, self.words), np.int64, len(self.words))
        self.hashes = np.fromiter(map(zlib.crc32, numbers), np.uint64, len(numbers))
        self.distinct = len(numbers)
        sizes = np.fromiter((c.count(b" ") + 1 for c in chunks), np.int64, len(chunks))
        self.times = np.repeat(np.array(times, np.int64), sizes)
        self.is_word = self.ids != numbers[END]
        own = self.is_word.copy()
        for k in range(1, overlap + 1):
            own[np.cumsum(sizes) - k] = False
        self.starts = np.flatnonzero(own)

    def longer(self, starts: np.ndarray, words: int) -> np.ndarray:
        """Those of ``starts`` where one more word follows ``words`` words."""
        return starts[self.is_word[starts + words]]

    def counters(self, starts: np.ndarray, bits: int) -> np.ndarray:
        """The counter of the word pair at each place."""
        a, b = self.hashes[self.ids[starts]], self.hashes[self.ids[starts + 1]]
        mixed = (a * MIX[0] + np.uint64(zlib.crc32(self.lang.encode()))) * MIX[1] + b
        return ((mixed ^ mixed >> np.uint64(29)) * MIX[2] >> np.uint64(64 - bits)).astype(np.int64)


def _totals(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each distinct key: where it stands first once sorted, its sum of ``times``; and the sorting order."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[: len(keys)])
    return order, first, np.add.reduceat(times[order], first) if len(keys) else times


def _blocks(batches: Iterator[pa.RecordBatch], overlap: int) -> Iterator[_Counted]:
    """The chunks of a task by language, ``BLOCK_BYTES`` or so at a time."""
    held, size = defaultdict(lambda: ([], [])), 0
    for batch in batches:
        for lang, chunk, times in zip(*(c.to_pylist() for c in (batch["lang"], batch["chunk"].cast(pa.binary()), batch["times"]))):
            held[lang][0].append(chunk)
            held[lang][1].append(times)
            size += len(chunk)
            if size > BLOCK_BYTES:
                yield from (_Counted(lang, *rows, overlap) for lang, rows in held.items())
                held.clear()
                size = 0
    yield from (_Counted(lang, *rows, overlap) for lang, rows in held.items())


def _frequent_pairs(chunks: DataFrame, overlap: int, least: int, bits: int) -> np.ndarray:
    """One bit for each counter of word pairs: whether it reached ``least``."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, overlap):
            starts = block.longer(block.starts, 1)
            keys = block.counters(starts, bits)
            order, first, times = _totals(keys, block.times[starts])
            yield pa.RecordBatch.from_arrays([pa.array(keys[order][first]), pa.array(times)], ["counter", "times"])

    frequent = (chunks.mapInArrow(pairs, "counter long, times long").groupBy("counter").agg(F.sum("times").alias("times"))
                .filter(F.col("times") >= least).select((F.col("counter") + 1).alias("bit")))
    pages = frequent.groupBy(F.bitmap_bucket_number("bit").alias("page")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits"))
    table = np.zeros(max(1 << bits - 3, 4096), np.uint8)
    for page, held in pages.collect():  # 2 ** bits bits at most
        table[(page - 1) * 4096 : page * 4096] = np.frombuffer(held, np.uint8)
    return table


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST,
                  filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang``, ``phrase``, ``times`` of every phrase of 1 to ``longest`` words that occurs ``least`` times or more.

    Letters A-Z count as a-z. The phrase '' has the number of all words of the language.
    """
    overlap = longest - 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, chunks, size = [], [], 0
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                for chunk in _chunks(text, overlap):
                    langs.append(lang)
                    chunks.append(chunk)
                    size += len(chunk)
                    if size > BLOCK_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.string())], ["lang", "chunk"])
                        langs, chunks, size = [], [], 0
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(chunks, pa.string())], ["lang", "chunk"])

    texts = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.col(text).alias("text")).filter("text IS NOT NULL")
    distinct = texts.mapInArrow(cut, "lang string, chunk string").groupBy("lang", "chunk").agg(F.count("*").alias("times"))
    with stored(distinct, "phrase_chunks") as chunks:
        sc = docs.sparkSession.sparkContext
        pairs = sc.broadcast(_frequent_pairs(chunks, overlap, least, filter_bits))

        def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _blocks(batches, overlap):
                starts, groups = block.starts, block.ids[block.starts]
                found, totals = [b""], [np.array([block.times[starts].sum()])]
                frequent = np.zeros(len(block.ids), bool)
                for words in range(1, longest + 1):
                    order, first, times = _totals(groups, block.times[starts])
                    found += [b" ".join(block.words[s : s + words]) for s in starts[order[first]].tolist()]
                    totals.append(times)
                    numbers = np.zeros(len(starts), np.int64)  # a small number for each phrase, to build the next longer on
                    numbers[first[1:]] = 1
                    groups = np.empty(len(starts), np.int64)
                    groups[order] = np.cumsum(numbers)
                    if words == 1:
                        pair = block.longer(np.flatnonzero(block.is_word[:-1]), 1)
                        at = block.counters(pair, filter_bits)
                        frequent[pair] = pairs.value[at >> 3] >> (at & 7).astype(np.uint8) & 1
                    if words < longest:
                        keep = frequent[starts + words - 1]
                        starts, groups = starts[keep], groups[keep]
                        groups = groups * block.distinct + block.ids[starts + words]
                yield pa.RecordBatch.from_arrays([pa.array([block.lang] * len(found)), pa.array(found, pa.string()),
                                                  pa.array(np.concatenate(totals))], ["lang", "phrase", "times"])

        counts = chunks.mapInArrow(phrases, "lang string, phrase string, times long").groupBy("lang", "phrase").agg(
            F.sum("times").alias("times")).filter((F.col("times") >= least) | (F.col("phrase") == ""))
        ensure_checkpoint_dir(docs.sparkSession)
        return counts.checkpoint()


def collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = LONGEST, least: int = LEAST,
                 covered: int = COVERED, top: int = TOP, filter_bits: int = FILTER_BITS) -> DataFrame:
    """The ``top`` phrases of each language whose words belong together most.

    A phrase of ``a`` occurrences scores ``a * a / (l * r)`` millionths, where ``l``
    and ``r`` count the two parts of its weakest cut. Phrases that mostly occur
    within one longer phrase are left out. Null texts have no words, and a null
    language is 'und'. Repeated rows count each time; other columns are not read.
    """
    counts = phrase_counts(docs, text, lang, longest, least, filter_bits)
    words = F.split("phrase", " ", -1)
    phrases = counts.select("lang", "phrase", F.col("times").alias("a"), words.alias("words")).filter(F.size("words") > 1)

    def part(start, size) -> F.Column:
        return F.array_join(F.slice("words", start, size), " ")

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
        part(F.col("k") + 1, F.size("words") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("times").alias(name)), ["lang", side])
    exact = {c: f"CAST({c} AS DECIMAL(15,0))" for c in "alr"}  # products have up to 38 digits
    score = F.expr(f"({exact['a']} * {exact['a']} * 1000000BD) DIV ({exact['l']} * {exact['r']})")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")).select(
        "lang", "phrase", "a", "cut.*")

    # Each phrase within a longer one, with the most frequent of those.
    sizes = F.when(F.size("words") > 2, F.sequence(F.lit(2), F.size("words") - 1))
    within = phrases.select("lang", "a", "words", F.explode(sizes).alias("size")).select(
        "lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("start"))
    longer = within.groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(longer, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered))

    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("phrase"), F.lit(SALTS))).orderBy(*best)
    first = kept.withColumn("rank", F.row_number().over(salted)).filter(F.col("rank") <= top)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    totals = counts.filter("phrase = ''").select("lang", F.col("times").alias("n"))
    return ranked.filter(F.col("rank") <= top).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The best phrases of each language in ``documents``."""
    return collocations(read_table(spark, tables, "documents"))
