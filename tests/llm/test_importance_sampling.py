import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from sluice.llm import importance_sampling


def slow_runs(text, longest):
    text = (text or "").translate({c: c + 32 for c in range(65, 91)})
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", text)
    return len(words), [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def slow_resample(docs, target, longest, buckets, least_words, percent):
    def counts(texts):
        return Counter(zlib.crc32(r.encode()) % buckets for t in texts for r in slow_runs(t, longest)[1])

    s, t = counts(d[1] for d in docs), counts(target)
    S, T = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (S + buckets) / ((s[b] + 1) * (T + buckets)))) for b in range(buckets)]
    rows = []
    for doc_id, text in docs:
        words, runs = slow_runs(text, longest)
        weight = sum(gain[zlib.crc32(r.encode()) % buckets] for r in runs) // max(len(runs), 1)
        h = int(hashlib.sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(runs), weight, score, None, words])
    drawn = sorted((r for r in rows if r[5] >= least_words), key=lambda r: (-r[3], r[0] is not None, r[0]))
    for place, row in enumerate(drawn[: len(drawn) * percent // 100], 1):
        row[4] = place
    return sorted((r[:5] for r in rows), key=str)


@pytest.mark.parametrize("longest,buckets,least_words,percent", [(1, 10000, 20, 10), (3, 50, 5, 40), (2, 1000, 0, 100)])
def test_draw_matches_plain_counting(spark, longest, buckets, least_words, percent):
    rng = random.Random(7)
    words = ["the", "The", "É1", "zoë", "x9", "\U0001f600", "--", "a_b", "\x7f"]
    lines = [" ".join(rng.choices(words, k=rng.choice([0, 1, 2, 12]))) for _ in range(30)]
    docs = [(k, rng.choice(["\n", "\r\n", "\n\n"]).join(rng.choices(lines, k=rng.choice([1, 4, 60])))) for k in range(150)]
    docs += [(150, None), (151, ""), (152, "\n\n"), (None, lines[0] + "\none two three"), (154, "word " * 20000), (0, docs[0][1])]
    target = [" ".join(rng.choices(words[:4], k=30)) for _ in range(5)] + [None, ""]
    df = spark.createDataFrame([(*d, "x", 5) for d in docs], "doc_id long, text string, weight string, id int")
    got = importance_sampling.resample(df, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest,
                                       buckets=buckets, least_words=least_words, percent=percent)
    assert sorted(map(list, got.collect()), key=str) == slow_resample(docs, target, longest, buckets, least_words, percent)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_sampling.resample(none, none).count() == 0
