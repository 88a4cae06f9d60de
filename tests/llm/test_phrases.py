import random
import re
from collections import Counter, defaultdict

from sluice.llm import phrase_mining


def slow_collocations(rows, longest, least, covered, top):
    counts = defaultdict(Counter)
    for lang, text in rows:
        text = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = [w for w in re.split("[ \t]+", piece) if w]
            counts["und" if lang is None else lang][()] += len(words)
            for n in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(len(q) > len(p) and 100 * b >= covered * a and any(q[i : i + len(p)] == p for i in range(len(q)))
                   for q, b in f.items() if b >= least):
                continue
            score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i, p.decode(), -a, l, r, f[()], -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def texts(rng):
    words = ["of", "the", "New", "york", "city", "É", " ", "naïve", "\U0001f600", "x", "\x1f", "a" * 50]
    marks = [" "] * 12 + ["  ", "\t", ". ", ",", "\r\n", ";x:", "!?"]
    made = ["".join(rng.choice(words) + rng.choice(marks) for _ in range(rng.choice([3, 40, 3000]))) for _ in range(40)]
    return made + [made[1]] * 20 + [None, "", " .,", "word", "same " * 5000, "New York City " * 30]


def test_phrases_match_plain_counting(spark):
    rng = random.Random(5)
    rows = [(rng.choice(["en", "fr", None, ""]), t) for t in texts(rng)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, times long")
    for longest, least, covered, top in [(3, 10, 50, 2000), (4, 3, 80, 7), (2, 10, 50, 5)]:
        got = phrase_mining.collocations(docs, longest=longest, least=least, covered=covered, top=top, filter_bits=18)
        assert sorted(map(tuple, got.collect())) == slow_collocations(rows, longest, least, covered, top)
    assert phrase_mining.collocations(docs.limit(0)).count() == 0


def test_full_filter_and_huge_counts_change_nothing(spark):
    docs = spark.createDataFrame([("en", "a b c d " * 50), ("en", "b c, a b")], "lang string, text string")
    few, many = (sorted(map(tuple, phrase_mining.collocations(docs, filter_bits=bits).collect())) for bits in (15, 26))
    assert few == many != []


def test_equal_passages_give_equal_chunks():
    rng = random.Random(3)
    passage = " ".join(f"w{rng.randrange(900)}" for _ in range(2000)).encode()
    a, b = (set(phrase_mining._chunks(head + passage, 2)) for head in (b"one start ", b"quite another beginning, "))
    assert len(a & b) > 0.8 * len(a)
