import random

import numpy as np
import xxhash

from sluice.llm import embedding_dedup, simhash
from sluice.operators.components import connected_components


def groups(ids, linked):
    """The smallest id that links reach from each id; ``linked(i, j)`` by position."""
    group = list(ids)
    changed = True
    while changed:
        changed = False
        for i in range(len(ids)):
            for j in range(len(ids)):
                if linked(i, j) and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


def slow_fingerprint(text):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\r\x0b\x0c":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_match_all_pairs(spark):
    rng = random.Random(1)
    words = [f"w{k}É" for k in range(50)]
    base = [" ".join(rng.choices(words, k=80)) for _ in range(15)]
    texts = base + [t.replace("w1É", "W1É") for t in base] + [t + " tail" for t in base] + [
        None, "", " \t\n", "one", "ONE", "no\u00a0break\x1funit", "a b c d", "a b c d e"]
    rows = list(enumerate(texts)) + [(0, base[0])]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, fingerprint string")
    got = sorted(simhash.near_duplicates(docs).collect())
    codes = [slow_fingerprint(t) for t in texts]
    want = groups(range(len(texts)), lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    assert got == sorted((k, f"{codes[k]:016x}", want[k]) for k, _ in rows)
    assert simhash.near_duplicates(docs.where("false")).count() == 0


def test_tiles_find_every_link(spark):
    """Fingerprints in many small tiles, with neighbours exactly at the radius and one beyond."""
    rng = random.Random(2)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for code in list(codes)[:30]:
        codes.add(code ^ sum(1 << b for b in rng.sample(range(64), rng.choice((1, 4, 5)))))
    codes = sorted(codes)
    signed = [int(np.uint64(c).view(np.int64)) for c in codes]
    found = connected_components(simhash.links(spark.createDataFrame([(c,) for c in signed], "c long"), tile=5))
    got = dict(found.collect())
    want = groups(signed, lambda i, j: (codes[i] ^ codes[j]).bit_count() <= 4)
    assert [got.get(c, c) for c in signed] == want


def test_embedding_links_match_all_pairs(spark):
    rng = np.random.default_rng(4)
    base = rng.normal(size=(25, 16))
    near = base[:12] + rng.normal(size=(12, 16)) * 0.08
    vectors = [v.astype(np.float32).tolist() for v in (*base, *near, *base[:3], *(base[:3] * 7))]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] + [1.0] * 15, [1.0, 0.0]]
    rows = list(enumerate(vectors + odd))
    frame = spark.createDataFrame([(k, v, 1) for k, v in rows], "vec_id long, embedding array<float>, n long")
    exact = np.array(vectors, dtype=np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    linked = exact @ exact.T >= 0.95
    want = groups(range(len(vectors)), lambda i, j: linked[i, j])
    expected = [(k, int(linked[k].sum()) - 1, want[k], want[k] == k) for k in range(len(vectors))]
    expected += [(k, 0, k, True) for k in range(len(vectors), len(rows))]
    assert sorted(embedding_dedup.near_duplicates(frame).collect()) == expected
    assert embedding_dedup.near_duplicates(frame.where("false")).count() == 0


def test_embedding_tiles_add_up(spark):
    rng = np.random.default_rng(6)
    vectors = np.repeat(rng.normal(size=(8, 12)), 6, axis=0) + rng.normal(size=(48, 12)) * 0.05
    frame = spark.createDataFrame([(k, 1, 12, v.tolist()) for k, v in enumerate(vectors)],
                                  "id long, n long, size int, vector array<double>")
    exact = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    degrees = (exact @ exact.T >= 0.95).sum(axis=1) - 1
    got = embedding_dedup.links(frame, tile=7).groupBy("id").sum("n_links").collect()
    assert dict(got) == {k: int(n) for k, n in enumerate(degrees) if n}


def test_codes_keep_pairs_at_the_threshold():
    """Pairs with a cosine of exactly 0.95 in few and many dimensions, and pairs at random."""
    rng = np.random.default_rng(8)
    most = embedding_dedup.most_differing_bits(0.95)
    for size in (2, 3, 64, 100, 700):
        a = embedding_dedup.unit(rng.normal(size=(4000, size)))
        aside = rng.normal(size=a.shape)
        aside = embedding_dedup.unit(aside - (aside * a).sum(axis=1, keepdims=True) * a)
        near = 0.95 * a + np.sqrt(1 - 0.95**2) * aside
        (codes, factors), (others, _) = embedding_dedup.encode(a), embedding_dedup.encode(near)
        assert np.bitwise_count(codes ^ others).sum(axis=1).max() <= most
        assert (factors > 0).all() and (factors <= 1 + 1e-5).all()
        if size >= 64:
            assert np.bitwise_count(codes ^ np.roll(codes, 1, axis=0)).sum(axis=1).min() > most
