import random
import tracemalloc

import numpy as np
import pyarrow as pa

from sluice.llm import decontaminate


def slow_cut(rows, length):
    """What stays of each text, comparing every string of ``length`` bytes with all earlier documents."""
    seen, out = {}, []
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if seen.setdefault(data[k : k + length], doc_id) < doc_id:
                gone[k : k + length] = b"\1" * length
        spans = sum(1 for k in range(len(gone)) if gone[k] and not (k and gone[k - 1]))
        out.append((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


ITEM = "the quick brown fox jumps over the lazy dog while seven wizards quietly boil their evening tea in copper kettles"


def leaking_texts():
    words = ITEM.split()
    changed = [("other" if k % 7 == 3 else w) for k, w in enumerate(words)]
    added = [x for k, w in enumerate(words) for x in ((w, "really") if k % 6 == 5 else (w,))]
    return {
        0: f"before {ITEM.upper()}! after", 1: " ".join(changed), 2: "filler " * 3000 + " ".join(added),
        3: " ".join(words[:9]), 4: " ".join(sorted(words)), 5: None, 6: "", 7: "the lazy dog", 8: f"{ITEM} {ITEM}",
        9: "\n".join(words[:-3]),
    }


def test_copies_elsewhere_do_not_hide_a_leak(spark):
    """An edited copy with one unbroken triple is found, whether or not others copy the item whole."""
    words = ITEM.split()
    edited = " ".join(w + " so" if k > 2 and k % 2 == 0 else w for k, w in enumerate(words))
    items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    for copies in (0, 30):
        docs = spark.createDataFrame([(0, edited), *((k, ITEM) for k in range(1, copies + 1))], "doc_id long, text string")
        assert {r.doc_id for r in decontaminate.find_leaks(docs, items).collect()} == set(range(copies + 1))


def test_leaks_survive_edits(spark):
    texts = leaking_texts()
    docs = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], "doc_id long, text string, item_id string")
    items = spark.createDataFrame([(1, ITEM), (2, "too short"), (3, None), (4, "words that no text has in this order")],
                                  "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, items).collect()}
    assert set(got) == {(k, 1) for k in (0, 1, 2, 8, 9)}
    assert got[0, 1] == got[2, 1] == 1 and 0.8 <= got[1, 1] < 1
    kept = decontaminate.without_leaks(docs, items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6, 7] and kept.columns == docs.columns
    assert decontaminate.find_leaks(docs, items.where("false")).count() == 0
    assert decontaminate.find_leaks(docs.where("false"), items).count() == 0


def test_leaks_survive_edits_after_every_four_words(spark):
    words = ITEM.split()
    added = " ".join(x for k, w in enumerate(words) for x in ((w, "really") if k % 4 == 3 else (w,)))
    changed = " ".join("other" if k % 5 == 4 else w for k, w in enumerate(words))
    for copies in (0, 1, 30):
        texts = [added, changed, *[ITEM] * copies]
        docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        items = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
        got = {r.doc_id: r.similarity for r in decontaminate.find_leaks(docs, items).collect()}
        assert set(got) == set(range(len(texts))) and got[0] == 1 and 0.8 <= got[1] < 1


def test_short_unspaced_and_same_id_items_are_found(spark):
    texts = [f"So: {ITEM}.", "They asked: who wrote Hamlet? Nobody knew.", "who wrote about Hamlet", "他说，今天天气很好，我们去公园散步吧。然后走了",
             "今天天气不好", "made-up words of another item stand here in full", "what is the largest desert", "Hamlet who wrote"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame(
        [(0, ITEM), (0, "Who wrote Hamlet?"), (None, "今天天气很好,我们去公园散步吧!"), (None, "made-up words of another item stand here"),
         (0, "is the largest desert"), (1, "the largest desert is"), (2, "?!"), (3, "nobody"), (4, "of another")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, items).collect()
    assert sorted((r.doc_id, -1 if r.item_id is None else r.item_id) for r in found) == [
        (0, 0), (1, 0), (1, 3), (3, -1), (5, -1), (5, 4), (6, 0)]
    assert sorted(r.doc_id for r in decontaminate.without_leaks(docs, items).collect()) == [2, 4, 7]


def test_five_word_items_survive_one_change(spark):
    item = "rivers carve very deep canyons"
    texts = [f"Some {item}", "rivers carve quite deep canyons, they say", "where rivers carve deep canyons", "Rivers carve",
             "deep canyons", "rivers carve two very wide deep canyons", "rivers slowly carve very deep canyons",
             "canyons deep very carve rivers", "rivers carve very", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, "very very very very very")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r.similarity for r in decontaminate.find_leaks(docs, items).collect()}
    assert got == {(0, 1): 1, (1, 1): 0.8, (2, 1): 0.8, (5, 1): 1, (6, 1): 1}


def test_blocks_of_items_find_the_same(spark, small_tables, monkeypatch):
    whole = decontaminate.leaked_documents(spark, small_tables).collect()
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", 300)
    assert sorted(decontaminate.leaked_documents(spark, small_tables).collect()) == sorted(whole) != []
