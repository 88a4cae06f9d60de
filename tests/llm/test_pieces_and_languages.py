import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from sluice.llm import language_id
from sluice.llm.pieces import SPACE, UNKNOWN, Lattice, Vocabulary, best_pieces, default_model
from sluice.llm.sentencepiece_codec import Codec, encode


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(default_model())


def slow_best_score(text, vocabulary):
    """The score of the best segmentation, by trying every piece at every place."""
    pieces = {t: s for i, (t, s) in enumerate(zip(vocabulary.texts, vocabulary.scores))
              if t and vocabulary.byte_ids[t[0]] != i}
    data = text.encode()
    best = [0.0] + [-np.inf] * len(data)
    starts = [k for k in range(len(data)) if data[k] & 0xC0 != 0x80] + [len(data)]
    for k, after in zip(starts, starts[1:]):
        for end in range(k + 1, min(len(data), k + 48) + 1):
            if data[k:end] in pieces:
                best[end] = max(best[end], best[k] + pieces[data[k:end]])
        if data[k:after] not in pieces:
            best[after] = max(best[after], best[k] + vocabulary.scores.min() - 10)
    return best[-1]


@settings(max_examples=60, deadline=None)
@given(words=st.lists(st.text(min_size=1, max_size=12), min_size=1, max_size=5))
def test_segmentation_is_the_most_probable_one(vocabulary, words):
    strings = [SPACE + w.replace(SPACE, "").replace(" ", "") for w in words]
    ids, counts = best_pieces([s.encode() for s in strings], vocabulary)
    for string, own in zip(strings, np.split(ids, np.cumsum(counts)[:-1])):
        assert b"".join(vocabulary.texts[i] for i in own) == string.encode()
        if not np.isin(own, vocabulary.byte_ids).any():  # byte pieces have no score of their own
            total = sum(vocabulary.scores[i] for i in own)
            assert total == pytest.approx(slow_best_score(string, vocabulary))


@settings(max_examples=100, deadline=None)
@given(text=st.text(alphabet=st.characters(exclude_categories=["Cs"], exclude_characters=SPACE), max_size=60))
def test_codec_gives_texts_back(vocabulary, text):
    codec = Codec(vocabulary)
    (ids,) = codec.encode([text])
    assert codec.decode(ids) == text


def test_encode_keeps_rows_and_handles_odd_ones(spark, vocabulary):
    rows = [(1, "a  b\n日本 𓀀", 9), (2, None, 9), (3, "", 9), (3, "", 9), (4, "x" * 50_000 + " end", 9)]
    got = encode(spark.createDataFrame(rows, "doc_id long, text string, n_ids long"), vocabulary).collect()
    assert sorted((r.doc_id, r.n_ids > 0, r.decodes) for r in got) == [
        (1, True, True), (2, False, True), (3, False, True), (3, False, True), (4, True, True)]
    assert all(r.n_ids == len(r.ids) for r in got)
    assert encode(spark.createDataFrame([], "text string"), vocabulary).count() == 0


def test_forward_sums_over_all_segmentations(vocabulary):
    rng = np.random.default_rng(3)
    model = language_id.LanguageModel(["a", "b"], rng.random((len(vocabulary.texts) + 1, 2)) * 1e-3, vocabulary)
    words = ["then", "été", "a", "x" * 150]
    for word, got in zip(words, model.word_scores(words)):
        grid = Lattice.of([(SPACE + word).encode()], vocabulary.trie)
        reach = [np.full(2, -np.inf) for _ in range(grid.last[0] + 1)]
        reach[0] = np.zeros(2)
        for source, target, piece in sorted(zip(grid.source, grid.target, grid.piece)):
            weight = model.probability[-1 if piece == UNKNOWN else piece]
            reach[target] = np.logaddexp(reach[target], reach[source] + np.log(weight))
        assert got == pytest.approx(reach[-1])


def made_up_texts(n):
    """Short texts in two invented languages."""
    rng = random.Random(5)
    words = {"en": ["the", "of", "thing", "water", "house", "with"], "de": ["der", "und", "Wasser", "nicht", "Haus", "mit"]}
    return [(k, " ".join(rng.choices(words[lang], k=12)), lang) for k in range(n) for lang in [("en", "de")[k % 2]]]


def test_languages_are_learned_and_told_apart(spark, vocabulary):
    texts = made_up_texts(200)
    docs = spark.createDataFrame([*texts[:100], (900, None, "en"), (901, "unlabelled", None)], "id long, text string, lang string")
    model = language_id.train(docs, vocabulary)
    assert model.languages == ["de", "en"]
    odd = [(1000, None, None), (1001, "", None), (1002, "123 !?", None), (1003, "Ä", None)]
    tests = spark.createDataFrame([*texts[100:], *odd], "id long, text string, lang string")
    got = {r.id: r for r in language_id.identify(tests.withColumnRenamed("lang", "score"), model).collect()}
    assert all(got[k].lang_pred == lang and got[k].score > 0.9 for k, _, lang in texts[100:])
    assert [(got[k].lang_pred, got[k].score) for k in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].lang_pred in model.languages
    noise = [(1, "xq zzkq qqx vvw kkjq"), (2, "der Wasser und"), (3, "UN"), (4, "12 34"), (5, None)]  # made up
    found = language_id.identify(spark.createDataFrame(noise, "id long, text string"), model, fits="fits").collect()
    assert {r.id: r.fits for r in found} == {1: False, 2: True, 3: True, 4: False, 5: False}


def test_without_labels_no_language_is_known(spark, vocabulary):
    docs = spark.createDataFrame([(1, "words", None), (2, "12", None), (3, None, "en")], "id long, text string, lang string")
    for rows in (docs, docs.where("false")):
        found = language_id.identify(docs, language_id.train(rows, vocabulary), fits="fits").collect()
        assert {r.id: (r.lang_pred, r.score, r.fits) for r in found} == {
            1: ("und", 0.0, True), 2: ("und", 0.0, False), 3: ("und", 0.0, False)}


class UnigramModel:
    """Stands in for a model file with log probabilities."""

    pieces = [*(f"<0x{b:02X}>" for b in range(256)), "a", "b", "ab"]
    scores = [*[-20.0] * 256, -1.5, -2.25, -9.5]

    def __init__(self, model_file):
        pass

    def __len__(self):
        return len(self.pieces)

    def id_to_piece(self, i):
        return self.pieces[i]

    def get_score(self, i):
        return self.scores[i]

    def is_byte(self, i):
        return i < 256

    def is_control(self, i):
        return False

    is_unknown = is_control


def test_a_unigram_model_keeps_its_own_scores(monkeypatch):
    monkeypatch.setattr(sentencepiece, "SentencePieceProcessor", UnigramModel)
    vocabulary = Vocabulary.load("any")
    assert vocabulary.scores.tolist() == UnigramModel.scores
    assert best_pieces([b"ab"], vocabulary)[0].tolist() == [256, 257]  # the two letters are likelier than the pair


def test_held_out_accuracy(spark, small_tables):
    rows = language_id.document_languages(spark, small_tables).where("held_out")
    docs = spark.read.parquet(f"{small_tables}/documents.parquet").select("doc_id", "lang")
    right, n = rows.join(docs, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert n > 20 and right / n > 0.95
