"""Classifiers by held-out accuracy, embeddings against brute force; the texts are made up for the tests."""

import os
import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthgrid.llm import embeddings, language, quality, toxicity
from hearthgrid.llm.text import held_out

PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
WORDS = {"en": "the house was built by people who know that every winter brings snow and wind".split(),
         "de": "das haus wurde von leuten gebaut die wissen dass jeder winter schnee und wind bringt".split()}
ODD = [(1000, None), (1001, ""), (1002, "12 ² --"), (None, "the house"), (1003, "x" * 300), (1003, "x" * 300)]


def texts(kind, n=300):
    rng = random.Random(5)
    for k in range(n):
        positive = k % 3 == 0
        words = rng.choices(WORDS["de" if kind == "lang" and positive else "en"], k=rng.randint(5, 80))
        if kind == "toxic" and positive:
            words[rng.randrange(len(words))] = "blockhead" + rng.choice(["s", "ed", "ish"])
        if kind == "quality" and not positive:
            words = [w + " %%% &&&" for w in words]
        yield k, " ".join(words), int(positive)


def test_language(spark):
    rows = [(k, t, "de" if y else "en") for k, t, y in texts("lang")] + [(*r, None) for r in ODD]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("row", F.lit(1))
    got = language.identify(docs, docs.where(~held_out()), PIECES).select("row.*", "lang_pred", "score").collect()
    assert len(got) == len(rows)
    assert all(r["lang_pred"] == r["lang"] and r["score"] > 0.9 for r in got if r["lang"])
    assert {r["doc_id"] for r in got if r["lang_pred"] == "und"} == {1000, 1001, 1002}
    assert {r["lang_pred"] for r in language.identify(docs, docs.limit(0), PIECES).collect()} == {"und"}


def test_word_probability_sums_all_segmentations():
    known = language.pieces(PIECES)
    table = np.tile(known.prior[:, None], (1, 2))

    @cache
    def probability(word):
        if not word:
            return 1.0
        total = 0.0
        for n in range(1, min(len(word), known.longest) + 1):
            piece = lookup.get(word[:n], 0)
            total += (known.prior[piece] if piece else language._UNSEEN * (n == 1)) * probability(word[n:])
        return total

    lookup = {}
    words = ["house", "xqz", "donaudampfschifffahrtsgesellschaftskapitän", "हिन्दी", "ภาษาไทยเขียนติดกันโดยไม่เว้นวรรคระหว่างคำ", "international"]
    together = language.word_scores(words, known, table)
    for word, score in zip(words, together, strict=True):
        marked = "▁" + word
        found, _ = known.find([marked])
        for n, at in enumerate(found, 1):
            for start in range(len(at)):
                lookup[marked[start:start + n]] = int(at[start, 0])
        probability.cache_clear()
        assert score == pytest.approx(np.log(probability(marked)))
        assert language.word_scores([word], known, table)[0] == pytest.approx(score)


def test_marks_belong_to_words():
    assert language._words("हिन्दी भाषा, ² 12 \u0301 Ⅷ x_y") == ["हिन्दी", "भाषा", "x", "y"]


def test_every_letter_piece_is_found():
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    texts = {model.id_to_piece(i).lower() for i in range(len(model))}
    words = [t for t in texts if t[:1] == "▁" and t[1:].isalpha()]
    found, lengths = language.pieces(PIECES).find(words)
    numbers = [int(found[n - 1][0, k]) for k, n in enumerate(lengths)]
    assert 0 not in numbers and len(set(numbers)) == len(words)


@pytest.mark.parametrize("kind,module", [("quality", quality), ("toxic", toxicity)])
def test_classifiers(spark, kind, module):
    rows = list(texts(kind))
    docs = spark.createDataFrame([r[:2] for r in rows] + ODD, "doc_id long, text string").withColumn("row", F.lit(1)).withColumn("label", F.lit(1))
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (1000, None)], f"doc_id long, {kind} int")
    got = module.score(docs, labels).select("row.doc_id", "score", held_out("row.doc_id").alias("aside")).collect()
    assert len(got) == len(rows) + len(ODD) and all(0 <= r["score"] <= 1 for r in got)
    truth = {r[0]: r[2] for r in rows}
    aside = [(r["score"] >= 0.5) == truth[r["doc_id"]] for r in got if r["aside"] and r["doc_id"] in truth]
    assert len(aside) > 20 and np.mean(aside) >= 0.95
    assert {r["score"] for r in module.score(docs, labels.limit(0)).collect()} == {0.5}
    assert module.score(docs.limit(0), labels).count() == 0


@pytest.mark.parametrize("shard_size", [8000, 40])
def test_embedding_links_equal_brute_force(spark, shard_size):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(150, 16))
    x[100:130] = x[0] + rng.normal(scale=0.05, size=(30, 16))  # a dense group
    x[130:] = x[50]
    rows = [(k, v.astype(float).tolist()) for k, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [0.0] * 16), (903, [1.0, None] * 8), (904, [float("nan")] * 16), (905, [float("inf")] * 16), (906, [1.0, 2.0]), (None, [3.0] * 16)]
    got = embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>"), shard_size=shard_size).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    group = np.arange(150)
    for _ in range(10):
        group = np.array([group[n].min() for n in near])
    want = {k: (int(near[k].sum()) - 1, int(group[k]), group[k] == k) for k in range(150)} | {k: (0, k, True) for k, _ in odd[:-1]} | {None: (0, None, False)}
    assert {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in got} == want


def test_vectors_join_few_clusters_however_many_there_are(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 16))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    nodes = spark.createDataFrame([(k, 1, v) for k, v in enumerate(x[600:].tolist())], "node long, copies long, unit array<double>")
    joined = [r["clusters"] for r in embeddings._members(nodes, {16: x[:600]}, 0.3, 6).orderBy("node").collect()]
    nearest = np.argsort(-(x[600:] @ x[:600].T), axis=1)
    assert max(map(len, joined)) == 6
    assert all(c == sorted(near[:len(c)].tolist()) for c, near in zip(joined, nearest, strict=True))


def test_toxicity_ratios_see_more_documents_than_the_regression(spark, monkeypatch):
    # Made-up texts: every second one has a word that marks it.
    rows = [(k, f"text {k} {'grumblefish' if k % 2 else 'sunflower'} end", k % 2) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda x, y, ratios, fit=toxicity.fit: seen.append((len(x), ratios)) or fit(x, y, ratios))
    toxicity.score(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), max_fitted=12)
    (fitted, ratios), learned = seen[0], docs.where("crc32(cast(doc_id AS string)) % 5 != 0")
    assert fitted == 12
    assert (ratios == toxicity.log_count_ratios(learned.select("text", "toxic").withColumnRenamed("toxic", "label"))).all() and ratios.any()
