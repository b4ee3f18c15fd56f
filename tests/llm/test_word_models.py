"""Spelling variants, word probabilities and clusters, against plain versions of
the same definitions.  All texts and vectors are made up for the tests."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripcube.llm import clusters, lm, variants


# ------------------------------------------------------------ spelling variants
def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_variants(words, least_length=6, least_count=5, ratio=5):
    n = {w: c for w, c in Counter(words).items() if len(w) >= least_length and c >= least_count}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    best = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: b if b and n[b] >= ratio * n[w] else None for w, b in best.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {w: (form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def misspelled(rng, word):
    i, c = rng.randrange(len(word)), rng.choice("abcé")
    return rng.choice([word[:i] + word[i + 1:], word[:i] + c + word[i:], word[:i] + c + word[i + 1:]])


@pytest.mark.parametrize("tile_rows", [2, 1024])
def test_near_words_against_all_pairs(spark, tile_rows):
    rng = random.Random(5)
    words = {"aaaaaa", "aaaaaaa", "aaaaaaaa", "x" * 5000, "x" * 5001, "abcdefgh", "bacdefgh"}
    for base in ("ordinary", "ordinal", "naïveté", "stations", "aaaaaa"):
        words |= {misspelled(rng, base) for _ in range(40)} | {misspelled(rng, misspelled(rng, base)) for _ in range(40)}
    rows = spark.createDataFrame([(w, i) for i, w in enumerate(sorted(words))], "word string, n bigint")
    found = [tuple(r) for r in variants.near_words(rows, tile_rows).select("word", "near").collect()]
    assert len(found) == len(set(found))
    assert set(found) == {(a, b) for a in words for b in words if one_edit(a, b)}


def test_spelling_variants(spark):
    rng = random.Random(6)
    words = ["possible"] * 700 + ["possibe"] * 90 + ["possbe"] * 9 + ["statiom"] * 5 + ["station"] * 24 + ["rarely"] * 4
    words += [misspelled(rng, "possible") for _ in range(300)] + [None]
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    found = {r["word"]: tuple(r)[1:] for r in variants.spelling_variants(rows).collect()}
    assert found == plain_variants([w for w in words if w])
    assert found["possbe"][:2] == ("possibe", "possible")
    assert variants.spelling_variants(rows.limit(0)).collect() == []


def test_running_words(documents):
    texts = ["Été NAÏVE, co-op 12x一y", None, "", "word"]
    words = [(r["doc_id"], r["word"]) for r in variants.running_words(documents(texts)).collect()]
    assert sorted(words) == sorted([(0, w) for w in ("Été", "naÏve", "co", "op", "x", "y")] + [(3, "word")])


# ------------------------------------------------------------ word probabilities
def tokens(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace("\n", " ").replace("\t", " ").split(" ")


def scores(docs, **folds):
    found = lm.word_scores(docs, **{"counted": F.col("doc_id") % 4 != 0, "tuning": F.col("doc_id") % 4 == 1} | folds)
    return {r["doc_id"]: r for r in found.collect()}


@pytest.mark.parametrize("block_words", [7, lm.BLOCK_WORDS])
def test_word_scores_count_every_word(documents, monkeypatch, block_words):
    rng = random.Random(7)
    vocabulary = ["The", "the", "É", "é", "a b", "一", "x" * 3000, *"bcdefgh"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(40)]
    texts += [None, "", " \n\t ", "a\n\nb", " lead", "trail ", "new words only", *["same text"] * 5]
    monkeypatch.setattr(lm, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(lm, "SHARD_WORDS", 100)
    rows = scores(documents(texts))
    known = Counter()
    split = [[w for w in tokens(t) if w] + [""] for t in texts]
    for i, words in enumerate(split):
        known.update(words if i % 4 else [])
    total = sum(known.values())
    assert len(rows) == len(texts)
    for i, words in enumerate(split):
        assert rows[i]["n_tokens"] == len(words)
        assert rows[i]["n_known"] == sum(w in known for w in words)
        assert rows[i]["train_tokens"] == total
        base = sum(math.log10((known[w] + 0.1) / (total + 0.1 * (len(known) + 1))) for w in words)
        assert rows[i]["base_score"] == pytest.approx(base)
        assert rows[i]["score"] < 0


def test_pairs_of_words_tell_unseen_texts(documents):
    rng = random.Random(8)
    follows = {c: rng.choice("abcdefghij") for c in "abcdefghij"}

    def text():
        word = rng.choice("abcdefghij")
        words = [word]
        for _ in range(40):
            word = follows[word] if rng.random() < 0.9 else rng.choice("abcdefghij")
            words.append(word)
        return " ".join(words)

    rows = scores(documents([text() for _ in range(80)]))
    unseen = [r for i, r in rows.items() if i % 4 == 0]
    assert sum(r["score"] for r in unseen) > 0.7 * sum(r["base_score"] for r in unseen)


def test_what_follows_counts(documents):
    texts = ["a b", "a c", "a b c", "b a b", "c", "a b", "b b a", "a c b", "", "a b", "a unknown"]
    rows = scores(documents(texts), counted=F.col("doc_id") < 8, tuning=F.col("doc_id") < 3)
    assert rows[10]["score"] < rows[9]["score"] < 0


def test_weights_favour_what_predicts():
    events = np.array([(3, -4 * 10, -4, 900), (3, -4 * 8, lm.NEVER, 100), (0, -4 * 8, lm.NEVER, 50)])
    weights = lm.learned_weights(events, even=2.0 ** -12)
    assert weights[3, 2] > 0.8 and weights[0, 2] == 0
    assert np.allclose(weights.sum(axis=1), 1) and (weights[:, 0] > 0).all()


def test_word_scores_without_counted_documents(documents):
    rows = scores(documents(["a b", None]), counted=F.lit(False))
    assert rows[0]["train_tokens"] == 0 and rows[0]["n_known"] == 0 and math.isfinite(rows[0]["score"])
    assert scores(documents(["x"]).limit(0)) == {}


# ------------------------------------------------------------ clusters
def plain_clusters(points, centroids, rounds):
    def near():
        return np.square(points[:, None] - centroids).sum(axis=2)

    for _ in range(rounds):
        own = near().argmin(axis=1)
        centroids = np.array([points[own == c].sum(axis=0) // (own == c).sum() if (own == c).any() else at
                              for c, at in enumerate(centroids)])
    return near().argmin(axis=1), near().min(axis=1), centroids


@pytest.mark.parametrize("k", [1, 5])
def test_clusters_against_plain_rounds(spark, monkeypatch, k):
    rng = np.random.default_rng(9)
    groups = rng.integers(-900, 900, (7, 4))
    points = np.concatenate([groups[rng.integers(0, 7, 400)] + rng.integers(-200, 200, (400, 4)),
                             np.repeat(groups[:1], 200, axis=0),  # a vector that a third of the rows share
                             rng.integers(-2, 3, (60, 4))])  # many ties
    monkeypatch.setattr(clusters, "BLOCK_VECTORS", 50)
    start = points[:k]
    rows = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id bigint, point array<int>")
    found, centroids = clusters.clustered(rows.repartition(3), start, rounds=6)
    own, distance, expected = plain_clusters(points, start, 6)
    assert {tuple(r) for r in found.collect()} == {(i, int(c), int(d)) for i, (c, d) in enumerate(zip(own, distance))}
    assert (centroids == expected).all()


def test_vectors_that_cannot_take_part(spark):
    vectors = [[1.0, 2.0], [1.0, None], None, [], [float("nan"), 1.0], [float("inf"), 0.0], [1e30, 0.0], [-1.5, 0.25]]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id bigint, embedding array<double>")
    found = clusters.vector_clusters(rows, k=3, rounds=2, size=2).collect()
    assert sorted(r["vec_id"] for r in found) == [0, 7]
    assert all(r["distance"] == 0 == r["inertia"] for r in found)
    assert clusters.vector_clusters(rows.where("vec_id = 2"), k=3, size=2).collect() == []


def test_vectors_are_dealt_once(spark):
    points = spark.createDataFrame([(i, [i, -i]) for i in range(50)], "vec_id bigint, point array<int>")
    packed = clusters.blocks(points, 2).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "block").persist()
    assert packed.count() > 0  # cached, so that its partitioning is known
    centroids = np.array([[0, 0], [30, -30]])
    heaps = clusters.first_heaps(packed, centroids)
    plan = clusters.next_heaps(packed, heaps, centroids, np.zeros(2))._jdf.queryExecution().executedPlan().toString()
    vectors_side = plan[plan.index("FlatMapCoGroupsInArrow"):].split("InMemoryTableScan")[0]
    assert "Exchange" not in vectors_side
    packed.unpersist()
