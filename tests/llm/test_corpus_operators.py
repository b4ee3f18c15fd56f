"""Operators that relate rows to each other, against brute force."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tripcube.llm import mixing, neighbours, packing
from tripcube.llm.similar import Rule, similar_classes

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def classes_by_brute_force(rows, size, percent):
    sets = {}
    for doc_id, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())
        sets[doc_id] = {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                x, y = sorted((root(a), root(b)))
                parent[y] = x
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent", [(4, 85), (5, 80)])
def test_similar_classes(documents, size, percent):
    rng = random.Random(size)
    texts = [None, "", " ", "one", "ONE", "one two", "a b c d e"]
    for _ in range(12):
        base = [str(rng.randint(0, 500)) for _ in range(rng.randint(3, 120))]
        for _ in range(rng.randint(1, 8)):  # copies with 0 to 5 changed words
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randint(0, 9))
            texts.append(" ".join(copy))
    docs = documents(texts)
    found = similar_classes(docs, Rule(size, percent)).collect()
    expected = classes_by_brute_force([(r["doc_id"], r["text"]) for r in docs.collect()], size, percent)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected
    assert similar_classes(docs.limit(0)).count() == 0


def test_apportionment_deals_seats_to_highest_quotients(spark):
    rng = random.Random(4)
    cases = []
    for group, (n, seats) in enumerate([(1, 5), (3, 0), (7, 100), (40, 1000), (25, 13), (4, 9)]):
        cases += [(group, i, rng.choice([0.0, 1.0, 5.0, rng.random() * 1000]), seats) for i in range(n)]
    expected = {}
    for group in {c[0] for c in cases}:
        weights, seats = [c[2] for c in cases if c[0] == group], next(c[3] for c in cases if c[0] == group)
        won = [0] * len(weights)
        for _ in range(seats if any(weights) else 0):
            won[max(range(len(won)), key=lambda i: (weights[i] / (2 * won[i] + 1), -i))] += 1
        expected |= {(group, i): k for i, k in enumerate(won)}
    rows = mixing.apportion(spark.createDataFrame(cases, "g long, k long, w double, seats long"), "seats", "w", "k", ["g"])
    assert {(r["g"], r["k"]): r["quota"] for r in rows.collect()} == expected


def test_mix_reaches_targets(documents):
    rng = random.Random(6)
    rows = [("w " * rng.randint(1, 400), None, rng.choice(["a", "a", "a", "b", "é", None])) for _ in range(300)]
    docs = documents(rows + [(None, None, "a"), ("", None, "only-empty")])
    found = mixing.mix(docs, block_words=8).collect()
    source = [r[2] for r in rows] + ["a", "only-empty"]
    sizes, taken, targets = Counter(), Counter(), {}
    for r in found:
        name = source[r["doc_id"]]
        sizes[name] += r["size"]
        taken[name] += r["taken"]
        targets[name] = r["target"]
        assert 0 <= r["taken"] <= 2 * r["size"]
    # Caps are dealt one after another until no target is above its own.
    weights = dict(zip(["a", "b", "only-empty", "é", None], [5, 2, 1, 5, 2]))
    left, free, expected = 1.5 * sum(sizes.values()), set(weights), {}
    while over := {s for s in free if left * weights[s] / sum(weights[f] for f in free) > 2 * sizes[s]}:
        expected |= {s: 2 * sizes[s] for s in over}
        left, free = left - sum(2 * sizes[s] for s in over), free - over
    expected |= {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
    for name, target in expected.items():
        assert targets[name] == pytest.approx(target) and abs(taken[name] - target) <= 16
    assert sorted(mixing.mix(docs, block_words=8).collect()) == sorted(found)
    assert mixing.mix(docs.limit(0)).count() == 0
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns and mixed.where("text = ''").count() == 1


def test_mixed_documents_leave_out_no_source_and_no_row_without_id(documents):
    docs = documents([(f"{i} " + "w " * 99, None, "a") for i in range(40)] + [("long " * 3000, None, "b"), ("x " * 3000, None, "c")])
    unnamed = docs.withColumn("doc_id", F.when(F.col("doc_id") % 2 == 0, F.col("doc_id")))
    for table in (docs, unnamed):
        mixed = mixing.mixed_documents(table, weights=(100.0, 1.0, 100.0), share=0.5)
        assert Counter(r["source"] for r in mixed.collect()).keys() == {"a", "b", "c"}
    # With room for everything twice, every row stands twice.
    twice = Counter(r["text"] for r in mixing.mixed_documents(unnamed, share=2.0, block_words=1).collect())
    assert len(twice) == 42 and set(twice.values()) == {2}


def test_one_row_stays_of_repeated_documents(spark, documents):
    rng = random.Random(7)
    texts = [" ".join(str(rng.randint(0, 999)) for _ in range(50)) for _ in range(4)]
    docs = documents(texts)
    unnamed = docs.where("doc_id > 1").withColumn("doc_id", F.lit(None).cast("long"))
    new = documents(["only here " + texts[0][::-1]]).withColumn("doc_id", F.lit(None).cast("long"))
    kept = corpus_pipeline.keep_one_of_each(spark, docs.union(docs).union(docs).union(unnamed).union(new).union(new), "")
    assert sorted((r["doc_id"] is None, r["doc_id"] or 0) for r in kept.collect()) == [
        (False, 0), (False, 1), (False, 2), (False, 3), (True, 0)]


def test_another_text_under_the_id_of_a_copy_stays(spark, documents):
    rng = random.Random(17)
    first, other, third = (" ".join(str(rng.randint(0, 999)) for _ in range(50)) for _ in range(3))
    rows = documents([first, first, other, third])
    rows = rows.withColumn("doc_id", F.ceil(F.col("doc_id") / 2))  # 0, 1, 1, 2
    kept = corpus_pipeline.keep_one_of_each(spark, rows, "")
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(0, first), (1, other), (2, third)]


def test_masking_keeps_other_columns(spark, documents):
    # A made-up credential; columns have names that the stage may use inside.
    rows = documents(['é token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end', "plain", None, ""])
    named = rows.drop("n_chars").withColumns({name: F.lit(name) for name in ("_id", "_text", "_spans", "row", "spans", "key", "hash")})
    for table in (rows, named):
        done = corpus_pipeline.mask_secrets(spark, corpus_pipeline.keep_one_of_each(spark, table, ""), "")
        assert done.columns == table.columns
        found = {r["doc_id"]: r.asDict() for r in done.collect()}
        for row in table.collect():
            expected = row.asDict()
            if row["doc_id"] == 0:
                expected["text"] = 'é [secret]" end'
                if "n_chars" in expected:
                    expected["n_chars"] = len(expected["text"])
            assert found[row["doc_id"]] == expected


def test_cutting_plan_places_every_piece():
    rng = np.random.default_rng(3)
    for n in (0, 1, 7, 2000):
        demand = np.bincount(rng.integers(0, 256, n) // rng.integers(1, 9, n), minlength=256)
        plan = packing.cutting_plan(demand)
        assert (sum([p * k for p, k in plan], np.zeros(256, int)) == demand).all()
        assert all((p * np.arange(1, 257)).sum() <= 256 and k > 0 for p, k in plan)
        if n == 2000:
            assert sum(k for _, k in plan) <= 1.02 * (demand * np.arange(1, 257)).sum() / 256 + 2


def test_packed_sequences_hold_every_token_once(documents):
    rng = random.Random(9)
    texts = [" ".join(rng.choices(["one", "two,", "three"], k=rng.choice([1, 30, 700, 5000]))) for _ in range(60)]
    docs = documents(texts + [None, "", texts[0]])
    rows = packing.pack(docs, VOCABULARY, keep_ids=True).collect()
    general = Tokenizer.from_file(VOCABULARY)
    pieces, sequences = {}, {}
    for r in rows:
        assert r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes()) and r["length"] == len(r["ids"])
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["ids"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for doc in docs.collect():
        ids = general.encode(doc["text"] or "", add_special_tokens=False).ids + [2]
        assert sum((p for _, p in sorted(pieces[doc["doc_id"]])), []) == ids
    for held in sequences.values():
        at = 0
        for offset, length in sorted(held):
            assert offset == at
            at += length
        assert at <= packing.SEQUENCE
    assert packing.pack(docs.limit(0), VOCABULARY).count() == 0


def test_nearest_vectors_recall_and_ties(spark):
    rng = np.random.default_rng(8)
    vectors = [v.tolist() for v in rng.standard_normal((600, 16))]
    for i in range(100, 160):
        vectors[i] = vectors[100]  # one vector that many rows share
    odd = [None, [], [0.0] * 16, [None] * 16, [float("nan")] * 16, [1.0, 2.0]]
    rows = [(i, v, None) for i, v in enumerate(vectors + odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, asked string")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 20 == 0, k=10).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    data = np.array(vectors, np.float32).astype(float)
    hits = 0
    assert set(found) == set(range(0, 600, 20))
    for query, got in found.items():
        scores = data @ data[query]
        best = [i for i in np.lexsort((np.arange(600), -scores.round(12))) if i != query][:10]
        hits += len({v for _, v, _ in got} & set(best))
        assert [rank for rank, _, _ in got] == list(range(1, 11))
        assert all(score == pytest.approx(scores[v]) for _, v, score in got)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v, _ in found[100]] == list(range(101, 111))


def test_almost_equal_vectors_are_dealt_over_blocks(spark):
    rng = np.random.default_rng(4)
    near = rng.standard_normal(16) + 1e-6 * rng.standard_normal((400, 16))
    data = np.vstack([near, rng.standard_normal((600, 16))])
    places = neighbours.curve_places(data, 1)[:, 0]
    assert np.unique(places, return_counts=True)[1].max() > 300
    cuts = np.sort(places)[50::50]
    held = neighbours.blocks_at(places, rng.integers(-1 << 62, 1 << 62, len(places)), cuts)
    assert np.bincount(held, minlength=20).max() <= 125
    first, last = neighbours.windows(cuts, 20, 0)
    assert all(set(held[places == p]) <= set(range(first[b], last[b] + 1)) for p, b in zip(places, held))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(data)], "vec_id long, embedding array<double>")
    hits = 0
    for r in neighbours.nearest(table, F.col("vec_id") % 100 == 0, k=10).groupBy("query_id").agg(F.collect_list("vec_id").alias("v")).collect():
        scores = data @ data[r["query_id"]]
        scores[r["query_id"]] = -np.inf
        hits += len(set(r["v"]) & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 90


def test_pipeline_on_a_small_corpus(spark, documents, tmp_path):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8)))
    good = [" ".join(word() for _ in range(80)) + "." for _ in range(60)]
    poor = [" | ".join(word() for _ in range(80)) for _ in range(30)]
    # A made-up credential.
    secret = good[0] + ' token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"'
    docs = documents([(t, "en", f"s{i % 3}") for i, t in enumerate(good + poor + [secret, good[5] + " more"])])
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(90)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    assert ids >= set(range(1, 60)) and not ids & set(range(60, 90)) and 91 not in ids
    assert not kept.where(F.col("text").contains("04dbebab91ab")).count()
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert packed.count() > 0 and {r["doc_id"] for r in packed.collect()} <= ids
