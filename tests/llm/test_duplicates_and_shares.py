"""Near duplicates, mixing, shards and the whole pipeline, on texts made up for the tests."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stockwise.llm import mixing, near_duplicates, sharding
from test_filters import prose


def edited(text: str, changes: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for at in rng.sample(range(len(words)), changes):
        words[at] = f"changed{seed}"
    return " ".join(words)


def test_signatures_estimate_weighted_similarity():
    words = prose(1, 2000).encode().split()
    a, b = near_duplicates.shingles(words[:1500] * 2), near_duplicates.shingles(words[300:1500] * 2 + words[1500:1800])
    true = len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    close = []
    for seed in range(60):  # other hashes each time
        shift = np.uint64(seed * 7919)
        x, y = near_duplicates.signatures([near_duplicates.mixed(a + shift), near_duplicates.mixed(b + shift)])
        close.append((x == y).mean())
    assert np.mean(close) == pytest.approx(true, abs=0.03)


def test_copies_share_a_class_and_others_do_not(documents):
    base = prose(1, 200)
    texts = {10: base, 11: base, 12: base.upper(), 13: edited(base, 2, 13), 14: edited(base, 3, 14), 15: edited(base, 60, 15)}
    texts |= {20: "two words", 21: "two words", 22: "two others", 30: None, 31: None, 32: "", 33: " \n"}
    texts |= {100 + i: prose(100 + i, 100) for i in range(50)}
    docs = documents(texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(docs).collect()}
    assert set(got) == set(texts)
    assert {got[i] for i in range(10, 15)} == {10} and got[21] == 20
    assert all(got[i] == i for i in texts if i not in (11, 12, 13, 14, 21))
    kept = near_duplicates.keep_one(docs.union(docs.where("doc_id IN (15, 20)")))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(got.values()))


def test_a_large_star_of_copies_is_one_class(documents):
    base = prose(3, 150)
    texts = {i: edited(base, i % 4, i) for i in range(1, 400)}
    assert {r.class_id for r in near_duplicates.classes(documents(texts)).collect()} == {1}


def test_no_link_within_a_large_group_is_lost(documents):
    base = prose(4, 150)
    texts = {i: edited(base, 1 + i % 6, i) for i in range(700)}
    sets = [near_duplicates.shingles(t.encode().lower().split()) for t in texts.values()]
    every = {x: i for i, x in enumerate(np.unique(np.concatenate(sets)))}
    has = np.zeros((len(sets), len(every)), np.float32)
    for i, s in enumerate(sets):
        has[i, [every[x] for x in s]] = 1
    both, size = has @ has.T, has.sum(axis=1)
    alike = both >= 0.8 * (size[:, None] + size - both)
    true = np.arange(len(sets))
    while (lower := np.where(alike, true, len(sets)).min(axis=1)).tolist() != true.tolist():
        true = lower
    got = {r.doc_id: r.class_id for r in near_duplicates.classes(documents(texts)).collect()}
    assert [got[i] for i in texts] == true.tolist()


def test_targets_fill_and_reshare():
    got = mixing.targets([("b", 100), ("a", 10), (None, 1000), ("c", 0)], (3, 1, 2), 1.5)
    # a, b, c and null weigh 3, 1, 2 and 3: a stops at 20, b at 200, null takes the rest.
    assert got == pytest.approx({"a": 20, "b": 200, "c": 0, None: 1445})


def test_the_mix_meets_its_targets_and_repeats(documents):
    docs = documents({i: prose(i, 5 + i % 40) for i in range(600)}, "big").union(
        documents({1000 + i: prose(i, 30) for i in range(20)}, "small")).union(documents({2000: None, 2001: ""}, None))
    rows = mixing.mix(docs, (1,), 1.2).collect()
    assert len(rows) == 622
    for source in ("big", "small"):
        own = [r for r in rows if r.source == source]
        taken = sum(r.size * r.copies for r in own)
        assert taken == pytest.approx(own[0].target, abs=20)
        assert own[0].source_size == sum(r.size for r in own) and max(r.copies for r in own) <= 2
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(docs.repartition(7), (1,), 1.2).collect()))
    drawn = mixing.mixed_documents(docs, (1,), 1.2)
    assert drawn.columns == docs.columns and drawn.count() == sum(r.copies for r in rows)


def test_only_the_planned_rows_are_drawn(documents):
    """Rows that share their id, repeated rows, and a source with empty texts that is drawn in full."""
    docs = documents({i: prose(i, 10 + i % 9) for i in range(60)}, "a").union(documents({i: prose(100 + i, 25) for i in range(0, 60, 3)}, "a"))
    docs = docs.union(documents({7: prose(7, 17)}, "a")).union(documents({7: prose(7, 17), 500: None, 501: " "}, "b"))
    for share in (0.7, 1.5):
        plan = mixing.mix(docs, (3, 1), share).collect()
        drawn = mixing.mixed_documents(docs, (3, 1), share).collect()
        assert len(drawn) == sum(r.copies for r in plan) > 0
        assert sum(len(r.text.split()) for r in drawn) == sum(r.size * r.copies for r in plan)


def test_a_column_named_shard_stays(documents):
    docs = sharding.add_shards(documents({i: prose(i, 9) for i in range(30)}), 2)
    again = sharding.add_shards(docs, 3)
    assert again.columns == [*docs.columns, "shard_"] and {r.shard_ for r in again.collect()} == {0, 1, 2}


def test_pages_of_one_template_never_meet(documents):
    """They share 170 of 200 words, too few to be similar; their classes must not cost a comparison of all pairs."""
    texts = {i: prose(1, 170) + " " + prose(100 + i, 30 + i % 40) for i in range(200)}
    rows = documents(texts).select("doc_id", F.col("text").cast("binary").alias("text"))
    sets = rows.mapInPandas(near_duplicates.shingled, "doc_id long, shingles array<long>")
    apart = near_duplicates.rarest(sets).withColumn("class_id", F.col("doc_id"))
    assert apart.count() > 200 and near_duplicates.across(apart).isEmpty()


def test_shards_are_balanced_and_keep_small_groups(documents):
    texts = {i: prose(i, 60) for i in range(2000)} | {5000 + i: "the same text" for i in range(3)} | {6000 + i: prose(1, 300) for i in range(200)}
    rows = sharding.assign_shards(documents(texts | {9000: None}), 8).collect()
    assert sorted(r.doc_id for r in rows) == sorted([*texts, 9000])
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(8)]
    assert max(sizes) - min(sizes) < 0.03 * sum(sizes) / 8
    for s in range(8):
        assert sorted(r.slot for r in rows if r.shard == s) == list(range(sum(r.shard == s for r in rows)))
    assert len({r.shard for r in rows if 5000 <= r.doc_id < 5003}) == 1
    by_row = {r.doc_id: r.shard for r in sharding.add_shards(documents(texts), 8).collect()}
    assert set(by_row) == set(texts)


def test_all_stages_take_odd_and_empty_tables(spark, data_dir):
    import corpus_pipeline

    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), f"{data_dir}/sf0.001").count() == 0
    out = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert out.columns == [*docs.columns, "shard"] and out.count() > 0
