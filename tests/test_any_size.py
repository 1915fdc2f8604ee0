"""Operators that work block by block give the same results with tiny blocks."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from revlens.operators.dedup import with_first_copy
from revlens.operators.numbering import running_sums
from revlens.operators.ranking import CAT, presented_positions
from revlens.operators.similarity import cosine_pairs, nearest_category
from revlens.operators.usage import embedding_usage


def test_categories_in_blocks(spark):
    chance = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(chance.integers(-2, 3, (60, 3)).astype(float))] + [(99, None)]
    categories = [(o, f"c{o}", v.tolist()) for o, v in enumerate(chance.integers(-2, 3, (23, 3)).astype(float))]
    reviews = spark.createDataFrame(vectors, "src_pos long, vector array<float>")
    table = spark.createDataFrame(categories, "ordinal int, category string, vector array<float>").repartition(3)
    norm = lambda v: sum(x * x for x in v) ** 0.5
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / (norm(a) * norm(b)) if norm(a) and norm(b) else 0.0
    found = {r.src_pos: r for r in nearest_category(reviews, table, block=5).collect()}
    assert len(found) == 61 and tuple(found[99])[1:] == (None, None, None)
    pairs = {(r.src_pos, r.ordinal): r.similarity for r in cosine_pairs(reviews, table, block=5).collect()}
    assert len(pairs) == 61 * 23
    for i, vector in vectors[:-1]:
        scores = [round(cosine(vector, c[2]), 9) for c in categories]
        assert round(found[i].similarity, 9) == max(scores) and scores[found[i].ordinal] == max(scores)
        assert all(round(pairs[i, o], 9) == s for o, s in enumerate(scores))


def test_running_sums_within_groups(spark):
    chance = random.Random(2)
    rows = [(chance.choice("ab"), i, chance.randint(0, 9)) for i in range(400)]
    table = spark.createDataFrame(rows, "g string, k long, v long").repartition(5)
    found = running_sums(table, [F.col("g"), F.col("k").desc()], {"total": "v"}, ["g"]).collect()
    assert len(found) == 400
    for r in found:
        assert r.total == sum(v for g, k, v in rows if g == r.g and k >= r.k)


def test_presented_positions_skip_after_ties(spark):
    rows = [("b", "1", 0.9), ("b", "2", 0.9), ("b", "3", 0.8), ("a", "4", 1.0), ("B", "5", 0.1)]
    table = spark.createDataFrame(rows, f"{CAT} string, id string, total_score_1 double")
    assert {r.id: r.position for r in presented_positions(table).collect()} == {"1": 1, "2": 1, "3": 3, "4": 4, "5": 5}


def test_copies_find_the_first_of_hot_and_rare_keys(spark):
    copies = [(None if i % 3 else f"k{i % 700}", i) for i in range(3000)]
    sizes: dict = {}
    for key, i in copies:
        sizes.setdefault(key, [i, 0])[1] += 1
    firsts = spark.createDataFrame([(k, i, n) for k, (i, n) in sizes.items()], "key string, first long, copies long")
    found = with_first_copy(spark.createDataFrame(copies, "key string, i long"), firsts, ["key"]).collect()
    assert sorted((r.i, r.first) for r in found) == [(i, sizes[key][0]) for key, i in copies]


def test_embedding_usage_goes_by_position(spark):
    rows = spark.createDataFrame([(i * 7, i) for i in range(1, 251)], "new_id long, tokens long")
    found = embedding_usage(rows).orderBy("batch_no").collect()
    assert [(r.batch_no, r.reviews, r.tokens, r.total_tokens) for r in found] == [
        (1, 100, 5050, 5050), (2, 100, 15050, 20100), (3, 50, 11275, 31375),
    ]
    assert found[1].cost == 0.000301 and found[2].total_cost == 31375 / 1e6 * 0.02
