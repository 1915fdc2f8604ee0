"""Repeating words, conversation repairs and vector search against brute force."""

from __future__ import annotations

import itertools
import random

import numpy as np
import pytest

from revlens.llm.conversation_repair import cheapest_edits, repair_conversations
from revlens.llm.periodic_runs import collapse_runs
from revlens.llm.vector_search import top_products, whole_numbers


def runs_of(words: list[str]) -> dict[tuple[int, int], int]:
    """Start and length of every run, with its smallest period."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        same = [a == b for a, b in zip(words, words[period:])]
        at = 0
        for holds, stretch in itertools.groupby(same):
            n = len(list(stretch))
            if holds and n + period >= max(6, 4 * period):
                found.setdefault((at, n + period), period)
            at += n
    return found


def looping_text(seed: int) -> str:
    """Made-up words of which some parts repeat."""
    chance, words = random.Random(seed), []
    for _ in range(chance.randint(1, 4)):
        phrase = [chance.choice("ab" if seed % 3 else "abcdefgh") for _ in range(chance.choice([1, 5, 40, 130]))]
        words += (phrase * chance.randint(1, 8))[: chance.randint(1, 700)]
    return " ".join(words)


def test_runs_against_brute_force(spark, odd_documents):
    texts = [looping_text(seed) for seed in range(60)] + ["a " * 5, "a " * 6, "a b " * 4, "", None, "\n \t"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    every = odd_documents.select("doc_id", "text").where("length(text) < 20000 or text is null").union(rows)
    results = collapse_runs(every).collect()
    assert len(results) == every.count()
    for r in results:
        words = (r.text or "").split()
        runs = runs_of(words)
        assert r.n_words == len(words)
        assert {(x.start, x.length): x.period for x in r.runs} == runs
        assert [(x.start, x.period) for x in r.runs] == sorted((s, p) for (s, _), p in runs.items())
        repeats = {i for (start, length), period in runs.items() for i in range(start + period, start + length)}
        assert r.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in repeats)


def test_clashing_columns_are_replaced_and_copies_agree(spark):
    rows = spark.createDataFrame([(1, "x y " * 9, "mine"), (1, "x y " * 9, None)], "doc_id long, text string, runs string")
    first, second = collapse_runs(rows).collect()
    assert first == second and first.collapsed_text == "x y" and first.runs[0].period == 2


def sound(roles: str) -> bool:
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (rest != "" and len(rest) % 2 == 0 and rest == "ua" * (len(rest) // 2))


def every_repair(rows: list[str], most_inserted: int = 3):
    """Cost and edits of all ways to repair a short conversation."""
    choices = []
    for role, fault in rows:
        keep = [] if fault in "bd" else [("K", role, 0)] + [("R", r, 3) for r in "ua"]
        choices.append([("D", "", 4)] + [(e, r, c + 3 * (fault == "t")) for e, r, c in keep])
    for chosen in itertools.product(*choices):
        for places in itertools.chain.from_iterable(itertools.combinations_with_replacement(range(len(rows) + 1), n) for n in range(most_inserted + 1)):
            for roles in itertools.product("ua", repeat=len(places)):
                inserted = [[("I", r, 3) for p, r in zip(places, roles) if p == i] for i in range(len(rows) + 1)]
                steps = [s for i in range(len(rows) + 1) for s in inserted[i] + list(chosen[i : i + 1])]
                if sound("".join(s[1] for s in steps)):
                    yield sum(s[2] for s in steps), "".join(s[0] for s in steps)


def test_cheapest_edits_against_all_repairs():
    chance = random.Random(3)
    for _ in range(60):
        rows = [chance.choice("suax") + chance.choice("---tbd") for _ in range(chance.randint(0, 4))]
        assert cheapest_edits("".join(rows)) == min(every_repair(rows)), rows


def test_long_conversations_keep_their_pairs():
    assert cheapest_edits("s-" + "u-a-" * 20_000) == (0, "K" * 40_001)
    assert cheapest_edits("u-a-" * 500 + "u-" + "u-a-" * 500) == (3, "K" * 1001 + "I" + "K" * 1000)


def test_repaired_messages(spark):
    # Made-up chat turns.
    turns = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hello."), (2, 1, "user", "Hello."), (2, 2, "assistant", "Hi!"), (2, 5, "assistant", "  "),
        (3, None, "user", "One."), (3, 4, "user", "Two."), (3, 4, None, None),
        (None, 0, "user", "Nobody."),
    ]
    rows = spark.createDataFrame([(*t, "extra") for t in turns], "conv_id long, turn long, role string, text string, audit string")
    repair = repair_conversations(rows)
    summary = {r.conv_id: r for r in repair.summary.collect()}
    assert set(summary) == {1, 2, 3}
    assert tuple(summary[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(summary[2])[1:] == (2, 1, 1, 0, 2, 8, "KDKD")
    assert tuple(summary[3])[1:] == (0, 1, 0, 0, 2, 7, "KDR")
    messages = {}
    for r in repair.messages.orderBy("conv_id", "step").collect():
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert messages[1] == [("system", "Be brief."), ("user", "Why?"), ("assistant", "Because.")]
    assert messages[2] == [("user", "Hello."), ("assistant", "Hi!")]
    assert messages[3] == [("user", "One."), ("assistant", "Two.")]


def test_no_conversations(spark):
    repair = repair_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))
    assert repair.summary.isEmpty() and repair.messages.isEmpty()


def best_products(vectors: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    out = []
    for query, q in queries:
        scores = sorted((-sum(a * b for a, b in zip(q, v)), i) for i, v in vectors if i != query)
        out += [(query, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size", [100, 500_000_000])
def test_search_against_brute_force(spark, size):
    chance = np.random.default_rng(5)
    centres = chance.integers(-size, size, (5, 6))
    near = centres[chance.integers(0, 5, 3000)] + chance.integers(-3, 4, (3000, 6))
    vectors = [(i, v.tolist()) for i, v in enumerate(near)] + [(5000 + i, centres[0].tolist()) for i in range(500)]
    vectors += [(6000, [1, 2]), (6001, [0] * 6), (6002, [])]
    queries = vectors[::150] + [(9000, (centres[1] * 2).tolist())]
    schema = "id long, vector array<long>"
    odd = spark.createDataFrame([(None, [9] * 6), (7000, None), (7001, [None, 1])], schema)
    table = spark.createDataFrame(vectors, schema).union(odd)
    found = top_products(table, spark.createDataFrame(queries, schema).union(odd), k=7)
    assert sorted(map(tuple, found.collect())) == best_products(vectors, queries, 7)


def test_few_or_no_vectors(spark):
    schema = "id long, vector array<long>"
    table = spark.createDataFrame([(1, [1, 0]), (2, [0, 1]), (3, [1, 1])], schema)
    assert sorted(map(tuple, top_products(table, table.where("id = 1")).collect())) == [(1, 1, 3, 1), (1, 2, 2, 0)]
    assert top_products(table.limit(0), table).isEmpty() and top_products(table, table.limit(0)).isEmpty()


def test_whole_numbers_round_down(spark):
    rows = spark.createDataFrame([([0.5, -0.0001],), ([float("nan")],), ([float("inf")],), ([None],), (None,)], "v array<double>")
    assert [r[0] for r in rows.select(whole_numbers(rows.v, 1024)).collect()] == [[512, -1], None, None, None, None]
