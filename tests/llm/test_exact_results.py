"""Operators with exact results against brute-force versions."""

from __future__ import annotations

import random
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from revlens.llm import chosen_path, filters, queries, texts, warc
from revlens.llm.chosen_path import near_duplicates
from revlens.llm.components import components
from revlens.llm.line_frequency import judge_quality
from revlens.llm.packing import pack
from revlens.llm.passages import remove_passages
from revlens.llm.simhash import distance, fingerprints, within_radius
from revlens.llm.url_rules import judge_urls

split = lambda text: re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(odd_documents):
    rows = judge_quality(odd_documents.select("doc_id", "source", "text", F.col("text").alias("original"))).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        words = split(r.original)
        windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
        repeated = {j for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for j in range(i, i + 8)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        lines = [line for line in (r.original or "").split("\n") if split(line)]
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", r.original or ""))
        assert r.n_dup_lines == len(lines) - len(set(lines))


def test_frequent_lines_against_brute_force(spark, prose):
    """Pages under a numbered notice and a footer, on hosts of different sizes."""
    rows = []
    for host in range(12):
        footer = "\n".join(prose(1000 * host + i, 64) for i in range(5))
        for page in range(12 + 3 * host):
            own = prose(10_000 + 100 * host + page, 8 if page % 3 else 120)
            rows.append((len(rows), f"h{host}", f"{own}\nPage  {page} of this site, see {prose(host, 12)}\n{footer if page % 5 else footer.upper()}"))
        rows += [(len(rows) + i, f"h{host}", rows[-1][2]) for i in range(30)]  # one page, published many times
    normal = lambda line: " ".join(split(line.lower()))
    holders, texts = Counter(), {(host, text) for _, host, text in rows}
    for host, text in texts:
        holders.update({(host, normal(line)) for line in text.split("\n")})
    pages = Counter(host for host, _ in texts)
    found = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    for doc, host, text in rows:
        common = [line for line in text.split("\n") if holders[host, normal(line)] >= max(20, 0.02 * pages[host])]
        removed, n = sum(len(split(line)) for line in common), len(split(text))
        assert found[doc].n_boilerplate_words == removed
        assert found[doc].text == "\n".join(line for line in text.split("\n") if line not in common)
        assert found[doc].kept == (not found[doc].base_failed and n - removed >= 0.2 * n)
    assert len({r.kept for r in found.values()}) == 2


def test_boilerplate_empties_documents_but_copies_do_not(spark, prose):
    footer = "\n".join(prose(1000 + i, 12) for i in range(5))
    rows = [(i, "host", prose(i, 8) + "\n" + footer) for i in range(40)]
    rows += [(40 + i, "host", prose(40 + i, 200) + "\n" + footer) for i in range(40)]
    rows += [(100 + i, "host", prose(77, 60)) for i in range(60)]  # one page, published many times
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert not any(kept[i] for i in range(40)) and all(kept[i] for i in kept if i >= 40)


def test_short_pages_under_one_footer_count_each(spark, prose):
    footer = "\n".join(prose(1000 + i, 12) for i in range(5))
    rows = [(i, "short", prose(i, 8) + "\n" + footer) for i in range(40)]
    # One page of a long line, published many times with one word changed.
    page = prose(77, 60).split()
    rows += [(100 + i, "edited", " ".join([*page[:30], f"edit{i}", *page[30:]]) + "\n" + prose(78, 60)) for i in range(60)]
    kept = {r.doc_id: r.kept for r in judge_quality(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert not any(kept[i] for i in range(40)) and all(kept[i] for i in range(100, 160))


def test_passages_against_brute_force(spark, odd_documents, prose):
    shared = prose(500, 55)
    extra = spark.createDataFrame([(30 + i, f"{prose(40 + i, 9)} {shared} {prose(60 + i, 9)}") for i in range(4)], "doc_id long, text string")
    documents = odd_documents.select("doc_id", "text").union(extra)
    first: dict[tuple, int] = {}
    last = lambda r: 1 << 63 if r.doc_id is None else r.doc_id
    for r in documents.collect():
        words = split(r.text)
        for i in range(len(words) - 49):
            window = tuple(words[i : i + 50])
            first[window] = min(first.get(window, 1 << 63), last(r))
    found = remove_passages(documents.withColumn("original", F.col("text"))).collect()
    assert len(found) == documents.count()
    for r in found:
        words = split(r.original)
        gone = {j for i in range(len(words) - 49) if first[tuple(words[i : i + 50])] < last(r) for j in range(i, i + 50)}
        assert (r.n_words, r.n_removed) == (len(words), len(gone))
        assert split(r.kept_text) == [w for i, w in enumerate(words) if i not in gone]


def test_texts_without_repeats_are_not_cut(spark, prose):
    documents = spark.createDataFrame([(i, prose(i, 60)) for i in range(4)], "doc_id long, text string")
    plan = remove_passages(documents)._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Union") < plan.index("MapInArrow")


def test_long_columns_take_little_memory(prose):
    column = pa.array([prose(i, 300) for i in range(2000)])
    tracemalloc.start()
    for lo, hi in texts.runs(column):
        texts.words(column.slice(lo, hi - lo)).windows(50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 30 << 20


def test_near_duplicates_against_brute_force(spark, prose):
    texts = []
    for group in range(30):
        words = prose(group, 120).split()
        for copy in range(4):
            edited = list(words)
            for at in range(copy):
                edited[17 * at + group % 5] = f"edit{copy}"
            texts.append(" ".join(edited))
    texts += [texts[0], "", "", "two words", "two  words"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    runs = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := split(t)) else {t} for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(runs[a] & runs[b]) >= 0.8 * len(runs[a] | runs[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = {r.doc_id: r.class_id for r in near_duplicates(documents).collect()}
    assert [found[i] for i in range(len(texts))] == group


def test_every_pair_of_a_large_family_is_compared(spark, prose, monkeypatch):
    # 300 texts share a template at a similarity of about 0.7; each has one near copy.
    monkeypatch.setattr(chosen_path, "BLOCK", 100)
    template = prose(1, 120).split()
    texts = []
    for i in range(300):
        own = template[:100] + prose(1000 + i, 20).split()
        texts += [" ".join(own), " ".join([*own[:-1], "edit"])]
    large = prose(2, 200)
    texts += [f"{large} end{i}" for i in range(250)]
    found = {r.doc_id: r for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all((found[i].class_id, found[i].n_links) == (i - i % 2, 1) for i in range(600))
    assert all((found[i].class_id, found[i].n_links) == (600, 249) for i in range(600, 850))


def test_short_near_duplicates_are_found(spark, prose):
    # Pairs at a similarity of exactly 0.8: 4 of 5, 8 of 10 and 16 of 20 word runs in common.
    texts = []
    for i in range(1200):
        words = prose(i, (9, 13, 22)[i % 3]).split()
        texts += [" ".join(words), " ".join((words[:-1], [*words[:-1], "edit"], [*words[:-2], "two", "edits"])[i % 3])]
    found = {r.doc_id: r.class_id for r in near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert [i for i in found if found[i] != i - i % 2] == []


def test_pairs_survive_the_splits_of_crowded_buckets(spark, prose, monkeypatch):
    # Every shared bucket counts as crowded.  The first text of a pair is 0.8 of the second.
    monkeypatch.setattr(chosen_path, "CROWDED", 1)
    texts = [(b"%d %d" % (i, part), " ".join(prose(i, 124).split()[: 100 + 24 * part])) for i in range(1500) for part in range(2)]
    places = chosen_path.bucket_places(spark.createDataFrame(texts, "key binary, text string"), 0.8, 0.9999).collect()
    reached = {}
    for r in places:
        reached.setdefault(r.node, set()).add(bytes(r.key))
    met = {key.split()[0] for keys in reached.values() if len(keys) == 2 for key in keys}
    assert len(met) == 1500


def test_one_document_of_each_group_stays_whatever_the_ids(spark, prose):
    near = lambda seed: [prose(seed, 100), prose(seed, 100) + " edit"]
    rows = [*zip([1, 2], near(1)), *zip([1, 3], near(2)), *zip([None, None], near(3))]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(str(r.doc_id) for r in kept) == ["1", "1", "None"]
    assert len({r.text.split()[0] for r in kept}) == 3


def test_pieces_hold_every_token_once(spark, odd_documents):
    path = queries.tokenizer_file()
    tokenizer = Tokenizer.from_file(path)
    # Made-up texts, with control characters, letters of recent alphabets and random ones.
    chance = random.Random(4)
    scattered = ["".join(chr(chance.choice([chance.randrange(1, 0x250), chance.randrange(0x250, 0xD800), chance.randrange(0xE000, 0x20000)])) for _ in range(300)) for _ in range(8)]
    made_up = [*scattered, "a\x0eb \x7f\x01c", "\u1c89 \ua7cb", "don't STOP", "ÉTÉ <|endoftext|>x", "ΟΔΟΣ ΟΔΟΣ.", "a b é", "42nd İstanbul"]
    documents = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(50 + i, t) for i, t in enumerate(made_up)], "doc_id long, text string"))
    pieces = queries.packed(documents, path).toPandas()
    expected = Counter()
    for r in documents.collect():
        ids = [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 2]
        for at in range(0, len(ids), 4096):
            part = ids[at : at + 4096]
            expected[(-1 if r.doc_id is None else r.doc_id, at, len(part), zlib.crc32(np.array(part, "<u4").tobytes()), len(ids))] += 1
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    assert Counter(map(tuple, pieces[columns].fillna(-1).astype(int).to_numpy().tolist())) == expected
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == (sequence.length.cumsum() - sequence.length).tolist() and sequence.length.sum() <= 4096


def test_segments_and_loss_tokens_bind_too(spark):
    """The next example is always the fitting one with the largest dot product."""
    chance = random.Random(8)
    limits = {"length": 100, "segments": 4, "loss": 30}
    rows = [(i, chance.randint(1, 60), 1, chance.randint(0, 25)) for i in range(300)]
    found = pack(spark.createDataFrame(rows, "id long, length long, segments long, loss long").coalesce(1), limits, "length").toPandas()
    packed = found.sort_values(["sequence_id", "offset"]).groupby("sequence_id")
    waiting = {r[0]: np.array(r[1:]) / [100, 4, 30] for r in rows}
    scores = lambda room: {i: float(n @ room) for i, n in waiting.items() if (n <= room + 1e-12).all()}
    for _, sequence in packed:
        room = np.ones(3)
        for i in sequence.id:
            fitting = scores(room)
            assert fitting[i] >= max(fitting.values()) - 1e-12
            room = room - waiting.pop(i)
        assert not scores(room)
    assert not waiting
    sums = packed[["length", "segments", "loss"]].sum()
    assert (sums <= list(limits.values())).all().all()
    assert (sums.segments == 4).any() and (sums.loss >= 28).any() and (sums.length >= 95).any()


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://b.example.org/x?y#z", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "no scheme", None), (5, "http://a.example.org", ""), (3, "http://b.example.org/x?y#z", "<p>é</p>"), (None, "http://a.example.org", "<p>é</p>")]
    captures = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/archive")
    files = warc.write_index(captures, f"{tmp_path}/archive")
    read = warc.read_captures(captures, f"{tmp_path}/archive", files).collect()
    assert sorted((str(r.id), r.payload_bytes, r.record_type, str(r.refers_to)) for r in read) == [
        ("1", 9, "response", "None"),
        ("2", 0, "response", "None"),
        ("3", 9, "revisit", "1"),
        ("3", 9, "revisit", "1"),
        ("5", 0, "revisit", "2"),
        ("None", 9, "revisit", "1"),
    ]
    assert {r.payload for r in read if r.record_type == "response"} == {"<p>é</p>".encode(), b""}
    assert warc.Archive(f"{tmp_path}/archive", files).record("zz,unknown)/ 0 0") is None


def test_url_rules_against_brute_force(spark):
    hosts = ["net", "example.net", "a.example.net", "b.a.example.net", "myexample.net", "EXAMPLE.org", "org", "example.net:80", ""]
    urls = [f"http://{h}{p}" for h in hosts for p in ("", "/", "/en/", "/en/a/b?c", "/de#x")] + [None, "nothing", "http://example.net/en/"]
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/", "block"), ("org", "/de", "block"), ("example.net", None, "block")]
    pages = spark.createDataFrame([(i, u, "mine") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(found) == len(urls)
    for r in found:
        parts = re.search(r"://([^/?#]*)([^?#]*)", r.url or "")
        host, path = (parts[1].lower(), parts[2]) if parts else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if p and (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *(max(fits)[2:] if fits else (None, "allow")))


def test_fingerprints_within_a_radius(spark, odd_documents):
    texts = odd_documents.select("text").distinct().withColumn("row", F.monotonically_increasing_id())
    marks = fingerprints(texts, ["row"], "text").cache()
    assert marks.count() == texts.count()
    flipped = marks.select(F.col("high").bitwiseXOR(F.lit(0b1011)).alias("high"), F.col("low").bitwiseXOR(F.lit(1 << 62)).alias("low"))
    prefixed = lambda rows: rows.select(F.col("high").alias("query_high"), F.col("low").alias("query_low")).distinct()
    expected = prefixed(flipped).crossJoin(marks.select("high", "low").distinct()).where(distance("query_", "") <= 7).count()
    assert within_radius(flipped, marks, 7).count() == expected >= marks.select("high", "low").distinct().count()


def test_components_of_chains_and_groups(spark):
    links = [(i, i + 1) for i in range(9)] + [(a, b) for a in range(20, 40) for b in range(20, a)] + [(50, 51), (51, 50), (51, 52)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {frozenset(n for n in roots if roots[n] == root) for root in roots.values()} == {frozenset(range(10)), frozenset(range(20, 40)), frozenset({50, 51, 52})}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_splitting_crowded_buckets_takes_bounded_memory():
    """A text of several megabytes that is in many crowded buckets."""
    tokens = np.unique(np.random.default_rng(1).integers(0, 1 << 62, 700_000).astype(np.uint64))
    many, offsets = np.zeros(60, np.int64), np.array([0, len(tokens)])
    nodes = np.arange(1, 61, dtype=np.uint64)
    tracemalloc.start()
    text, deeper, around = chosen_path.split_buckets(many, nodes, tokens, offsets, 0.8)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 100 << 20
    alone = [chosen_path.split_buckets(many[:1], nodes[i : i + 1], tokens, offsets, 0.8) for i in range(60)]
    assert np.array_equal(deeper, np.concatenate([x[1] for x in alone])) and np.array_equal(around, np.concatenate([x[2] for x in alone]))


def test_full_filters_only_let_more_through(spark):
    values = np.random.default_rng(2).integers(-(1 << 62), 1 << 62, 5000)
    rows = spark.createDataFrame([(int(v),) for v in values], "v long")
    others = np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 5000).view(np.uint64)
    for bits, at_most in ((filters.MOST_BITS, 0.1), (1 << 12, 1.0)):
        filled = filters.bit_filter(rows, "v", bits)
        assert filters.holds(filled, values.view(np.uint64)).all() and filters.holds(filled, others).mean() <= at_most
