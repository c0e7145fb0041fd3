"""Mixing, sharding, URL rules and vector search on small tables made up for these tests."""

import random
import time
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from wearwatch.llm import mixing, sharding, url_rules, vector_search
from wearwatch.llm.steps import connected, saved


def test_schedule_stays_within_a_block_of_every_target():
    rng = random.Random(1)
    for _ in range(100):
        weights = [rng.randint(1, 30) for _ in range(rng.randint(1, 9))]
        slots, period = mixing.schedule(weights), sum(weights)
        assert sorted(s for own in slots for s in own) == list(range(period))
        for own, weight in zip(slots, weights):
            assert all(abs(sum(s < t for s in own) - weight * t / period) < 1 for t in range(period + 1))


def test_schedule_keeps_fractional_targets_however_long():
    weights = [100.4, 0.3] + [49.96] * 18
    blocks = [round(2000 * w) for w in weights]
    for own, weight in zip(mixing.schedule(blocks, weights), weights):
        # Up to where the first source runs out.
        assert all(abs(n - slot * weight / sum(weights)) < 1.01 for n, slot in enumerate(own) if slot < 1_990_000)


def test_sources_that_run_out_leave_their_share_to_the_others():
    slots = mixing.schedule([10, 40, 0, 3], [1.0, 1.0, 5.0, 0.0])
    assert sorted(s for own in slots for s in own) == list(range(53))
    assert max(slots[0]) < 20 and min(slots[3][1:]) >= 50


def test_mix_places_every_row_once_and_keeps_weights(spark):
    rows = [(i, "t", "big" if i % 3 else None, "x") for i in range(900)] + [(1000, "t", "small", "x")] * 2
    df = spark.createDataFrame(rows, "doc_id long, text string, source string, rank string")
    got = mixing.mix(df, F.xxhash64("doc_id"), {"big": 3, None: 1, "small": 1}, block_rows=5)
    assert got.columns == [*df.columns, "mix_block", "mix_slot", "mix_place"]
    found = sorted(got.collect(), key=lambda r: r.mix_place)
    assert len({r.mix_place for r in found}) == len(rows)
    assert Counter(r.doc_id for r in found) == Counter(r[0] for r in rows)
    start = Counter(r.source for r in found[2:402])
    assert abs(start["big"] - 300) <= 10
    assert mixing.mix(df.limit(0), F.xxhash64("doc_id")).count() == 0


def test_shards_are_even_and_slots_have_no_gaps(spark):
    # A third of all rows share one text.
    rows = [(i if i % 50 else None, "same" if i % 3 == 0 else f"text {i}", 7) for i in range(1000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard int")
    got = sharding.place_on_ring(df, F.xxhash64("text"), F.xxhash64("doc_id", "text"), 7).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(map(len, slots.values())) == [142, 143, 143, 143, 143, 143, 143]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.place_on_ring(df.limit(0), F.xxhash64("text"), F.xxhash64("doc_id"), 7).count() == 0


def test_slots_of_each_shard_follow_the_mixture(spark):
    rows = [(i, f"text {i}", "big" if i % 10 else "small") for i in range(8000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = corpus_pipeline.assign_shards(spark, corpus_pipeline.mix_sources(spark, df, ""), "")
    assert got.columns == [*df.columns, "shard", "slot"]
    found = sorted(got.collect(), key=lambda r: (r.shard, r.slot))
    assert [(r.shard, r.slot) for r in found] == [(s, n) for s in range(16) for n in range(500)]
    assert sorted(r.doc_id for r in found) == list(range(8000))
    # Weights are 3 to 1, so the small source lasts for the first 3,200 documents.
    assert 0.2 < sum(r.source == "small" for r in found if r.slot < 180) / (16 * 180) < 0.3
    assert not any(r.source == "small" for r in found if r.slot >= 300)


def test_longest_rule_decides(spark):
    urls = ["http://a.com/x", "HTTPS://EXAMPLE.com/en/1?q=/de/", "https://www.example.com/en/", "http://com", "com/x",
            None, "http://notexample.com/en/1", "http://a.net/es", "http://a.net/es/#x", "x://y://a.com/", "http://a.com?/en/"]
    df = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    got = Counter((r.url, r.rule, r.verdict) for r in url_rules.judge(df, url_rules.SITE_RULES).collect())
    rules = ["com/", "example.com/en/", "www.example.com/en/", None, None, None, "com/", None, "net/es/", None, None]
    assert got == Counter((u, r, "block" if r in ("example.com/en/", "net/es/") else "allow") for u, r in zip(urls, rules))
    assert url_rules.judge(df.limit(0), url_rules.SITE_RULES).count() == 0


def test_words_of_a_host_decide_where_no_rule_fits(spark):
    urls = {"http://blog.adult-x.example.net/en/": (None, "block"), "http://ADULT.org": (None, "block"),
            "http://adults.org/adult/": (None, "allow"), "http://a.org/x?adult": (None, "allow"),
            "http://adult.com/": ("com/", "allow"), "http://adult-x.net/fr/": ("net/fr/", "block")}
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    found = url_rules.judge(df, url_rules.SITE_RULES + url_rules.UNWANTED_HOSTS).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == urls


def test_rules_equal_trying_each_on_each_url(spark):
    rng = random.Random(4)
    hosts, paths = ["a.com", "b-c.com", "c.com", "x.b-c.com", "com"], ["/", "/en/", "/e", "/en-us/x/", "/en/x.y/"]
    rules = [url_rules.Rule(rng.choice(hosts), path, rng.choice(["allow", "block"])) for path in paths for _ in range(2)]
    rules = list({r.host + r.path: r for r in rules}.values())
    urls = [f"http://{h}{p}{tail}" for h in hosts for p in paths for tail in ("", "x", "/en/")]

    def longest(url):
        host, _, path = url[7:].partition("/")
        fits = [r for r in rules if (host == r.host or host.endswith("." + r.host)) and f"/{path}".startswith(r.path)]
        best = max(fits, key=lambda r: (len(r.host + r.path), r.host + r.path), default=None)
        return (best.host + best.path, best.verdict) if best else (None, "allow")
    found = url_rules.judge(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in found} == {u: longest(u) for u in urls}


def test_top_k_equals_scoring_all_pairs(spark):
    rng = np.random.default_rng(2)
    vectors = [(int(i), [float(x) for x in rng.normal(size=12)]) for i in range(300)]
    vectors += [vectors[0], vectors[0], (10, vectors[5][1]), (301, vectors[5][1])]
    odd = [(302, None), (None, vectors[1][1]), (303, [1.0] * 11 + [None]), (304, [float("nan")] * 12), (305, [float("inf")] * 12)]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = Counter(tuple(r) for r in vector_search.top_k(df, F.col("vec_id") % 10 == 0, 5).collect())
    ids = np.array([i for i, _ in vectors])
    numbers = np.floor(np.array([v for _, v in vectors]) * 1024).astype(np.int64)
    want = Counter()
    for row in np.flatnonzero(ids % 10 == 0):
        scores = numbers @ numbers[row]
        order = [i for i in np.lexsort((ids, -scores)) if i != row][:5]
        want.update((int(ids[row]), n, int(ids[i]), int(scores[i])) for n, i in enumerate(order, 1))
    assert got == want
    assert vector_search.top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_pruning_keeps_the_best(spark):
    rng = np.random.default_rng(3)
    vectors = rng.integers(-500, 500, (3000, 40)) + 200 * rng.integers(-3, 4, (3000, 1))
    q, ids, scores = vector_search.best(vectors[:20], vectors, np.arange(3000), 7)
    full = vectors[:20] @ vectors.T
    assert (scores.reshape(20, 7) == -np.sort(-full, axis=1)[:, :7]).all()


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    got = {r.id: r.root for r in connected(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_saved_rows_leave_no_shuffle_files(spark):
    def shuffled():
        found = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in found.mkString("\n").split("\n") if "shuffle_" in name}
    before = shuffled()
    rows = saved(spark.range(1000).groupBy((F.col("id") % 7).alias("key")).count())
    deadline = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not shuffled() - before
    assert rows.count() == 7
