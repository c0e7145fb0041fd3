"""Corpus operators on small documents made up for these tests."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearwatch.llm import contamination, language, personal, quality, similar, toxicity
from wearwatch.llm.learning import labelled_sample

DOCS = "doc_id long, text string"


def sentence(rng, words=60, prefix="w"):
    return " ".join(f"{prefix}{rng.randint(0, 5000)}" for _ in range(words))


def brute_components(rows, words, percent):
    sets = []
    for _, text in rows:
        w = (text or "").lower().split()
        size = min(words, len(w))
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} if w else set())
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                root = [root[b] if r == root[a] else r for r in root]
    ids = [[rows[j][0] for j in range(len(rows)) if root[j] == root[i] and rows[j][0] is not None]
           for i in range(len(rows))]
    return sorted((str(rows[i][0]), len(sets[i]), str(min(ids[i], default=None))) for i in range(len(rows)))


@pytest.mark.parametrize("words, percent", [(3, 90), (5, 80)])
def test_similar_components_equal_brute_force(spark, words, percent):
    rng = random.Random(percent)
    rows = [(None, None), (1, None), (2, ""), (3, "  \n"), (4, "One"), (5, "one"), (5, "one"), (None, "one two")]
    for base in range(12):
        text = sentence(rng, rng.choice([4, 12, 80, 300])).split()
        for _ in range(rng.randint(1, 9)):
            copy = list(text)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"x{rng.randint(0, 999)}"
            rows.append((len(rows), " ".join(copy)))
    df = spark.createDataFrame(rows, DOCS).withColumn("row", F.lit("other column"))
    got = similar.similar_components(df, words, percent)
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got.collect()) == \
        brute_components(rows, words, percent)
    kept = similar.without_near_duplicates(df, words, percent)
    assert kept.columns == df.columns
    # One row for each component with words, and one for each distinct row without.
    labels = {c for _, n, c in brute_components(rows, words, percent) if n}
    assert kept.count() == len(labels) + len({r for r in rows if not (r[1] or "").split()})


def test_link_finds_every_component_over_many_groups():
    rng = np.random.default_rng(1)
    base = rng.integers(1, 2 ** 63, 120).astype(np.uint64)
    sets = []
    for _ in range(400):
        own = base.copy()
        own[rng.integers(0, 120, rng.integers(0, 12))] = rng.integers(1, 2 ** 63)
        sets.append(np.unique(own))
    root = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(np.intersect1d(sets[a], sets[b]))
            if root[a] != root[b] and 100 * both >= 90 * (len(sets[a]) + len(sets[b]) - both):
                root = [root[b] if r == root[a] else r for r in root]
    assert len(similar.link(sets, 90)) == len(sets) - len(set(root))


def test_similar_components_of_an_empty_table(spark):
    empty = spark.createDataFrame([], DOCS)
    assert similar.similar_components(empty, 3, 90).count() == 0


def test_contamination_finds_whole_and_altered_items_only(spark):
    rng = random.Random(2)
    items = [(i, f"{sentence(rng, 20, 'q')}.\n{sentence(rng, 8, 'a')}.") for i in range(50)]
    altered = items[3][1].split()
    altered[5] = "changed"
    docs = [(1, f"{sentence(rng)} {items[7][1]} {sentence(rng)}"), (2, f"{sentence(rng, 200)} {' '.join(altered)}"),
            (3, f"{sentence(rng)} {' '.join(items[9][1].split()[:12])} {sentence(rng)}"), (4, None), (5, ""),
            (6, sentence(rng, 500)), (None, items[1][1].upper())]
    benchmark = spark.createDataFrame(items + [(None, "no id here"), (99, None), (98, "word")], "item_id long, text string")
    df = spark.createDataFrame(docs, DOCS)
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated(df, benchmark).collect()}
    assert found == {(1, 7), (2, 3), (None, 1)}
    assert {r.doc_id for r in contamination.without_benchmark(df, benchmark).collect()} == {3, 4, 5, 6}
    assert contamination.contaminated(df, benchmark.limit(0)).count() == 0


def test_search_equals_scoring_every_piece():
    rng = random.Random(3)
    for _ in range(40):
        index = contamination.Index([(i, " ".join(rng.choices("abcdefgh", k=rng.randint(2, 9))))
                                     for i in range(rng.randint(1, 300))])
        query = set(rng.sample(sorted(index.most), min(12, len(index.most))))
        scores = np.zeros(len(index.owner))
        for pair in query:
            for piece, weight in index.lists[pair][1]:
                scores[piece] += weight
        sure = np.abs(scores - 0.4) > 1e-9
        got = {p for p, _ in index.search(query, 0.4) if sure[p]}
        assert got == set(np.flatnonzero((scores >= 0.4) & sure))


PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    def valid(kind, found):
        digits = re.sub("[^0-9]", "", found)
        return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
                "card": 12 <= len(digits) <= 19 and personal.luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
    return sorted((m.start(), k, m.end()) for k, (kind, p) in enumerate(PATTERNS.items())
                  for m in re.finditer(p, text) if valid(kind, m[0]))


def test_personal_spans_equal_the_plain_patterns():
    rng = random.Random(4)
    for _ in range(5000):
        text = "".join(rng.choice("a@.1 -2+(b)5é") for _ in range(rng.randint(0, 40)))
        assert [(a, k, b) for a, k, b, ok in personal.spans(text) if ok] == plain_spans(text)


def test_personal_data_handles_long_and_missing_texts(spark):
    # Addresses and numbers are made up for this test.
    rows = [(1, None), (2, ""), (3, "1" * 200_000), (4, "a" * 200_000 + "@"), (None, "mail me: jo@example.org"),
            (5, "card 4111 1111 1111 1111, host 10.0.0.1, call +1 (212) 555-0100"), (5, "@a.b " * 20_000)]
    got = personal.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((r.n_email, r.n_ip, r.n_card, r.n_phone) for r in got) == [(0, 0, 0, 0)] * 5 + [(0, 1, 1, 1), (1, 0, 0, 0)]
    assert personal.find_personal_data(spark.createDataFrame([], DOCS)).count() == 0


def test_added_spans_need_no_context_word(spark):
    # Addresses and tokens are made up for this test.
    token = "0123456789abcdef" * 2
    rows = [(i, f'see jo{i} [at] site [dot] org or share token = "{token}"') for i in range(40)]
    rows += [(40, f'jo@mail.example.com token = "{token}"')]
    got = {r.doc_id: r.spans for r in personal.find_personal_data(spark.createDataFrame(rows, DOCS)).collect()}
    assert all("email:4:" in got[i] and "secret:" in got[i] for i in range(40))
    assert "secret:" in got[40]
    assert not personal.AGAINST.search("please share this") and personal.AGAINST.search("sha256: ")


def test_known_values_count_only_where_they_belong():
    known = personal.GAZETTEER
    assert known["card"].search("4845168114407329") and not known["card"].search("7536784127813050")
    assert known["phone"].search("(843) 555-0100") and known["phone"].search("(826) 555-0100")
    assert known["ip"].search("172.16.0.1") and not known["ip"].search("172.32.0.1") and not known["ip"].search("8.10.1.1")
    assert known["email"].search("jo@site.org") and not known["email"].search("jo@site.zorg")


def test_secrets_of_any_length_are_proposed_unless_they_overlap_a_valid_span():
    # Tokens and the address are made up for this test.
    token = "a1" * 500
    assert [(k, b - a) for a, k, b, _ in personal.candidates(f'token = "{token}"')] == [(4, 1000)]
    short = "4111111111111111 " * 6
    address = "a1" * 50 + "@example.org"
    assert {k for _, k, _, _ in personal.candidates(f"{short}={address}")} == {0, 2}


def labelled(spark, bad, good, count=400):
    rows = [(i, bad(i) if i % 4 == 0 else good(i), int(i % 4 == 0)) for i in range(count)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_toxicity_learns_insults(spark):
    # The insult and all sentences are made up for this test.
    rng = random.Random(5)
    common = "the river runs along green fields where people walk home after work in late summer light".split()

    def plain():
        return " ".join(rng.choices(common, k=40))
    df = labelled(spark, lambda i: f"{plain()}. You are a zorgling. {plain()}", lambda i: plain())
    model = toxicity.ToxicityModel.fit(df.where("doc_id < 300"))
    scored = model.score(df.where("doc_id >= 300").withColumn("score", F.lit("old"))).collect()
    assert all((r.score >= 0.5) == bool(r.label) for r in scored)
    odd = model.score(spark.createDataFrame([(1, None), (2, "")], DOCS)).collect()
    assert all(r.score < 0.5 for r in odd)
    assert toxicity.ToxicityModel.fit(df.limit(0)).score(df).where("score >= 0.5").count() == 0


def test_clauses_weigh_targets_negation_and_threats():
    lexicon, table = toxicity.Lexicon({"fool": 4.0}), toxicity.compose(
        toxicity.TARGETED, toxicity.NEGATED, toxicity.REPORTED)
    total = lambda text: sum(toxicity.clause_scores(text, lexicon, table)[0])
    assert total("you fool") > total("fool") > total("not fool") > 0
    assert total("kill the lights") == 0 < total("they said you kill") < total("you kill")
    assert total("not. fool") == total("fool")
    assert total("you aren't a fool") < total("you are a fool")
    # Made-up threats, with the target before or after them; the last ones threaten nobody.
    for threat in ("I will kill you", "kill you", "we will destroy them", "ich werde dich töten", "je vais te tuer", "te mataré"):
        assert total(threat) == toxicity.THREAT_WEIGHT * toxicity.AIMED[2][1]
        assert total(f"he said: {threat}") == total(threat) > total(f"he said {threat}") > 0
    assert total("they kill time") == total("kill the lights") == total("you. kill") == 0


def test_composed_grammar_equals_its_transducers_one_by_one():
    rng, kinds = random.Random(8), {"fool": "insult", "kill": "threat", "you": "target", "he": "person", "not": "negation",
                                    "said": "report", "so": "other", ".": "end"}
    lexicon, table = toxicity.Lexicon({"fool": 4.0}), toxicity.compose(
        toxicity.TARGETED, toxicity.NEGATED, toxicity.REPORTED)
    for _ in range(300):
        words = rng.choices(list(kinds), k=12)
        expected = []
        for clause in " ".join(words).split("."):
            kind = [kinds[w] for w in clause.split()]
            sums = {"insult": 0.0, "threat": 0.0}
            for n, word in enumerate(kind):
                if word in sums:
                    factor = 1.0
                    for machine in (toxicity.NEGATED, toxicity.REPORTED):
                        state = 0
                        for before in kind[:n]:
                            state = machine[state].get(getattr(toxicity, before.upper(), 0), (state, 1.0))[0]
                        factor *= machine[state].get(getattr(toxicity, word.upper()), (state, 1.0))[1]
                    sums[word] += factor * (4.0 if word == "insult" else toxicity.THREAT_WEIGHT)
            aim = toxicity.AIMED[2 if "target" in kind else 1 if "person" in kind else 0]
            expected.append(sums["insult"] * aim[0] + sums["threat"] * aim[1])
        found, _ = toxicity.clause_scores(" ".join(words), lexicon, table)
        assert np.allclose(found, [e for e in expected if e])


def test_quality_ranks_by_preference(spark):
    rng = random.Random(6)
    df = labelled(spark, lambda i: sentence(rng), lambda i: " | ".join(sentence(rng, 20).split()))
    model = quality.QualityModel.fit(df.where("doc_id < 300"))
    scored = model.score(df.where("doc_id >= 300"), 0.3).collect()
    assert all((r.score >= 0.3) == bool(r.label) for r in scored)
    assert model.score(spark.createDataFrame([(1, None), (2, "")], DOCS), 0.3).where("score is null").count() == 0
    assert quality.QualityModel.fit(df.limit(0)).score(df, 0.3).count() == df.count()


def test_labelled_sample_takes_each_id_once(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (None, "c")], DOCS)
    labels = spark.createDataFrame([(1, 0), (1, 1), (2, None), (3, 0), (None, 1)], "doc_id long, toxic int")
    assert sorted((r.doc_id, r.label) for r in labelled_sample(docs, labels, "toxic").collect()) == [(1, 1.0), (3, 0.0)]


def test_quality_learns_the_same_from_features(spark):
    rng = random.Random(7)
    df = labelled(spark, lambda i: sentence(rng), lambda i: " | ".join(sentence(rng, 20).split())).where("doc_id < 100")
    texts, shapes = quality.QualityModel.fit(df), quality.QualityModel.fit(quality.featured(df))
    assert np.allclose(texts.beta, shapes.beta) and texts.cut == pytest.approx(shapes.cut)


def test_few_labels_do_not_shuffle_documents(spark):
    # Texts and labels are made up for this test.
    ids = spark.range(1000).withColumnRenamed("id", "doc_id")
    repeated = ids.crossJoin(spark.range(30)).crossJoin(spark.range(30)).select("doc_id", F.lit(1).alias("toxic"))
    found = labelled_sample(ids.withColumn("text", F.lit("a")), repeated, "toxic")
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_labels_of_millions_of_documents_do_not_shuffle_them(spark):
    # Texts and labels are made up for this test.
    ids = spark.range(-1_000_000, 3_000_000).withColumnRenamed("id", "doc_id")
    found = labelled_sample(ids.withColumn("text", F.lit("a")), ids.withColumn("toxic", F.pmod("doc_id", F.lit(3))), "toxic")
    assert found.where("label = pmod(doc_id, 3)").count() == found.count() == 4_000_000
    assert "Exchange hashpartitioning" not in found._jdf.queryExecution().executedPlan().toString()


def test_insults_are_weighed_by_the_documents_that_use_them(spark):
    # Insults and texts are made up for this test; one insult is in a single toxic document.
    df = spark.createDataFrame([(f"zorg blam {i}", 1.0) for i in range(9)] + [("quux", 1.0)]
                               + [("blam", 0.0)] * 8 + [("calm", 0.0)] * 12, "text string, label double")
    odds = toxicity.learn_odds(df)
    assert odds["zorg"] == pytest.approx(np.log(9.2 / 11) - np.log(0.5 / 21))
    assert not {"blam", "quux", "calm"} & odds.keys()


def test_toxicity_counts_each_text_once_to_learn_all_odds(spark):
    # Texts are made up for this test. Each read of one adds to `reads`.
    reads = spark.sparkContext.accumulator(0)

    def seen(batches):
        for batch in batches:
            reads.add(len(batch))
            yield batch
    df = spark.createDataFrame([(i, "zorg" if i % 4 == 0 else "calm", float(i % 4 == 0)) for i in range(80)],
                               "doc_id long, text string, label double").mapInArrow(seen, "doc_id long, text string, label double")
    model = toxicity.ToxicityModel.fit(df)
    assert model.odds["zorg"] == pytest.approx(np.log(20.2 / 21) - np.log(0.5 / 61))
    assert reads.value == 2 * 80  # once to count words, once for the features


def test_classifiers_learn_from_every_labelled_document(spark):
    ids = spark.range(25_000).withColumnRenamed("id", "doc_id")
    found = labelled_sample(ids.withColumn("text", F.lit("a")), ids.withColumn("toxic", F.lit(1)), "toxic")
    assert found.count() == 25_000


def test_every_document_is_in_a_preference_pair(spark):
    rows = spark.range(50).select((F.col("id") < 3).cast("int").alias("key"), "id", F.array(F.pow(2.0, "id")).alias("features"))
    found = {r.features[0] for r in quality.preferences(rows, {0: 47, 1: 3}, 2).collect()}
    good, bad = [2.0 ** n for n in range(3)], [2.0 ** n for n in range(3, 50)]
    assert all(any(g - b in found for g in good) for b in bad) and all(any(g - b in found for b in bad) for g in good)


def test_automaton_walks_exactly_the_substrings():
    rng = random.Random(7)
    text = [rng.randint(0, 2) for _ in range(60)]
    table = language.suffix_automaton(text, 3)
    held = {tuple(text[i:j]) for i in range(60) for j in range(i, 61)}
    for _ in range(3000):
        word, state = tuple(rng.randint(0, 2) for _ in range(rng.randint(1, 8))), 0
        for c in word:
            state = table[state, c] if state >= 0 else -1
        assert (state >= 0) == (word in held)


def test_languages_of_texts_with_and_without_letters(spark):
    rng = random.Random(8)
    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(50))
    rows = [(i, text("abcde" if i % 2 else "vwxyz"), "one" if i % 2 else "two") for i in range(60)]
    docs = spark.createDataFrame(rows + [(90, None, "one"), (91, "words", None)], "doc_id long, text string, lang string")
    model = language.LanguageModel.fit(docs)
    asked = spark.createDataFrame([(1, text("ABCDE") * 9), (2, text("vwxyz")), (3, None), (4, "12 ... 3"), (5, "")], DOCS)
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in model.predict(asked, ["doc_id"]).collect()}
    assert got == {1: ("one", True), 2: ("two", True), 3: ("und", False), 4: ("und", False), 5: ("und", False)}
    none = language.LanguageModel.fit(docs.limit(0)).predict(asked, ["doc_id"])
    assert {r.lang_pred for r in none.collect()} == {"und"}
