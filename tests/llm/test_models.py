"""Learned and searching operators, on rows made up for the test."""

import random
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import language, mixing, neighbours, personal_data, toxicity
from quarry.llm.samples import sample, sampled_texts

WORDS = {"en": "the house and with that bird stone".split(), "de": "das haus und mit dass vogel stein".split()}


def texts_of(lang, n, seed, more=()):
    draw = random.Random(seed)
    return [" ".join([*draw.choices(WORDS[lang], k=12), *more]) for _ in range(n)]


def test_toxic_words_are_learned_from_positive_and_unlabelled_texts(spark):
    rows = [(i, t, 0) for i, t in enumerate(texts_of("en", 300, 1))]
    rows += [(1000 + i, t, 1) for i, t in enumerate(texts_of("en", 60, 2, ["grumbleword"]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(docs, docs)
    new = spark.createDataFrame([("a bird GRUMBLEWORD",), ("a bird",), ("",), (None,)], "text string")
    scores = [r["score"] for r in toxicity.toxicity_scores(new, model).collect()]
    assert scores[0] > 0.5 and max(scores[1:]) < 0.3
    assert toxicity.train_toxicity(docs.limit(0), docs).weights == {}


def test_all_unlabelled_texts_teach_in_parts(spark):
    toxic = texts_of("en", 60, 2, ["grumbleword"])
    rows = [(i, t) for i, t in enumerate(texts_of("en", 900, 1) + toxic)] + [(None, ""), (5, "a bird")]
    texts = spark.createDataFrame(rows, "id long, text string")
    words = toxicity.pa.array([sorted(set(t.split())) for t in toxic])
    whole, parts = (toxicity.fit(words, texts, 0.06, part_texts=n) for n in (8000, 200))
    assert whole.score("a bird grumbleword") > 0.5 and parts.score("a bird grumbleword") > 0.5
    assert max(whole.score("the bird"), parts.score("the bird")) < 0.3


def test_three_thousand_toxic_texts_are_all_learned_from(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "fit", lambda toxic, unlabelled, prior: seen.append(len(toxic)))
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("a bird").alias("text"), F.lit(1).alias("toxic"))
    toxicity.train_toxicity(docs, docs)
    assert seen == [3000]


def test_texts_are_drawn_before_the_join_with_their_labels(spark):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("bird "), "id").alias("text"))
    labels = spark.range(0, 400, 2).select(F.col("id").alias("doc_id"), (F.col("id") % 4 == 0).cast("int").alias("toxic"))
    toxic = toxicity.labelled_texts(docs, labels, "toxic").where("toxic = 1")
    drawn = sampled_texts(toxic, "doc_id", 20)
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join Inner") < plan.index("Join LeftSemi")
    rows = sorted(drawn.collect())
    assert 0 < len(rows) < 50 and rows == sorted(sample(toxic, "doc_id", 20).collect())


def test_languages_by_words_then_by_character_pieces(spark):
    rows = [(i, t, lang) for lang in WORDS for i, t in enumerate(texts_of(lang, 40, lang))] + [(1, None, "en"), (2, "x", None)]
    model = language.train_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = spark.createDataFrame(
        [("the bird",), ("DAS haus",), ("vogelhaus",), ("12 !",), ("② ½ Ⅷ",), (None,), ("",)], "text string"
    ).withColumns({"score": F.lit("clashes"), "prediction": F.lit("stays")})
    found = language.predict_language(new, model).collect()
    assert [(r["lang_pred"], r["score"] > 0.5) for r in found] == [("en", True), ("de", True), ("de", True)] + [("und", False)] * 4
    assert {r["prediction"] for r in found} == {"stays"}


def test_only_drawn_texts_of_large_languages_are_learned_from(spark):
    rows = [(i, "the bird", "en") for i in range(2000)] + [(i, "das haus", "de") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train_language(docs, docs_per_language=100)
    assert model.languages == ["de", "en"] and set(model.rows[0]) == {"the", "bird", "das", "haus"}
    assert language.train_language(docs.limit(0)).languages == []


# Invented addresses and numbers.
PERSONAL = [
    "mail a.b@x.example.com, or @ and b@c and a@b.c@d.e.",
    "1.2.3.4.5.6.7.8 300.1.1.1 10.0.0.1",
    "card 4111 1111 1111 1111, 4111111111111112 and 1-2",
    "+1 (555) 555-0100 +44 1 +12345678901234567",
    "1" * 5000 + "." + "a" * 5000 + "@",
    "+1 (555) 555-0100 10.0.0.1",
    "",
    None,
]


def plain_spans(text):
    kinds = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }
    found = []
    for rank, (kind, pattern) in enumerate(kinds.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            if (
                kind == "email"
                or (kind == "ip" and all(int(x) <= 255 for x in m.group().split(".")))
                or (kind == "card" and 12 <= len(digits) <= 19 and personal_data.luhn(digits))
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                found.append((m.start(), rank, m.end(), kind))
    return [(kind, a, b) for a, _, b, kind in sorted(found)]


def test_certain_spans_follow_the_patterns(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(PERSONAL)], "doc_id long, text string")
    model = personal_data.train_spans(docs)
    got = {r["doc_id"]: r for r in personal_data.personal_spans(docs, model).collect()}
    for i, text in enumerate(PERSONAL):
        assert [tuple(s) for s in got[i]["certain_spans"]] == plain_spans(text or "")
    masked = [r["text"] for r in personal_data.mask_personal_data(docs, model).orderBy("doc_id").collect()]
    assert masked[0].startswith("mail <email>, or @") and masked[-2:] == ["", None]
    assert "555-0100" not in masked[3]
    assert personal_data.train_spans(docs.limit(0)).find("no data") == ([], [])


def test_rare_formats_of_a_large_table_are_learned(spark):
    # Invented numbers: one text for each length, among many without any.
    numbers = F.concat(F.lit("+"), F.substring(F.lit("234567892345678"), 1, (F.col("id") / 30_000).cast("int") + 9))
    text = F.when(F.col("id") % 30_000 == 0, numbers).otherwise("none")
    model = personal_data.train_spans(spark.range(210_000).select(F.col("id").alias("doc_id"), text.alias("text")))
    assert {f"phone digits {n}" for n in range(9, 16)} <= set(model.weights)


def test_check_digits():
    assert personal_data.luhn("4111111111111111") and not personal_data.luhn("4111111111111112")


def test_neighbours_equal_brute_force_with_ties(spark):
    draw = np.random.default_rng(4)
    v = draw.integers(-3, 4, (260, 3)).astype(float)
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(999, None), (None, [1.0, 2.0, 3.0]), (0, v[0].tolist())]
    table = spark.createDataFrame(rows, "id long, v array<double>")
    found = neighbours.top_inner_products(table, F.col("id") % 10 == 0, "id", "v", k=4, block_rows=50).collect()
    want = set()
    for q in range(0, 260, 10):
        ranked = sorted((-int(v[q] @ v[i]), i) for i in range(260) if i != q)[:4]
        want |= {(q, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in found} == want and len(found) == len(want)
    assert neighbours.top_inner_products(table.limit(0), F.lit(True), "id", "v").count() == 0


def test_clustered_vectors_meet_few_others(spark):
    """Twenty far-apart clusters: a query meets little more than its own, and of
    rows with one id the least vector counts."""
    draw = np.random.default_rng(3)
    centre = np.eye(20, dtype=int)[np.arange(2000) % 20] * 1000
    v = centre + draw.integers(-9, 10, (2000, 20))
    rows = [(i, [float(x) for x in v[i]]) for i in range(2000)]
    table = spark.createDataFrame([*rows, (7, [9999.0] * 20), rows[8], (None, rows[0][1]), (5000, None)], "id long, v array<double>")
    is_query = F.col("id") % 2 == 0
    found = neighbours.top_inner_products(table, is_query, "id", "v", k=3, max_pivots=64, block_rows=100).collect()
    scores = v @ v.T
    want = {(q, r + 1, i, int(scores[q, i])) for q in range(0, 2000, 2) for r, i in enumerate([i for i in np.lexsort((np.arange(2000), -scores[q])) if i != q][:3])}
    assert {tuple(r) for r in found} == want and len(found) == len(want)

    own = spark.createDataFrame([(*r, r[0] % 2 == 0) for r in rows], "id long, vector array<double>, query boolean")
    seen = {"rows": 2000, "queries": 1000, "width": 20}
    left, right = neighbours.matched_groups(own, seen, 3, 1000, 100)
    # Without bounds, each of 1,000 queries would go to 20 blocks or more.
    assert right.count() < 8000 and left.count() < 2000 * 10 * 0.6


def test_raking_meets_the_targets_of_all_groups(spark):
    draw = random.Random(8)
    rows = [
        (i, "one two three four", "big" if draw.random() < 0.7 else "small", draw.choice(["en", "en", "de", None]), "kept")
        for i in range(6000)
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, mix_source string")
    groups = {"source": F.col("source"), "language": F.col("lang")}
    weights = {"source": {"big": 1, "small": 1}, "language": {"en": 1, "de": 1, "unknown": 2}}
    got = mixing.mix_to_targets(docs, groups, weights=weights, keep=0.4).toPandas()
    assert abs(len(got) / 6000 - 0.4) < 0.04
    assert abs((got["mix_source"] == "big").mean() - 0.5) < 0.05
    assert abs((got["mix_language"] == "unknown").mean() - 0.5) < 0.05
    assert mixing.mix_to_targets(docs.limit(0), groups).count() == 0


def test_texts_without_blanks_weigh_by_their_length(spark):
    texts = ["one two three four", "one\ttwo\nthree\tfour", "石鸟房子" * 50, "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    weights = [r[0] for r in docs.orderBy("doc_id").select(mixing.token_weight(F.col("text"))).collect()]
    assert weights == [4.5, 4.5, 150.0, 1.0, 1.0]
