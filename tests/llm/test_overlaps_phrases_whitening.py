"""Similar sets of word runs, collocations and whitening against plain versions of their rules."""

import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import collocations, shingle_join, whitening

SPACE = re.compile(r"[^ \t-\r]+")


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def near_copies(draw, words, length, edits, count):
    """Made up for the test: copies of one text, each with some words replaced."""
    base = draw.choices(words, k=length)
    out = []
    for _ in range(count):
        copy = list(base)
        for at in draw.sample(range(length), draw.randint(0, edits)):
            copy[at] = draw.choice(words)
        out.append(" ".join(copy))
    return out


def plain_groups(rows, percent=90):
    def runs(text):
        found = SPACE.findall(lowered(text))
        return frozenset(tuple(found[i : i + 3]) for i in range(max(1, len(found) - 2))) if found else frozenset()

    sets = [runs(text) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    smallest = {g: min(rows[i][0] for i in range(len(rows)) if group[i] == g) for g in set(group)}
    return sorted((i, len(s), smallest[g]) for (i, _), s, g in zip(rows, sets, group, strict=True))


def test_groups_of_similar_sets_are_those_of_all_pairs(spark):
    draw = random.Random(11)
    words = ["".join(draw.choices("abcdeéA", k=draw.randint(2, 6))) for _ in range(400)]
    texts = near_copies(draw, words, 90, 5, 70) + near_copies(draw, words, 25, 1, 20) + near_copies(draw, words, 300, 12, 15)
    texts += [" ".join(draw.choices(words, k=draw.randint(1, 60))) for _ in range(30)]
    texts += ["", None, " \n", "One", "one", "one two", "ONE\ttwo", "Two one", "É x y", "é x y", texts[3].upper(), texts[3], "w " * 5000]
    rows = [(7 * i % 1009, text) for i, text in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in rows], "doc_id long, text string, node string, size int")
    got = shingle_join.similar_sets(docs).collect()
    want = plain_groups(rows)
    assert sorted(tuple(r) for r in got) == want
    assert len({g for _, _, g in want}) < len(rows) - 30  # many are linked


def test_similar_sets_of_repeated_and_missing_ids(spark):
    rows = [(4, "a b c d"), (4, "a b c d"), (None, "a b c d"), (None, "z"), (2, None), (3, None), (9, "A b  c d")]
    got = shingle_join.similar_sets(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(map(tuple, got), key=key) == sorted(
        [(4, 2, 4), (4, 2, 4), (None, 2, 4), (None, 1, None), (2, 0, 2), (3, 0, 3), (9, 2, 4)], key=key
    )
    assert shingle_join.similar_sets(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_only_sets_of_compared_pairs_are_moved(spark):
    rows = [(node, part, [node + 1000 * i for i in range(20)]) for node in range(500) for part in range(2)]
    rows += [(node, 2, [*range(-400, 0)]) for node in (3, 5, 8)]
    segments = spark.createDataFrame(rows, "node long, fragment int, runs array<long>")
    # The segments' nodes are hashes of sets, spread over all 64 bits.
    segments = segments.withColumn("node", F.xxhash64("node"))
    pairs = spark.createDataFrame([(3, 5, 440, 440), (5, 9, 440, 40)], "a long, b long, size_a long, size_b long")
    pairs = pairs.withColumns({"a": F.xxhash64("a"), "b": F.xxhash64("b")})
    found = shingle_join._overlapping(pairs, segments, 80)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") >= 2
    assert [tuple(r) for r in found.collect()] == [tuple(r) for r in pairs.limit(1).select("a", "b").collect()]


def plain_collocations(rows, support, best):
    counts, totals, out = defaultdict(Counter), Counter(), []
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lowered(text)):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, c in counts.items():
        phrases = {p: a for p, a in c.items() if a >= support and len(p) > 1}
        inner = {(p[i:j], a) for p, a in phrases.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p)}
        ranked = []
        for p, a in phrases.items():
            if (p, a) not in inner:
                parts = [(c[p[:k]], c[p[k:]]) for k in range(1, len(p))]
                score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(parts))
                ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:best], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("shard_words", [300, 1 << 20])
def test_collocations_equal_plain_counts(spark, shard_words):
    draw = random.Random(2)
    words = ["".join(draw.choices("abé'", k=draw.randint(1, 3))) for _ in range(12)]
    rows = [(draw.choice(["en", "de", None]), " ".join(draw.choices([*words, "New york", "x.", "Q\ty", ",", "\v"], k=draw.randint(0, 90)))) for _ in range(120)]
    # Odd rows: null, blank and repeated texts, and one long text of a single word.
    rows += [("en", None), ("en", ""), (None, " . "), ("und", "New york new York"), *[("fr", "au revoir, au revoir")] * 6, ("es", "la " * 3000)]
    docs = spark.createDataFrame([(lang, text, 1, 2) for lang, text in rows], "lang string, text string, a int, hash int")
    got = collocations.collocations(docs.repartition(4), support=6, best=25, shard_words=shard_words).collect()
    assert sorted(tuple(r) for r in got) == plain_collocations(rows, 6, 25)
    assert collocations.collocations(docs.limit(0)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 40])
@pytest.mark.parametrize("kind", ["random", "repeated", "equal"])
def test_leading_eigenvectors_solve_the_matrix(size, kind):
    rows = np.random.default_rng(size).standard_normal((3 * size + 3, size))
    if kind == "repeated":
        rows[:, size // 2 :] = rows[:, : size - size // 2]
    matrix = np.eye(size) if kind == "equal" else rows.T @ rows
    values, vectors = whitening.leading_components(matrix, 4)
    assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][: len(values)], rtol=1e-12)
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * values[0]
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12


def test_whitened_components_match_a_plain_fit(spark):
    draw = np.random.default_rng(4)
    vectors = (draw.standard_normal((300, 7)) * np.arange(1, 8)).astype(np.float32).tolist()
    rows = [(i, v) for i, v in enumerate(vectors)] + [(i + 500, vectors[0]) for i in range(200)]
    # Odd rows, none of which takes part.
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 5), (903, [float("nan")] + [0.0] * 6), (904, [float("inf")] + [0.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").withColumn("x", F.lit("clash"))
    got = whitening.whiten(table).collect()
    x = np.floor(np.array([v for _, v in rows], np.float64) * 256)
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = (x - fit.mean(axis=0)) @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    deviations = ((len(fit) * x - fit.sum(axis=0)) ** 2).sum(axis=1)
    place = {i: k for k, (i, _) in enumerate(rows)}
    assert len(got) == 4 * len(rows)
    for r in got:
        k = place[r["vec_id"]]
        assert (r["n"], r["deviation"]) == (len(fit), int(deviations[k]))
        assert abs(abs(r["whitened"]) - abs(want[k, r["component"] - 1])) < 1e-9
        assert abs(r["explained"] - values[::-1][r["component"] - 1] / values.sum()) < 1e-9 and r["identity_error"] < 1e-9


def test_whitening_without_variance_or_rows(spark):
    schema = "vec_id long, embedding array<float>"
    for rows in ([], [(1, None)], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        assert whitening.whiten(spark.createDataFrame(rows, schema)).count() == 0
    line = whitening.whiten(spark.createDataFrame([(1, [0.0, 0.0]), (None, [1.0, 1.0])], schema)).collect()
    assert [(r["component"], round(abs(r["whitened"]), 9), r["explained"]) for r in line] == [(1, 1.0, 1.0)] * 2


def test_whitening_deviations_are_exact_or_null():
    fitted = whitening.Whitening(1 << 30, [5, -7], np.eye(2), np.ones(2), np.ones(2), 0.0)
    assert fitted.deviations(np.array([[1, 0], [1 << 40, 0]])) == [((1 << 30) - 5) ** 2 + 49, None]


def test_pairs_that_few_fragments_tell_apart_are_not_compared_as_a_whole(spark, monkeypatch):
    """Sets 1 and 2 share nine in ten runs, 3 shares few with either, and 4 has no run in the first fragments."""
    compared = []
    whole = shingle_join._compared
    monkeypatch.setattr(shingle_join, "_compared", lambda pairs, parts: compared.append((pairs, parts)) or whole(pairs, parts))
    parts = shingle_join.RARE_PARTS + shingle_join.FREQUENT_PARTS
    sets = {1: range(100), 2: range(2, 100), 3: range(90, 190)}
    rows = [(node, part, [part * 1000 + run for run in runs]) for node, runs in sets.items() for part in range(parts)]
    rows += [(4, part, [part * 1000 + run for run in range(100)]) for part in (1, 2)]
    segments = spark.createDataFrame(rows, "node long, fragment int, runs array<long>")
    size = {node: sum(len(runs) for other, _, runs in rows if other == node) for node in (1, 2, 3, 4)}
    pairs = [(a, b, size[a], size[b]) for a in size for b in size if a < b]
    found = shingle_join._overlapping(spark.createDataFrame(pairs, "a long, b long, size_a long, size_b long"), segments, 90)
    assert [tuple(row) for row in found.collect()] == [(1, 2)]
    (_, few), (left, every) = compared
    assert few.count() < every.count() / 3
    assert {(row["a"], row["b"]) for row in left.collect()} == {(1, 2), (1, 4), (2, 4), (3, 4)}


def test_mining_phrases_takes_little_memory():
    shard = collocations.Shard()
    size = 1 << 22
    for i in range(20_000):
        shard.numbers[b"w%d" % i]
    shard.parts.append((np.random.default_rng(0).random(size) ** 4 * 20_000).astype(np.int32))
    shard.close()
    pairs = np.full(1 << 20, (1 << 64) - 1, np.uint64)  # lets all phrases pass
    for run in (shard.frequent(10, 5), shard.counted(pairs, 2)):
        tracemalloc.start()
        for _ in run:
            pass
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 24 * size


def test_mining_phrases_sends_rows_in_proportion_to_the_texts(spark, monkeypatch):
    """Ten times the texts bring rare pairs of words nearer to the support, but none reaches it."""
    tables = []
    over_shards = collocations._over_shards
    monkeypatch.setattr(collocations, "_over_shards", lambda *args: tables.append(over_shards(*args)) or tables[-1])
    draw = random.Random(5)
    words = [f"w{i}" for i in range(100)]
    sent = []
    for parts in (1, 10):
        rows = [("en", " ".join(draw.choices(words, k=1000))) for _ in range(20 * parts)]
        docs = spark.createDataFrame(spark.sparkContext.parallelize(rows, parts), "lang string, text string")
        tables.clear()
        _, phrases = collocations.frequent_phrases(docs, "lang", "text", 60, 5, 20_000)
        assert phrases.count() == 0
        sent.append(sum(table.count() for table in tables[1:-1]))  # without the words and the exact counts
    assert 0 < sent[1] <= 11 * sent[0]
