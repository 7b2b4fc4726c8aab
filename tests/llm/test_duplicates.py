"""Fingerprints, near duplicates and repeated passages against brute force."""

import random

import numpy as np
import xxhash
from pyspark.accumulators import AccumulatorParam

from quarry.llm import minhash, passages, simhash
from quarry.operators.components import connected_components

SCHEMA = "doc_id long, text string, fingerprint string"


class Largest(AccumulatorParam):
    """Keeps the largest number added."""

    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def invented_texts():
    """Made up for the test: texts of few words, near copies and odd rows."""
    draw = random.Random(3)
    words = ["".join(draw.choices("abcdeé", k=draw.randint(1, 7))) for _ in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 150))) for _ in range(60)]
    for t in texts[:25]:
        at = draw.randint(0, len(t))
        texts += [t, t[:at] + " Edited " + t[at:], t[at:] + texts[40]]
    return [*texts, "", None, " \n", "One", "a" * 400, "a" * 90, "\x00" * 70]


def table(spark, texts):
    return spark.createDataFrame([(3 * i, t, "x") for i, t in enumerate(texts)], SCHEMA)


def test_components_of_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(40, 60)] + [(7, i) for i in range(100, 130)] + [(5, 5), (None, 1), (3, 2), (2, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {**{i: 40 for i in range(40, 61)}, **{i: 7 for i in [7, *range(100, 130)]}, 2: 2, 3: 2}


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups_are_those_of_all_pairs(spark):
    texts = invented_texts()
    rows = simhash.near_duplicates(table(spark, texts)).collect()
    prints = [plain_simhash(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == {3 * i: p for i, p in enumerate(prints)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == {3 * i: 3 * g for i, g in enumerate(group)}


def test_crowded_anchors_are_compared_in_parts(spark):
    draw = random.Random(5)
    base = draw.getrandbits(63)
    values = sorted({base ^ (1 << draw.randrange(60)) ^ (1 << draw.randrange(60)) for _ in range(150)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    got = connected_components(simhash.similar_fingerprints(prints, group_rows=20)).collect()
    assert {r["component"] for r in got} == {values[0]} and len(got) == len(values)


def test_likeness_estimates_the_overlap_with_edited_and_next_text(spark):
    texts = invented_texts()
    got = {r["doc_id"]: r for r in minhash.compare_with_next(table(spark, texts)).collect()}
    assert len(got) == len(texts)

    def shingles(text):
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))}

    for i, text in enumerate(texts):
        own, after = text or "", texts[(i + 1) % len(texts)] or ""
        half = len(own) // 2
        edited = own[: len(own) - half] + after[:half]
        row = got[3 * i]
        assert row["n_chars"] == len(own)
        for other, near in ((edited, "near_edited"), (after, "near_next")):
            a, b = shingles(own), shingles(other)
            assert abs(row[near] - len(a & b) / len(a | b)) < 0.25
    assert got[0]["fingerprint"] == got[3 * 60]["fingerprint"]  # equal texts


def test_minhash_groups_are_those_of_all_pairs(spark):
    texts = invented_texts()
    base = texts[3] + " " + texts[5] + " " + texts[7]
    # Made-up chain: each text changes one more word, so its ends are less alike than neighbours.
    words = base.split()
    texts += [" ".join(words[:i] + ["new"] * 2 + words[i + 2 :]) for i in range(0, 60, 3)]
    texts += [" ".join(["new"] * i + words[i:]) for i in range(0, len(words) // 2, 4)] + [base, base]

    def shingles(text):
        found = (text or "").split()
        return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))}

    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common >= 0.8 * (len(sets[i]) + len(sets[j]) - common) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) < len(texts) - 40
    for part_bytes in (1 << 24, 4000):  # whole groups, and groups compared in parts
        got = minhash.near_duplicates(table(spark, texts), part_bytes=part_bytes).collect()
        assert {r["doc_id"]: r["group_id"] for r in got} == {3 * i: 3 * g for i, g in enumerate(group)}


def test_minhash_groups_of_odd_rows(spark):
    rows = [(None, "a b", "x"), (4, "a b", "x"), (4, "a b", "x"), (5, None, "x"), (6, " ", "x"), (None, "z", "x")]
    got = minhash.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 0, r["group_id"] or 0) for r in got) == [(0, 0), (0, 4), (4, 4), (4, 4), (5, 5), (6, 5)]
    assert minhash.near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_minhash_of_rows_without_ids_and_of_one_row(spark):
    one = minhash.compare_with_next(spark.createDataFrame([(5, "some text", "x")], SCHEMA)).collect()
    assert [(r["doc_id"], r["near_next"]) for r in one] == [(5, 1.0)]
    none = spark.createDataFrame([(None, "b c", "x"), (None, "a", "x")], SCHEMA)
    assert minhash.compare_with_next(none).count() == 2
    assert minhash.compare_with_next(none.limit(0)).count() == 0


def plain_removal(texts):
    seen, out = set(), []
    for text in texts:
        raw = (text or "").encode()
        gone, own = np.zeros(len(raw), bool), set()
        for i in range(len(raw) - 49):
            if raw[i : i + 50] in seen:
                gone[i : i + 50] = True
            own.add(raw[i : i + 50])
        seen |= own
        runs = int((np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum())
        out.append((int(gone.sum()), runs, np.frombuffer(raw, np.uint8)[~gone].tobytes()))
    return out


def test_passages_of_earlier_documents_go(spark):
    texts = invented_texts()
    got = passages.remove_repeated_passages(table(spark, texts), block_bytes=3000).orderBy("doc_id").collect()
    assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == plain_removal(texts)


def test_crowded_passages_are_dealt_string_by_string(spark):
    texts = invented_texts()
    got = passages.remove_repeated_passages(table(spark, texts), block_bytes=3000, crowded=2).orderBy("doc_id").collect()
    assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == plain_removal(texts)


def test_no_task_gets_a_frequent_passage_of_every_document(spark, monkeypatch):
    # Made up for the test: one sentence within texts that are otherwise all different.
    draw = random.Random(5)
    own = ["".join(draw.choices("abcdefghijklmnop", k=160)) for _ in range(400)]
    texts = [o[:80] + " This sentence of more than fifty bytes stands in every text. " + o[80:] for o in own]
    largest, total = spark.sparkContext.accumulator(0, Largest()), spark.sparkContext.accumulator(0)
    find = passages._find_copies

    def watched(met):
        size = sum(map(len, passages._unpack(met["texts"])))
        largest.add(size)
        total.add(size)
        return find(met)

    monkeypatch.setattr(passages, "_find_copies", watched)
    got = passages.remove_repeated_passages(table(spark, texts), block_bytes=4000, crowded=20).orderBy("doc_id").collect()
    assert [(r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in got] == plain_removal(texts)
    assert 0 < largest.value < total.value / 8


def test_passages_of_equal_ids_and_missing_ids(spark):
    text = "0123456789" * 8
    rows = [(1, text, "x"), (1, text, "x"), (2, text, "x"), (None, text, "x")]
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"] or 9, r["n_removed"]) for r in got) == [(1, 0), (1, 0), (2, 80), (9, 80)]
    assert passages.remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_groups_travel_to_their_texts(spark):
    texts = invented_texts()
    docs = table(spark, texts)
    known = spark.createDataFrame([(3 * i, i) for i in range(0, len(texts), 2)] + [(None, 1)], "doc_id long, group_id long")
    got = minhash.compare_with_next(docs, groups=known).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == {3 * i: None if i % 2 else i for i in range(len(texts))}
    plain = minhash.compare_with_next(docs).collect()
    assert sorted(tuple(r)[:-1] for r in got) == sorted(tuple(r) for r in plain)
