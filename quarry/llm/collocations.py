"""Phrases whose words stand together more often than chance would have it.

A phrase reaches the support only if all of its parts do. So words are counted
first, then the pairs of frequent words, then longer phrases whose pairs are all
frequent. Every such phrase is counted over the whole corpus, however rare it is in
a shard of the texts, so for each length at most one row a word is sent. A last pass
counts the phrases found once more, by language, and reads their words.

A phrase is sent once for each shard that has it, so small partitions are read together,
about ``SHARD_WORDS`` words a task. A task with half as many again ends a shard early,
which bounds its memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.membership import may_contain, membership_filter
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

SUPPORT = 100
LONGEST = 5
BEST = 2000
SHARD_WORDS = 12_000_000
SHARDS = 8
PARTS = 16  # a power of two
SLICE = 1 << 19
# Pieces end at these characters; "." stands for all of them.
ENDS = b".,;:!?\n\v\f\r"
PLAIN = bytes.maketrans(ENDS + bytes(range(65, 91)), b"." * len(ENDS) + bytes(range(97, 123)))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def _grown(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases with one more word each."""
    return _mix(hashes * FACTOR + words)


def phrase_hash(words: list[bytes]) -> int:
    """The hash of one phrase, the same as the shards compute for all at once."""
    out = np.zeros(1, np.uint64)
    for word in words:
        out = _grown(out, np.array([xxhash.xxh64_intdigest(word)], np.uint64))
    return int(out.view(np.int64)[0])


class Shard:
    """The words of many texts of one language as numbers; 0 ends a piece."""

    def __init__(self) -> None:
        self.numbers: dict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.numbers[b"."]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, text: bytes) -> None:
        words = text.translate(PLAIN).replace(b".", b" . ").split()
        words.append(b".")
        self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.size += len(words)

    def close(self) -> None:
        self.ids = np.concatenate([*self.parts, np.zeros(1, np.int32)])
        self.parts = []
        self.words = list(self.numbers)
        self.numbers = {}
        self.raw = np.fromiter(map(xxhash.xxh64_intdigest, self.words), np.uint64, len(self.words))
        self.hashes = _grown(np.zeros(1, np.uint64), self.raw)
        self.counts = np.zeros(len(self.words), np.int64)
        for begin in range(0, len(self.ids), SLICE):
            self.counts += np.bincount(self.ids[begin : begin + SLICE], minlength=len(self.words))
        self.counts[0] = 0

    def phrase_hashes(self, places: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the phrases of ``length`` words that start at these places."""
        out = self.hashes[self.ids[places]]
        for i in range(1, length):
            out = _grown(out, self.raw[self.ids[places + i]])
        return out

    def frequent(self, support: int, longest: int, pairs: np.ndarray | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Hashes and counts of all phrases that occur at least ``support`` times.

        With ``pairs``, a filter of two-word phrases, only longer phrases that are
        made of such pairs. Two numbers a word are all that is held at once: phrases
        are found and counted in parts, and hashed only if they are frequent."""
        codes = np.where(self.counts >= support, np.arange(len(self.counts)), -1).astype(np.int32)[self.ids]
        for length in range(2, longest + 1):
            numbers, used = np.full(len(self.ids), -1, np.int32), 0
            for part in range(PARTS):
                own = []
                for begin in range(0, len(codes), SLICE):
                    # Two frequent phrases that overlap in all but one word make a longer one.
                    some = codes[begin : begin + SLICE + 1]
                    starts = np.flatnonzero((some[:-1] & (PARTS - 1) == part) & (some[:-1] >= 0) & (some[1:] >= 0)) + begin
                    if length == 2 and pairs is not None:
                        starts = starts[may_contain(pairs, self.phrase_hashes(starts, length))]
                    own.append(starts)
                own = np.concatenate(own)
                found, first, inverse, counts = np.unique(
                    (codes[own].astype(np.int64) << 32) | codes[own + 1], return_index=True, return_inverse=True, return_counts=True
                )
                kept = counts >= support
                numbers[own] = np.where(kept, used + np.cumsum(kept) - 1, -1)[inverse]
                used += np.count_nonzero(kept)
                if kept.any() and (length > 2 or pairs is None):
                    yield self.phrase_hashes(own[first[kept]], length), counts[kept]
            codes = numbers

    def counted(self, members: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Length, hashes, exact counts and a place of all phrases that the filter lets pass."""
        known = self.ids > 0
        for length in range(2, longest + 1):
            places, hashes = [np.zeros(0, np.int32)], [np.zeros(0, np.uint64)]
            for begin in range(0, len(known), SLICE):
                some = known[begin : begin + SLICE + 1]
                starts = np.flatnonzero(some[:-1] & some[1:]) + begin
                grown = self.phrase_hashes(starts, length)
                hit = may_contain(members, grown)
                places.append(starts[hit].astype(np.int32))
                hashes.append(grown[hit])
            places, hashes = np.concatenate(places), np.concatenate(hashes)
            known = np.zeros(len(self.ids), bool)
            known[places] = True
            for part in range(PARTS):
                own = np.flatnonzero(hashes & np.uint64(PARTS - 1) == part)
                found, first, counts = np.unique(hashes[own], return_index=True, return_counts=True)
                yield length, found, counts, places[own[first]]


def _over_shards(
    texts: DataFrame, results: Callable[[str, Shard], Iterator[list[pa.Array]]], schema: str, shard_words: int
) -> DataFrame:
    """Cut each task's (lang, text) rows into shards of one language, and give
    ``results`` of each, after the language."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush(lang: str) -> Iterator[pa.RecordBatch]:
            shard = shards.pop(lang)
            shard.close()
            for columns in results(lang, shard):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(columns[0]), pa.string()), *columns], names=names)

        shards: dict[str, Shard] = defaultdict(Shard)
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                shards[lang].add(text.as_py())
                if sum(s.size for s in shards.values()) >= 1.5 * shard_words:
                    yield from flush(max(shards, key=lambda x: shards[x].size))
        for lang in list(shards):
            yield from flush(lang)

    return texts.mapInArrow(run, schema)


def _cuts(phrases: DataFrame) -> DataFrame:
    """(lang, phrase, hash, a, k, first, rest): the hashes of both parts of every cut."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, ks, firsts, rests, lasts = [], [], [], [], []
            for i, phrase in enumerate(batch.column(1)):
                words = phrase.as_py().encode().split(b" ")
                for k in range(1, len(words)):
                    rows.append(i)
                    ks.append(k)
                    firsts.append(phrase_hash(words[:k]))
                    rests.append(phrase_hash(words[k:]))
                    lasts.append(k == len(words) - 1)
            columns = [c.take(pa.array(rows, pa.int64())) for c in batch.columns]
            columns += [pa.array(ks, pa.int32()), *[pa.array(x, pa.int64()) for x in (firsts, rests)], pa.array(lasts, pa.bool_())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "phrase", "hash", "a", "k", "first", "rest", "last"])

    schema = "lang string, phrase string, hash long, a long, k int, first long, rest long, last boolean"
    return phrases.select("lang", "phrase", "hash", "a").mapInArrow(run, schema)


def frequent_phrases(
    docs: DataFrame, lang_col: str, text_col: str, support: int, longest: int, shard_words: int
) -> tuple[DataFrame, DataFrame]:
    """Words (lang, hash, a) and phrases of two words or more (lang, hash, phrase,
    a) that occur at least ``support`` times in a language. The first table also
    has a row per language, without a hash, that counts all of its words."""
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("string").cast("binary").alias("text")
    ).where(F.length("text") > 0)

    def words(lang: str, shard: Shard) -> Iterator[list[pa.Array]]:
        used = np.flatnonzero(shard.counts)
        yield [pa.array(shard.hashes[used].view(np.int64)), pa.array(shard.counts[used])]

    counted = _over_shards(texts, words, "lang string, hash long, a long", shard_words)
    sums = counted.groupBy("lang", "hash").agg(F.sum("a").alias("a"))
    stored, _ = materialize(sums, "word-counts")
    totals = stored.groupBy("lang").agg(F.lit(None).cast("long").alias("hash"), F.sum("a").alias("a"))
    # One number per language.
    sizes = {row["lang"]: row["a"] for row in totals.collect()}

    texts = texts.coalesce(max(SHARDS, -(-sum(sizes.values()) // shard_words)))

    def reaching(longest: int, words: Broadcast | None = None, pairs: Broadcast | None = None) -> DataFrame:
        """Hashes of phrases that may reach the support: pairs of ``words``, or longer ones made of ``pairs``."""

        def mined(lang: str, shard: Shard) -> Iterator[list[pa.Array]]:
            if words:
                shard.counts[~may_contain(words.value, shard.hashes)] = 0
            for hashes, counts in shard.frequent(1, longest, pairs and pairs.value):
                yield [pa.array(hashes.view(np.int64)), pa.array(counts)]

        # The sum over all languages is at least that of each, and quicker to take. Most phrases
        # are in one shard only, so they are not summed before they are dealt.
        found = _over_shards(texts, mined, "lang string, hash long, a long", shard_words).select("hash", "a").repartition("hash")
        return materialize(found.groupBy("hash").agg(F.sum("a").alias("a")).where(F.col("a") >= support), "mined-phrases")[0]

    context = docs.sparkSession.sparkContext
    frequent_words = stored.where(F.col("a") >= support)
    pairs = reaching(2, words=context.broadcast(membership_filter(frequent_words, "hash")))
    longer = reaching(longest, pairs=context.broadcast(membership_filter(pairs, "hash")))
    members = context.broadcast(membership_filter(pairs.unionByName(longer), "hash"))

    def exact(lang: str, shard: Shard) -> Iterator[list[pa.Array]]:
        for length, hashes, counts, places in shard.counted(members.value, longest):
            numbers = shard.ids[places[:, None] + np.arange(length)]
            phrases = [b" ".join([shard.words[i] for i in row]).decode() for row in numbers.tolist()]
            yield [pa.array(hashes.view(np.int64)), pa.array(phrases, pa.string()), pa.array(counts)]

    counts = _over_shards(texts, exact, "lang string, hash long, phrase string, a long", shard_words)
    frequent = counts.groupBy("lang", "hash", "phrase").agg(F.sum("a").alias("a")).where(F.col("a") >= support)
    phrases, _ = materialize(frequent, "frequent-phrases")
    return frequent_words.unionByName(totals), phrases


def collocations(
    docs: DataFrame,
    lang_col: str = "lang",
    text_col: str = "text",
    support: int = SUPPORT,
    longest: int = LONGEST,
    best: int = BEST,
    shard_words: int = SHARD_WORDS,
) -> DataFrame:
    """The ``best`` phrases of every language: lang, rank, phrase, a, l, r, n, score.

    Texts are cut into pieces at ``. , ; : ! ?`` and line ends, and pieces into
    words at blanks and tabs, A to Z in lower case. A phrase is a run of two to
    ``longest`` words within a piece that occurs at least ``support`` times (a).
    Of all cuts in two, with l and r occurrences of the parts among n words of the
    language, the one with the lowest score floor(1000 a n / (l r)) counts.

    A phrase is left out if a longer one that contains it occurs as often. Order
    is by score, then occurrences, both falling, then phrase. A null language is
    ``und``; null and empty texts count nothing; repeated rows count each time;
    other columns are ignored. Phrases are told apart by 64-bit hashes.
    """
    words, phrases = frequent_phrases(docs, lang_col, text_col, support, longest, shard_words)
    cuts, _ = materialize(_cuts(phrases), "cut-phrases")
    counts = words.where(F.col("hash").isNotNull()).unionByName(phrases.select("lang", "hash", "a"))
    totals = words.where(F.col("hash").isNull()).select("lang", F.col("a").alias("n"))
    first = counts.select("lang", F.col("hash").alias("first"), F.col("a").alias("l"))
    rest = counts.select("lang", F.col("hash").alias("rest"), F.col("a").alias("r"))
    score = F.expr("(1000BD * cast(a AS decimal(18)) * cast(n AS decimal(18))) div (cast(l AS decimal(18)) * cast(r AS decimal(18)))")
    scored = cuts.join(first, ["lang", "first"]).join(rest, ["lang", "rest"]).join(totals, "lang").withColumn("score", score)
    lowest = scored.groupBy("lang", "hash", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    # Without its first or its last word, a phrase is the longest that it contains.
    inner = F.array(F.when(F.col("k") == 1, F.col("rest")), F.when(F.col("last"), F.col("first")))
    within = cuts.select("lang", F.explode(inner).alias("hash"), "a").groupBy("lang", "hash").agg(F.max("a").alias("longer"))
    kept = lowest.join(within, ["lang", "hash"], "left").where("longer IS NULL OR longer < a")
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def collocations_job(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest phrases of every language of ``documents``."""
    return collocations(load_table(spark, folder, "documents"))
