"""Groups of texts whose sets of word runs overlap almost wholly (Jaccard join).

A text is the set of its runs of three words. All runs stand in one global
order, the rare ones first and the frequent ones last, and that order is cut
into fragments. How much two sets have in common is counted in each fragment on
its own, from the part of each set that lies there, and summed per pair.

Two sets that overlap enough share a run among the rarest few of either, so
only texts that meet at such a run are compared. Within a crowd of texts, all
are first compared with one of them; what that leaves apart is compared next.
So a large group of near copies costs a few pairs a member, not all its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.membership import likely_members, may_contain, membership_filter
from quarry.operators.components import connected_components
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

WORDS = 3
PERCENT = 90
# At most this many frequent runs get their own place in the order (4 MB).
FREQUENT = 1 << 19
RARE_PARTS, FREQUENT_PARTS = 8, 4
COUNTED_RUNS = 1 << 21
SKETCH_WORDS = 16
SMALL_CROWD = 8
FACTORS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


def run_hashes(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct runs of ``words`` words, A to Z in lower
    case. A text of fewer words is one run; without any word there is none."""
    found = (text or b"").lower().split()
    if not found:
        return np.zeros(0, np.uint64)
    size = min(words, len(found))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, found), np.uint64, len(found))
    out = np.full(len(hashes) - size + 1, size, np.uint64)
    for i in range(size):
        out = _mix(out * FACTORS[i % len(FACTORS)] + hashes[i : len(hashes) - size + 1 + i])
    return np.unique(out)


def _frequent_runs(texts: DataFrame, words: int) -> np.ndarray:
    """Hashes of the runs that occur in the most rows, rarest first.

    A task counts about two million runs at a time and passes on those found
    more than once. Of their sums, as many of the largest are kept as fit."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def flush() -> pa.RecordBatch:
            runs, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *held]), return_counts=True)
            columns = [pa.array(runs[n > 1].view(np.int64)), pa.array(n[n > 1])]
            return pa.RecordBatch.from_arrays(columns, names=["run", "n"])

        held, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                held.append(run_hashes(text.as_py(), words))
                size += len(held[-1])
                if size >= COUNTED_RUNS:
                    yield flush()
                    held, size = [], 0
        yield flush()

    sums = texts.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    stored, _ = materialize(sums.where("n > 3"), "frequent-runs")
    level = F.floor(F.log2("n") * 4)  # a few hundred levels at most
    levels = stored.groupBy(level.alias("level")).agg(F.count("*").alias("runs")).orderBy(F.desc("level")).collect()
    least, total = None, 0
    for row in levels:
        total += row["runs"]
        if total > FREQUENT:
            break
        least = row["level"]
    if least is None:
        return np.zeros(0, np.uint64)
    kept = stored.where(level >= least).toArrow()
    runs, n = kept["run"].to_numpy().view(np.uint64), kept["n"].to_numpy()
    return runs[np.lexsort((runs, n))]


class GlobalOrder:
    """Places of runs in the global order: rare ones by hash in the lower half
    of the 64-bit numbers, frequent ones by frequency in the upper half."""

    def __init__(self, frequent: np.ndarray):
        order = np.argsort(frequent)
        self.runs, self.ranks = frequent[order], order.astype(np.uint64)

    def places(self, runs: np.ndarray) -> np.ndarray:
        """Sorted places of a set of runs."""
        out = runs >> np.uint64(1)
        if len(self.runs):
            at = np.minimum(np.searchsorted(self.runs, runs), len(self.runs) - 1)
            known = self.runs[at] == runs
            out[known] = self.ranks[at[known]] | np.uint64(1 << 63)
        out.sort()
        return out

    def fragments(self, places: np.ndarray) -> np.ndarray:
        """The fragment of each place: equal shares of the rare, then of the frequent runs."""
        rare = (places >> np.uint64(63)) == 0
        rank = (places & np.uint64((1 << 63) - 1)).astype(np.int64)
        frequent = rank * FREQUENT_PARTS // max(len(self.runs), 1) + RARE_PARTS
        return np.where(rare, rank >> 60, frequent).astype(np.int32)


def _copies(nodes: list[int], marks: np.ndarray) -> np.ndarray:
    """One hash per row, of its set and of its id's hash."""
    return _mix(np.array(nodes, np.uint64) + marks * FACTORS[0])


def _set_rows(texts: DataFrame, order: Broadcast, words: int, percent: int) -> DataFrame:
    """(id, size, node, copy, sketch, rarest): a set's size and hash, a sketch
    of 1,024 bits, each telling whether the set has an odd number of the runs that
    belong to it, and the rarest runs, of which a set that overlaps enough has one. ``copy`` tells rows of one node apart."""
    kind = texts.schema["id"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes, sketches, rarest = [], [], [], []
            for text in batch.column(2):
                runs = run_hashes(text.as_py(), words)
                places = order.value.places(runs)
                counts = np.bincount((runs >> np.uint64(54)).astype(np.int64), minlength=64 * SKETCH_WORDS)
                sketches.append(np.packbits((counts & 1).astype(np.uint8)).view(np.int64))
                sizes.append(len(places))
                nodes.append(xxhash.xxh64_intdigest(places.tobytes()))
                rarest.append(places[: len(places) + 1 + -percent * len(places) // 100].view(np.int64))
            copies = _copies(nodes, batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64))
            offsets = np.concatenate([[0], np.cumsum([len(r) for r in rarest])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *rarest])
            columns = [
                batch.column(0),
                pa.array(sizes, pa.int64()),
                pa.array(np.array(nodes, np.uint64).view(np.int64)),
                pa.array(copies.view(np.int64)),
                pa.array(sketches, pa.list_(pa.int64())),
                pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "size", "node", "copy", "sketch", "rarest"])

    found = texts.select("id", F.xxhash64("id").alias("mark"), "text")
    return found.mapInArrow(run, f"id {kind}, size long, node long, copy long, sketch array<long>, rarest array<long>")


def _segments(texts: DataFrame, order: Broadcast, wanted: DataFrame, words: int) -> DataFrame:
    """(node, fragment, runs): the wanted sets, cut at the borders of the fragments.

    ``wanted`` has the node and copy of one row per set. A filter of fixed size
    keeps nearly all other texts from leaving the scan."""
    members = texts.sparkSession.sparkContext.broadcast(membership_filter(wanted, "copy"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            copies, numbers, parts = [], [], []
            for mark, text in zip(marks, batch.column(1), strict=True):
                places = order.value.places(run_hashes(text.as_py(), words))
                copy = _copies([xxhash.xxh64_intdigest(places.tobytes())], np.array([mark]))
                if may_contain(members.value, copy)[0]:
                    fragments = order.value.fragments(places)
                    cuts = np.flatnonzero(np.diff(fragments, prepend=-1))
                    copies += [copy.view(np.int64)[0]] * len(cuts)
                    numbers += fragments[cuts].tolist()
                    parts += np.split(places.view(np.int64), cuts[1:]) if len(cuts) else []
            offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
            flat = np.concatenate([np.zeros(0, np.int64), *parts])
            columns = [pa.array(copies, pa.int64()), pa.array(numbers, pa.int32())]
            columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))
            yield pa.RecordBatch.from_arrays(columns, names=["copy", "fragment", "runs"])

    cut = texts.select(F.xxhash64("id"), "text").mapInArrow(run, "copy long, fragment int, runs array<long>")
    return cut.join(wanted, "copy").dropDuplicates(["node", "fragment"]).select("node", "fragment", "runs")


def _compared(pairs: DataFrame, segments: DataFrame) -> DataFrame:
    """The pairs with the number of runs that both sets have (shared) and that one has (apart)
    in the fragments where both have any. Sets of no pair are dropped before they are moved."""
    first = likely_members(segments, "node", pairs, "a").select(F.col("node").alias("a"), "fragment", F.col("runs").alias("runs_a"))
    second = likely_members(segments, "node", pairs, "b").select(F.col("node").alias("b"), "fragment", F.col("runs").alias("runs_b"))
    shared = F.size(F.array_intersect("runs_a", "runs_b"))
    counts = F.struct(shared.alias("shared"), (F.size("runs_a") + F.size("runs_b")).alias("runs"))
    partial = pairs.join(first, "a").join(second, ["b", "fragment"]).select(*pairs.columns, counts.alias("in"))
    apart = F.sum(F.col("in.runs") - 2 * F.col("in.shared")).alias("apart")
    return partial.groupBy(*pairs.columns).agg(F.sum("in.shared").alias("shared"), apart)


def _overlapping(pairs: DataFrame, segments: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets overlap enough, by the sums of what they share per fragment.

    Long sets meet at many runs by chance. A few fragments tell most such pairs apart, as
    they alone differ in more runs than whole sets may; only the other pairs are compared as a whole."""
    pairs, _ = materialize(pairs, "compared-pairs")
    some = _compared(pairs, segments.where(F.col("fragment") % RARE_PARTS == 0)).select("a", "b", "apart")
    total = F.col("size_a") + F.col("size_b")
    possible = F.coalesce("apart", F.lit(0)) * (100 + percent) <= total * (100 - percent)
    left, _ = materialize(pairs.join(some, ["a", "b"], "left").where(possible).select(*pairs.columns), "possible-pairs")
    union = total - F.col("shared")
    return _compared(left, segments).where(F.col("shared") * 100 >= union * percent).select("a", "b")


def _may_overlap(percent: int) -> Column:
    """Whether sets a and b can overlap enough, by their sizes and sketches: each
    run that only one of them has changes one bit, so they differ in as many runs at least."""
    total = F.col("size_a") + F.col("size_b")
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    words = [F.bit_count(F.get("sketch_a", F.lit(i)).bitwiseXOR(F.get("sketch_b", F.lit(i)))) for i in range(SKETCH_WORDS)]
    # A quarter of the bits tells most short texts apart.
    for part in (words[: SKETCH_WORDS // 4], words):
        fits = fits & (reduce(Column.__add__, part) * (100 + percent) <= total * (100 - percent))
    return fits


def _candidates(left: DataFrame, right: DataFrame, percent: int) -> DataFrame:
    """Pairs of a crowd's members in different groups that may overlap enough,
    each once: a, b, size_a, size_b."""

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("crowd", *[F.col(c).alias(f"{c}_{name}") for c in ("node", "size", "sketch", "group")])

    near = side(left, "a").join(side(right, "b"), "crowd").where("group_a != group_b").where(_may_overlap(percent))
    ends = [F.struct(F.col(f"node_{x}").alias("node"), F.col(f"size_{x}").alias("size")) for x in "ab"]
    pairs = near.select(F.least(*ends).alias("a"), F.greatest(*ends).alias("b")).distinct()
    return pairs.select("a.node", "b.node", "a.size", "b.size").toDF("a", "b", "size_a", "size_b")


def _components(crowds: DataFrame, segments_of: Callable[[DataFrame], DataFrame], percent: int) -> DataFrame | None:
    """(node, component) of the sets that chains of similar sets connect, from
    the (crowd, n, node, size, sketch) rows of sets that may be similar, n to a crowd.

    The members of a small crowd are compared with each other. In a larger one,
    all are compared with one hub, the member of most crowds. While that connects
    most of them, the next hub comes from those still apart. At last, whatever is
    apart from a crowd's main group is compared with the whole crowd."""
    rows = {"rows": F.count(F.lit(1))}
    small = crowds.where(F.col("n") <= SMALL_CROWD).withColumn("group", F.col("node"))
    pairs, _ = materialize(_candidates(small, small, percent), "pairs")
    large = crowds.where(F.col("n") > SMALL_CROWD)
    ranks = large.groupBy("node").agg(F.count("*").alias("rank"))
    large, seen = materialize(large.join(ranks, "node"), "large-crowds", rows)
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).unionByName(large.select("node"))
    segments = segments_of(compared.distinct())

    links, groups, before, hub_round = None, None, 2 * seen["rows"] + 1, False
    while True:
        placed = large.withColumn("group", F.col("node"))
        if groups is not None:
            placed = large.join(groups, "node", "left").withColumn("group", F.coalesce("component", "node")).drop("component")
        best = F.max(F.struct("rank", "node", "size", "sketch", "group")).alias("best")
        main = placed.groupBy("crowd").agg(best).select("crowd", F.col("best.group").alias("main"))
        apart, left = materialize(placed.join(main, "crowd").where("group != main").drop("main"), "apart", rows)
        if left["rows"]:
            hub_round = left["rows"] <= before / 2
            hubs = (placed if groups is None else apart).groupBy("crowd").agg(best).select("crowd", "best.*")
            more = _candidates(hubs if hub_round else apart, placed, percent)
            pairs = more if links is not None else pairs.unionByName(more).distinct()
            before = left["rows"]
        elif links is not None:
            return groups
        fresh, _ = materialize(_overlapping(pairs, segments, percent), "links")
        links = fresh if links is None else links.unionByName(fresh)
        groups = connected_components(links)
        if not (left["rows"] and hub_round):
            return groups


def similar_sets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """(id, n_shingles, component_id) of every row.

    Two texts are linked if their sets of ``words``-word runs have a Jaccard
    similarity of at least ``percent`` hundredths. n_shingles is the set's size and
    component_id the smallest id reachable over links. Only A to Z ignore case.

    A text of fewer words is one run. Null texts and texts without a word have an
    empty set and are linked with nothing, not even each other. Repeated rows keep
    a row each. A null id is a component_id only if its group has no other. Other
    columns are ignored. Runs and sets are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").cast("binary").alias("text"))
    order = spark.sparkContext.broadcast(GlobalOrder(_frequent_runs(texts, words)))
    sets, _ = materialize(_set_rows(texts, order, words, percent), "run-sets")

    filled = sets.where("size > 0")
    # Only runs that several sets have are worth more than their bare hashes.
    runs = filled.select("node", F.explode("rarest").alias("run")).distinct()
    everywhere = Window.partitionBy("run")
    ends = [F.min("node").over(everywhere).alias("low"), F.max("node").over(everywhere).alias("high")]
    met, _ = materialize(runs.select("run", "node", *ends).where("low != high").select("run", "node"), "shared-runs")
    first = F.min_by(F.struct("size", "copy", "sketch"), "copy").alias("first")
    members = filled.join(met.select("node").distinct(), "node").groupBy("node").agg(first)
    known, _ = materialize(members.select("node", "first.*"), "crowd-sets")

    # Sets of fitting sizes are on the same level or on neighbouring ones.
    level = F.floor(F.log("size") / F.lit(math.log(100 / percent) * (1 + 1e-9))) if percent < 100 else F.col("size")
    meeting = F.explode(F.array([F.xxhash64("run", level + i) for i in range(2)]))
    spread = met.join(known.select("node", "size"), "node").select("node", meeting.alias("crowd"))
    # Crowds of the same sets count once.
    held = [F.count("*").alias("n"), F.min("node").alias("low"), F.bit_xor(F.xxhash64("node")).alias("mark")]
    crowded = spread.groupBy("crowd").agg(*held).where("n > 1").groupBy("n", "low", "mark").agg(F.min("crowd").alias("crowd"))
    crowds, _ = materialize(spread.join(crowded.select("crowd", "n"), "crowd"), "crowds")

    def segments_of(nodes: DataFrame) -> DataFrame:
        wanted, _ = materialize(known.select("node", "copy").join(nodes, "node"), "wanted-sets")
        return materialize(_segments(texts, order, wanted, words), "segments")[0]

    groups = _components(crowds.join(known.drop("copy"), "node"), segments_of, percent)

    # Set -> component -> smallest id, aggregated before any join back.
    firsts = filled.groupBy("node").agg(F.min("id").alias("first"))
    joined = firsts.join(groups, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    joined, _ = materialize(joined, "placed")
    smallest = joined.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = joined.join(smallest, "component").select("node", "component_id")
    alone = sets.where("size = 0").select("id", F.col("size").alias("n_shingles"), F.col("id").alias("component_id"))
    grouped = filled.join(owners, "node").select("id", F.col("size").alias("n_shingles"), "component_id")
    return grouped.unionByName(alone).withColumnRenamed("id", id_col)


def similar_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of ``documents`` that share nine in ten of their three-word runs."""
    return similar_sets(load_table(spark, folder, "documents"))
