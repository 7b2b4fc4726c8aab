"""MinHash fingerprints of whole texts, and the likeness of two texts by them.

A text is the set of its runs of five words. Each of 128 random universal hash
functions keeps the smallest value over that set, and two texts share such a
value as often as their sets overlap (the Jaccard similarity). All hashing is
done in numpy over many texts at once.

Near duplicates are found by bands of five such values. Texts that agree in a
whole band are candidates, and the sets themselves decide: of two texts with a
similarity of 0.8, fewer than one pair in 10,000 shares none of the 25 bands.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.membership import likely_members
from quarry.operators.components import connected_components
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

WORDS = 5
HASHES = 128
BANDS, BAND_VALUES = 25, 5
SIMILARITY = 0.8
# The estimate of a similarity of 0.8 strays by 0.035 (one standard deviation).
ESTIMATE_MARGIN = 0.15
CHUNK = 1 << 15
BATCH_CHARS = 1 << 21

_random = np.random.default_rng(20_011)
BYTE_CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
BASE, WORD_BASE = (int(x) | 1 for x in _random.integers(1, 1 << 63, 2, dtype=np.uint64))
FACTORS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64) | np.uint64(1)
SHIFTS = _random.integers(1, 1 << 63, HASHES, dtype=np.uint64)
SPACE = np.isin(np.arange(256), list(b" \t\n\r\v\f"))


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole 64-bit number."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each byte range: the polynomial of its bytes, by Horner's rule for all at once."""
    out = np.zeros(len(starts), np.uint64)
    order = np.argsort(starts - ends, kind="stable")  # longest first
    lengths = (ends - starts)[order]
    at, value = starts[order], np.zeros(len(starts), np.uint64)
    for i in range(int(lengths[0]) if len(lengths) else 0):
        n = int(np.searchsorted(-lengths, -i, "left"))  # words longer than i
        value[:n] = value[:n] * np.uint64(BASE) + BYTE_CODES[data[at[:n] + i]]
    out[order] = value
    return _mix(out)


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words, and where each text's begin. A shorter
    text is one run, even if it has no word at all."""
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"\n".join([*raw, b""]), np.uint8)
    gap = SPACE[data]
    starts = np.flatnonzero(~gap & np.concatenate([[True], gap[:-1]]))
    ends = np.flatnonzero(gap & np.concatenate([[False], ~gap[:-1]]))
    words = _word_hashes(data, starts, ends)
    borders = np.cumsum([len(r) + 1 for r in raw])
    last = np.searchsorted(starts, borders)
    first = np.concatenate([[0], last[:-1]])
    counts = last - first
    # Zeros stand for the words that short texts lack.
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    sizes = np.maximum(counts - WORDS + 1, 1)
    begins = np.cumsum(sizes) - sizes
    at = np.arange(int(sizes.sum())) - np.repeat(begins - first, sizes)
    stop = np.repeat(last, sizes)
    out = np.zeros(len(at), np.uint64)
    for i in range(WORDS):
        out = out * np.uint64(WORD_BASE) + np.where(at + i < stop, padded[at + i], np.uint64(0))
    return _mix(out), begins


def signatures(texts: list[str]) -> np.ndarray:
    """The fingerprints, one row of 128 16-bit numbers per text."""
    hashes, begins = shingle_hashes(texts)
    lowest = np.full((len(texts), HASHES), np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(hashes), CHUNK):
        part = hashes[at : at + CHUNK]
        i, j = np.searchsorted(begins, at, "right") - 1, np.searchsorted(begins, at + len(part))
        cuts = np.maximum(begins[i:j] - at, 0)
        for k in range(HASHES):
            found = np.minimum.reduceat(part * FACTORS[k] + SHIFTS[k], cuts)
            np.minimum(lowest[i:j, k], found, out=lowest[i:j, k])
    return (_mix(lowest) >> np.uint64(48)).astype(">u2")


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal values, an estimate of the texts' Jaccard similarity."""
    return (a == b).mean(axis=1)


def _pack(text: str) -> bytes:
    """A text compressed for the shuffle, after its length in bytes."""
    data = text.encode()
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> str:
    size = int.from_bytes(data[:8], "little")
    return pa.decompress(data[8:], size, codec="zstd", asbytes=True).decode() if size else ""


def _pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text with its edited form and with the next text of its bucket."""
    names = ["id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next", "group_id"]

    def flush(rows: list[tuple]) -> pa.RecordBatch:
        pairs = [(a, b) for a, b in zip(rows, rows[1:], strict=False) if a[0] == b[0] and not a[1]]
        whole = signatures([r[3] for r in rows])
        place = [i for i in range(len(rows) - 1) if rows[i][0] == rows[i + 1][0] and not rows[i][1]]
        halves = [len(a[3]) // 2 for a, _ in pairs]
        edited = [a[3][: len(a[3]) - h] + b[3][:h] for (a, b), h in zip(pairs, halves, strict=True)]
        own, after, changed = whole[place], whole[[i + 1 for i in place]], signatures(edited)
        columns = [
            pa.array([a[2] for a, _ in pairs], pa.int64()),
            pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
            pa.array([x.tobytes().hex() for x in own], pa.string()),
            pa.array([x.tobytes().hex() for x in changed], pa.string()),
            pa.array(likeness(own, changed), pa.float64()),
            pa.array(likeness(own, after), pa.float64()),
            pa.array([a[4] for a, _ in pairs], pa.int64()),
        ]
        return pa.RecordBatch.from_arrays(columns, names=names)

    rows: list[tuple] = []
    size, grouped, group = 0, None, None
    for batch in batches:
        for row in zip(*batch.columns, strict=True):
            *place, group_id, text = (x.as_py() for x in row)
            if text is None:  # tells the group of the texts with this id, which follow
                grouped, group = place[2], group_id
                continue
            rows.append((*place, _unpack(text), group if place[2] == grouped else None))
            size += len(rows[-1][3])
            if size >= BATCH_CHARS and len(rows) > 1:
                yield flush(rows)
                rows, size = rows[-1:], len(rows[-1][3])
    if len(rows) > 1:
        yield flush(rows)


def compare_with_next(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", groups: DataFrame | None = None
) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare them.

    The edited form replaces the last half of a text (rounded down) by as many
    characters from the beginning of the next text in order of id, the first
    one following the last. Returns (id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next), the last two being the
    likeness to the edited and to the next text. A null text counts as empty.
    Rows of equal id follow each other in a fixed order that depends on their
    texts; rows without an id come last. Other columns are ignored.

    ``groups`` may give a group_id for ids, one row each, which is then added as
    a last column. It travels to the texts, so the wide result is not joined.

    Ids are cut into ranges at values that occur, so the first text of a range
    can also be sent to the range before it, and each text moves once.
    """
    spark = docs.sparkSession

    @F.pandas_udf("binary")
    def packed(texts):
        return texts.map(_pack)

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    no_group = F.lit(None).cast("long").alias("group_id")
    rows = docs.select(F.col(id_col).cast("long").alias("id"), no_group, packed(text).alias("text"))
    ranges = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    shares = F.array(*[F.lit(i / ranges) for i in range(ranges)])
    cuts = rows.agg(F.percentile_approx("id", shares, F.lit(20 * ranges)), F.min("id")).first()
    bounds = np.unique(np.array([*(cuts[0] or []), *([] if cuts[1] is None else [cuts[1]])], np.int64))
    last = max(len(bounds) - 1, 0)

    @F.pandas_udf("array<struct<bucket: int, guest: boolean, wraps: boolean>>")
    def places(ids):
        known = ids.fillna(0).astype("int64").to_numpy()
        own = np.where(ids.isna(), last, np.searchsorted(bounds, known, "right") - 1)
        opens = ~ids.isna().to_numpy() & np.isin(known, bounds)
        return ids.__class__(
            [
                [(int(b), False, False)] + ([(int(b) - 1 if b else last, True, not b)] if o else [])
                for b, o in zip(own, opens, strict=True)
            ]
        )

    if cuts[1] is None:  # no row has an id: one order by text, starting over at its end
        first = rows.orderBy("text").limit(1)
        own = rows.select(F.lit(0).alias("bucket"), F.lit(False).alias("guest"), F.lit(False).alias("wraps"), "id", "group_id", "text")
        placed = own.union(first.select(F.lit(0), F.lit(True), F.lit(True), "id", "group_id", "text"))
    else:
        placed = rows.select(F.explode(places("id")).alias("at"), "id", "group_id", "text")
        if groups is not None:
            known = groups.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), "group_id")
            known = known.select(F.get(places("id"), F.lit(0)).alias("at"), "id", "group_id", F.lit(None).cast("binary"))
            placed = placed.union(known)
        placed = placed.select("at.*", "id", "group_id", "text")
    order = ["bucket", "wraps", F.col("id").asc_nulls_last(), F.col("text").asc_nulls_first()]
    placed = placed.repartition("bucket").sortWithinPartitions(*order).select("bucket", "guest", "id", "group_id", "text")
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double, group_id long"
    )
    compared = placed.mapInArrow(_pair_up, schema).withColumnRenamed("id", id_col)
    return compared if groups is not None else compared.drop("group_id")


def _signed_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts of (id, node, text) rows by their fingerprints."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer()) for t in batch.column(2)], dtype=np.int64)
        cuts = np.flatnonzero(np.diff(sizes // BATCH_CHARS)) + 1
        for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(sizes)], strict=True):
            part = batch.slice(start, end - start)
            found = [row.tobytes() for row in signatures(part.column(2).to_pylist())] if len(part) else []
            columns = [part.column(0), part.column(1), pa.array(found, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "node", "fingerprint"])


def _alike_prints(prints: list[bytes], similarity: float) -> Callable[[int], np.ndarray]:
    """Tells which fingerprints may belong to texts as similar as asked for."""
    values = np.frombuffer(b"".join(prints), np.uint16).reshape(len(prints), HASHES)
    return lambda i: likeness(values, values[i]) >= similarity - ESTIMATE_MARGIN


def _alike_texts(texts: list[bytes], similarity: float) -> Callable[[int], np.ndarray]:
    """Tells which texts have a Jaccard similarity as high as asked for."""
    hashes, begins = shingle_hashes([t.decode() for t in texts])
    sets = [np.unique(part) for part in np.split(hashes, begins[1:])]
    sizes = np.array([len(x) for x in sets])
    starts = np.cumsum(sizes) - sizes
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1]

    def alike(i: int) -> np.ndarray:
        own = np.zeros(len(codes), bool)
        own[codes[starts[i] : starts[i] + sizes[i]]] = True
        common = np.add.reduceat(own[codes], starts, dtype=np.int64)
        return common >= similarity * (sizes + sizes[i] - common)

    return alike


def _spanning_links(count: int, alike: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that connect what likeness connects, one per member at most: a
    large group of near copies gives a tree, not all its pairs."""
    left = np.ones(count, bool)
    for first in range(count):
        front = [first] if left[first] else []
        left[first] = False
        while front and left.any():
            at = front.pop()
            found = np.flatnonzero(alike(at) & left).tolist()
            left[found] = False
            front += found
            yield from ((at, i) for i in found)


def _links_within_groups(
    members: DataFrame, alike: Callable[[list[bytes], float], Callable], similarity: float, part_bytes: int
) -> DataFrame:
    """Links (a, b) that connect the alike members of every group, from (group, node, data) rows.

    A group with more than ``part_bytes`` of data is split into parts that are
    compared two by two in separate tasks, so no task holds a whole large group.
    """
    size = F.sum(F.length("data") + 64)
    parts = members.groupBy("group").agg(F.ceil(size / part_bytes).cast("int").alias("parts")).where("parts > 1")
    count = F.coalesce("parts", F.lit(1))
    own = F.pmod(F.xxhash64("node"), count).cast("int")
    placed = members.join(parts, "group", "left").select(
        "group", "node", "data", own.alias("own"), F.explode(F.sequence(F.lit(0), count - 1)).alias("other")
    )
    task = F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other"))
    tasks = placed.select(task.alias("task"), "node", "data").repartition("task").sortWithinPartitions("task")

    def link(nodes: list[int], data: list[bytes]) -> pa.RecordBatch:
        pairs = list(_spanning_links(len(nodes), alike(data, similarity))) if len(nodes) > 1 else []
        ends = [pa.array([nodes[pair[side]] for pair in pairs], pa.int64()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(ends, names=["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes, data, last = [], [], None
        for batch in batches:
            for task, node, item in zip(*batch.columns, strict=True):
                if nodes and task != last:
                    yield link(nodes, data)
                    nodes, data = [], []
                nodes.append(node.as_py())
                data.append(item.as_py())
                last = task
        yield link(nodes, data)

    return tasks.mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: float = SIMILARITY,
    part_bytes: int = 1 << 24,
) -> DataFrame:
    """(id, group_id) of every row, group_id being the smallest id reachable
    over links between texts whose sets of five-word runs have a Jaccard
    similarity of at least ``similarity``.

    Equal texts are compared once. Buckets of equal bands that hold the same
    texts count as one. Fingerprints first join what may be similar into loose
    groups, and the texts of each loose group are then compared themselves, so
    a text moves once however many bands it shares.

    Null texts count as empty, and all texts without a word are alike. A text
    of fewer than five words is one run. A null id is a group_id only if its
    whole group has no other. Texts are told apart by a 64-bit hash.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))
    schema = f"id {texts.schema['id'].dataType.simpleString()}, node long, fingerprint binary"
    prints, _ = materialize(texts.mapInArrow(_signed_rows, schema), "minhashes")

    distinct, _ = materialize(prints.groupBy("node").agg(F.first("fingerprint").alias("data")), "distinct-minhashes")
    width = 2 * BAND_VALUES
    bands = F.array(*[F.xxhash64(F.lit(i), F.substring("data", 1 + i * width, width)) for i in range(BANDS)])
    banded = distinct.select("node", F.explode(bands).alias("group"))
    held = [F.count("*").alias("size"), F.min("node").alias("low"), F.bit_xor(F.xxhash64("node")).alias("mark")]
    buckets = banded.groupBy("group").agg(*held).where("size > 1").groupBy("size", "low", "mark").agg(F.min("group").alias("group"))
    buckets, _ = materialize(buckets.select("group"), "buckets")
    shared = likely_members(banded, "group", buckets, "group").join(buckets, "group")
    candidates = shared.join(distinct, "node").select("group", "node", "data")
    candidates, _ = materialize(candidates, "candidates")
    loose = connected_components(_links_within_groups(candidates, _alike_prints, similarity, part_bytes))

    # Texts outside all loose groups stay in the scan.
    members = likely_members(texts.select("node", "text"), "node", loose, "node").join(loose, "node").groupBy("node").agg(
        F.first("component").alias("group"), F.first("text").cast("binary").alias("data")
    )
    members, _ = materialize(members, "similar-texts")
    reached = connected_components(_links_within_groups(members, _alike_texts, similarity, part_bytes))

    # Text -> component -> smallest id, aggregated before any join back.
    firsts = prints.groupBy("node").agg(F.min("id").alias("first"))
    placed = firsts.join(reached, "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    placed, _ = materialize(placed, "placed")
    smallest = placed.groupBy("component").agg(F.min("first").alias("group_id"))
    owners = placed.join(smallest, "component").select("node", "group_id")
    return prints.join(owners, "node").select(F.col("id").alias(id_col), "group_id")


def compare_with_next_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of ``documents`` beside those of half-replaced texts and of
    the next document, and the near-duplicate group of every document."""
    docs = load_table(spark, folder, "documents")
    groups = near_duplicates(docs).groupBy("doc_id").agg(F.min("group_id").alias("group_id"))
    return compare_with_next(docs, groups=groups)
