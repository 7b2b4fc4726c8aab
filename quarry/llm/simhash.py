"""Near duplicates by SimHash fingerprints that differ in few bits.

Candidate pairs come from a covering code. The 64 bits are cut into three
blocks of at most 23 bits, and the 4,096 words of the binary Golay code serve
as anchors in each: every block value lies within 3 bits of one. Fingerprints
that differ in at most 4 bits differ by at most one bit in some block, so
copying each fingerprint to all anchors within 3 + 1 bits of its blocks brings
every such pair together at an anchor, where the whole fingerprints are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

SEED = 42
BLOCKS = ((0, 22), (22, 21), (43, 21))  # first bit and width
CODE_BITS, GENERATOR, RADIUS = 23, 0b110001110101, 3
TILE = 1024


def fingerprint(text: str | None, words: int = 4) -> int:
    """A bit is 1 if it is set in more than half the hashes of the text's
    shingles of ``words`` words (a shorter text is one shingle, no word gives 0)."""
    parts = (text or "").encode().lower().split()
    if not parts:
        return 0
    size = min(words, len(parts))
    joined = b" ".join(parts)
    ends = np.cumsum([len(p) + 1 for p in parts])
    starts, ends = [0, *ends[:-1].tolist()], (ends - 1).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[size - 1 :], strict=False)]
    bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
    ones = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(ones).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4) -> DataFrame:
    """(id, fingerprint) of every row, the fingerprint's 64 bits as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), words) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], names=["id", "fingerprint"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string"))
    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def _syndrome(values: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit values by the code's generator; 0 for code words."""
    rest = values.astype(np.int64)
    for bit in range(CODE_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GENERATOR << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=2)
def _offsets(reach: int) -> list[np.ndarray]:
    """Per syndrome, the changes of at most ``reach`` bits that lead to a code word."""
    changes = [sum(1 << b for b in c) for n in range(reach + 1) for c in combinations(range(CODE_BITS), n)]
    changes = np.array(changes, np.int64)
    remainders = _syndrome(changes)
    order = np.argsort(remainders, kind="stable")
    return np.split(changes[order], np.searchsorted(remainders[order], np.arange(1, 2048)))


def anchors(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows and anchor numbers of every anchor that each fingerprint belongs to."""
    offsets = _offsets(RADIUS + distance // len(BLOCKS))
    rows, keys = [], []
    for block, (first, width) in enumerate(BLOCKS):
        part = (values.view(np.uint64) >> np.uint64(first)).astype(np.int64) & ((1 << width) - 1)
        near = [offsets[s] for s in _syndrome(part)]
        sizes = np.fromiter(map(len, near), np.int64, len(near))
        rows.append(np.repeat(np.arange(len(part)), sizes))
        words = np.repeat(part, sizes) ^ np.concatenate([*near, np.zeros(0, np.int64)])
        keys.append(words + (block << CODE_BITS))
    return np.concatenate(rows), np.concatenate(keys)


def _close(a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    return np.bitwise_count((a[:, None] ^ b[None, :]).view(np.uint64)) <= distance


def spanning_links(values: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what closeness connects, one per fingerprint at most:
    a large group of near copies gives a tree, not all its pairs."""
    linked = np.zeros(len(values), bool)
    for i in range(0, len(values), TILE):
        for j in range(i, len(values), TILE):
            close = _close(values[i : i + TILE], values[j : j + TILE], distance)
            if i == j:
                np.fill_diagonal(close, False)
            linked[i : i + TILE] |= close.any(axis=1)
            linked[j : j + TILE] |= close.any(axis=0)
    rest, ends, starts = values[linked], [], []
    while len(rest):
        front, rest = [rest[0]], rest[1:]
        while front and len(rest):
            at = front.pop()
            near = _close(np.array([at]), rest, distance)[0]
            if near.any():
                found, rest = rest[near], rest[~near]
                ends.append(found)
                starts.append(np.full(len(found), at))
                front += list(found)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *starts]), np.concatenate([none, *ends])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """The values of each run of equal keys, from (key, value) rows sorted by key."""
    held, last = [], None
    for batch in batches:
        keys, values = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        edges = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for start, end in zip(edges[:-1], edges[1:], strict=True):
            if held and end > start and keys[start] != last:
                yield np.concatenate(held)
                held = []
            if end > start:
                held.append(values[start:end])
                last = keys[start]
    if held:
        yield np.concatenate(held)


def similar_fingerprints(prints: DataFrame, distance: int = 4, group_rows: int = 20_000) -> DataFrame:
    """Links (a, b) between distinct fingerprints that connect exactly those
    which a chain of steps of at most ``distance`` bits connects.

    An anchor with more than ``group_rows`` fingerprints is split into parts
    that are compared two by two in separate tasks.
    """
    if not 0 <= distance <= 5:
        raise ValueError("distance must be 0 to 5")

    def spread(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy()
            rows, keys = anchors(values, distance)
            yield pd.DataFrame({"anchor": keys, "fingerprint": values[rows]})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches):
            a, b = spanning_links(group, distance)
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    placed = prints.select("fingerprint").distinct().mapInPandas(spread, "anchor long, fingerprint long")
    placed, _ = materialize(placed, "anchored")
    # At most 3 x 2^23 anchors at any input size, and only the crowded ones are kept here.
    parts = placed.groupBy("anchor").agg(F.ceil(F.count("*") / group_rows).cast("int").alias("parts")).where("parts > 1")
    own = F.pmod(F.xxhash64("fingerprint"), F.coalesce("parts", F.lit(1))).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    low, high = F.least("own", "other").cast("long"), F.greatest("own", "other").cast("long")
    task = F.shiftleft(F.col("anchor"), 38) + F.shiftleft(low, 19) + high
    tasks = placed.join(parts, "anchor", "left").select("anchor", "fingerprint", own.alias("own"), other.alias("other"))
    tasks = tasks.select(task.alias("task"), "fingerprint").repartition("task").sortWithinPartitions("task")
    return tasks.mapInArrow(compare, "a long, b long").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, distance: int = 4
) -> DataFrame:
    """(id, fingerprint, component_id) of every row.

    Texts whose fingerprints differ in at most ``distance`` bits are linked, and
    component_id is the smallest id reachable over links. Texts without a word,
    null ones included, share fingerprint 0. Repeated ids keep one row each; a
    null id is never a component_id unless its whole component has no other.
    """
    prints, _ = materialize(fingerprints(docs, id_col, text_col, words), "fingerprints")
    reached = connected_components(similar_fingerprints(prints, distance))
    # Fingerprint -> component -> smallest id, aggregated before any join back.
    firsts = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    placed = firsts.join(reached.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    placed, _ = materialize(placed, "placed")
    smallest = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    owners = placed.join(smallest, "component").select("fingerprint", "component_id")
    return prints.join(owners, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def near_duplicates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of ``documents``, fingerprints as 16 hexadecimal digits."""
    found = near_duplicates(load_table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
