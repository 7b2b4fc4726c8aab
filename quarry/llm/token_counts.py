"""Token counts of whole texts, without encoding the running text.

1. Each task cuts its documents into blocks and stores, per block, its
   distinct pre-tokens and every document's pre-token frequencies.
2. Spark brings equal pre-tokens of all blocks together, and the tokenizer
   counts the pieces of each one once.
3. The counts are joined back to the blocks, where a document's tokens are the
   sum of frequency times pieces. Token ids of a text are never built.

A frequent pre-token is one row per block, never one per occurrence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pretokens import read_spec, splitter, tokenizer_file
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

BLOCK_SCHEMA = "block long, ids array<long>, sizes array<long>, ends array<int>, postings binary, words array<string>"


def _pack(values: np.ndarray) -> bytes:
    """Unsigned 32-bit integers, bytes of equal weight side by side, compressed."""
    planes = values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes()
    return pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes, count: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * count, codec="zstd", asbytes=True), np.uint8)
    return planes.reshape(4, -1).T.copy().view("<u4").ravel().astype(np.int64)


class _Block:
    """The documents gathered so far: a word is a position in ``index``, and a
    document its sorted word positions, repeats included, stored as gaps."""

    def __init__(self):
        self.ids: list = []
        self.sizes: list[int] = []
        self.ends: list[int] = []
        self.index: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next position
        self.gaps: list[np.ndarray] = []
        self.bytes = 0

    def add(self, key, text: str, words: list[str]) -> None:
        counts = Counter(words)
        found = np.fromiter(map(self.index.__getitem__, counts), np.int64, len(counts))
        found = np.sort(np.repeat(found, np.fromiter(counts.values(), np.int64, len(counts))))
        self.gaps.append(np.diff(found, prepend=0))
        self.ids.append(key)
        self.sizes.append(len(text.encode()))
        self.ends.append((self.ends[-1] if self.ends else 0) + len(found))
        self.bytes += self.sizes[-1]

    def row(self, block: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict(
            {
                "block": pa.array([block], pa.int64()),
                "ids": pa.array([self.ids], pa.list_(pa.int64())),
                "sizes": pa.array([self.sizes], pa.list_(pa.int64())),
                "ends": pa.array([self.ends], pa.list_(pa.int32())),
                "postings": pa.array([_pack(np.concatenate(self.gaps))], pa.binary()),
                "words": pa.array([list(self.index)], pa.list_(pa.string())),
            }
        )


def _cut_blocks(batches: Iterator[pa.RecordBatch], spec: str, block_bytes: int) -> Iterator[pa.RecordBatch]:
    split = splitter(spec).split
    number = TaskContext.get().partitionId() << 32
    block = _Block()
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1), strict=True):
            text = text.as_py() or ""
            block.add(key.as_py(), text, split(text))
            if block.bytes >= block_bytes:
                yield block.row(number)
                number, block = number + 1, _Block()
    if block.ids:
        yield block.row(number)


def _count_pieces(batches: Iterator[pa.RecordBatch], spec: str) -> Iterator[pa.RecordBatch]:
    """Pieces of each pre-token; rows come sorted by word, so each one is encoded once."""
    encode = splitter(spec).tokenizer.encode_batch_fast
    last: dict[str, int] = {}
    for batch in batches:
        words = batch.column(1).dictionary_encode()
        names = words.dictionary.to_pylist()
        new = [w for w in names if w not in last]
        last.update(zip(new, (len(e.ids) for e in encode(new, add_special_tokens=False)), strict=True))
        pieces = pa.array([last[w] for w in names], pa.int32()).take(words.indices)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pieces], names=["at", "of_block", "pieces"])
        last = {names[-1]: last[names[-1]]} if names else last


def _sum_block(blocks: pd.DataFrame, counts: pd.DataFrame) -> pd.DataFrame:
    """Tokens per document of one block: its postings times the joined counts."""
    out = {"id": [], "n_bytes": [], "n_tokens": []}
    for row in blocks.itertuples():
        pieces = np.zeros(max(len(counts), 1), np.int64)
        pieces[counts["at"].to_numpy()] = counts["pieces"].to_numpy()
        ends = np.asarray(row.ends, np.int64)
        begins = np.concatenate([[0], ends[:-1]])
        gaps = _unpack(row.postings, int(ends[-1]))
        # Gaps restart at each document: take off what ran up before it.
        run = np.concatenate([[0], np.cumsum(gaps)])
        words = run[1:] - np.repeat(run[begins], ends - begins)
        total = np.concatenate([[0], np.cumsum(pieces[words])])
        out["id"] += list(row.ids)
        out["n_bytes"] += list(row.sizes)
        out["n_tokens"] += list(total[ends] - total[begins])
    return pd.DataFrame(out).astype({"id": "Int64"})


def token_counts(
    docs: DataFrame,
    tokenizer: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    limit: int = 512,
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """Bytes and tokens of every text: (id, n_bytes, n_tokens, over_limit).

    ``tokenizer`` is the path of a byte-level tokenizer file in JSON; the counts
    are those of encoding without begin or end tokens. Special tokens that a
    text spells out count as one token. A block holds documents of about
    ``block_bytes`` (a longer document is a block of its own), which bounds a
    task's memory. One row comes back per input row: a null text counts as
    empty (0 tokens), null and repeated ids are kept, other columns ignored.
    """
    spec = read_spec(tokenizer)
    texts = docs.select(F.col(id_col).cast("long"), F.col(text_col))
    blocks, _ = materialize(texts.mapInArrow(lambda b: _cut_blocks(b, spec, block_bytes), BLOCK_SCHEMA), "token-blocks")

    words = blocks.select(F.posexplode("words").alias("at", "word"), F.col("block").alias("of_block"))
    together = words.repartition("word").sortWithinPartitions("word")
    counts = together.mapInArrow(lambda b: _count_pieces(b, spec), "at int, of_block long, pieces int")
    summed = (
        blocks.drop("words")
        .groupBy("block")
        .cogroup(counts.groupBy("of_block"))
        .applyInPandas(_sum_block, "id long, n_bytes long, n_tokens long")
    )
    return summed.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def token_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of ``documents`` by the byte-level tokenizer of 50,257 ids."""
    return token_counts(load_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))
