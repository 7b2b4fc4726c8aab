"""Remove passages that an earlier document already has, keeping the first copy.

A byte goes if it lies in a string of 50 bytes that also starts in a document
with a smaller id. Such a string is found in suffix order, where it stands
beside its copies. No machine could sort all suffixes at once, so equal strings
are first sent to the same place: each string of 50 bytes is keyed by the
smallest hash among its pieces of 24 bytes, which its copies share. Neighbouring
strings mostly have the same key and travel as one stretch of text, and only
stretches whose key occurs in two documents travel at all. Where a passage that
very many documents share begins and ends, every document has a stretch of its
own with the same key; such crowded keys are dealt further, string by string.

1. Texts are dealt into blocks; each block lists its keys.
2. Keys of all blocks meet, and those of two documents go back to their blocks.
3. Blocks settle copies among their own documents and send out the other
   stretches with such keys, or each different string if the key is crowded.
4. Where equal keys meet, the strings are sorted, and the earliest copy of each
   is compared with the rest.
5. The findings go back to the blocks, which cut the texts.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import load_table

LENGTH = 50
PIECE = 24
SLICE = 1 << 21
CROWDED = 1 << 16
NO_ID = np.iinfo(np.int64).max

_random = np.random.default_rng(50_024)
CODES = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
STEPS = _random.integers(1, 1 << 63, 5, dtype=np.uint64) | np.uint64(1)


def _piece_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes from each position on, from those of 1, 2, 4, 8 and 16."""
    value, size, eight = CODES[data], 1, None
    for step in STEPS[:4]:
        if size == 8:
            eight = value
        value = value[:-size] * step + value[size:]
        size *= 2
    value = value[:-8] * STEPS[4] + eight[16:]
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


class Block:
    """The texts of one block in order of id, joined to one array of bytes."""

    def __init__(self, table: pa.Table):
        ids = [NO_ID if i is None else i for i in table["id"].to_pylist()]
        raw = table["text"].to_pylist()
        order = sorted(range(len(raw)), key=lambda i: (ids[i], raw[i]))
        self.ids = np.array([ids[i] for i in order], np.int64)
        self.raw = [raw[i] for i in order]
        self.data = np.frombuffer(b"".join(self.raw), np.uint8)
        self.ends = np.cumsum([len(r) for r in self.raw], dtype=np.int64)

    def stretches(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(begin, end, key) of the stretches whose strings of 50 bytes share a key."""
        begins, ends, keys = [], [], []
        for at in range(0, len(self.data) - LENGTH + 1, SLICE):
            part = self.data[at : at + SLICE + LENGTH - 1]
            key = _lowest(_piece_hashes(part), LENGTH - PIECE + 1)
            position = at + np.arange(len(key))
            inside = self.ends[np.searchsorted(self.ends, position, "right")] - position >= LENGTH
            new = np.concatenate([[True], (key[1:] != key[:-1]) | ~inside[:-1]])
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(key)) - 1
            last = np.minimum(last, self._last_inside(at + first) - at)
            good = inside[first]
            begins.append(at + first[good])
            ends.append(at + last[good] + LENGTH)
            keys.append(key[first[good]])
        none = np.zeros(0, np.int64)
        return np.concatenate([none, *begins]), np.concatenate([none, *ends]), np.concatenate([none.view(np.uint64), *keys])

    def _last_inside(self, position: np.ndarray) -> np.ndarray:
        """The last position in the same text from which 50 bytes are left."""
        return self.ends[np.searchsorted(self.ends, position, "right")] - LENGTH

    def text_of(self, position: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.ends, position, "right")


def _pack(data: bytes) -> bytes:
    """Compressed, after eight bytes with the size."""
    return len(data).to_bytes(8, "little") + pa.compress(data, codec="zstd", asbytes=True)


def _unpack(column) -> list[bytes]:
    return [
        pa.decompress(p[8:], int.from_bytes(p[:8], "little"), codec="zstd", asbytes=True) if len(p) > 8 else b""
        for p in column.to_pylist()
    ]


def _packed(column) -> np.ndarray:
    """All numbers of a column of packed 64-bit arrays."""
    return np.frombuffer(b"".join(column.to_pylist()), np.int64)


def _by_place(place: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """The places in order, and the rows of each."""
    order = np.argsort(place, kind="stable")
    found, at = np.unique(place[order], return_index=True)
    return found, np.split(order, at[1:]) if len(found) else []


def _list_keys(table: pa.Table, places: int) -> pa.Table:
    """The keys of a block for each place where they meet, and how many of its
    documents have them."""
    block = Block(table)
    begins, _, keys = block.stretches()
    ids = block.ids[block.text_of(begins)]
    order = np.lexsort((ids, keys))
    keys, ids = keys[order], ids[order]
    new = np.ones(len(keys), bool)
    new[1:] = keys[1:] != keys[:-1]
    other = new.copy()
    other[1:] |= ids[1:] != ids[:-1]
    firsts = np.flatnonzero(new)
    keys, documents = keys[firsts], np.diff(np.append(np.cumsum(other)[firsts], other.sum() + 1))
    found, parts = _by_place((keys % np.uint64(places)).astype(np.int64))
    return pa.table(
        {
            "place": pa.array(found, pa.int64()),
            "block": pa.array(np.full(len(found), table["block"][0].as_py()), pa.int64()),
            "keys": pa.array([keys[p].tobytes() for p in parts], pa.binary()),
            "documents": pa.array([_pack(documents[p].astype(np.int64).tobytes()) for p in parts], pa.binary()),
        }
    )


def _shared_keys(table: pa.Table, crowded: int) -> pa.Table:
    """For every block, those of its keys that two documents have, and among them
    those that more than ``crowded`` have."""
    lists = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    values, at = np.unique(np.concatenate(lists), return_inverse=True)
    documents = np.bincount(at, np.frombuffer(b"".join(_unpack(table["documents"])), np.int64), len(values))
    own = np.split(documents[at], np.cumsum([len(k) for k in lists])[:-1])
    columns = {"shared": 1, "crowded": max(crowded, 1)}
    found = {c: pa.array([k[n > least].tobytes() for k, n in zip(lists, own, strict=True)], pa.binary()) for c, least in columns.items()}
    return pa.table({"to_block": table["block"], **found})


def _among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values the sorted array ``known`` has."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _joined(ranges: np.ndarray) -> np.ndarray:
    """The ranges in order, those that touch made one."""
    ranges = ranges[np.argsort(ranges[:, 0], kind="stable")]
    reach = np.maximum.accumulate(ranges[:, 1])
    heads = np.flatnonzero(np.append(True, ranges[1:, 0] > reach[:-1])[: len(ranges)])
    tails = np.append(heads[1:], len(ranges))[: len(heads)] - 1
    return np.stack([ranges[heads, 0], reach[tails]], axis=1)


def _strings(begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The stretch and the beginning of each string of 50 bytes in the stretches."""
    counts = ends - begins - LENGTH + 1
    inner = np.arange(int(counts.sum())) - np.repeat(np.cumsum(counts) - counts, counts)
    source = np.repeat(np.arange(len(begins)), counts)
    return source, begins[source] + inner


def _words(strings: np.ndarray) -> np.ndarray:
    """Rows of bytes as rows of 64-bit numbers of the same order."""
    padded = np.zeros((len(strings), -(-strings.shape[1] // 8) * 8), np.uint8)
    padded[:, : strings.shape[1]] = strings
    return padded.view(">u8").astype(np.uint64)


def _string_hashes(strings: np.ndarray) -> np.ndarray:
    value = np.zeros(len(strings), np.uint64)
    for word in _words(strings).T:
        value = (value ^ word) * np.uint64(0xBF58476D1CE4E5B9)
        value ^= value >> np.uint64(32)
    return value


def _send_stretches(table: pa.Table, shared: pa.Table, places: int) -> pa.Table:
    """The stretches with shared keys, for each place where they meet.

    Copies of an earlier document of the block are settled here. They stay with
    the block, in a row whose place no other block has: ``done`` has their ranges
    and ``twins`` pairs (sent, equal) of beginnings of strings in one document,
    of which only the first is sent.
    """
    columns = {"place": [], "block": [], "spans": [], "texts": [], "done": [], "twins": []}
    known = np.unique(_packed(shared["shared"]).view(np.uint64))
    if table.num_rows and len(known):
        number = table["block"][0].as_py()
        block = Block(table)
        begins, ends, keys = block.stretches()
        hit = _among(keys, known)
        begins, ends, keys = begins[hit], ends[hit], keys[hit]
        ids = block.ids[block.text_of(begins)]
        whole = block.data.tobytes()
        first: dict[bytes, int] = {}
        copied = np.zeros(len(begins), bool)
        for i, (a, b, at) in enumerate(zip(begins.tolist(), ends.tolist(), ids.tolist(), strict=True)):
            copied[i] = first.setdefault(whole[a:b], at) < at
        del first
        done = [np.stack([begins[copied], ends[copied]], axis=1)]
        split = ~copied & _among(keys, np.unique(_packed(shared["crowded"]).view(np.uint64)))
        stay = ~copied & ~split
        spans = [np.stack([ids, begins, ends], axis=1)[stay]]
        place = [(keys[stay] % np.uint64(places)).astype(np.int64)]
        twins = np.zeros((0, 2), np.int64)
        if split.any():
            source, at = _strings(begins[split], ends[split])
            owner = ids[split][source]
            strings = np.lib.stride_tricks.sliding_window_view(block.data, LENGTH)
            same = first_equal(strings[at])
            earlier, alone = owner[same] < owner, same == np.arange(len(same))
            done.append(np.stack([at[earlier], at[earlier] + LENGTH], axis=1))
            again = ~earlier & ~alone
            twins = np.stack([at[same[again]], at[again]], axis=1)
            spans.append(np.stack([owner[alone], at[alone], at[alone] + LENGTH], axis=1))
            place.append((_string_hashes(strings[at[alone]]) % np.uint64(places)).astype(np.int64))
        spans = np.concatenate(spans)
        found, parts = _by_place(np.concatenate(place))
        for p, rows in zip(found.tolist(), parts, strict=True):
            columns["place"].append(p)
            columns["spans"].append(_pack(spans[rows].T.tobytes()))
            columns["texts"].append(_pack(b"".join([whole[a:b] for _, a, b in spans[rows].tolist()])))
            columns["done"].append(b"")
            columns["twins"].append(b"")
        columns["place"].append(-1 - number)
        columns["spans"].append(b"")
        columns["texts"].append(b"")
        columns["done"].append(_joined(np.concatenate(done)).tobytes())
        columns["twins"].append(twins.tobytes())
        columns["block"] = [number] * len(columns["place"])
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 4]
    return pa.table({c: pa.array(v, k) for (c, v), k in zip(columns.items(), kinds, strict=True)})


def first_equal(strings: np.ndarray) -> np.ndarray:
    """For every row the first row equal to it.

    Sorting gives the suffix order, and as it is stable, equal strings stand in
    the order of their rows.
    """
    words = _words(strings)
    order = np.lexsort(words.T[::-1])
    words = words[order]
    new = np.ones(len(order), bool)
    new[1:] = (words[1:] != words[:-1]).any(axis=1)
    out = np.zeros(len(order), np.int64)
    out[order] = order[np.flatnonzero(new)[np.cumsum(new) - 1]]
    return out


def earlier_copies(strings: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which strings an earlier document has; rows are strings, in order of id."""
    return ids[first_equal(strings)] < ids


def _find_copies(table: pa.Table) -> pa.Table:
    """Byte ranges to remove, per block, from the stretches that met."""
    if table["place"][0].as_py() < 0:  # what a block settled by itself
        return pa.table({"to_block": table["block"], "removed": table["done"], "twins": table["twins"]})
    blocks = table["block"].to_numpy()
    spans = [np.frombuffer(s, np.int64).reshape(3, -1).T for s in _unpack(table["spans"])]
    owner = np.repeat(np.arange(len(spans)), [len(s) for s in spans])
    spans = np.concatenate(spans)
    data = np.frombuffer(b"".join(_unpack(table["texts"])), np.uint8)
    sizes = spans[:, 2] - spans[:, 1]
    at = np.cumsum(sizes) - sizes
    order = np.argsort(spans[:, 0], kind="stable")
    first: dict[bytes, int] = {}
    whole, copied = data.tobytes(), np.zeros(len(spans), bool)
    for i, a, size, doc in zip(order.tolist(), at[order].tolist(), sizes[order].tolist(), spans[order, 0].tolist(), strict=True):
        copied[i] = first.setdefault(whole[a : a + size], doc) < doc
    removed = [[spans[copied & (owner == i), 1:]] for i in range(len(blocks))]
    rest = order[~copied[order]]  # still in order of id
    if len(rest):
        source, begins = _strings(at[rest], at[rest] + sizes[rest])
        source = rest[source]
        windows = np.lib.stride_tricks.sliding_window_view(data, LENGTH)
        hit = earlier_copies(windows[begins], spans[source, 0])
        source, begins = source[hit], (spans[source, 1] + begins - at[source])[hit]
        # Neighbouring strings make one range.
        new = np.ones(len(begins), bool)
        new[1:] = (source[1:] != source[:-1]) | (begins[1:] != begins[:-1] + 1)
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(begins))[: len(heads)] - 1
        ranges = np.stack([begins[heads], begins[tails] + LENGTH], axis=1)
        own = owner[source[heads]]
        for i in np.unique(own):
            removed[i].append(ranges[own == i])
    return pa.table(
        {
            "to_block": pa.array(blocks, pa.int64()),
            "removed": pa.array([np.concatenate(r).tobytes() for r in removed], pa.binary()),
            "twins": pa.array([b""] * len(blocks), pa.binary()),
        }
    )


def _cut(table: pa.Table, found: pa.Table, with_text: bool) -> pa.Table:
    """Every text of a block without its removed ranges."""
    names = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", *(["kept"] if with_text else [])]
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    rows = []
    if table.num_rows:
        block = Block(table)
        # +1 where a range begins and -1 where it ends; covered bytes sum to more than 0.
        change = np.zeros(len(block.data) + 1, np.int32)
        ranges, twins = (_packed(found[c]).reshape(-1, 2) for c in ("removed", "twins"))
        # What goes at one beginning goes at its twins.
        again = twins[_among(twins[:, 0], np.unique(ranges[:, 0])), 1]
        ranges = np.concatenate([ranges, np.stack([again, again + LENGTH], axis=1)])
        np.add.at(change, ranges[:, 0], 1)
        np.add.at(change, ranges[:, 1], -1)
        gone = np.cumsum(change[:-1]) > 0
        for key, raw, end in zip(block.ids.tolist(), block.raw, block.ends.tolist(), strict=True):
            own = gone[end - len(raw) : end]
            kept = block.data[end - len(raw) : end][~own].tobytes()
            spans = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(len(own) > 0 and own[0])
            row = [None if key == NO_ID else key, len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()]
            rows.append([*row, kept] if with_text else row)
    columns = list(zip(*rows, strict=True)) or [[] for _ in names]
    return pa.table({n: pa.array(c, k) for n, c, k in zip(names, columns, kinds, strict=False)})


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    block_bytes: int = 4 << 20,
    with_text: bool = True,
    crowded: int = CROWDED,
) -> DataFrame:
    """Cut what earlier documents already say: (id, n_bytes, n_removed, n_spans,
    kept_sha256) and, with ``with_text``, kept, the remaining bytes in UTF-8.

    Copies are judged on the input texts, whole and as bytes, so a character may
    be cut in two; n_spans counts the removed runs. Rows of equal id are no
    earlier than each other, and rows without an id come after all others. A
    null text counts as empty. Other columns are ignored.

    ``block_bytes`` is the text one task works on at a time; a longer text is a
    block of its own. All steps form one query, in which Spark deals the texts once.
    Strings whose key more than ``crowded`` documents have are dealt singly, which
    bounds what one task gets of a frequent passage; the result is the same.
    """
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.encode(F.coalesce(F.col(text_col), F.lit("")), "UTF-8").alias("text")
    )
    total = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes) or 1
    texts = rows.withColumn("block", F.pmod(F.xxhash64("id", F.length("text")), F.lit(blocks)))
    key_places = math.ceil(blocks / 4)
    listed = texts.groupBy("block").applyInArrow(lambda t: _list_keys(t, key_places), "place long, block long, keys binary, documents binary")
    shared = listed.groupBy("place").applyInArrow(
        lambda t: _shared_keys(t, crowded), "to_block long, shared binary, crowded binary"
    )
    sent = (
        texts.groupBy("block")
        .cogroup(shared.groupBy("to_block"))
        .applyInArrow(
            lambda t, s: _send_stretches(t, s, blocks),
            "place long, block long, spans binary, texts binary, done binary, twins binary",
        )
    )
    found = sent.groupBy("place").applyInArrow(_find_copies, "to_block long, removed binary, twins binary")
    schema = "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text
    cut = texts.groupBy("block").cogroup(found.groupBy("to_block")).applyInArrow(lambda t, f: _cut(t, f, with_text), schema)
    return cut.withColumnRenamed("id", id_col)


def remove_repeated_passages_job(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of ``documents`` without the passages of earlier ones, as digests."""
    return remove_repeated_passages(load_table(spark, folder, "documents"), with_text=False)
