"""Exact byte-pair encoding by dynamic programming over prefixes, and decoding.

Byte-pair encoding has a useful property: of all tokens that end a prefix of a
word, exactly one is the last token of that prefix's encoding. It is the token
t for which the encoding of the prefix before t ends in some p, and p and t
stay apart when the merge rules run over their joined text. So one pass over
the word stores the last token of every prefix, and following the tokens back
from the end gives the ids. An automaton over the vocabulary lists the tokens
that end at each position.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.pretokens import read_spec, splitter, tokenizer_file
from quarry.sources.tables import load_table

WORD_END = "\0"  # stands for the end-of-word suffix; the byte alphabet has no such sign
START = -1
MEMO_SIZE = 1_000_000
WORDS_KEPT = 300_000


def _byte_alphabet() -> dict[int, str]:
    """The printable sign that byte-level vocabularies use for each byte: the
    visible Latin-1 characters stand for themselves, the other bytes follow
    from code point 256 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    rest = (b for b in range(256) if b not in visible)
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(rest)}


class PrefixEncoder:
    def __init__(self, spec: str):
        model = json.loads(spec)["model"]
        suffix = model["end_of_word_suffix"] or ""
        own = lambda s: s.removesuffix(suffix) + WORD_END if suffix and s.endswith(suffix) else s
        self.end = WORD_END if suffix else ""
        self.names = {i: s for s, i in model["vocab"].items()}
        vocab = {own(s): i for s, i in model["vocab"].items()}
        self.alphabet = _byte_alphabet()
        self.merges: dict[tuple[int, int], int] = {}  # pair -> rank
        # A token's right and left edge: the nested parts at that side from the
        # single sign up to the token, each with the rank at which it grows.
        self.right = {i: [(i, math.inf)] for i in vocab.values()}
        self.left = {i: [(i, math.inf)] for i in vocab.values()}
        self.apart: dict[tuple[int, int], bool] = {}
        made = {i for s, i in vocab.items() if len(s.removesuffix(WORD_END)) == 1}
        for rank, merge in enumerate(model["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            pair, token = (vocab[own(a)], vocab[own(b)]), vocab[own(a) + own(b)]
            self.merges[pair] = rank
            # Only the first merge that can really happen builds the token.
            if token not in made and made.issuperset(pair) and self._stay_apart(*pair, rank):
                made.add(token)
                self.right[token] = [*self.right[pair[1]][:-1], (pair[1], rank), (token, math.inf)]
                self.left[token] = [*self.left[pair[0]][:-1], (pair[0], rank), (token, math.inf)]
        self.automaton = ahocorasick.Automaton()
        for s, i in vocab.items():
            if i in made:
                self.automaton.add_word(s, (len(s), i))
        self.automaton.make_automaton()

    def _stay_apart(self, first: int, second: int, until: float = math.inf) -> bool:
        """Whether no merge of rank below ``until`` joins a part of ``first`` to a part of ``second``."""
        right, left = self.right[first], self.left[second]
        i = j = 0
        while True:
            (a, grows_a), (b, grows_b) = right[i], left[j]
            rank = self.merges.get((a, b), math.inf)
            # Of equal ranks, the merge further left comes first.
            if rank < until and rank < grows_a and rank <= grows_b:
                return False
            if min(grows_a, grows_b) >= until:
                return True
            if grows_a <= grows_b:
                i += 1
            else:
                j += 1

    def compatible(self, first: int, second: int) -> bool:
        pair = (first, second)
        known = self.apart.get(pair)
        if known is None:
            if len(self.apart) >= MEMO_SIZE:
                self.apart.clear()
            known = self.apart[pair] = self._stay_apart(first, second)
        return known

    def encode(self, word: str) -> list[int]:
        """Token ids of one pre-token."""
        if not word:
            return []
        signs = word.encode().decode("latin-1").translate(self.alphabet) + self.end
        last: list[tuple[int, int] | None] = [None] * (len(signs) + 1)  # (token, its length) by prefix length
        last[0] = (START, 0)
        for at, (length, token) in self.automaton.iter(signs):
            if last[at + 1] is None and (before := last[at + 1 - length]) is not None:
                if before[0] == START or self.compatible(before[0], token):
                    last[at + 1] = (token, length)
        ids, at = [], len(signs)
        while at:
            token, length = last[at]
            ids.append(token)
            at -= length
        return ids[::-1]


@lru_cache(maxsize=2)
def prefix_encoder(spec: str) -> PrefixEncoder:
    """One encoder per tokenizer and Python worker."""
    return PrefixEncoder(spec)


class Codec:
    """Encodes and decodes whole texts; recent words are remembered."""

    def __init__(self, spec: str):
        conf = json.loads(spec)
        if conf["decoder"] is not None:
            raise ValueError("only vocabularies that decode to space-joined tokens are supported")
        self.splitter, self.encoder = splitter(spec), prefix_encoder(spec)
        self.names = self.encoder.names | {i: s for s, i in self.splitter.specials.items()}
        self.words: dict[str, bytes] = {}

    def _word(self, word: str) -> bytes:
        special = self.splitter.specials.get(word)
        ids = self.encoder.encode(word) if special is None else [special]
        if len(self.words) >= WORDS_KEPT:
            self.words.clear()
        packed = self.words[word] = np.array(ids, "<u4").tobytes()
        return packed

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        known = self.words.get
        return b"".join([known(w) or self._word(w) for w in self.splitter.split(text)])

    def decode(self, ids: bytes) -> str:
        return " ".join(map(self.names.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def codec(spec: str) -> Codec:
    return Codec(spec)


def _encode(batches: Iterator[pa.RecordBatch], spec: str, with_text: bool) -> Iterator[pa.RecordBatch]:
    own = codec(spec)
    for batch in batches:
        # Few texts at a time, as ids and decoded text outgrow a long text.
        for start in range(0, batch.num_rows, 64):
            part = batch.slice(start, 64)
            ids = [own.encode(t.as_py() or "") for t in part.column(part.num_columns - 1)]
            decoded = [own.decode(x) for x in ids]
            columns = part.columns[:-1] + [
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids]),
                pa.array([hashlib.sha256(x.encode()).hexdigest() for x in decoded]),
            ]
            names = part.schema.names[:-1] + ["n_tokens", "ids_sha256", "decoded_sha256"]
            if with_text:
                columns += [pa.array(ids, pa.binary()), pa.array(decoded)]
                names += ["ids", "decoded"]
            yield pa.RecordBatch.from_arrays(columns, names=names)


def encode_texts(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", with_text: bool = True
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns (id, n_tokens, ids_sha256, decoded_sha256) and, with ``with_text``,
    ids (little-endian unsigned 32-bit integers) and decoded (text). The ids
    are those of the tokenizer file's own library without begin or end tokens.
    One row comes back per input row: a null text is encoded as an empty one
    (no ids), null and repeated ids are kept, other columns are ignored.
    """
    spec = read_spec(tokenizer)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    schema += ", ids binary, decoded string" if with_text else ""
    return texts.mapInArrow(lambda b: _encode(b, spec, with_text), schema).withColumnRenamed("id", id_col)


def encode_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the ids and decoded texts of ``documents`` by the lower-case word tokenizer."""
    docs = load_table(spark, folder, "documents")
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json"), with_text=False)
