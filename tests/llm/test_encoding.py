"""Token counts and byte-pair encoding against the tokenizers library."""

import os

import numpy as np
import pytest

pytest.importorskip("tokenizers")
from tokenizers import Tokenizer

from quarry.llm.bpe import encode_texts
from quarry.llm.token_counts import token_counts

# Made up for the test: special tokens, odd spaces, other scripts, long runs.
TEXTS = [
    "The cat's  sat\ton the mat.\n\n\nIt'll STAY  ",
    "a<|endoftext|>b !<|endoftext|> <|startoftext|>",
    "Größe ÉTÉ Σίσυφος ΟΔΟΣ 日本語 नमस्ते é ﬁ 😀😀",
    "x" * 3000 + " " + "ab1" * 500,
    "the the the the 12345 @@@ ... 's",
    "",
    " ",
    None,
    "the the the the 12345 @@@ ... 's",
]


def tokenizer_path(name):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


def table(spark, texts=TEXTS):
    rows = [(i if i != 3 else None, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")


def test_counts_equal_the_library(spark):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r["doc_id"]: r for r in token_counts(table(spark), path, limit=7, block_bytes=100).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        row = got[i if i != 3 else None]
        want = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (row["n_bytes"], row["n_tokens"], row["over_limit"]) == (len((text or "").encode()), want, want > 7)


def test_ids_and_decoded_texts_equal_the_library(spark):
    path = tokenizer_path("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    got = {r["doc_id"]: r for r in encode_texts(table(spark), path).collect()}
    for i, text in enumerate(TEXTS):
        row = got[i if i != 3 else None]
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(row["ids"], "<u4").tolist() == want
        assert row["decoded"] == library.decode(want, skip_special_tokens=False)


def test_empty_tables_give_empty_results(spark):
    assert token_counts(table(spark, []), tokenizer_path("byte_bpe_50k.json")).count() == 0
    assert encode_texts(table(spark, []), tokenizer_path("word_bpe_49k.json")).count() == 0
