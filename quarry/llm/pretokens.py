"""Split texts into the pre-tokens a public tokenizer file defines.

A tokenizer merges bytes only inside a pre-token, so counting and encoding
can work on distinct pre-tokens instead of running text.
"""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache
from pathlib import Path

import regex
from tokenizers import Tokenizer

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # tasks already run in parallel

# The split rule of byte-level tokenizers that name no pattern of their own.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# Latin letters and common signs are classified alike by every Unicode version
# and need no composition; any other character sends its text to the
# tokenizer's own normalizer and splitter.
UNUSUAL = re.compile("[^\x00-ʯ‐-‧₠-₿]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_spec(path: str) -> str:
    """The tokenizer's JSON text, read once by the driver and sent to the tasks
    (a few MB), so executors need no copy of the file."""
    return Path(path).read_text(encoding="utf-8")


class Splitter:
    """``split(text)`` lists a text's pre-tokens; special tokens stand alone."""

    def __init__(self, spec: str):
        conf = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        self.specials = {t["content"]: t["id"] for t in conf["added_tokens"]}
        marks = sorted(map(re.escape, self.specials), key=len, reverse=True)
        self._special = re.compile(f"({'|'.join(marks)})") if marks else None
        steps = conf["pre_tokenizer"].get("pretokenizers", [conf["pre_tokenizer"]])
        pattern = next((s["pattern"]["Regex"] for s in steps if s["type"] == "Split"), BYTE_LEVEL_PATTERN)
        self._find = regex.compile(pattern).findall
        steps = (conf["normalizer"] or {}).get("normalizers", [])
        self._lower = any(s["type"] == "Lowercase" for s in steps)

    def _plain(self, text: str) -> list[str]:
        if UNUSUAL.search(text):
            if self.tokenizer.normalizer is not None:
                text = self.tokenizer.normalizer.normalize_str(text)
            return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        return self._find(text.lower() if self._lower else text)

    def split(self, text: str) -> list[str]:
        if self._special is None or not any(s in text for s in self.specials):
            return self._plain(text)
        out: list[str] = []
        for i, part in enumerate(self._special.split(text)):
            if i % 2:
                out.append(part)
            elif part:
                out += self._plain(part)
        return out


@lru_cache(maxsize=4)
def splitter(spec: str) -> Splitter:
    """One splitter per tokenizer and Python worker."""
    return Splitter(spec)
