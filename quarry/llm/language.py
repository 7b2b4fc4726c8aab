"""Language identification: known words first, character n-grams for the rest.

A word seen in training adds its log frequency in each language. A word never
seen falls back on its character n-grams, the longest length of which any is
known, down to single letters.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import drawn
from quarry.sources.tables import load_table

WORD = regex.compile(r"\p{L}+")
LENGTHS = (5, 4, 3, 2, 1)
UNKNOWN = "und"
WORDS_KEPT = 200_000


def _grams(word: str, length: int) -> list[str]:
    """Character n-grams of a word with its borders marked; single letters have none."""
    marked = f"<{word}>" if length > 1 else word
    return [marked[i : i + length] for i in range(len(marked) - length + 1)]


class LanguageModel:
    """Log frequencies per language of words and of n-grams of each length.

    ``counts`` maps a kind (0 for words, else the n-gram length) to the counts
    of each unit in each language.
    """

    def __init__(self, languages: list[str], counts: dict[int, dict[str, np.ndarray]]):
        self.languages = languages
        self.rows: dict[int, dict[str, int]] = {}
        parts = [np.zeros((1, len(languages)))]  # row 0: a unit that says nothing
        size = 1
        for kind, units in counts.items():
            table = np.array(list(units.values()), np.float64)
            # Half a count for each unseen unit keeps every frequency above zero.
            parts.append(np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table))))
            self.rows[kind] = dict(zip(units, range(size, size + len(table)), strict=True))
            size += len(table)
        self.table = np.concatenate(parts).astype(np.float32)

    def backoff(self, word: str) -> list[int]:
        """Rows of the word's longest known n-grams."""
        for length in LENGTHS:
            rows = self.rows.get(length, {})
            if known := [rows[g] for g in _grams(word, length) if g in rows]:
                return known
        return [0]


class LanguageScorer:
    """Applies a model; the log likelihoods of recent unseen words are remembered."""

    def __init__(self, model: LanguageModel):
        self.model = model
        self._forget()

    def _forget(self) -> None:
        self.place = dict(self.model.rows.get(0, {}))
        self.table = self.model.table

    def _add(self, words: list[str]) -> None:
        grams = [self.model.backoff(w) for w in words]
        sizes = np.fromiter(map(len, grams), np.int64, len(grams))
        flat = self.model.table[np.fromiter((g for own in grams for g in own), np.int64, int(sizes.sum()))]
        means = np.add.reduceat(flat, np.cumsum(sizes) - sizes, axis=0) / sizes[:, None]
        self.place.update(zip(words, range(len(self.table), len(self.table) + len(words)), strict=True))
        self.table = np.concatenate([self.table, means.astype(np.float32)])

    def predict(self, texts: list[str | None]) -> list[tuple[str, float]]:
        if len(self.place) > WORDS_KEPT + len(self.model.rows.get(0, {})):
            self._forget()
        found = [WORD.findall((t or "").lower()) for t in texts]
        if new := list(set().union(*found).difference(self.place)):
            self._add(new)
        out = []
        for words in found:
            if not words or not self.model.languages:
                out.append((UNKNOWN, 0.0))
                continue
            rows = np.fromiter(map(self.place.__getitem__, words), np.int64, len(words))
            z = self.table[rows].sum(axis=0, dtype=np.float64)
            p = np.exp(z - z.max())
            best = int(np.argmax(p))  # of equal languages, the first in order
            out.append((self.model.languages[best], float(p[best] / p.sum())))
        return out


def _count_units(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Words and n-grams of labelled texts, counted per batch."""
    for frame in frames:
        counts: dict[tuple, int] = defaultdict(int)
        for lang, texts in frame.groupby("lang")["text"]:
            words: Counter[str] = Counter()
            for text in texts:
                words.update(WORD.findall(text.lower()))
            for word, n in words.items():
                counts[lang, 0, word] += n
                for length in LENGTHS:
                    for gram in _grams(word, length):
                        counts[lang, length, gram] += n
        rows = [(*key, n) for key, n in counts.items()]
        yield pd.DataFrame(rows, columns=["lang", "kind", "unit", "n"])


def train_language(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    docs_per_language: int = 1000,
    min_count: int = 3,
) -> LanguageModel:
    """Learn from about ``docs_per_language`` texts of each language (all, if
    there are fewer), which bounds the model. Units seen fewer than
    ``min_count`` times are dropped, unless the sample is that small. Rows with
    a null text or language are left out."""
    known = docs.select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")
    ).where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    # At most one row in docs_per_language is such a large language, so their list is small.
    large = known.groupBy("lang").agg(F.count("*").alias("rows")).where(F.col("rows") > docs_per_language)
    share = F.coalesce(F.lit(float(docs_per_language)) / F.col("rows"), F.lit(1.0))
    chosen = known.join(F.broadcast(large), "lang", "left").where(drawn("id", share)).select("lang", "text")
    units = chosen.mapInPandas(_count_units, "lang string, kind int, unit string, n long")
    total = units.groupBy("kind", "unit", "lang").agg(F.sum("n").alias("n"))
    kept = total.where((F.col("n") >= min_count) | (F.col("kind") == 1)).toPandas()
    languages = sorted(set(kept["lang"]))
    place = {lang: i for i, lang in enumerate(languages)}
    counts: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
    for lang, kind, unit, n in zip(kept["lang"], kept["kind"], kept["unit"], kept["n"], strict=True):
        row = counts[kind].get(unit)
        if row is None:
            row = counts[kind][unit] = np.zeros(len(languages), np.float32)
        row[place[lang]] = n
    return LanguageModel(languages, dict(counts))


def predict_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the share of probability that
    language has. Texts that are null or have no letter get ``und`` and 0.
    Existing columns of those two names are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = LanguageScorer(shared.value)
        for texts in batches:
            parts = (texts.iloc[i : i + 500].tolist() for i in range(0, len(texts), 500))
            yield pd.DataFrame([p for part in parts for p in scorer.predict(part)], columns=["lang", "score"])

    kept = [F.col(f"`{c}`") for c in docs.columns if c not in ("lang_pred", "score")]
    found = docs.select(F.struct(*kept).alias("row"), predict(F.col(text_col)).alias("found"))
    return found.select("row.*", F.col("found.lang").alias("lang_pred"), "found.score")


def predict_language_job(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of ``documents`` by a model that never saw the held-out fifth of the ids."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language(docs.where(~held_out))
    predicted = predict_language(docs.select("doc_id", "text"), model)
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
