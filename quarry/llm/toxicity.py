"""Toxicity scores learned from confirmed toxic texts plus unlabelled ones.

Only toxic examples are certain; the unlabelled texts hold some toxic ones too.
The classifier therefore minimises the non-negative positive-unlabelled risk:
with class prior p, the loss of calling toxic texts clean is taken from the
toxic examples, and the loss of calling clean texts toxic is the loss over the
unlabelled texts less p times that over the toxic examples, never below zero.
Features are the distinct lower-case words of a text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import sampled_texts
from quarry.sources.tables import load_table

WORD = re.compile(r"[^\W\d_]+")


@dataclass(frozen=True)
class ToxicityModel:
    """A weight per word and an offset, both on the log-odds scale."""

    weights: dict[str, float]
    offset: float

    def score(self, text: str | None) -> float:
        known = self.weights.keys() & set(WORD.findall((text or "").lower()))
        z = self.offset + sum(self.weights[w] for w in sorted(known))
        return 1 / (1 + math.exp(-max(-500.0, min(500.0, z))))


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


class _Texts:
    """Texts as numbers of words, each with one more word that all have, for the offset."""

    def __init__(self, texts: list[np.ndarray], size: int):
        lengths = np.array([len(t) + 1 for t in texts])
        self.count, self.size = len(texts), size
        self.words = np.concatenate([x for t in texts for x in (t, [size])]).astype(np.int64)
        self.starts = np.cumsum(lengths) - lengths
        by_word = np.argsort(self.words, kind="stable")
        self.rows = np.repeat(np.arange(len(texts)), lengths)[by_word]
        self.present, self.cuts = np.unique(self.words[by_word], return_index=True)

    def toxic(self, weights: np.ndarray) -> np.ndarray:
        """The probability of each text being toxic."""
        return _sigmoid(np.add.reduceat(weights[self.words], self.starts))

    def slope(self, by_text: np.ndarray) -> np.ndarray:
        """The slope of each weight, from the slopes of the texts' log-odds."""
        out = np.zeros(self.size + 1)
        out[self.present] = np.add.reduceat(by_text[self.rows], self.cuts)
        return out


def _least_risk(toxic: _Texts, unlabelled: _Texts, prior: float, sparsity: float, steps: int, rate: float) -> np.ndarray:
    """The word weights and, last, the offset that minimise the risk."""
    w = np.append(np.zeros(toxic.size), math.log(prior / (1 - prior)))
    penalty = np.append(np.full(toxic.size, sparsity), 0.0)
    mean, spread = np.zeros(len(w)), np.zeros(len(w))
    for step in range(1, steps + 1):
        f_p, f_u = toxic.toxic(w), unlabelled.toxic(w)
        # Log loss: its slope is f - 1 for "toxic" and f for "clean".
        clean_risk = -np.log1p(-f_u * (1 - 1e-12)).mean() + prior * np.log1p(-f_p * (1 - 1e-12)).mean()
        if clean_risk >= 0:
            g_p, g_u = prior * (f_p - 1) - prior * f_p, f_u
        else:  # overfitted: step back up the clean risk instead
            g_p, g_u = prior * f_p, -f_u
        slope = toxic.slope(g_p / toxic.count) + unlabelled.slope(g_u / unlabelled.count)
        mean, spread = 0.9 * mean + 0.1 * slope, 0.999 * spread + 0.001 * slope**2
        scale = rate / (np.sqrt(spread / (1 - 0.999**step)) + 1e-8)
        w = w - scale * mean / (1 - 0.9**step)
        w = np.sign(w) * np.maximum(np.abs(w) - penalty * scale, 0)
    return w


def fit(
    toxic: pa.Array | pa.ChunkedArray,
    unlabelled: DataFrame,
    prior: float,
    min_texts: int = 4,
    sparsity: float = 0.018,
    steps: int = 600,
    rate: float = 0.05,
    part_texts: int = 8000,
) -> ToxicityModel:
    """Train on the word lists of toxic texts and on all ``unlabelled`` (id, text) rows.

    The unlabelled texts are dealt into parts of about ``part_texts``. Each part
    trains a classifier from its own texts and all toxic ones, and the model is
    the average of their weights, by texts. Only the numbers of words that toxic
    texts have are shuffled. Words in fewer than ``min_texts`` toxic texts carry
    no weight.

    ``sparsity`` over the root of the number of toxic texts is the penalty on
    the absolute weights: words that merely happen to occur in toxic texts end
    at zero, and fewer examples need more of it. Without toxic examples every
    text scores ``prior``.
    """
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    seen = Counter(w for words in toxic for w in words.as_py())
    index = {w: i for i, w in enumerate(sorted(w for w, n in seen.items() if n >= min_texts))}
    texts = unlabelled.count() if index else 0
    if not texts:
        return ToxicityModel({}, math.log(prior / (1 - prior)))

    def numbers(words: Iterable[str]) -> np.ndarray:
        return np.array(sorted(index[w] for w in words if w in index), np.uint32)

    @F.pandas_udf("binary")
    def known(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: numbers(set(WORD.findall(t.lower()))).tobytes())

    examples = [numbers(words.as_py()) for words in toxic]
    size, penalty = len(index), sparsity / math.sqrt(len(examples))

    def learn(part: pa.Table) -> pa.Table:
        own = _Texts([np.frombuffer(x.as_py(), np.uint32) for x in part.sort_by("words")["words"]], size)
        weights = _least_risk(_Texts(examples, size), own, prior, penalty, steps, rate) * own.count
        used = np.flatnonzero(weights)
        return pa.table({"word": used, "total": weights[used]})

    parts = max(1, round(texts / part_texts))
    part = F.pmod(F.xxhash64("id", "text"), F.lit(parts)).alias("part")
    dealt = unlabelled.select(part, known("text").alias("words")).repartition(parts, "part")
    totals = dealt.groupBy("part").applyInArrow(learn, "word long, total double").groupBy("word").agg(F.sum("total").alias("total"))
    weights = np.zeros(size + 1)
    found = totals.toArrow()
    weights[found["word"].to_numpy()] = found["total"].to_numpy() / texts
    return ToxicityModel({word: float(weights[i]) for word, i in index.items() if abs(weights[i]) > 1e-3}, float(weights[-1]))


def train_toxicity(
    labelled: DataFrame,
    unlabelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    toxic_col: str = "toxic",
    max_toxic: int = 3000,
) -> ToxicityModel:
    """Fit on about ``max_toxic`` toxic texts and on all unlabelled ones.

    ``labelled`` holds texts with a 0/1 column; its share of 1 is the class
    prior. Rows with a null label or text are left out of the fit.
    """

    @F.pandas_udf("array<string>")
    def words(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sorted(set(WORD.findall((t or "").lower()))))

    known = labelled.where(F.col(toxic_col).isNotNull() & F.col(text_col).isNotNull())
    prior = known.agg(F.avg(F.col(toxic_col).cast("double"))).first()[0]
    texts = unlabelled.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").isNotNull())
    if not prior:
        return fit(pa.array([]), texts, 0.0)
    toxic = sampled_texts(known.where(F.col(toxic_col) == 1), id_col, max_toxic).select(words(text_col).alias("words"))
    return fit(toxic.toArrow()["words"], texts, prior)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """``docs`` with a score from 0 to 1 per whole text, higher for more likely
    toxic. Empty and null texts get the score of a text without known words. An
    existing column named ``score_col`` is replaced."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(F.col(text_col)))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, id_col: str = "doc_id") -> DataFrame:
    """``docs`` that have a label, with that column; a repeated label row counts once."""
    known = labels.groupBy(id_col).agg(F.max(label).alias(label))
    return docs.drop(label).join(known, id_col)


def learning_toxicity(spark: SparkSession, docs: DataFrame, folder: str) -> ToxicityModel:
    """A model from the ``labels`` in ``folder``; a quarter of all ids, by checksum, is held out."""
    learn = docs.select("doc_id", "text").where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    return train_toxicity(labelled_texts(learn, load_table(spark, folder, "labels"), "toxic"), learn)


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score ``documents`` by a model that never saw the held-out quarter of the labels."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity_scores(docs, learning_toxicity(spark, docs, folder))
    return scored.select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 4 == 2).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
