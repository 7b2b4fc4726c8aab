"""Prepare a training corpus from a table of documents, stage by stage.

Every stage takes (spark, docs, folder), docs being what the stage before
kept, and returns a DataFrame. :func:`run` stores each stage's result in the
shared folder and reads it back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.bpe import encode_texts
from quarry.llm.mixing import TOPICS, document_groups, mix_to_targets
from quarry.llm.personal_data import mask_personal_data, train_spans
from quarry.llm.pretokens import tokenizer_file
from quarry.llm.simhash import near_duplicates
from quarry.llm.toxicity import learning_toxicity, toxicity_scores
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
TOXIC_FROM = 0.3
# Masking replaces the signs of contact data by these marks.
MASKED_TOPICS = TOPICS | {"contact": (*TOPICS["contact"], "<email>", "<phone>")}


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that score below 0.3 for toxicity."""
    scored = toxicity_scores(docs, learning_toxicity(spark, docs, folder), score_col="toxicity")
    return scored.where(F.col("toxicity") < TOXIC_FROM).select(*COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each near-duplicate group, that with the smallest id; rows
    without an id come last. A stored number tells rows of equal id apart."""
    rows, _ = materialize(docs.select(*COLUMNS, F.monotonically_increasing_id().alias("row")), "numbered")
    rank = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", "row")
    found = near_duplicates(rows.select(rank.alias("rank"), "text"), "rank")
    later = found.where("rank.row != component_id.row").select("rank.row")
    return rows.join(later, "row", "left_anti").select(*COLUMNS)


def mask_personal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data in the text replaced by its kind."""
    masked = mask_personal_data(docs, train_spans(docs))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample balanced over sources, languages and topics."""
    return mix_to_targets(docs, document_groups(MASKED_TOPICS)).select(*COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every remaining text, as little-endian 32-bit integers."""
    return encode_texts(docs, tokenizer_file("word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = load_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs, _ = materialize(stage(spark, docs, folder), f"stage-{name}")
    return docs
