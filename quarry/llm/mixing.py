"""Mix sources, languages and topics to target weights by raking, then sample.

Tokens are summed per cell, a combination of group values. Iterative
proportional fitting scales the cells to the target of each marginal in turn
(sources, then languages, then topics) until all hold together. A cell never
gives more tokens than it has. A document is kept with the probability its cell
ends up with, so the sample meets the targets in expectation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

# Topics told by signs in the text; the first topic that has one counts.
TOPICS = {
    "licence": ("Licensed under", "Copyright", "All rights reserved"),
    "contact": ("@", "+1 ("),
    "table": ("|", "\t"),
}
OTHER_TOPIC = "prose"
TEMPER = 0.7
BYTES_PER_TOKEN = 4.0


def topic_of(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS, other: str = OTHER_TOPIC) -> Column:
    """The first topic one of whose signs occurs in the text, else ``other``."""
    found = [F.when(F.greatest(F.lit(False), *[text.contains(sign) for sign in signs]), name) for name, signs in topics.items()]
    return F.coalesce(*found, F.lit(other))


def token_weight(text: Column) -> Column:
    """Tokens of a text for weighting: one for every four bytes of UTF-8, at least
    one. Unlike blanks, bytes measure every script and layout."""
    return F.greatest(F.octet_length(text) / F.lit(BYTES_PER_TOKEN), F.lit(1.0))


def with_targets(
    cells: DataFrame, column: str, total: float, weights: Mapping[str, float] | None, temper: float
) -> DataFrame:
    """``cells`` with ``<column>_target``, the tokens wanted of their value in
    ``column``. They follow ``weights`` (values it does not name get nothing), or
    else each value's own share raised to the power ``temper``, which favours the
    smaller ones."""
    if weights is None:
        wish = F.pow(F.sum("tokens"), F.lit(temper))
    else:
        named = [F.when(F.col(column) == value, F.lit(float(weight))) for value, weight in weights.items()]
        wish = F.coalesce(*named, F.lit(0.0))
    wished = cells.groupBy(column).agg(wish.alias("wish"))
    whole = F.nullif(wished.agg(F.sum("wish")).scalar(), F.lit(0.0))
    target = F.coalesce(F.col("wish") * F.lit(total) / whole, F.lit(0.0))
    return cells.join(wished.select(column, target.alias(f"{column}_target")), column)


def rake(cells: DataFrame, columns: Sequence[str], tolerance: float = 1e-3, max_rounds: int = 24) -> DataFrame:
    """``cells`` with ``weight``, the tokens to take of each.

    Rounds end once no weight moves by more than ``tolerance`` of its cell's
    tokens. Targets beyond what the cells hold are met as far as they go. Each
    written step holds three rounds.
    """
    state = cells.withColumn("weight", F.col("tokens"))
    for _ in range(0, max_rounds, 3):
        state = state.withColumn("before", F.col("weight"))
        for column in [*columns] * 3:
            taken = F.nullif(F.sum("weight").over(Window.partitionBy(column)), F.lit(0.0))
            scaled = F.col("weight") * F.coalesce(F.col(f"{column}_target") / taken, F.lit(0.0))
            state = state.withColumn("weight", F.least("tokens", scaled))
        moved = F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))
        state, seen = materialize(state, "raked", {"moved": moved})
        if (seen["moved"] or 0.0) <= tolerance:
            break
    return state


def mix_to_targets(
    docs: DataFrame,
    groups: Mapping[str, Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    weights: Mapping[str, Mapping[str, float]] | None = None,
    keep: float = 0.5,
    temper: float = TEMPER,
    seed: int = 7,
) -> DataFrame:
    """A sample of ``docs`` whose tokens follow target shares in every group.

    ``groups`` names the marginals and how to get them; ``weights`` gives the
    target shares of some of them, see :func:`with_targets` for the others.
    ``keep`` is the share of all tokens wanted. Returns the sampled rows, all
    columns unchanged, plus ``mix_<group>`` and ``mix_probability`` (existing
    columns of those names are replaced). A null group value is a value of its
    own, named ``unknown``. The draw depends on id, text and ``seed`` only, so
    repeated rows stay or go together.
    """
    names = {f"mix_{name}": F.coalesce(column.cast("string"), F.lit("unknown")) for name, column in groups.items()}
    kept = [c for c in docs.columns if c not in {*names, "mix_probability"}]
    tagged = docs.select(*kept, *[c.alias(n) for n, c in names.items()])
    sums = tagged.groupBy(*names).agg(F.sum(token_weight(F.col(text_col))).alias("tokens"))
    cells, seen = materialize(sums, "cells", {"tokens": F.sum("tokens")})
    total = keep * (seen["tokens"] or 0.0)
    for name in names:
        aimed = with_targets(cells, name, total, (weights or {}).get(name.removeprefix("mix_")), temper)
        cells, _ = materialize(aimed, "targets")
    raked = rake(cells, list(names))
    chances = raked.select(*names, (F.col("weight") / F.col("tokens")).alias("mix_probability"))
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)), F.lit(1 << 40)) / float(1 << 40)
    return tagged.join(chances, list(names)).where(draw < F.col("mix_probability")).select(*kept, *names, "mix_probability")


def document_groups(topics: Mapping[str, Sequence[str]] = TOPICS) -> dict[str, Column]:
    """The marginals of the ``documents`` table."""
    return {"source": F.col("source"), "language": F.col("lang"), "topic": topic_of(F.col("text"), topics)}


def mix_to_targets_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents sampled from ``documents`` for balanced sources, languages
    and topics, each with the probability it was drawn with."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    return mix_to_targets(docs, document_groups()).drop("text", "lang", "source")
