"""Exact search for the rows with the highest inner product, as a Voronoi join.

Queries and rows are both grouped by their nearest pivot. For every group of
queries, the inner product of a row with the pivot, give or take the row's length
times the group's radius, bounds its score for all queries of the group. The best
lower bounds give a score that each query is sure to reach, and only rows whose
upper bound gets there are copied to the group. A query in turn is copied only to
blocks with a group of rows whose pivot and radius let one of them reach that
score. Where both meet, scores are computed exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.samples import drawn
from quarry.operators.iteration import materialize
from quarry.sources.tables import load_table

MOST_GROUPS = 2048  # of rows; bounds what a task holds of their pivots
STEP = 512  # vectors compared with all pivots at a time


def _matrix(vectors, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    return out


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of each row's ``k`` highest scores, ties to smaller ids;
    scores of minus infinity never count."""
    if scores.shape[1] > k:
        least = np.partition(scores, scores.shape[1] - k, axis=1)[:, scores.shape[1] - k]
    else:
        least = np.full(len(scores), -math.inf)
    row, column = np.nonzero((scores >= least[:, None]) & (scores > -math.inf))
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < k], column[rank < k]


def _pivots(rows: DataFrame, total: int, wanted: int, width: int) -> np.ndarray:
    """About ``wanted`` of the ``total`` vectors, always the same ones."""
    some = rows.where(drawn("id", F.lit(min(1.0, 2 * wanted / total)))).orderBy("id").limit(wanted).collect()
    return _matrix([r["vector"] for r in some] or [[0.0]], width)


def _group(rows: DataFrame, pivots: np.ndarray, label: str) -> tuple[DataFrame, np.ndarray, np.ndarray]:
    """The rows with their nearest pivot, and each pivot's number of rows and radius."""
    width = pivots.shape[1]

    @F.pandas_udf("pivot int, away double")
    def nearest(vectors: pd.Series) -> pd.DataFrame:
        v = _matrix(vectors, width)
        size = (pivots**2).sum(axis=1)
        at = np.concatenate([(size - 2 * some @ pivots.T).argmin(axis=1) for some in np.split(v, range(STEP, len(v), STEP))])
        return pd.DataFrame({"pivot": at, "away": np.linalg.norm(v - pivots[at], axis=1)})

    grouped, _ = materialize(rows.withColumn("at", nearest("vector")).select("id", "vector", "at.*"), label)
    counts, radius = np.zeros(len(pivots), np.int64), np.zeros(len(pivots))
    for r in grouped.groupBy("pivot").agg(F.max("away").alias("radius"), F.count("*").alias("n")).collect():
        counts[r["pivot"]], radius[r["pivot"]] = r["n"], r["radius"]
    return grouped, counts, radius


def _blocks(counts: np.ndarray, near: np.ndarray, block_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of every group of rows. Large groups get
    several blocks; small ones share one with others that are ``near`` the same."""
    first, parts = np.zeros(len(counts), np.int64), np.maximum(-(-counts // block_rows), 1)
    block, filled = 0, 0
    for g in np.lexsort((np.arange(len(counts)), near)):
        if filled and filled + counts[g] > block_rows:
            block, filled = block + 1, 0
        first[g] = block
        if parts[g] > 1:
            block += parts[g]
        else:
            filled += counts[g]
    return first, parts


def matched_groups(own: DataFrame, seen: dict, k: int, max_pivots: int, block_rows: int) -> tuple[DataFrame, DataFrame]:
    """Rows and queries, each copied to the places (pivot, q, r) where they may
    score: a part ``q`` of a group of queries and a block ``r`` of rows.

    ``own`` has id, vector and query; ``seen`` its numbers of rows and queries and
    its longest vector."""
    width, queries = seen["width"], seen["queries"]
    asked = own.where("query")
    centres = _pivots(asked, queries, min(max_pivots, math.ceil(queries / 100)), width)
    grouped, asking, radius = _group(asked, centres, "queries")
    # More rows make more groups, enough that few clusters have no pivot of their own.
    pivots = _pivots(own, seen["rows"], min(MOST_GROUPS, math.ceil(4 * math.sqrt(seen["rows"]))), width)
    rows, counts, reach = _group(own, pivots, "rows")
    first, parts = _blocks(counts, (centres @ pivots.T).argmax(axis=0), block_rows)
    block_list = np.concatenate([np.arange(a, a + n) for a, n in zip(first, parts, strict=True)])

    def bounds(v: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        middle, spread = v @ centres.T, np.linalg.norm(v, axis=1)[:, None] * radius * (1 + 1e-12) + 1e-6
        return middle - spread, middle + spread

    def lowest(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((0, len(centres)), -math.inf)
        for frame in frames:
            best = np.sort(np.concatenate([best, bounds(_matrix(frame["vector"], width))[0]]), axis=0)[-k - 1 :]
        for row in best:
            yield pd.DataFrame({"place": np.arange(len(centres)), "bound": row})

    # The k + 1 best, as one of them may be the query itself.
    summary = rows.select("vector").mapInPandas(lowest, "place int, bound double")
    ranked = summary.groupBy("place").agg(F.slice(F.sort_array(F.collect_list("bound"), False), 1, k + 1).alias("best"))
    sure = np.full(len(centres), -math.inf)
    for r in ranked.collect():
        if len(r["best"]) > k:
            sure[r["place"]] = r["best"][k]

    def hits(vectors: pd.Series, group: pd.Series) -> Iterator[np.ndarray]:
        """Which groups of rows may hold one of each query's best, for some queries at a time."""
        v, least = _matrix(vectors, width), sure[group]
        for at in range(0, len(v), STEP):
            some = v[at : at + STEP]
            middle, spread = some @ pivots.T, np.linalg.norm(some, axis=1)[:, None] * reach * (1 + 1e-12) + 1e-6
            # The query surely reaches the score at which the groups' lower bounds cover k + 1 rows.
            low = np.where(counts > 0, middle - spread, -math.inf)
            order = np.argsort(-low, axis=1)
            enough = np.cumsum(counts[order], axis=1) > k
            own = np.where(enough.any(axis=1), low[np.arange(len(some)), order[np.arange(len(some)), enough.argmax(axis=1)]], -math.inf)
            yield (middle + spread >= np.maximum(own, least[at : at + STEP])[:, None]) & (counts > 0)

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros((len(centres), len(pivots)), bool)
        for frame in frames:
            np.logical_or.at(found, frame["pivot"].to_numpy(), np.concatenate(list(hits(frame["vector"], frame["pivot"]))))
        yield pd.DataFrame(dict(zip(("pivot", "rows"), np.nonzero(found), strict=True)))

    # At most one row for each pair of groups.
    meeting = grouped.select("vector", "pivot").mapInPandas(pairs, "pivot int, rows int").distinct().toPandas()
    met = np.zeros((len(pivots), len(centres)), bool)
    met[meeting["rows"], meeting["pivot"]] = True

    @F.pandas_udf("array<int>")
    def wanted_by(vectors: pd.Series, group: pd.Series) -> pd.Series:
        return pd.Series([np.flatnonzero(hit).tolist() for hit in (bounds(_matrix(vectors, width))[1] >= sure) & met[group]])

    @F.pandas_udf("int")
    def block_of(group: pd.Series, dealt: pd.Series) -> pd.Series:
        return pd.Series(first[group] + dealt.to_numpy() % parts[group])

    @F.pandas_udf("array<int>")
    def blocks_for(vectors: pd.Series, group: pd.Series) -> pd.Series:
        return pd.Series([np.unique(block_list[np.repeat(hit, parts)]).tolist() for some in hits(vectors, group) for hit in some])

    split = np.maximum(-(-asking // block_rows), 1).tolist()
    most = F.element_at(F.array(*[F.lit(n) for n in split]), F.col("pivot") + 1)
    dealt = F.pmod(F.xxhash64("id"), F.lit(1 << 30))
    copies = rows.select("id", "vector", block_of("pivot", dealt).alias("r"), F.explode(wanted_by("vector", "pivot")).alias("pivot"))
    left = copies.select("*", F.explode(F.sequence(F.lit(0), (most - 1).cast("int"))).alias("q"))
    right = grouped.select("id", "vector", "pivot", F.explode(blocks_for("vector", "pivot")).alias("r"), F.pmod(dealt, most).cast("int").alias("q"))
    return left, right


def top_inner_products(
    rows: DataFrame,
    is_query: Column,
    id_col: str,
    vector_col: str,
    k: int = 5,
    max_pivots: int = 64,
    block_rows: int = 20_000,
) -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows with the highest inner product
    with each query (all, if there are fewer), never the query's own row.

    ``rows`` holds integer-valued vectors; equal scores go to the smaller id.
    Rows without an id or vector take no part. Of rows with equal ids, the one with
    the least vector counts. Missing components at a vector's end count as zero.
    Neither the queries nor the rows of a group are ever held whole: both are cut
    into blocks of about ``block_rows``, compared block by block, and the best of
    all blocks kept.
    """
    own = rows.select(F.col(id_col).alias("id"), F.struct(F.col(vector_col).alias("vector"), is_query.alias("query")).alias("row"))
    own = own.where("id is not null and row.vector is not null").groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")
    sums = {"rows": F.count(F.lit(1)), "width": F.max(F.size("vector")), "queries": F.sum(F.col("query").cast("long"))}
    own, seen = materialize(own, "vectors", sums)
    schema = "query_id long, id long, score long"
    if not seen["queries"] or not seen["width"]:
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, id long, score long")
    width = seen["width"]
    left, right = matched_groups(own, seen, k, max_pivots, block_rows)

    def solve(data: pa.Table, asking: pa.Table) -> pa.Table:
        found = {"query_id": [], "id": [], "score": []}
        if data.num_rows and asking.num_rows:
            ids, asked_ids = data["id"].to_numpy(), asking["id"].to_numpy()
            v, q = _matrix(data["vector"].to_pylist(), width), _matrix(asking["vector"].to_pylist(), width)
            for at in range(0, len(q), 256):
                scores = q[at : at + 256] @ v.T
                scores[asked_ids[at : at + 256, None] == ids] = -math.inf
                row, column = best_rows(scores, ids, k)
                found["query_id"].append(asked_ids[at + row])
                found["id"].append(ids[column])
                found["score"].append(scores[row, column].astype(np.int64))
        return pa.table({c: np.concatenate([np.zeros(0, np.int64), *x]) for c, x in found.items()})

    keys = ["pivot", "q", "r"]
    partial = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(solve, schema)
    order = F.expr("struct(-score as less, id as id)")
    best = partial.groupBy("query_id").agg(F.slice(F.sort_array(F.collect_list(order)), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "hit")).select(
        "query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias("id"), (-F.col("hit.less")).alias("score")
    )


def nearest_embeddings_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest rows of ``embeddings`` for every fiftieth vector, with
    components as whole multiples of 1/256. Vectors with a missing or infinite
    component are left out."""
    rows = load_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    bad = F.exists("x", lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    steps = rows.where(~bad).select("vec_id", F.transform("x", lambda v: F.floor(v * 256).cast("double")).alias("x"))
    found = top_inner_products(steps, F.col("vec_id") % 50 == 0, "vec_id", "x")
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")
