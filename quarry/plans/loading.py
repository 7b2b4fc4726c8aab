"""Loader jobs: raw CSV lines (``csv_lines``) typed by ``csv_columns``, and
the queries over the loaded tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.numbers import ASCII_DIGITS, UNICODE_DIGITS
from quarry.operators.components import connected_components
from quarry.operators.iteration import materialize
from quarry.operators.joins import join
from quarry.session import fresh_dir
from quarry.sources.csv import declared_types, ingest, parse_lines, rejected_rows, typed_fields, typed_rows
from quarry.sources.tables import load_table

CSV_TABLES = ("readings", "members", "pairs")


def parsed_table(spark: SparkSession, folder: str, table: str) -> tuple[DataFrame, list[str]]:
    types = declared_types(load_table(spark, folder, "csv_columns"), table)
    lines = load_table(spark, folder, "csv_lines").where(F.col("table_name") == table)
    return parse_lines(lines, types), types


def loaded_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Typed rows of one CSV table, without writing anything."""
    parsed, types = parsed_table(spark, folder, table)
    return typed_rows(parsed, types)


def _ingest_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    parsed, types = parsed_table(spark, folder, table)
    return ingest(parsed, types, fresh_dir(spark, f"{table}"), fresh_dir(spark, f"{table}_rejects"))


def ingest_csv_readings_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_table(spark, folder, "readings")


def ingest_csv_members_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_table(spark, folder, "members")


def ingest_csv_pairs_job(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_table(spark, folder, "pairs")


def csv_rejects_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every rejected line of the three tables, with its reason, written apart.
    The lines are read once, each checked by the types of its own table."""
    from quarry.sources.export import save_table

    columns = load_table(spark, folder, "csv_columns")
    reasons = [
        F.when(F.col("table_name") == t, typed_fields(F.col("value"), declared_types(columns, t))[1]) for t in CSV_TABLES
    ]
    checked = load_table(spark, folder, "csv_lines").withColumn("reject_reason", F.coalesce(*reasons))
    return save_table(rejected_rows(checked), fresh_dir(spark, "csv_rejects"))


def readings_key_stats(readings: DataFrame) -> DataFrame:
    """Per sensor key: rows, exact sum of c1, min and max of c2, truncated mean of c3."""
    return readings.groupBy("c0").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("c1").cast("bigint")).alias("sum_c1"),
        F.min("c2").alias("min_c2"),
        F.max("c2").alias("max_c2"),
        F.expr("sum(cast(c3 as bigint)) div count(1)").alias("avg_c3"),
    )


def readings_key_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return readings_key_stats(loaded_table(spark, folder, "readings"))


def member_pairs_named(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Both members of every pair by name; repeated ids multiply rows."""
    m0 = members.select(F.col("c0").alias("_m0"), F.col("c1").alias("name_0"))
    m1 = members.select(F.col("c0").alias("_m1"), F.col("c1").alias("name_1"))
    p = pairs.select(F.col("c0").alias("id_0"), F.col("c1").alias("id_1"))
    first = join(p, m0, "id_0", "_m0")
    both = join(first, m1, "id_1", "_m1")
    return both.select("id_0", "id_1", "name_0", "name_1")


def member_pairs_named_job(spark: SparkSession, folder: str) -> DataFrame:
    return member_pairs_named(loaded_table(spark, folder, "pairs"), loaded_table(spark, folder, "members"))


def member_groups(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """member, group_id, members: the groups of members that pairs link, directly or through others.

    A group is named by its smallest member. Pairs with an id that is no member link nothing."""
    ids = members.select(F.col("c0").alias("member")).distinct()
    links = pairs.select(F.col("c0").alias("a"), F.col("c1").alias("b")).where("a <> b").distinct()
    for end in ("a", "b"):
        links = links.join(ids.withColumnRenamed("member", end), end, "left_semi")
    linked = connected_components(links).withColumnRenamed("node", "member")
    placed, _ = materialize(
        ids.join(linked, "member", "left").select("member", F.coalesce("component", "member").alias("group_id")), "groups"
    )
    sizes = placed.groupBy("group_id").agg(F.count(F.lit(1)).alias("members"))
    return placed.join(sizes, "group_id").select("member", "group_id", "members")


def member_groups_job(spark: SparkSession, folder: str) -> DataFrame:
    """The groups of linked members in the loaded ``members`` and ``pairs``."""
    return member_groups(loaded_table(spark, folder, "members"), loaded_table(spark, folder, "pairs"))


# --------------------------------------------------------------------------
# DuckDB statements


def _parsed_sql(table: str, types: list[str]) -> str:
    trim = r"regexp_replace({x}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
    cols, oks = [], []
    for i, t in enumerate(types):
        f = trim.format(x=f"f[{i + 1}]")
        if t == "int":
            d = f"translate({f}, '{UNICODE_DIGITS}', '{ASCII_DIGITS}')"
            v = f"CASE WHEN regexp_matches({d}, '^[+-]?[0-9]+$') THEN TRY_CAST({d} AS INTEGER) END"
            oks.append(f"c{i} IS NOT NULL")
        else:
            v = f"substr({f}, 1, 128)"
        cols.append(f"CASE WHEN len(f) = {len(types)} THEN {v} END AS c{i}")
    ok = " AND ".join(oks) if oks else "true"
    return f"""
    SELECT *, CASE WHEN len(f) <> {len(types)} THEN 'field_count' WHEN NOT ({ok}) THEN 'bad_int' END AS reason
    FROM (SELECT table_name, file_name, line_no, value, f, {", ".join(cols)}
          FROM (SELECT *, string_split(value, ',') AS f FROM csv_lines WHERE table_name = '{table}'))
    """


# Declared column types of the three CSV tables (as in csv_columns).
CSV_TYPES = {
    "readings": ["int", "int", "int", "int"],
    "members": ["int", "string", "int", "string"],
    "pairs": ["int", "int"],
}


def _typed_sql(table: str) -> str:
    n = len(CSV_TYPES[table])
    return f"SELECT {', '.join(f'c{i}' for i in range(n))} FROM ({_parsed_sql(table, CSV_TYPES[table])}) WHERE reason IS NULL"


INGEST_CSV_READINGS_SQL = _typed_sql("readings")
INGEST_CSV_MEMBERS_SQL = _typed_sql("members")
INGEST_CSV_PAIRS_SQL = _typed_sql("pairs")

CSV_REJECTS_SQL = " UNION ALL ".join(
    f"SELECT table_name, file_name, line_no, value, reason FROM ({_parsed_sql(t, CSV_TYPES[t])}) WHERE reason IS NOT NULL"
    for t in CSV_TABLES
)

READINGS_KEY_STATS_SQL = f"""
SELECT c0, count(*) AS rows, CAST(sum(c1) AS BIGINT) AS sum_c1, min(c2) AS min_c2, max(c2) AS max_c2,
       CAST(sum(c3) // count(*) AS BIGINT) AS avg_c3
FROM ({INGEST_CSV_READINGS_SQL}) GROUP BY c0
"""

MEMBER_PAIRS_NAMED_SQL = f"""
SELECT p.c0 AS id_0, p.c1 AS id_1, m0.c1 AS name_0, m1.c1 AS name_1
FROM ({INGEST_CSV_PAIRS_SQL}) p JOIN ({INGEST_CSV_MEMBERS_SQL}) m0 ON p.c0 = m0.c0
JOIN ({INGEST_CSV_MEMBERS_SQL}) m1 ON p.c1 = m1.c0
"""
