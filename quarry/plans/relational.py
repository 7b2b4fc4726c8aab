"""Relational jobs over the star-schema and heap tables.

Each ``*_job(spark, folder)`` binds an operator or a composition of operators
to stored tables; the operator functions themselves work on any DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.aggregates import aggregate, count_by_key, pivot_counts
from quarry.operators.joins import join, join_profile
from quarry.operators.ordering import with_position
from quarry.operators.predicates import filter_like, filter_rows, project
from quarry.operators.shares import share_of_total, share_within_group
from quarry.sources.tables import literal_rows, load_table, qualify


def cents(amount: F.Column) -> F.Column:
    """A money amount in whole cents: x 100, rounded half away from zero."""
    return F.round(amount * F.lit(100), 0).cast("bigint")


# --------------------------------------------------------------------------
# Flagship: order count and value per market segment


def segment_summary(orders: DataFrame, customer: DataFrame, min_orderkey: int = 100) -> DataFrame:
    """Orders from ``min_orderkey`` on, joined to their customers; per market
    segment the order count and total value in cents, largest value first."""
    o = orders.where(F.col("o_orderkey") >= min_orderkey).select("o_custkey", "o_totalprice")
    c = customer.select("c_custkey", "c_mktsegment")
    joined = join(o, c, "o_custkey", "c_custkey")
    return (
        joined.groupBy("c_mktsegment")
        .agg(F.count(F.lit(1)).alias("orders"), F.sum(cents(F.col("o_totalprice"))).alias("total_cents"))
        .orderBy(F.col("total_cents").desc_nulls_last(), F.col("c_mktsegment").asc_nulls_first())
    )


def entry_segment_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return segment_summary(load_table(spark, folder, "orders"), load_table(spark, folder, "customer"))


ENTRY_SEGMENT_SUMMARY_SQL = """
SELECT c_mktsegment, count(*) AS orders,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE o_orderkey >= 100
GROUP BY c_mktsegment
ORDER BY total_cents DESC NULLS LAST, c_mktsegment ASC NULLS FIRST
"""


# --------------------------------------------------------------------------
# Scans, projection, predicates


def scan_table_job(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "heap_a")


SCAN_TABLE_SQL = "SELECT c0, c1, c2, c3 FROM heap_a"


def scan_alias_job(spark: SparkSession, folder: str) -> DataFrame:
    nation = load_table(spark, folder, "nation").select("n_nationkey", "n_name", "n_regionkey")
    return join(qualify(nation, "a"), qualify(nation, "b"), "a_n_regionkey", "b_n_regionkey")


SCAN_ALIAS_SQL = """
SELECT a.n_nationkey AS a_n_nationkey, a.n_name AS a_n_name, a.n_regionkey AS a_n_regionkey,
       b.n_nationkey AS b_n_nationkey, b.n_name AS b_n_name, b.n_regionkey AS b_n_regionkey
FROM nation a JOIN nation b ON a.n_regionkey = b.n_regionkey
"""

# Order-status lookup: status code and its name.
ORDER_STATUS_NAMES = [("F", "filled"), ("O", "open"), ("P", "partial")]


def literal_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    lookup = literal_rows(spark, ORDER_STATUS_NAMES, "status string, status_name string")
    orders = load_table(spark, folder, "orders").select("o_orderkey", "o_orderstatus")
    # The lookup is a literal of three rows: broadcasting it is bounded.
    return join(orders, lookup, "o_orderstatus", "status", strategy="broadcast").select(
        "o_orderkey", "o_orderstatus", "status_name"
    )


LITERAL_ROWS_SQL = """
SELECT o_orderkey, o_orderstatus, status_name
FROM orders JOIN (VALUES ('F', 'filled'), ('O', 'open'), ('P', 'partial')) AS s(status, status_name)
  ON o_orderstatus = status
"""


def project_job(spark: SparkSession, folder: str) -> DataFrame:
    return project(load_table(spark, folder, "heap_a"), ["c3", "c1"])


PROJECT_SQL = "SELECT c3, c1 FROM heap_a"


def filter_compare_job(spark: SparkSession, folder: str) -> DataFrame:
    return filter_rows(load_table(spark, folder, "heap_a"), "c2", ">=", 0)


FILTER_COMPARE_SQL = "SELECT c0, c1, c2, c3 FROM heap_a WHERE c2 >= 0"


def filter_string_job(spark: SparkSession, folder: str) -> DataFrame:
    customer = load_table(spark, folder, "customer").select("c_custkey", "c_mktsegment")
    return filter_rows(customer, "c_mktsegment", ">", "HOUSEHOLD")


FILTER_STRING_SQL = "SELECT c_custkey, c_mktsegment FROM customer WHERE c_mktsegment > 'HOUSEHOLD'"


def filter_like_job(spark: SparkSession, folder: str) -> DataFrame:
    part = load_table(spark, folder, "part").select("p_partkey", "p_name")
    return filter_like(part, "p_name", "red")


FILTER_LIKE_SQL = "SELECT p_partkey, p_name FROM part WHERE contains(p_name, 'red')"


# --------------------------------------------------------------------------
# Joins


def join_equi_job(spark: SparkSession, folder: str) -> DataFrame:
    return join(load_table(spark, folder, "orders"), load_table(spark, folder, "customer"), "o_custkey", "c_custkey")


JOIN_EQUI_SQL = """
SELECT o.*, c.* FROM orders o JOIN customer c ON o.o_custkey = c.c_custkey
"""


def join_theta_job(spark: SparkSession, folder: str) -> DataFrame:
    supplier = load_table(spark, folder, "supplier").select("s_suppkey", "s_nationkey")
    nation = load_table(spark, folder, "nation").select("n_nationkey", "n_name")
    return join(supplier, nation, "s_nationkey", "n_nationkey", op="<", strategy="range")


JOIN_THETA_SQL = """
SELECT s_suppkey, s_nationkey, n_nationkey, n_name
FROM supplier JOIN nation ON s_nationkey < n_nationkey
"""

# Words looked for in part names by the contains join.
PART_NAME_WORDS = ["red", "bolt", "Ring", "%"]


def join_contains_job(spark: SparkSession, folder: str) -> DataFrame:
    part = load_table(spark, folder, "part").select("p_partkey", "p_name")
    words = literal_rows(spark, [(w,) for w in PART_NAME_WORDS], "word string")
    return join(part, words, "p_name", "word", op="like", strategy="nested_loop")


JOIN_CONTAINS_SQL = """
SELECT p_partkey, p_name, word
FROM part JOIN (VALUES ('red'), ('bolt'), ('Ring'), ('%')) AS w(word) ON contains(p_name, word)
"""


def join_blocked_job(spark: SparkSession, folder: str) -> DataFrame:
    customer = load_table(spark, folder, "customer").select("c_custkey", "c_acctbal")
    supplier = load_table(spark, folder, "supplier").select("s_suppkey", "s_acctbal")
    return join(customer, supplier, "c_acctbal", "s_acctbal", op=">", strategy="range")


JOIN_BLOCKED_SQL = """
SELECT c_custkey, c_acctbal, s_suppkey, s_acctbal
FROM customer JOIN supplier ON c_acctbal > s_acctbal
"""


def heap_pair_join(heap_a: DataFrame, heap_b: DataFrame, strategy: str = "merge") -> DataFrame:
    """heap_a joined to heap_b on c0, columns a_c0..a_c3 then b_c0..b_c3.

    A sort-merge join: adaptive execution splits the partition of a hot key
    (key 42 holds a large share of heap_a) into several tasks.
    """
    return join(qualify(heap_a, "a"), qualify(heap_b, "b"), "a_c0", "b_c0", strategy=strategy)


def join_sort_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return heap_pair_join(load_table(spark, folder, "heap_a"), load_table(spark, folder, "heap_b"))


JOIN_SORT_MERGE_SQL = """
SELECT a.c0 AS a_c0, a.c1 AS a_c1, a.c2 AS a_c2, a.c3 AS a_c3,
       b.c0 AS b_c0, b.c1 AS b_c1, b.c2 AS b_c2, b.c3 AS b_c3
FROM heap_a a JOIN heap_b b ON a.c0 = b.c0
"""


def join_hash_job(spark: SparkSession, folder: str) -> DataFrame:
    lineitem = load_table(spark, folder, "lineitem").select("l_orderkey", "l_linenumber", "l_quantity")
    orders = load_table(spark, folder, "orders").select("o_orderkey", "o_custkey", "o_orderdate")
    return join(lineitem, orders, "l_orderkey", "o_orderkey", strategy="hash")


JOIN_HASH_SQL = """
SELECT l_orderkey, l_linenumber, l_quantity, o_orderkey, o_custkey, o_orderdate
FROM lineitem JOIN orders ON l_orderkey = o_orderkey
"""


def join_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    return join_profile(load_table(spark, folder, "heap_a"), load_table(spark, folder, "heap_b"), "c0", "c0")


JOIN_PROFILE_SQL = """
SELECT (SELECT count(*) FROM heap_a a JOIN heap_b b ON a.c0 = b.c0) AS matches,
       (SELECT count(*) FROM heap_a) * (SELECT count(*) FROM heap_b) AS candidates
"""


# --------------------------------------------------------------------------
# Aggregates


def agg_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), "count", "c1", "c0")


AGG_COUNT_SQL = "SELECT c0, count(c1) AS count_c1 FROM heap_a GROUP BY c0"


def agg_sum_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), "sum", "c1", "c0")


AGG_SUM_SQL = "SELECT c0, CAST(sum(c1) AS BIGINT) AS sum_c1 FROM heap_a GROUP BY c0"


def agg_min_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), "min", "c2", "c3")


AGG_MIN_SQL = "SELECT c3, min(c2) AS min_c2 FROM heap_a GROUP BY c3"


def agg_max_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), "max", "c1", "c3")


AGG_MAX_SQL = "SELECT c3, max(c1) AS max_c1 FROM heap_a GROUP BY c3"


def agg_avg_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), "avg", "c2", "c3")


AGG_AVG_SQL = "SELECT c3, CAST(sum(c2) // count(c2) AS BIGINT) AS avg_c2 FROM heap_a GROUP BY c3"


def agg_global_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), ["count", "sum", "min", "max", "avg"], "c1")


AGG_GLOBAL_SQL = """
SELECT count(c1) AS count_c1, CAST(sum(c1) AS BIGINT) AS sum_c1, min(c1) AS min_c1, max(c1) AS max_c1,
       CAST(sum(c1) // count(c1) AS BIGINT) AS avg_c1
FROM heap_a
"""


def agg_string_count_job(spark: SparkSession, folder: str) -> DataFrame:
    customer = load_table(spark, folder, "customer")
    return aggregate(customer, "count", "c_mktsegment", "c_nationkey")


AGG_STRING_COUNT_SQL = """
SELECT c_nationkey, count(c_mktsegment) AS count_c_mktsegment FROM customer GROUP BY c_nationkey
"""


def heap_group_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    return aggregate(load_table(spark, folder, "heap_a"), ["count", "sum", "min", "max", "avg"], "c1", "c0")


HEAP_GROUP_STATS_SQL = """
SELECT c0, count(c1) AS count_c1, CAST(sum(c1) AS BIGINT) AS sum_c1, min(c1) AS min_c1, max(c1) AS max_c1,
       CAST(sum(c1) // count(c1) AS BIGINT) AS avg_c1
FROM heap_a GROUP BY c0
"""


def count_by_key_job(spark: SparkSession, folder: str) -> DataFrame:
    return count_by_key(load_table(spark, folder, "lineitem"), ["l_returnflag", "l_linestatus"])


COUNT_BY_KEY_SQL = "SELECT l_returnflag, l_linestatus, count(*) AS n FROM lineitem GROUP BY ALL"

# Order status codes counted into their own columns.
ORDER_STATUS_COLUMNS = [("n_f", "F"), ("n_o", "O"), ("n_p", "P")]


def pivot_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    orders = load_table(spark, folder, "orders").where(F.col("o_custkey").isNotNull())
    return pivot_counts(orders, ["o_custkey"], "o_orderstatus", ORDER_STATUS_COLUMNS)


PIVOT_COUNTS_SQL = """
SELECT o_custkey, count_if(o_orderstatus = 'F') AS n_f, count_if(o_orderstatus = 'O') AS n_o,
       count_if(o_orderstatus = 'P') AS n_p
FROM orders WHERE o_custkey IS NOT NULL GROUP BY o_custkey
"""


def share_of_total_job(spark: SparkSession, folder: str) -> DataFrame:
    return share_of_total(load_table(spark, folder, "lineitem"), ["l_returnflag"])


SHARE_OF_TOTAL_SQL = """
WITH g AS (SELECT l_returnflag, count(*) AS n FROM lineitem GROUP BY l_returnflag),
     t AS (SELECT sum(n) AS total FROM g)
SELECT l_returnflag, n,
       round_even(CAST(CAST(n AS FLOAT) / CAST(total AS FLOAT) AS FLOAT)::DOUBLE, 4) AS share,
       round_even(CAST(CAST(CAST(n AS FLOAT) / CAST(total AS FLOAT) AS FLOAT) * CAST(100 AS FLOAT) AS FLOAT)::DOUBLE, 4)
         AS percent
FROM g, t
"""


def share_within_group_job(spark: SparkSession, folder: str) -> DataFrame:
    return share_within_group(load_table(spark, folder, "lineitem"), ["l_returnflag"], ["l_linestatus"])


SHARE_WITHIN_GROUP_SQL = """
WITH g AS (SELECT l_returnflag, l_linestatus, count(*) AS n FROM lineitem GROUP BY ALL)
SELECT l_returnflag, l_linestatus, n,
       round_even(CAST(CAST(n AS FLOAT) / CAST(sum(n) OVER (PARTITION BY l_returnflag) AS FLOAT) AS FLOAT)::DOUBLE, 4)
         AS share
FROM g
"""


def order_by_job(spark: SparkSession, folder: str) -> DataFrame:
    customer = load_table(spark, folder, "customer").select("c_custkey", "c_acctbal")
    return with_position(customer, "c_acctbal", ascending=False, tiebreak=["c_custkey"])


ORDER_BY_SQL = """
SELECT c_custkey, c_acctbal,
       row_number() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey ASC NULLS FIRST) AS pos
FROM customer
"""


# --------------------------------------------------------------------------
# Compositions


def heap_filter_join_count(heap_a: DataFrame, heap_b: DataFrame, max_c3: int = 10) -> DataFrame:
    """heap_a rows with c3 < max_c3 joined to heap_b on c0; per a.c3 the pair
    count and the sum of b.c1 over the pairs.

    Both sides are aggregated per key before the join, so a hot key becomes
    one row on each side: pairs = n_a x n_b and the b-sum is n_a x sum_b.
    """
    a = (
        heap_a.where(F.col("c3") < max_c3)
        .groupBy("c0", "c3")
        .agg(F.count(F.lit(1)).alias("n_a"))
    )
    b = heap_b.groupBy(F.col("c0").alias("b_c0")).agg(
        F.count(F.lit(1)).alias("n_b"), F.sum(F.col("c1").cast("bigint")).alias("sum_b")
    )
    joined = join(a, b, "c0", "b_c0")
    return joined.groupBy("c3").agg(
        F.sum(F.col("n_a") * F.col("n_b")).cast("bigint").alias("n"),
        F.sum(F.col("n_a") * F.col("sum_b")).cast("bigint").alias("sum_b_c1"),
    )


def heap_filter_join_count_job(spark: SparkSession, folder: str) -> DataFrame:
    return heap_filter_join_count(load_table(spark, folder, "heap_a"), load_table(spark, folder, "heap_b"))


HEAP_FILTER_JOIN_COUNT_SQL = """
SELECT a.c3, count(*) AS n, CAST(sum(b.c1) AS BIGINT) AS sum_b_c1
FROM heap_a a JOIN heap_b b ON a.c0 = b.c0
WHERE a.c3 < 10
GROUP BY a.c3
"""


def nation_order_summary(orders: DataFrame, customer: DataFrame, nation: DataFrame) -> DataFrame:
    """Per nation: joined orders, distinct ordering customers, value in cents."""
    o = orders.select("o_custkey", "o_totalprice")
    c = customer.select("c_custkey", "c_nationkey")
    n = nation.select("n_nationkey", "n_name")
    oc = join(o, c, "o_custkey", "c_custkey")
    return (
        join(oc, n, "c_nationkey", "n_nationkey")
        .groupBy("n_name")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_distinct("c_custkey").alias("customers"),
            F.sum(cents(F.col("o_totalprice"))).alias("total_cents"),
        )
    )


def nation_order_summary_job(spark: SparkSession, folder: str) -> DataFrame:
    return nation_order_summary(
        load_table(spark, folder, "orders"), load_table(spark, folder, "customer"), load_table(spark, folder, "nation")
    )


NATION_ORDER_SUMMARY_SQL = """
SELECT n_name, count(*) AS orders, count(DISTINCT c_custkey) AS customers,
       CAST(sum(CAST(round(o_totalprice * 100) AS BIGINT)) AS BIGINT) AS total_cents
FROM orders JOIN customer ON o_custkey = c_custkey JOIN nation ON c_nationkey = n_nationkey
GROUP BY n_name
"""


def region_suppliers(supplier: DataFrame, nation: DataFrame, region: DataFrame) -> DataFrame:
    """Per region: suppliers and their balance in cents."""
    s = supplier.select("s_nationkey", "s_acctbal")
    n = nation.select("n_nationkey", "n_regionkey")
    r = region.select("r_regionkey", "r_name")
    return (
        join(join(s, n, "s_nationkey", "n_nationkey"), r, "n_regionkey", "r_regionkey")
        .groupBy("r_name")
        .agg(F.count(F.lit(1)).alias("suppliers"), F.sum(cents(F.col("s_acctbal"))).alias("balance_cents"))
    )


def region_suppliers_job(spark: SparkSession, folder: str) -> DataFrame:
    return region_suppliers(
        load_table(spark, folder, "supplier"), load_table(spark, folder, "nation"), load_table(spark, folder, "region")
    )


REGION_SUPPLIERS_SQL = """
SELECT r_name, count(*) AS suppliers, CAST(sum(CAST(round(s_acctbal * 100) AS BIGINT)) AS BIGINT) AS balance_cents
FROM supplier JOIN nation ON s_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
GROUP BY r_name
"""


# --------------------------------------------------------------------------
# Text export


def export_rows_job(spark: SparkSession, folder: str) -> DataFrame:
    """heap_a dumped as space-separated text lines (NULL as ``NULL``), read back."""
    from quarry.session import fresh_dir
    from quarry.sources.export import row_lines, write_lines

    path = write_lines(row_lines(load_table(spark, folder, "heap_a")), fresh_dir(spark, "export_rows"))
    return spark.read.text(path)


EXPORT_ROWS_SQL = """
SELECT concat_ws(' ', coalesce(CAST(c0 AS VARCHAR), 'NULL'), coalesce(CAST(c1 AS VARCHAR), 'NULL'),
                 coalesce(CAST(c2 AS VARCHAR), 'NULL'), coalesce(CAST(c3 AS VARCHAR), 'NULL')) AS value
FROM heap_a
"""
