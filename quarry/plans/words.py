"""Corpus jobs over ``corpus_lines`` (file_name, line_no, value): tokens,
word counts, frequency order, top words and per-file statistics.

Tokens are maximal runs of characters other than space, tab, LF, CR and form
feed; case, punctuation and accents are kept and tokens compare exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import bound_string, tokens
from quarry.operators.iteration import materialize
from quarry.operators.joins import join
from quarry.operators.ordering import top_k, with_position
from quarry.session import fresh_dir
from quarry.sources.export import report_lines, save_table, write_lines
from quarry.sources.tables import load_table


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per token occurrence: file_name, line_no, pos (1-based), token."""
    return lines.select(
        "file_name", "line_no", F.posexplode(tokens(F.col("value"))).alias("_p", "token")
    ).select("file_name", "line_no", (F.col("_p") + 1).cast("int").alias("pos"), "token")


def word_count(lines: DataFrame) -> DataFrame:
    """(word, n) over all lines; map-side partial counts absorb frequent words."""
    words = lines.select(F.explode(tokens(F.col("value"))).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def frequency_order(counts: DataFrame) -> DataFrame:
    """Counted words with their 1-based position: n descending, then word."""
    return with_position(counts, "n", ascending=False, tiebreak=["word"])


def file_keywords(lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` words that best characterise each file: file_name, rank, word,
    n, files, score. A word scores its occurrences in the file times the log of
    how many files there are per file that has it; ties go to the smaller word."""
    counts = lines.select("file_name", F.explode(tokens(F.col("value"))).alias("word"))
    counts = counts.groupBy("file_name", "word").agg(F.count("*").alias("n"))
    spread = counts.groupBy("word").agg(F.count("*").alias("files"))
    total = lines.agg(F.count_distinct("file_name")).scalar()
    score = F.round(F.col("n") * F.log(total / F.col("files")), 6)
    best = Window.partitionBy("file_name").orderBy(F.col("score").desc(), "word")
    ranked = counts.join(spread, "word").withColumn("score", score).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("file_name", "rank", "word", "n", "files", "score")


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The k most frequent words with their share of all tokens."""
    total = counts.agg(F.sum("n")).scalar()
    best = top_k(counts, k, [F.col("n").desc(), F.col("word").asc()])
    return best.select("rank", "word", "n", (F.col("n") / total).alias("share"))


def words_per_file(lines: DataFrame) -> DataFrame:
    """Per file: lines, lines without tokens, token occurrences, distinct tokens."""
    t = lines.select("file_name", tokens(F.col("value")).alias("_t"))
    per_line = t.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.size("_t") == 0).alias("empty_lines"),
        F.sum(F.size("_t")).cast("bigint").alias("tokens"),
    )
    distinct = (
        t.select("file_name", F.explode("_t").alias("token"))
        .groupBy("file_name")
        .agg(F.count_distinct("token").alias("distinct_tokens"))
    )
    return per_line.join(distinct, "file_name", "left").select(
        "file_name", "lines", "empty_lines", "tokens", F.coalesce("distinct_tokens", F.lit(0)).alias("distinct_tokens")
    )


def letter_words(text: Column) -> Column:
    """The maximal runs of letters of a text, in lower case."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0)), F.lower)


def word_index(lines: DataFrame) -> DataFrame:
    """A search index: word, file_name, n (occurrences in the file) and the
    ascending distinct numbers of its lines there.

    A word is counted per line first, so a frequent word sends one row per line."""
    words = lines.select("file_name", "line_no", F.explode(letter_words(F.col("value"))).alias("word"))
    per_line = words.groupBy("word", "file_name", "line_no").agg(F.count(F.lit(1)).alias("n"))
    return per_line.groupBy("word", "file_name").agg(F.sum("n").alias("n"), F.array_sort(F.collect_list("line_no")).alias("lines"))


def word_families(lines: DataFrame) -> DataFrame:
    """For every word, the other words that contain it: part, word, n, n being
    the containing word's occurrences in the whole corpus."""
    words = lines.select(F.explode(letter_words(F.col("value"))).alias("word"))
    counts, _ = materialize(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")), "letter-words")
    pairs = join(counts, counts.select(F.col("word").alias("part")), "word", "part", "like", strategy="pieces")
    return pairs.where(F.col("part") != F.col("word")).select("part", "word", "n")


def bounded_lines(lines: DataFrame) -> DataFrame:
    return lines.select("file_name", "line_no", bound_string(F.col("value")).alias("bounded"))


def heavy_hitters(lines: DataFrame, report: float = 0.001, floor: float = 0.0005) -> DataFrame:
    """Words whose count is at least ``report`` x all tokens, with their counts.

    A frequent-items pass (Karp-Shenker-Papadimitriou, per-partition counters
    bounded by 1/floor) finds a candidate set that contains every word above
    ``floor``; it is bounded by 1/floor entries, so broadcasting it is safe.
    Candidates are then counted exactly and kept at the midpoint threshold, so
    every word above ``report`` is reported and none below ``floor``.
    """
    words = lines.select(F.explode(tokens(F.col("value"))).alias("word"))
    candidates = words.stat.freqItems(["word"], support=floor).select(F.explode("word_freqItems").alias("word"))
    total = words.agg(F.count(F.lit(1))).scalar()
    exact = words.join(F.broadcast(candidates), "word", "left_semi").groupBy("word").agg(F.count(F.lit(1)).alias("n_est"))
    cut = (report + floor) / 2
    return exact.where(F.col("n_est") >= total * F.lit(cut)).select("word", "n_est")


# --------------------------------------------------------------------------
# Jobs


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return load_table(spark, folder, "corpus_lines")


def tokenize_job(spark: SparkSession, folder: str) -> DataFrame:
    return token_rows(_lines(spark, folder))


def word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Count every token and write ``word<TAB>n`` report lines."""
    counts = save_table(word_count(_lines(spark, folder)), fresh_dir(spark, "word_count"))
    write_lines(report_lines(counts, ["word"], ["n"]), fresh_dir(spark, "word_count_report"))
    return counts


def order_by_frequency_job(spark: SparkSession, folder: str) -> DataFrame:
    return frequency_order(word_count(_lines(spark, folder)))


def top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return top_words(word_count(_lines(spark, folder)))


def file_keywords_job(spark: SparkSession, folder: str) -> DataFrame:
    return file_keywords(_lines(spark, folder))


def word_index_job(spark: SparkSession, folder: str) -> DataFrame:
    """Write the search index of the corpus and return the stored table."""
    return save_table(word_index(_lines(spark, folder)), fresh_dir(spark, "word_index"))


def word_families_job(spark: SparkSession, folder: str) -> DataFrame:
    return word_families(_lines(spark, folder))


def words_per_file_job(spark: SparkSession, folder: str) -> DataFrame:
    return words_per_file(_lines(spark, folder))


def bound_string_job(spark: SparkSession, folder: str) -> DataFrame:
    return bounded_lines(_lines(spark, folder))


def approx_top_words_job(spark: SparkSession, folder: str) -> DataFrame:
    return heavy_hitters(_lines(spark, folder))


_TOKENS_SQL = r"regexp_extract_all(value, '[^ \t\n\r\f]+')"

TOKENIZE_SQL = f"""
WITH t AS (SELECT file_name, line_no, {_TOKENS_SQL} AS t FROM corpus_lines)
SELECT file_name, line_no, CAST(unnest(range(1, len(t) + 1)) AS INTEGER) AS pos, unnest(t) AS token FROM t
"""

_WORD_COUNT_CTE = f"wc AS (SELECT word, count(*) AS n FROM (SELECT unnest({_TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY word)"

WORD_COUNT_SQL = f"WITH {_WORD_COUNT_CTE} SELECT word, n FROM wc"

ORDER_BY_FREQUENCY_SQL = f"""
WITH {_WORD_COUNT_CTE}
SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS pos FROM wc
"""

TOP_WORDS_SQL = f"""
WITH {_WORD_COUNT_CTE}
SELECT CAST(row_number() OVER (ORDER BY n DESC, word) AS INTEGER) AS rank, word, n, n / (SELECT sum(n) FROM wc) AS share
FROM wc ORDER BY n DESC, word LIMIT 100
"""

FILE_KEYWORDS_SQL = f"""
WITH fw AS (SELECT file_name, word, count(*) AS n
            FROM (SELECT file_name, unnest({_TOKENS_SQL}) AS word FROM corpus_lines) GROUP BY ALL),
w AS (SELECT word, count(*) AS files FROM fw GROUP BY word),
s AS (SELECT file_name, word, n, files,
             round(n * ln((SELECT count(DISTINCT file_name) FROM corpus_lines) / files), 6) AS score
      FROM fw JOIN w USING (word)),
r AS (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY score DESC, word) AS rank FROM s)
SELECT file_name, CAST(rank AS INTEGER) AS rank, word, n, files, score FROM r WHERE rank <= 10
"""

WORDS_PER_FILE_SQL = f"""
WITH t AS (SELECT file_name, {_TOKENS_SQL} AS t FROM corpus_lines),
a AS (SELECT file_name, count(*) AS lines, count_if(len(t) = 0) AS empty_lines, CAST(sum(len(t)) AS BIGINT) AS tokens
      FROM t GROUP BY file_name),
d AS (SELECT file_name, count(DISTINCT tok) AS distinct_tokens FROM (SELECT file_name, unnest(t) AS tok FROM t)
      GROUP BY file_name)
SELECT a.*, coalesce(d.distinct_tokens, 0) AS distinct_tokens FROM a LEFT JOIN d USING (file_name)
"""

BOUND_STRING_SQL = r"""
SELECT file_name, line_no, substr(regexp_replace(value, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), 1, 128) AS bounded
FROM corpus_lines
"""

_LETTER_WORDS_SQL = r"SELECT file_name, line_no, lower(unnest(regexp_extract_all(value, '\p{L}+'))) AS word FROM corpus_lines"

WORD_INDEX_SQL = f"""
WITH w AS ({_LETTER_WORDS_SQL})
SELECT word, file_name, count(*) AS n, list_sort(list(DISTINCT line_no)) AS lines FROM w GROUP BY ALL
"""

WORD_FAMILIES_SQL = f"""
WITH w AS (SELECT word, count(*) AS n FROM ({_LETTER_WORDS_SQL}) GROUP BY word)
SELECT p.word AS part, w.word, w.n FROM w JOIN w AS p ON p.word <> w.word AND contains(w.word, p.word)
"""
