"""Remove lines that many documents share, keeping each in one place."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .scratch import read_table, stored

_BLANKS = " \t\n\x0b\x0c\r"


def drop_shared_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 10,
                      min_documents: int = 2, counts: tuple[str, str] | None = None) -> DataFrame:
    """Drop repeated lines from every text, reassembling the rest by position.

    Lines are compared without surrounding ASCII white space and with A-Z
    lower-cased. A line of at least ``min_chars`` characters that occurs in at
    least ``min_documents`` documents stays only in the document with the
    smallest id, where all its occurrences stay.

    Returns the input's rows and columns with the text shortened. ``counts``
    names two more columns: lines before dropping, and lines dropped. They
    replace input columns of those names.

    A null or empty text is one empty line and comes back as it was. Rows
    without an id are left as they are and don't count as documents. Rows that
    repeat an id are one document; each row's text is treated by itself.
    """
    box = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    box = box.select("row", F.col("row")[id_col].alias("id"), F.xxhash64(F.col("row")[text_col]).alias("version"),
                     F.split(F.coalesce(F.col("row")[text_col], F.lit("")), "\n").alias("lines"))
    folded = F.translate(F.btrim("line", F.lit(_BLANKS)), string.ascii_uppercase, string.ascii_lowercase)
    # Two independent hashes stand for a line: 96 bits, so that unequal lines don't meet.
    lines = stored(
        box.where(F.col("id").isNotNull())
        .select("id", "version", F.posexplode("lines").alias("at", "line"))
        .select("id", "version", "at", folded.alias("line")).where(F.char_length("line") >= min_chars)
        .select("id", "version", "at", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")), "lines")
    # Grouping by document first spreads a line that very many documents share over all tasks.
    shared = (lines.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("one").alias("documents"), F.min("id").alias("home"))
              .where(F.col("documents") >= min_documents).select("h1", "h2", "home"))
    dropped = (lines.join(shared, ["h1", "h2"]).where(F.col("id") != F.col("home"))
               .groupBy("id", "version").agg(F.collect_set("at").alias("dropped")))
    out = box.join(dropped, ["id", "version"], "left")
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    text = F.when(F.col("dropped").isNull(), F.col("row")[text_col]).otherwise(
        F.array_join(F.transform(kept, lambda i: F.col("lines")[i]), "\n"))
    columns = [text.alias(c) if c == text_col else F.col("row")[c].alias(c)
               for c in docs.columns if c not in (counts or ())]
    if counts:
        columns += [F.size("lines").cast("long").alias(counts[0]),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias(counts[1])]
    return out.select(*columns)


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many went as repeats, and the digest of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    out = drop_shared_lines(docs, counts=("n_lines", "n_dropped"))
    return out.select("doc_id", "n_lines", "n_dropped",
                      F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("kept_sha256"))


#: The same report in DuckDB SQL.
LINE_DEDUP_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
  FROM documents
), keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
  FROM lines
), shared AS (
  SELECT key, min(doc_id) AS home FROM keyed WHERE length(key) >= 10
  GROUP BY key HAVING count(DISTINCT doc_id) >= 2
)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (WHERE home IS NOT NULL AND home <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE home IS NULL OR home = doc_id), ''))
         AS kept_sha256
FROM keyed LEFT JOIN shared USING (key)
GROUP BY doc_id
"""
