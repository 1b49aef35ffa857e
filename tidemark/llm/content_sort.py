"""Exact duplicates by sorting on content.

Sampled splitters range-partition the rows by their normalised text, each partition is
sorted (spilling to disk as needed), equal texts come to lie next to each other, and
comparing whole neighbouring texts finds each group. The smallest identifier stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import WORD_SPACE, text_of, with_names, with_numbered_columns

#: The same groups in SQL, over a table or view ``documents``.
EXACT_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       row_number() OVER (PARTITION BY t ORDER BY doc_id) = 1 AS kept, sha256(t) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS t FROM documents)
WINDOW g AS (PARTITION BY t)
"""

#: A text is split over several sorted runs if it holds over this share of all rows, and
#: over this many rows. The share bounds the table of such texts to 100,000 rows.
SPLIT_SHARE = 1e-5
SPLIT_ROWS = 200
#: Characters of a text that the sort looks at first.
HEAD_CHARS = 32


def normalised(text: str) -> Column:
    """The text with each run of white space as one space; NULL counts as empty."""
    return F.regexp_replace(text_of(text), WORD_SPACE, " ")


def exact_groups(df: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` to every row.

    ``keep_id`` is the smallest identifier among rows of equal normalised text and ``kept``
    marks one row that has it, also where identifiers repeat. NULL identifiers come last.
    All rows and columns stay; input columns with the names of added ones are replaced.

    The few texts with very many copies are counted ahead by their SHA-256 and sorted in
    several runs, so no task holds a large group.
    """
    names = df.columns
    df, text, doc_id = with_numbered_columns(df, text, doc_id)
    df = df.withColumn("_text", normalised(text)).withColumn("text_sha256", F.sha2("_text", 256))
    limit = max(SPLIT_ROWS, int(df.count() * SPLIT_SHARE))
    large = df.groupBy(F.col("text_sha256").alias("_sha")).agg(F.count("*").alias("_size"), F.min(doc_id).alias("_first")).where(F.col("_size") > limit)
    run = F.when(F.col("_size").isNotNull(), F.pmod(F.xxhash64(doc_id), F.ceil(F.col("_size") / limit))).otherwise(F.lit(0))
    dealt = df.join(F.broadcast(large), F.col("text_sha256") == F.col("_sha"), "left").withColumn("_run", run.cast("long"))
    # Splitters are sampled from the start of the text and a hash of it, which keeps them small
    # whatever the texts' lengths. They keep a run together, so the window only has to sort.
    dealt = dealt.withColumn("_head", F.left("_text", F.lit(HEAD_CHARS))).withColumn("_hash", F.xxhash64("_text"))
    neighbours = Window.partitionBy("_head", "_hash", "_run", "_text").orderBy(F.col(doc_id).asc_nulls_last())
    group = neighbours.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    found = (
        dealt.repartitionByRange("_head", "_hash", "_run")
        .withColumn("keep_id", F.coalesce("_first", F.min(doc_id).over(group)))
        .withColumn("group_size", F.coalesce("_size", F.count(F.lit(1)).over(group)))
        .withColumn("kept", (F.row_number().over(neighbours) == 1) & F.col(doc_id).eqNullSafe(F.col("keep_id")))
    )
    return with_names(found, names, ["keep_id", "group_size", "kept", "text_sha256"])
