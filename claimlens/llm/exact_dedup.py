"""Exact de-duplication by a tree-merge of digest runs, in built-in functions only.

Texts are equal when they are identical after deleting spaces, tabs and line breaks. Every document
gets the SHA-256 of that form and a run number. Each run is reduced to one row per digest (its best
document and its count, which Spark merges from sorted runs), and in each round groups of
``fan_in`` runs merge into one, until a single run is left. The best document of a digest then goes
back down to the runs that hold it. A digest that a third of all documents share is at most one row
per run at every level.

Null text counts as empty; documents without text are equal to each other. Null ids come after
all others. Of rows that agree in text length and id, exactly one stays. An empty table gives an
empty result, and columns other than the id and the text are neither read nor changed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.llm.tables import keep_leading_rows, stored

BLANKS = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (lower-case hex) of a text without its blanks."""
    bare = reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), BLANKS, F.coalesce(text, F.lit("")))
    return F.sha2(bare.cast("binary"), 256)


def _merged(runs: DataFrame) -> DataFrame:
    """One row per digest and run: the best document of the runs merged, and how many they hold."""
    return runs.groupBy("digest", "run").agg(F.min("best").alias("best"), F.sum("size").alias("size"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     fan_in: int = 16, rounds: int = 2) -> DataFrame:
    """One row per document: id, digest, keep_id, group_size and whether this row is the one that stays.

    Of equal texts the longest original stays, then the one with the smallest id.
    """
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = stored(docs.select(docs[id_col].alias("id"), F.unhex(text_digest(text)).alias("digest"),
                              F.length(text).alias("n_chars"), F.monotonically_increasing_id().alias("row")),
                  "text-digests")
    rows = rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(fan_in ** rounds)).cast("int"))
    best = F.struct((-F.col("n_chars")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row")
    first = _merged(rows.select("digest", "run", best.alias("best"), F.lit(1).cast("long").alias("size")))
    last = first
    for _ in range(rounds):
        last = _merged(last.withColumn("run", F.floor(F.col("run") / fan_in).cast("int")))
    winners = last.select("digest", F.col("best.id").alias("keep_id"), F.col("best.row").alias("keep_row"),
                          F.col("size").alias("group_size"))
    per_run = first.select("digest", "run").join(winners, "digest")
    return rows.join(per_run, ["digest", "run"]).select(
        "id", F.lower(F.hex("digest")).alias("digest"), "keep_id", "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"))


def without_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, columns unchanged."""
    groups = stored(duplicate_groups(docs, id_col, text_col), "duplicate-groups")
    return keep_leading_rows(docs, id_col, groups.select("id", F.col("digest").alias("key")),
                             groups.filter("kept").select("id", F.col("digest").alias("key")),
                             text_digest, text_col)
