"""Shared helpers: stored intermediate tables, spread lookups, and keeping one row per group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlens.session import stored

#: Parts a key's rows are dealt to, so that one key holding a third of all rows is no single task's load.
RUNS = 256


def spread_lookup(rows: DataFrame, table: DataFrame, key: str, spread_by: str, runs: int = RUNS) -> DataFrame:
    """Left-join ``table`` (unique on ``key``) to ``rows`` without gathering a hot key's rows.

    Rows are dealt to ``runs`` parts per key by a hash of ``spread_by``; the table row of a key is
    copied only to the parts that the key occupies. Null keys match nothing.
    """
    rows = rows.withColumn("_run", F.pmod(F.xxhash64(spread_by), F.lit(runs)).cast("int"))
    parts = rows.select(key, "_run").distinct().join(table, key)
    return rows.join(parts, [key, "_run"], "left").drop("_run")


def keep_leading_rows(docs: DataFrame, id_col: str, rows: DataFrame, leaders: DataFrame,
                      key_of: Callable[[Column], Column], text_col: str) -> DataFrame:
    """The rows of ``docs`` named by ``leaders``, one for each, with the columns of ``docs``.

    ``rows`` (id, key) describes every row of ``docs`` and ``leaders`` (id, key) the rows to keep;
    ``key_of`` computes the key from a text. An id that only one row carries is matched by id alone;
    rows that share an id are matched by id and key, and exact repeats of a kept row go.
    """
    shared = stored(rows.groupBy("id").count().filter("count > 1").select("id"), "shared-ids")
    lone = leaders.join(shared, leaders["id"].eqNullSafe(shared["id"]), "left_anti").hint("shuffle_hash")
    kept = docs.join(lone, docs[id_col].eqNullSafe(lone["id"]), "left_semi")
    if shared.isEmpty():
        return kept
    again = docs.join(shared, docs[id_col].eqNullSafe(shared["id"]), "left_semi")
    packed = again.select(F.struct(*[again[c] for c in again.columns]).alias("row"),
                          again[id_col].alias("id"), key_of(again[text_col]).alias("key"))
    wanted = leaders.select(F.col("id").alias("lead_id"), F.col("key").alias("lead_key"))
    found = packed.join(wanted, packed["id"].eqNullSafe(wanted["lead_id"])
                        & packed["key"].eqNullSafe(wanted["lead_key"]), "left_semi")
    return kept.unionByName(found.groupBy("id", "key").agg(F.first("row").alias("row")).select("row.*"))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """Texts of about ``rows`` labelled documents at most, chosen by a hash of their id: text and label."""
    known = labels.filter(labels[label].isNotNull()).select(labels["doc_id"].alias("id"), labels[label].alias(label))
    share = min(1.0, rows / max(1, known.count()))
    picked = known.filter(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20))))
    return docs.join(F.broadcast(picked), docs["doc_id"] == picked["id"]).select(docs["text"].alias("text"), picked[label])
