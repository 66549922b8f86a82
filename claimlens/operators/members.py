"""A dictionary that gives every member a lasting number.

Twelve digits of a hash can be guessed by hashing all possible member numbers, and two members can share them. The
numbers given here say nothing about the text they stand for: new members are numbered in an order that
depends on a salt. Numbers once given never change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import short_sha256
from claimlens.functions.ranking import global_positions

DICTIONARY_SCHEMA = "member_no string, member_key bigint, first_source string, member_hash string"


def batch_salt(members: DataFrame) -> str:
    """A salt made from all member numbers of a batch: equal batches are numbered alike, whatever their order."""
    halves = [F.sum(F.xxhash64(F.lit(seed), "member_no").cast("decimal(38,0)")) for seed in (1, 2)]
    return ":".join(str(v) for v in members.agg(*halves, F.count(F.lit(1))).first())


def extend_dictionary(known: DataFrame, numbers: DataFrame, source: str, salt: str | None = None) -> DataFrame:
    """``known`` with the member numbers of ``numbers`` (member_no) that it lacks; existing rows stay as they are.

    Without a secret ``salt``, one is made from the new members together. Null numbers are skipped.
    """
    fresh = numbers.select("member_no").dropna().distinct().join(known.select("member_no"), "member_no", "left_anti")
    salt = batch_salt(fresh) if salt is None else salt
    last = known.agg(F.max("member_key")).first()[0] or 0
    mixed = F.sha2(F.concat(F.lit(salt), F.col("member_no")), 256)
    numbered = global_positions(fresh.withColumn("mixed", mixed), [F.col("mixed"), F.col("member_no")], "member_key", last + 1)
    return known.unionByName(numbered.select("member_no", "member_key", F.lit(source).alias("first_source"),
                                             short_sha256(F.col("member_no")).alias("member_hash")))


def members_sharing_a_hash(dictionary: DataFrame) -> DataFrame:
    """The members whose hash stands for other members too: member_hash, member_no and member_key."""
    shared = dictionary.groupBy("member_hash").count().filter("count > 1").select("member_hash")
    return dictionary.join(shared, "member_hash").select("member_hash", "member_no", "member_key")
