"""How many claims a member filed in the days up to a claim, as a model feature.

A claim counts on each day from one on which it was filed until its span ends or it is filed again, whichever is
first. So it adds one on the first day and takes it off after the last, and the claims of a span are a running sum over
days. The sum runs over one row per member and day, so a member with a tenth of all lines stays small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import short_sha256
from claimlens.schemas import CLAIMS_90D, UNKNOWN_HASH

DAYS = 90


def claims_up_to(points: DataFrame, claims: DataFrame, days: int = DAYS) -> DataFrame:
    """For each distinct (member, day) of ``points``: distinct claims filed in the ``days`` days ending on that day.

    ``claims`` holds (member, claim, day); a claim filed on several days counts once in a span.
    """
    again = F.lead("day").over(Window.partitionBy("member", "claim").orderBy("day"))
    spans = claims.dropna().distinct().withColumn("ends", F.least(F.date_add("day", days), again))
    changes = (spans.select("member", "day", F.lit(1).alias("change"))
               .unionByName(spans.select("member", F.col("ends").alias("day"), F.lit(-1).alias("change")))
               .unionByName(points.select("member", "day", F.lit(0).alias("change"))))
    daily = changes.groupBy("member", "day").agg(F.sum("change").alias("change"), (F.min(F.abs("change")) == 0).alias("asked"))
    filed = F.sum("change").over(Window.partitionBy("member").orderBy("day"))
    return daily.select("member", "day", "asked", filed.alias("claims")).filter("asked").drop("asked")


def exported_claims(history: DataFrame) -> DataFrame:
    """(member, claim, day) of cleaned claim lines; unknown members and claim numbers are left out."""
    known = (F.col("hash_membership_no") != UNKNOWN_HASH) & (F.col("hash_claim_no") != UNKNOWN_HASH)
    return history.filter(known).select(F.col("hash_membership_no").alias("member"), F.col("hash_claim_no").alias("claim"),
                                        F.to_date("claim_date").alias("day"))


def _with_counts(rows: DataFrame, claims: DataFrame, days: int, name: str) -> DataFrame:
    """``rows`` with (member, day) replaced by the count; rows without either get 1, the neutral value."""
    known = F.col("member").isNotNull() & F.col("day").isNotNull()
    counts = claims_up_to(rows.filter(known).select("member", "day"), claims, days)
    count = F.greatest(F.coalesce("claims", F.lit(1)), F.lit(1)).cast("long")
    counted = rows.filter(known).join(counts, ["member", "day"], "left").withColumn(name, count)
    # Rows without a member stay out of the join, where they would meet in one task.
    other = rows.filter(~known).withColumn(name, F.lit(1).cast("long"))
    return counted.drop("member", "day", "claims").unionByName(other.drop("member", "day"))


def scored_claim_frequency(states: DataFrame, history: DataFrame, days: int = DAYS, name: str = CLAIMS_90D) -> DataFrame:
    """Per claim being scored: its member's claims of the last ``days`` days, among these claims and in the history."""
    rows = states.select("claim_id", F.when(F.col("member_no").isNotNull(), short_sha256(F.col("member_no"))).alias("member"),
                         F.to_date("date_claimed").alias("day"))
    own = rows.select("member", F.concat(F.lit("scored:"), F.col("claim_id").cast("string")).alias("claim"), "day")
    return _with_counts(rows, own.unionByName(exported_claims(history)), days, name)


def with_claim_frequency(lines: DataFrame, days: int = DAYS, name: str = CLAIMS_90D) -> DataFrame:
    """Cleaned claim lines with their member's claims of the last ``days`` days, for training."""
    member = F.when(F.col("hash_membership_no") != UNKNOWN_HASH, F.col("hash_membership_no"))
    rows = lines.withColumns({"member": member, "day": F.to_date("claim_date")})
    return _with_counts(rows, exported_claims(lines), days, name)
