"""Claims sent again under another claim number with one detail changed.

Two lines match when all but one of their details agree, at least. Leaving out each detail in turn gives one key per
detail, and lines match exactly when one of these keys is equal. So lines meet by an equi-join on the keys, which
Spark splits where one key is frequent, and no block of lines is compared as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "unknown"


def _known_text(column: str) -> Column:
    """Text without case and outer blanks; null where it says nothing."""
    text = F.lower(F.trim(F.col(column)))
    return F.when(text != UNKNOWN, text)


#: What is compared, as text; null agrees with nothing.
DETAILS = {
    "hash_membership_no": _known_text,
    "provider_name": _known_text,
    "service_date": lambda c: F.col(c).cast("date").cast("string"),
    "benefit_code": _known_text,
    "icd_code": _known_text,
    "invoice_amount": lambda c: F.col(c).cast("double").cast("string"),
}


def altered_resubmissions(claims: DataFrame) -> DataFrame:
    """Pairs of claims with matching lines: claim_a, claim_b, line_pairs, changed.

    ``changed`` names the details on which at least one of the matching pairs of lines disagrees. Lines without a
    claim number take no part. Equal lines of a claim are joined once and counted as often as they occur.
    """
    details = F.array(*[of(name) for name, of in DETAILS.items()]).alias("details")
    lines = (claims.filter(F.col("hash_claim_no").isNotNull() & (F.lower("hash_claim_no") != UNKNOWN))
             .select(F.col("hash_claim_no").alias("claim"), details).groupBy("claim", "details").agg(F.count("*").alias("n")))
    # One key per detail left out, if all others are known.
    keys = [F.when(~F.exists(rest, F.isnull), F.struct(F.lit(k).alias("changed"), F.xxhash64(F.lit(k), rest).alias("key")))
            for k in range(len(DETAILS)) for rest in [F.array(*[F.col("details")[i] for i in range(len(DETAILS)) if i != k])]]
    keyed = lines.select("claim", "details", "n", F.explode(F.filter(F.array(*keys), F.isnotnull)).alias("k")).select(
        "claim", "details", "n", "k.*")
    a, b = keyed.alias("a"), keyed.alias("b")
    agree = F.zip_with("a.details", "b.details", lambda x, y: F.coalesce(x == y, F.lit(False)))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.changed") == F.col("b.changed"))
                   & (F.col("a.claim") < F.col("b.claim"))).select(
        F.col("a.claim").alias("claim_a"), F.col("b.claim").alias("claim_b"), F.col("a.changed").alias("changed"),
        (F.col("a.n") * F.col("b.n")).alias("n"), agree.alias("agree"))
    agreeing = F.size(F.filter("agree", lambda x: x))
    # Lines that agree on everything meet by every key and count by the first. The rest also guards against equal hashes.
    found = pairs.withColumn("same", agreeing == len(DETAILS)).filter(
        (F.col("same") & (F.col("changed") == 0)) | (~F.col("same") & (agreeing == len(DETAILS) - 1)))
    names = F.array(*map(F.lit, DETAILS))
    return found.groupBy("claim_a", "claim_b").agg(
        F.sum("n").alias("line_pairs"),
        F.array_sort(F.collect_set(F.when(~F.col("same"), names[F.col("changed")]))).alias("changed"))
