"""Claims as FHIR R4 ClaimResponse resources for a health-data exchange."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.functions.columns import short_sha256
from claimlens.schemas import HOME_CURRENCY

CLAIM_TYPES = "http://terminology.hl7.org/CodeSystem/claim-type"
CATEGORIES = "http://terminology.hl7.org/CodeSystem/adjudication"
EXTENSION = "array<struct<url:string,valueDecimal:double,valueString:string>>"


def claim_responses(states: DataFrame, extensions: DataFrame, currency: str = HOME_CURRENCY) -> DataFrame:
    """One resource per claim state, with its adjudication and its fraud extensions (claim_id, extensions as JSON).

    Members without a value are left out, as JSON of this format must not hold nulls. Members are named by their hash only.
    """
    claimed, approved = F.col("claimed_amount"), F.col("approved_amount")
    outcome = F.when(approved.isNull(), "queued").when(approved < claimed, "partial").otherwise("complete")
    items = F.array(*[F.struct(F.lit(category).alias("category"), amount.alias("amount"))
                      for category, amount in (("submitted", claimed), ("benefit", approved))])
    rows = states.join(extensions, "claim_id", "left").select(
        "claim_id", outcome.alias("outcome"), F.filter(items, lambda i: i["amount"].isNotNull()).alias("adjudication"),
        "updated_at", short_sha256(F.col("member_no")).alias("member"),
        F.filter(F.from_json("extensions", EXTENSION),
                 lambda e: e["valueDecimal"].isNotNull() | e["valueString"].isNotNull()).alias("extension"))

    def coded(system: str, code):
        return F.struct(F.array(F.struct(F.lit(system).alias("system"), code.alias("code"))).alias("coding"))

    def unless_empty(values):
        return F.when(F.size(values) > 0, values)

    amounts = F.transform("adjudication", lambda i: F.struct(
        coded(CATEGORIES, i["category"]).alias("category"),
        F.struct(i["amount"].alias("value"), F.lit(currency).alias("currency")).alias("amount")))
    resource = F.struct(
        F.lit("ClaimResponse").alias("resourceType"), F.col("claim_id").cast("string").alias("id"),
        unless_empty(F.col("extension")).alias("extension"), F.lit("active").alias("status"),
        coded(CLAIM_TYPES, F.lit("institutional")).alias("type"), F.lit("claim").alias("use"),
        F.struct(F.struct(F.col("member").alias("value")).alias("identifier")).alias("patient"),
        F.date_format("updated_at", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("created"),
        F.struct(F.lit("Health insurer").alias("display")).alias("insurer"), F.col("outcome").alias("outcome"),
        unless_empty(amounts).alias("adjudication"))
    return rows.select("claim_id", "outcome", "adjudication", F.to_json(resource).alias("resource"))
