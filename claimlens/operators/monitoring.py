"""Reports for following audits over time: billing streaks, same-day claims, review of signals, flag changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimlens.functions.columns import ratio_or_null
from claimlens.operators.cleaning import convert_claims, drop_exact_duplicates
from claimlens.operators.profiling import null_profile
from claimlens.schemas import FEATURE_TYPES, FULL_FEATURES, HOME_CURRENCY, LABEL, SUSPICIOUS_RATIO
from claimlens.session import stored

#: Ratios this close to a limit count as equal to it, since sums of money carry rounding errors.
NEAR = 1e-9


def overbilling_streaks(df: DataFrame, ratio: float = SUSPICIOUS_RATIO) -> DataFrame:
    """Runs of consecutive months in which less than ``ratio`` of a provider's invoices was settled.

    Lines are added up per provider and month first, so the window sees one row per month.
    """
    known = df.dropna(subset=["provider_name", "claim_date", "invoice_amount", "settled_amount"])
    monthly = known.groupBy("provider_name", F.trunc("claim_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("invoice_amount").alias("invoiced"), F.sum("settled_amount").alias("settled"))
    low = monthly.filter((F.col("invoiced") > 0) & (F.try_divide("settled", "invoiced") < ratio - NEAR))
    number = F.year("month") * 12 + F.month("month")
    place = F.row_number().over(Window.partitionBy("provider_name").orderBy("month"))
    return (low.withColumn("streak", number - place).groupBy("provider_name", "streak")
            .agg(F.min("month").alias("first_month"), F.max("month").alias("last_month"),
                 F.count(F.lit(1)).cast("int").alias("months"), F.sum("lines").alias("lines"),
                 F.sum("invoiced").alias("total_invoiced"), F.sum("settled").alias("total_settled"))
            .drop("streak"))


def same_day_claims(df: DataFrame, unknown: str = "unknown") -> DataFrame:
    """Members with two or more claim numbers for one service day."""
    known = df.filter(F.col("service_date").isNotNull() & (F.col("service_date_invalid") == 0)
                      & (F.col("hash_membership_no") != unknown) & (F.col("hash_claim_no") != unknown))
    day = ["hash_membership_no", "service_day"]
    lines = known.withColumn("service_day", F.to_date("service_date")).groupBy(*day, "provider_name", "hash_claim_no").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("invoice_amount").alias("invoiced"))
    per_claim = F.count(F.lit(1)).over(Window.partitionBy(*day, "provider_name"))
    return (lines.withColumn("provider_claims", F.when(F.col("provider_name").isNotNull(), per_claim).otherwise(0))
            .groupBy(*day)
            .agg(F.count_distinct("hash_claim_no").alias("claims"), F.sum("lines").alias("lines"),
                 F.count_distinct("provider_name").alias("providers"),
                 (F.max("provider_claims") >= 2).alias("same_provider"), F.sum("invoiced").alias("total_invoiced"))
            .filter("claims >= 2"))


def signal_review_outcomes(overrides: DataFrame, flags: DataFrame) -> DataFrame:
    """How reviewers decided on the claims that each rule, and the anomaly model, had flagged."""
    rules = F.array_distinct(F.filter(F.transform("rule_flag_reasons", lambda r: r["name"]), lambda n: n.isNotNull()))
    model = F.when(F.col("is_ml_anomaly"), F.array(F.struct(F.lit("model").alias("kind"),
                                                            F.lit("anomaly model").alias("signal"))))
    signals = F.concat(F.transform(rules, lambda n: F.struct(F.lit("rule").alias("kind"), n.alias("signal"))),
                       F.coalesce(model, F.array().cast("array<struct<kind:string,signal:string>>")))
    given = flags.select("claim_id", F.explode(signals).alias("s")).select("claim_id", "s.*")

    def decided(decision: str):
        return F.count_if(F.col("reviewer_decision") == decision)

    counts = overrides.join(given, "claim_id").groupBy("kind", "signal").agg(
        F.count(F.lit(1)).alias("overrides"), decided("APPROVE").alias("approved"),
        decided("REJECT").alias("rejected"), decided("ESCALATE").alias("escalated"))
    return counts.withColumn("confirmed_share", ratio_or_null(F.col("rejected"), F.col("approved") + F.col("rejected")))


def flag_table_changes(earlier: DataFrame, current: DataFrame) -> DataFrame:
    """Claims of both snapshots whose risk level differs between them."""
    old = earlier.select("claim_id", F.col("overall_risk_level").alias("old_risk_level"))
    new = current.select("claim_id", F.col("overall_risk_level").alias("new_risk_level"), "updated_at")
    return old.join(new, "claim_id").filter("old_risk_level <> new_risk_level")


def active_version(versions: DataFrame) -> DataFrame:
    """The active model version; of several, the one trained last, then the greatest by name and files."""
    order = ["training_date", "version", "model_file_path", "scaler_file_path"]
    return versions.filter("is_active").orderBy(*map(F.desc, order)).limit(1).drop("is_active")


def cleaning_counts(raw: DataFrame, cleaned: DataFrame, currency: str = HOME_CURRENCY) -> DataFrame:
    """Rows read, removed by each filter and written, and the nulls left per cleaned column.

    Counted from the data, not from counters of the run, so that repeated tasks change nothing.
    """
    home = F.coalesce((F.col("prod_currency") == currency) & (F.col("inv_currency") == currency), F.lit(False))
    complete = home & F.col("benefit_code").isNotNull()
    kept = drop_exact_duplicates(convert_claims(raw)).agg(
        F.count(F.lit(1)).alias("distinct"), F.count_if(home).alias("home"), F.count_if(complete).alias("complete"))
    read = F.lit(raw.count())
    items = {"read": read, "removed_duplicates": read - F.col("distinct"),
             "removed_currency": F.col("distinct") - F.col("home"),
             "removed_benefit": F.col("home") - F.col("complete"), "written": F.col("complete")}
    rows = kept.select(F.explode(F.array(*[F.struct(F.lit(item).alias("item"), count.cast("long").alias("row_count"))
                                           for item, count in items.items()])).alias("r"))
    nulls = null_profile(cleaned).select(F.lit("nulls").alias("section"), F.col("column_name").alias("item"),
                                         F.col("null_count").alias("row_count"))
    return rows.select(F.lit("rows").alias("section"), "r.*").unionByName(nulls)


def histograms_by_label(df: DataFrame, features: Sequence[str] = FULL_FEATURES, label: str = LABEL,
                        bins: int = 50) -> DataFrame:
    """Equal-width histogram of each feature per label value; both labels share a feature's bins."""
    values = df.select(F.col(label).cast("int").alias("label"), F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value")) for f in features])).alias("f")
        ).select("label", "f.*").filter("value is not null")
    ends = df.agg(*[end(F.col(f).cast("double")).alias(f"{name}_{f}") for f in features
                    for name, end in (("low", F.min), ("high", F.max))]).first()
    ranges = []
    for f in features:
        low, high = ends[f"low_{f}"], ends[f"high_{f}"]
        ranges.append((f, low - 0.5, high + 0.5) if low is not None and low == high else (f, low, high))
    spans = df.sparkSession.createDataFrame(ranges, "feature string, low double, high double")
    width = F.col("high") - F.col("low")
    place = F.least(F.floor((F.col("value") - F.col("low")) * bins / width), F.lit(bins - 1)).cast("int")
    counts = (values.join(F.broadcast(spans), "feature")  # one row per feature
              .groupBy("feature", "label", place.alias("bin")).agg(F.count(F.lit(1)).alias("rows")))
    grid = (spans.withColumn("label", F.explode(F.array(F.lit(0), F.lit(1))))
            .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))))
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    total = F.sum("rows").over(Window.partitionBy("feature", "label"))
    edge = F.col("low") + (F.col("bin") + 1) * width / bins
    return (grid.join(counts, ["feature", "label", "bin"], "left").withColumn("rows", rows)
            .select("feature", "label", "bin", (F.col("low") + F.col("bin") * width / bins).alias("lower"),
                    F.when(F.col("bin") == bins - 1, F.col("high")).otherwise(edge).alias("upper"), "rows",
                    ratio_or_null(F.col("rows"), total).alias("share")))


def feature_drift(training: DataFrame, scored: DataFrame, features: Sequence[str] = tuple(FULL_FEATURES)) -> DataFrame:
    """How far each feature of the scored claims lies from the training rows: means, and the largest
    distance between the two cumulative distributions (Kolmogorov-Smirnov).

    Equal values are counted together first. The counts are then cut into ranges of values, each added up on its
    own and moved by the totals of the ranges before it, so no task holds all values of a feature. An
    empty side has no mean, and then there is no drift either.
    """
    def values(rows: DataFrame, side: int) -> DataFrame:
        pairs = [F.struct(F.lit(f).alias("feature"), F.round(F.col(f).cast("double"), 6).alias("value")) for f in features]
        return rows.select(F.explode(F.array(*pairs)).alias("v"), F.lit(side).alias("side")).select("v.*", "side")

    both = values(training, 0).unionByName(values(scored, 1)).filter("value is not null")
    counts = both.groupBy("feature", "value").agg(F.count_if(F.col("side") == 0).alias("old"),
                                                  F.count_if(F.col("side") == 1).alias("new"))
    # Written, since a range's number is only fixed once the ranges are.
    ranged = stored(counts.repartitionByRange("feature", "value").withColumn("range", F.spark_partition_id()), "value-counts")
    totals = ranged.groupBy("feature", "range").agg(F.sum("old").alias("range_old"), F.sum("new").alias("range_new"))
    whole = Window.partitionBy("feature")
    before = whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("feature", "range", *[c for side in ("old", "new") for c in (
        F.coalesce(F.sum(f"range_{side}").over(before), F.lit(0)).alias(f"{side}_before"),
        F.sum(f"range_{side}").over(whole).alias(f"{side}_rows"))])
    upto = Window.partitionBy("feature", "range").orderBy("value")

    def share(side: str):
        return F.try_divide(F.col(f"{side}_before") + F.sum(side).over(upto), F.col(f"{side}_rows"))

    def mean(side: str):
        return F.try_divide(F.sum(F.col("value") * F.col(side)), F.sum(side))

    gaps = (ranged.join(F.broadcast(totals), ["feature", "range"])  # one row per range and feature
            .select("feature", "value", "old", "new", F.abs(share("old") - share("new")).alias("gap")))
    found = gaps.groupBy("feature").agg(mean("old").alias("training_mean"), mean("new").alias("scored_mean"),
                                        F.max("gap").alias("drift"))
    names = training.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return names.join(found, "feature", "left")


def reviewed_training_rows(training: DataFrame, overrides: DataFrame, scored: DataFrame) -> DataFrame:
    """The training rows, and each reviewed claim with its features and its last verdict as label.

    Claims last escalated have no verdict, and claims without features can't be learned from: both are left out.
    """
    def columns(source: str, claim_id, label):
        return [F.lit(source).alias("source"), claim_id.cast("long").alias("claim_id"),
                *[F.col(f).cast(FEATURE_TYPES[f]).alias(f) for f in FULL_FEATURES], label.cast("int").alias("label")]

    last = overrides.groupBy("claim_id").agg(F.max(F.struct("created_at", "decision_id", "reviewer_decision")).alias("last"))
    verdicts = last.select("claim_id", F.col("last.reviewer_decision").alias("verdict")).filter(
        F.col("verdict").isin("APPROVE", "REJECT"))
    return training.select(*columns("export", F.lit(None), F.col(LABEL))).unionByName(
        scored.join(verdicts, "claim_id").select(*columns("review", F.col("claim_id"), F.col("verdict") == "REJECT")))
