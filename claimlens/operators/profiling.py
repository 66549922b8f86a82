"""Profiling, audit and reporting aggregates over the raw export and the cleaned claims.

Every report is a DataFrame. Most are a single aggregate (Spark combines partial aggregates
map-side); per-column reports stack the columns into (column_name, value) rows first so that
all columns share one pass. Quantiles are exact (``functions.quantiles``); top-k reports use
``orderBy().limit()``, which Spark runs as a distributed partial top-k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import ratio_or_null
from claimlens.functions.quantiles import exact_quantiles
from claimlens.functions.ranking import positions_within
from claimlens.operators.features import floored_lag_days
from claimlens.schemas import (
    FULL_FEATURES,
    INFLATION_BUCKETS,
    LABEL,
    LAG_BUCKETS,
    VAGUE_ICD_CODES,
)

MONEY_COLUMNS = ["invoice_amount", "settled_amount", "inv_amount", "payable_amount", "amount_adjustment"]


def _stack(df: DataFrame, columns: Sequence[str], value_type=T.DoubleType(), name="column_name",
           value="value") -> DataFrame:
    """One row per (input row, column): the column's name and its value."""
    items = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).cast(value_type).alias(value))
                      for c in columns])
    return df.select(F.explode(items).alias("_s")).select(f"_s.{name}", f"_s.{value}")


def _names(spark, columns: Sequence[str], name="column_name") -> DataFrame:
    return spark.createDataFrame([(c, i) for i, c in enumerate(columns)],
                                 T.StructType([T.StructField(name, T.StringType()),
                                               T.StructField("_ord", T.IntegerType())]))


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column in file order: name, 1-based ordinal, type, non-null and totals."""
    cols = df.columns
    row = df.agg(F.count(F.lit(1)).alias("_total"),
                 *[F.count(F.col(c)).alias(f"_nn{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("ordinal"),
                               F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
                               F.col(f"_nn{i}").alias("non_null"))
                      for i, c in enumerate(cols)])
    return (row.select(F.explode(items).alias("_p"), "_total")
               .select("_p.column_name", F.col("_p.ordinal").cast(T.IntegerType()).alias("ordinal"),
                       "_p.data_type", F.col("_p.non_null").cast(T.LongType()).alias("non_null"),
                       F.col("_total").cast(T.LongType()).alias("total_rows"),
                       F.lit(len(cols)).cast(T.IntegerType()).alias("total_columns")))


def null_profile(df: DataFrame) -> DataFrame:
    """Null count per column with any nulls, ranked by count descending, then name."""
    cols = df.columns
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"))
                      for i, c in enumerate(cols)])
    out = (row.select(F.explode(items).alias("_p"))
              .select("_p.column_name", F.col("_p.null_count").cast(T.LongType()).alias("null_count"))
              .filter(F.col("null_count") > 0))
    w = Window.orderBy(F.desc("null_count"), F.asc("column_name"))
    return out.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))


def _describe_stacked(stacked: DataFrame, columns: Sequence[str], exact: bool = True) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max per column_name of stacked values."""
    vals = stacked.filter(F.col("value").isNotNull() & ~F.isnan("value"))
    moments = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    if exact:
        qs = exact_quantiles(vals, "value", [0.25, 0.5, 0.75], by=["column_name"],
                             names=["q25", "median", "q75"], extra=moments).withColumnRenamed("n", "count")
    else:
        qs = vals.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("count"), *[fn("value").alias(nm) for nm, fn in moments.items()],
            F.percentile_approx("value", [0.25, 0.5, 0.75], 10_000).alias("_qs"))
        qs = qs.select("column_name", "count", *moments, *[F.col("_qs")[i].alias(nm)
                                                           for i, nm in enumerate(["q25", "median", "q75"])])
    out = _names(stacked.sparkSession, columns).join(F.broadcast(qs), "column_name", "left")
    return out.orderBy("_ord").select(
        "column_name", F.coalesce(F.col("count"), F.lit(0)).cast(T.LongType()).alias("count"),
        "mean", F.when(F.col("count") >= 2, F.col("std")).alias("std"), "min", "q25", "median",
        "q75", "max")


def describe_numeric(df: DataFrame, cols: Sequence[str] = MONEY_COLUMNS, exact: bool = True) -> DataFrame:
    """Summary statistics per numeric column with exact (or sketch) quartiles."""
    return _describe_stacked(_stack(df, cols), cols, exact)


def describe_one(values: DataFrame, value: str, extra: dict | None = None) -> DataFrame:
    """Summary statistics of one column, plus conditional counts given as ``{name: predicate}``."""
    stats = _describe_stacked(values.select(F.lit("v").alias("column_name"), F.col(value).cast("double").alias("value")), ["v"])
    if not extra:
        return stats.drop("column_name")
    counts = values.agg(*[F.count_if(pred).cast(T.LongType()).alias(name) for name, pred in extra.items()])
    counts = counts.withColumn("column_name", F.lit("v"))
    return stats.join(F.broadcast(counts), "column_name").drop("column_name")


def date_quality(parsed: DataFrame, cols: Sequence[str] = ("claim_date", "service_date", "claim_audit_date")) -> DataFrame:
    """Per date column: rows whose parsed value is null, and the range of parsed values."""
    row = parsed.agg(*[agg for i, c in enumerate(cols) for agg in (
        F.count_if(F.col(c).isNull()).alias(f"_n{i}"), F.min(c).alias(f"_lo{i}"), F.max(c).alias(f"_hi{i}"))])
    items = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("null_count"),
                               F.col(f"_lo{i}").alias("min_value"), F.col(f"_hi{i}").alias("max_value"))
                      for i, c in enumerate(cols)])
    return (row.select(F.explode(items).alias("_p"))
               .select("_p.column_name", F.col("_p.null_count").cast(T.LongType()).alias("null_count"),
                       "_p.min_value", "_p.max_value"))


def unparsed_values(df: DataFrame, pairs: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Distinct raw texts that failed to parse: ``pairs`` of (column_name, raw_col, parsed_col)."""
    items = F.array(*[F.struct(F.lit(name).alias("column_name"), F.col(raw).alias("raw_text"),
                               F.col(parsed).isNull().alias("_failed"))
                      for name, raw, parsed in pairs])
    stacked = df.select(F.explode(items).alias("_s")).select("_s.*")
    return (stacked.filter(F.col("raw_text").isNotNull() & F.col("_failed"))
                   .groupBy("column_name", "raw_text").agg(F.count(F.lit(1)).alias("row_count")))


def invalid_date_exposure(df: DataFrame) -> DataFrame:
    """Claims with an invalid service date: rows and settled money per status, and totals."""
    invalid = df.filter(F.col("service_date_invalid") == 1)
    per_status = invalid.groupBy("status").agg(
        F.count(F.lit(1)).alias("status_rows"), F.sum("settled_amount").alias("_settled"),
        F.bool_and(F.coalesce(F.col("settled_amount") > 0, F.lit(False))).alias("_paid"))
    # The totals are windows over the per-status table, which has one row per status.
    everything = Window.partitionBy(F.lit(1))
    return per_status.select(
        "status", F.col("status_rows").cast(T.LongType()),
        F.sum("status_rows").over(everything).cast(T.LongType()).alias("invalid_rows"),
        F.sum("_settled").over(everything).alias("settled_total"),
        F.bool_and("_paid").over(everything).alias("all_paid"))


def _cents(col: Column) -> Column:
    return col.cast(T.DecimalType(38, 2))


def financial_totals(df: DataFrame) -> DataFrame:
    """Invoiced and settled totals (summed exactly to the cent), their gap and its share."""
    sums = df.agg(F.sum(_cents(F.col("invoice_amount"))).alias("inv"), F.sum(_cents(F.col("settled_amount"))).alias("set"))
    gap = F.col("inv") - F.col("set")
    return sums.select(F.col("inv").cast("double").alias("total_invoiced"),
                       F.col("set").cast("double").alias("total_settled"),
                       gap.cast("double").alias("gap"),
                       F.when(F.col("inv") != 0, gap.cast("double") / F.col("inv").cast("double")).alias("gap_share"))


def lag_summary(df: DataFrame) -> DataFrame:
    """Distribution of the floored, unfilled filing lag; counts over 90 and 180 days."""
    values = df.select(floored_lag_days().alias("lag"))
    return describe_one(values, "lag", {"over_90": F.col("lag") > 90, "over_180": F.col("lag") > 180})


def inflation_summary(df: DataFrame) -> DataFrame:
    """Distribution of the uncapped, unfilled inflation ratio; count over 3."""
    values = df.select(ratio_or_null(F.col("invoice_amount"), F.col("settled_amount")).alias("ratio"))
    return describe_one(values, "ratio", {"over_3": F.col("ratio") > 3})


def adjustment_summary(df: DataFrame) -> DataFrame:
    """Distribution of pre-audit adjustments on adjusted rows; up and down counts."""
    values = df.filter((F.col("had_pre_audit_adjustment") == 1) & F.col("amount_adjustment").isNotNull())
    values = values.select("amount_adjustment")
    return describe_one(values, "amount_adjustment",
                        {"up": F.col("amount_adjustment") > 0, "down": F.col("amount_adjustment") < 0})


def label_prevalence(df: DataFrame, flags: Sequence[str] = ("is_suspicious", "icd_is_vague")) -> DataFrame:
    """Positives, negatives and positive rate of each 0/1 flag."""
    row = df.agg(*[agg for i, c in enumerate(flags) for agg in (
        F.count_if(F.col(c) == 1).alias(f"_p{i}"), F.count_if(F.col(c) == 0).alias(f"_n{i}"))])
    items = F.array(*[F.struct(F.lit(c).alias("flag"), F.col(f"_p{i}").alias("positives"),
                               F.col(f"_n{i}").alias("negatives")) for i, c in enumerate(flags)])
    out = row.select(F.explode(items).alias("_p")).select("_p.*")
    total = F.col("positives") + F.col("negatives")
    return out.select("flag", F.col("positives").cast(T.LongType()), F.col("negatives").cast(T.LongType()),
                      F.when(total > 0, F.col("positives") / total).alias("rate"))


def duplicate_claims(df: DataFrame, key: str = "hash_claim_no", unknown: str = "unknown") -> DataFrame:
    """Rows sharing a claim number; repeated numbers and numbers with several amounts."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"),
                                  F.count_distinct("invoice_amount").alias("_amounts"))
    known = F.col(key) != F.lit(unknown)
    return per_key.agg(
        F.coalesce(F.sum(F.when(F.col("_rows") >= 2, F.col("_rows"))), F.lit(0)).cast(T.LongType()).alias("rows_sharing"),
        F.count_if(known & (F.col("_rows") >= 2)).cast(T.LongType()).alias("repeated_numbers"),
        F.count_if(known & (F.col("_amounts") > 1)).cast(T.LongType()).alias("multi_amount_numbers"))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Frequency of each non-null value per column, ranked by count descending, then value."""
    stacked = _stack(df, cols, T.StringType()).filter(F.col("value").isNotNull())
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count"))
    # Ranks come from one distributed sort, so a column with very many values is not ranked
    # inside a single task.
    ranked = positions_within(counts, "column_name", [F.desc("row_count"), F.asc("value")])
    return ranked.select("column_name", "value", "row_count", "rank")


def cardinalities(df: DataFrame, exact: bool = True) -> DataFrame:
    """Distinct providers (non-null), members and ICD codes."""
    if exact:
        fn = F.count_distinct
    else:
        def fn(c):
            return F.approx_count_distinct(c, rsd=0.01)
    return df.agg(fn("provider_name").cast(T.LongType()).alias("providers"),
                  fn("hash_membership_no").cast(T.LongType()).alias("members"),
                  fn("icd_code").cast(T.LongType()).alias("icd_codes"))


def distinct_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values per column, null included once."""
    return _stack(df, cols, T.StringType()).distinct()


def column_agreement(df: DataFrame, a: str = "invoice_amount", b: str = "inv_amount") -> DataFrame:
    """Whether two columns always agree; a missing side counts as disagreement."""
    agree = F.coalesce(F.col(a) == F.col(b), F.lit(False))
    row = df.agg(F.count_if(~agree).alias("mismatches"), F.count(F.lit(1)).alias("total_rows"))
    return row.select(F.lit(a).alias("a"), F.lit(b).alias("b"),
                      F.col("mismatches").cast(T.LongType()), F.col("total_rows").cast(T.LongType()),
                      F.when(F.col("total_rows") > 0, F.col("mismatches") / F.col("total_rows")).alias("mismatch_share"),
                      (F.col("mismatches") == 0).alias("always_agree"))


def label_rate_by(df: DataFrame, flags: Sequence[str] = ("had_pre_audit_adjustment", "icd_is_vague", "icd_code_missing"),
                  label: str = LABEL) -> DataFrame:
    """Label mean and row count per value of each flag."""
    items = F.array(*[F.struct(F.lit(c).alias("flag"), F.col(c).cast(T.IntegerType()).alias("value"))
                      for c in flags])
    stacked = df.select(F.explode(items).alias("_s"), F.col(label).alias("_y")).select("_s.*", "_y")
    return (stacked.filter(F.col("value").isNotNull()).groupBy("flag", "value")
                   .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"), F.avg("_y").alias("label_rate")))


def bucket_expr(col: Column, buckets) -> Column:
    """Right-closed buckets with the lowest edge included; values outside are null."""
    expr = None
    for i, (lo, hi, label) in enumerate(buckets):
        cond = (col >= lo) & (col <= hi) if i == 0 else (col > lo) & (col <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def _bucket_items(label: str):
    return [
        F.struct(F.lit("bucket").alias("section"), F.lit("claim_lag_days").alias("feature"),
                 bucket_expr(F.col("claim_lag_days"), LAG_BUCKETS).alias("group_label"),
                 F.col(label).cast("double").alias("_y")),
        F.struct(F.lit("bucket").alias("section"), F.lit("invoice_inflation_ratio").alias("feature"),
                 bucket_expr(F.col("invoice_inflation_ratio"), INFLATION_BUCKETS).alias("group_label"),
                 F.col(label).cast("double").alias("_y")),
    ]


def label_rate_by_bucket(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Label mean per non-empty lag bucket and inflation bucket."""
    stacked = df.select(F.explode(F.array(*_bucket_items(label))).alias("_s")).select("_s.*")
    return (stacked.filter(F.col("group_label").isNotNull()).groupBy("feature", "group_label")
                   .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"), F.avg("_y").alias("label_rate"))
                   .withColumnRenamed("group_label", "bucket"))


def sanity_check(df: DataFrame, label: str = LABEL) -> DataFrame:
    """Bucket, flag and prevalence label rates as one report, computed in one aggregate."""
    flag_items = [F.struct(F.lit("flag").alias("section"), F.lit(c).alias("feature"),
                           F.col(c).cast("string").alias("group_label"), F.col(label).cast("double").alias("_y"))
                  for c in ("had_pre_audit_adjustment", "icd_is_vague", "icd_code_missing")]
    prev_items = [F.struct(F.lit("prevalence").alias("section"), F.lit(c).alias("feature"),
                           F.when(F.col(c).isin(0, 1), F.lit("all")).alias("group_label"),
                           F.col(c).cast("double").alias("_y"))
                  for c in ("is_suspicious", "icd_is_vague")]
    items = F.array(*(_bucket_items(label) + flag_items + prev_items))
    stacked = df.select(F.explode(items).alias("_s")).select("_s.*")
    return (stacked.filter(F.col("group_label").isNotNull()).groupBy("section", "feature", "group_label")
                   .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"), F.avg("_y").alias("label_rate")))


def feature_exceedance(df: DataFrame) -> DataFrame:
    """Median and max member count, rows over 20 members; median benchmark ratio, rows over 3."""
    stacked = _stack(df, ["member_claim_count", "amount_vs_benchmark"])
    med = exact_quantiles(stacked, "value", [0.5], by=["column_name"], names=["m"]).collect()
    m = {r["column_name"]: r["m"] for r in med}
    row = df.agg(F.max("member_claim_count").cast(T.LongType()).alias("member_count_max"),
                 F.count_if(F.col("member_claim_count") > 20).cast(T.LongType()).alias("rows_member_over_20"),
                 F.count_if(F.col("amount_vs_benchmark") > 3).cast(T.LongType()).alias("rows_benchmark_over_3"))
    return row.select(F.lit(m.get("member_claim_count")).cast("double").alias("member_count_median"),
                      "member_count_max", "rows_member_over_20",
                      F.lit(m.get("amount_vs_benchmark")).cast("double").alias("benchmark_median"),
                      "rows_benchmark_over_3")


def histogram(values: DataFrame, value: str, bins: int) -> DataFrame:
    """Equal-width histogram between the values' min and max; every bin returned.

    Bins are left-closed except the last, which is closed. All-equal values use one range of
    width 1 centred on the value. The range is one small aggregate; the counting is another.
    """
    v = values.select(F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull() & ~F.isnan("v"))
    rng = v.agg(F.min("v").alias("lo"), F.max("v").alias("hi")).first()
    spark = values.sparkSession
    edges = spark.range(bins).select(F.col("id").cast(T.IntegerType()).alias("bin"))
    if rng["lo"] is None:
        return edges.select("bin", F.lit(None).cast("double").alias("lower"),
                            F.lit(None).cast("double").alias("upper"), F.lit(0).cast(T.LongType()).alias("rows"))
    lo, hi = float(rng["lo"]), float(rng["hi"])
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("v") - F.lit(lo)) / F.lit(hi - lo) * F.lit(bins)), F.lit(bins - 1))
    counts = v.groupBy(b.cast(T.IntegerType()).alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    return (edges.join(counts, "bin", "left")
                 .select("bin", (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                         F.when(F.col("bin") == bins - 1, F.lit(hi))
                          .otherwise(F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                         F.coalesce(F.col("rows"), F.lit(0)).cast(T.LongType()).alias("rows")))


def invoice_histogram(df: DataFrame, bins: int = 60) -> DataFrame:
    values = df.filter(F.col("invoice_amount") > 0).select(F.log10("invoice_amount").alias("x"))
    return histogram(values, "x", bins)


def lag_histogram(df: DataFrame, bins: int = 80, max_days: int = 400) -> DataFrame:
    values = df.select(floored_lag_days().alias("x")).filter(F.col("x") <= max_days)
    return histogram(values, "x", bins)


def dataset_summary(df: DataFrame) -> DataFrame:
    """One-row overview: size, date range, parties, money, label rate and alert counts."""
    return df.agg(
        F.count(F.lit(1)).cast(T.LongType()).alias("claims"),
        F.min("claim_date").alias("first_claim"), F.max("claim_date").alias("last_claim"),
        F.count_distinct("provider_name").cast(T.LongType()).alias("providers"),
        F.count_distinct("hash_membership_no").cast(T.LongType()).alias("members"),
        F.sum("invoice_amount").alias("total_invoiced"), F.sum("settled_amount").alias("total_settled"),
        F.avg(LABEL).alias("label_rate"),
        F.count_if(F.col("claim_lag_days") > 90).cast(T.LongType()).alias("late_claims"),
        F.count_if(F.col("invoice_inflation_ratio") > 3).cast(T.LongType()).alias("inflated_claims"),
        F.count_if(F.col("icd_is_vague") == 1).cast(T.LongType()).alias("vague_claims"))


def feature_label_profile(df: DataFrame, features: Sequence[str] = FULL_FEATURES, label: str = LABEL) -> DataFrame:
    """Pearson correlation of each feature with the label, and its mean per label value."""
    y = F.col(label).cast("double")
    aggs = []
    for i, f in enumerate(features):
        x = F.col(f).cast("double")
        aggs += [F.corr(x, y).alias(f"_c{i}"), F.avg(F.when(y == 0, x)).alias(f"_m0{i}"),
                 F.avg(F.when(y == 1, x)).alias(f"_m1{i}"), F.stddev_pop(x).alias(f"_s{i}")]
    aggs.append(F.stddev_pop(y).alias("_sy"))
    row = df.agg(*aggs)
    items = F.array(*[F.struct(F.lit(f).alias("feature"),
                               F.when((F.col(f"_s{i}") > 0) & (F.col("_sy") > 0), F.col(f"_c{i}")).alias("correlation"),
                               F.col(f"_m0{i}").alias("mean_normal"), F.col(f"_m1{i}").alias("mean_suspicious"))
                      for i, f in enumerate(features)])
    return row.select(F.explode(items).alias("_p")).select("_p.*")


def underpaid_share(df: DataFrame) -> DataFrame:
    """Share of compared lines settled for less than invoiced."""
    both = F.col("invoice_amount").isNotNull() & F.col("settled_amount").isNotNull()
    row = df.agg(F.count_if(both).alias("compared_rows"),
                 F.count_if(both & (F.col("settled_amount") < F.col("invoice_amount"))).alias("underpaid_rows"))
    return row.select(F.col("compared_rows").cast(T.LongType()), F.col("underpaid_rows").cast(T.LongType()),
                      F.when(F.col("compared_rows") > 0, F.col("underpaid_rows") / F.col("compared_rows")).alias("share"))


def discover_vague_codes(df: DataFrame, codes=VAGUE_ICD_CODES,
                         phrases=("unspecified", "not elsewhere classified")) -> DataFrame:
    """ICD codes whose diagnosis texts say 'unspecified' or 'not elsewhere classified'."""
    text = F.lower(F.col("diagnosis"))
    match = None
    for p in phrases:
        term = F.coalesce(text.contains(p), F.lit(False))
        match = term if match is None else match | term
    per_code = df.groupBy("icd_code").agg(F.count_if(match).cast(T.LongType()).alias("matching_rows"),
                                          F.count(F.lit(1)).cast(T.LongType()).alias("total_rows"))
    return (per_code.filter(F.col("matching_rows") > 0)
                    .select("icd_code", "matching_rows", "total_rows",
                            F.coalesce(F.col("icd_code").isin(list(codes)), F.lit(False)).alias("in_list")))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` (a distributed top-k) with a 1-based ``rank``."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn("rank", F.row_number().over(w).cast(T.IntegerType()))


def top_adjustments(df: DataFrame, k: int = 10) -> DataFrame:
    """Lines with the largest signed pre-audit adjustment."""
    rows = df.filter(F.col("amount_adjustment").isNotNull())
    order = [F.desc("amount_adjustment"), F.asc("hash_invoice_no"), F.asc("hash_claim_no")]
    top = top_k(rows.select("hash_invoice_no", "hash_claim_no", "service", "invoice_amount", "inv_amount",
                            "settled_amount", "status", "notes", "amount_adjustment"), order, k)
    return top.select("rank", "hash_claim_no", "service", "invoice_amount", "inv_amount", "settled_amount",
                      "status", "notes", "amount_adjustment")


def provider_inflation(df: DataFrame) -> DataFrame:
    """Per non-null provider: rows, mean filled inflation, label rate and money totals."""
    return (df.filter(F.col("provider_name").isNotNull()).groupBy("provider_name")
              .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows"),
                   F.avg("invoice_inflation_ratio").alias("mean_inflation"),
                   F.avg(LABEL).alias("label_rate"), F.sum("invoice_amount").alias("total_invoiced"),
                   F.sum("settled_amount").alias("total_settled")))


def top_inflating_providers(df: DataFrame, k: int = 10) -> DataFrame:
    stats = provider_inflation(df).select("provider_name", "mean_inflation")
    top = top_k(stats, [F.desc("mean_inflation"), F.asc("provider_name")], k)
    return top.select("rank", "provider_name", "mean_inflation")


def provider_overbilling(df: DataFrame, k: int = 10, min_rows: int = 1) -> DataFrame:
    """Providers with the highest mean inflation, with line count and label rate."""
    stats = provider_inflation(df).filter(F.col("rows") >= min_rows)
    top = top_k(stats, [F.desc("mean_inflation"), F.desc("rows"), F.asc("provider_name")], k)
    return top.select("rank", "provider_name", "rows", "mean_inflation", "label_rate", "total_invoiced",
                      "total_settled")


def top_codes(df: DataFrame, benefit_k: int = 10, icd_k: int = 20, codes=VAGUE_ICD_CODES) -> DataFrame:
    """Most frequent benefit codes and ICD codes (ICD codes marked vague or not)."""
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("benefit_code").alias("list"), F.col("benefit_code").alias("code")),
        F.struct(F.lit("icd_code").alias("list"), F.col("icd_code").alias("code")))).alias("_s")).select("_s.*")
    counts = (stacked.filter(F.col("code").isNotNull()).groupBy("list", "code")
                     .agg(F.count(F.lit(1)).cast(T.LongType()).alias("rows")))
    ranked = positions_within(counts, "list", [F.desc("rows"), F.asc("code")])
    keep = ((F.col("list") == "benefit_code") & (F.col("rank") <= benefit_k)) | \
           ((F.col("list") == "icd_code") & (F.col("rank") <= icd_k))
    return ranked.filter(keep).select(
        "list", "rank", "code", "rows",
        F.when(F.col("list") == "icd_code", F.col("code").isin(list(codes))).alias("is_vague"))


PREVIEW_ORDER = ["hash_invoice_no", "hash_claim_no", "claim_date", "invoice_amount"]


def preview(df: DataFrame, n: int = 5, mode: str = "first", order: Sequence[str] = PREVIEW_ORDER,
            seed: int = 42) -> DataFrame:
    """The first, last or a seeded random ``n`` rows in a stable order (nulls first).

    'random' orders by a seeded hash of the whole row, so the same seed and data give the same
    rows whatever the partitioning.
    """
    if mode == "first":
        cols = [F.col(c).asc_nulls_first() for c in order]
    elif mode == "last":
        cols = [F.col(c).desc_nulls_last() for c in order]
    elif mode == "random":
        cols = [F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])] + [F.col(c).asc_nulls_first() for c in order]
    else:
        raise ValueError("mode must be 'first', 'last' or 'random'")
    return df.orderBy(*cols).limit(n)


def settlement_sample(df: DataFrame, n: int = 15000, seed: int = 42, cap: float = 500000.0) -> DataFrame:
    """Seeded uniform sample without replacement of complete (invoice, settled) pairs.

    Each row gets a seeded hash of its whole content (cleaned rows are distinct); the ``n``
    smallest hashes are the sample, so the draw is independent of partitioning. ``bound`` is
    min(cap, exact 99th percentile of the drawn invoices).
    """
    rows = df.filter(F.col("invoice_amount").isNotNull() & F.col("settled_amount").isNotNull())
    keyed = rows.withColumn("_h", F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns]))
    drawn = keyed.orderBy("_h", F.hash(*[F.col(c) for c in df.columns])).limit(n)
    drawn = drawn.select("invoice_amount", "settled_amount", "is_suspicious").cache()
    p99 = drawn.agg(F.percentile("invoice_amount", 0.99)).first()[0]
    bound = None if p99 is None else min(cap, float(p99))
    return drawn.withColumn("bound", F.lit(bound).cast("double"))


def daily_counts(df: DataFrame, key: str, day: Column) -> DataFrame:
    """Rows per (key, day), with day as a date; rows with a null key or day left out."""
    return (df.select(F.col(key).alias(key), day.alias("_day"))
              .filter(F.col(key).isNotNull() & F.col("_day").isNotNull())
              .groupBy(key, "_day").agg(F.count(F.lit(1)).cast(T.LongType()).alias("day_rows")))


def rolling_day_totals(daily: DataFrame, key: str, days: int) -> DataFrame:
    """Rows over the ``days`` calendar days ending on each day, per key.

    The window runs over the per-day table, which has at most one row per key and day, so even
    a key with a third of all rows puts only its active days into one task.
    """
    w = Window.partitionBy(key).orderBy(F.unix_date("_day")).rangeBetween(-(days - 1), 0)
    return daily.withColumn("rows_window", F.sum("day_rows").over(w).cast(T.LongType()))


def member_claim_frequency(df: DataFrame, days: int = 90, unknown: str = "unknown") -> DataFrame:
    """Per line: the member's lines whose claim day lies in the ``days`` days ending on its day."""
    day = F.to_date("claim_date")
    members = df.filter(F.col("hash_membership_no") != F.lit(unknown))
    daily = rolling_day_totals(daily_counts(members, "hash_membership_no", day), "hash_membership_no", days)
    lines = df.select("hash_invoice_no", "hash_membership_no", "claim_date", day.alias("_day"))
    # Lines of the shared 'unknown' member (or without a day) match nothing: keep them out of
    # the join so they cannot pile up in one join partition.
    known = F.coalesce((F.col("hash_membership_no") != F.lit(unknown)) & F.col("_day").isNotNull(), F.lit(False))
    matched = (lines.filter(known)
                    .join(daily.select("hash_membership_no", "_day", "rows_window"),
                          ["hash_membership_no", "_day"], "left")
                    .select("hash_invoice_no", "hash_membership_no", "claim_date", "rows_window"))
    other = lines.filter(~known).select("hash_invoice_no", "hash_membership_no", "claim_date",
                                        F.lit(None).cast(T.LongType()).alias("rows_window"))
    return matched.unionByName(other).withColumnRenamed("rows_window", f"claims_{days}d")


def provider_rolling_volume(df: DataFrame, days: int = 30) -> DataFrame:
    """Per provider and active day: rows that day and over the ``days`` days ending on it."""
    daily = rolling_day_totals(daily_counts(df, "provider_name", F.to_date("claim_date")), "provider_name", days)
    return daily.select("provider_name", F.col("_day").alias("claim_day"), "day_rows",
                        F.col("rows_window").alias(f"rows_{days}d"))

