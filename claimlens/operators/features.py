"""The nine model features and the proxy label.

Row features are projections. Whole-table medians are computed once, exactly, and used as
literals. Group features are aggregates joined back to the rows (see ``functions.joins``),
never windows over the claim rows: a window sends a whole key to one task, and the claims
have a provider with a tenth of all rows and a shared 'unknown' member.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import ratio_or_null, whole_days_between
from claimlens.functions.joins import attach_group_stat
from claimlens.functions.quantiles import exact_quantiles
from claimlens.operators.cleaning import suspicious_expr
from claimlens.schemas import (
    FEATURE_SETS,
    FULL_FEATURES,
    LABEL,
    REQUIRED_FEATURE_INPUTS,
    SUSPICIOUS_RATIO,
    VAGUE_ICD_CODES,
)

RATIO_CAP = 10.0
BENCHMARK_CAP = 10.0


def cap_above(col: Column, cap: float) -> Column:
    """Values above ``cap`` become ``cap``; nulls stay null (unlike ``least``)."""
    return F.when(col > F.lit(cap), F.lit(cap)).otherwise(col)


def capped_inflation_ratio(cap: float = RATIO_CAP) -> Column:
    """invoice / settled, null when either is missing or settled is 0, capped above at ``cap``."""
    return cap_above(ratio_or_null(F.col("invoice_amount"), F.col("settled_amount")), cap)


def floored_lag_days() -> Column:
    """Whole elapsed days from service to claim, negative lags raised to 0; null if a date is missing."""
    lag = whole_days_between(F.col("service_date"), F.col("claim_date"))
    return F.when(lag < 0, F.lit(0)).otherwise(lag).cast(T.DoubleType())


def icd_is_vague_expr(codes=VAGUE_ICD_CODES) -> Column:
    """1 when the ICD code equals one of ``codes`` exactly (case and blanks count), else 0."""
    return F.when(F.col("icd_code").isin(list(codes)), 1).otherwise(0).cast(T.IntegerType())


def _scalar_median(df: DataFrame, expr: Column):
    row = exact_quantiles(df.select(expr.alias("_m")), "_m", [0.5], names=["m"]).first()
    return None if row is None else row["m"]


def impute_median(df: DataFrame, col: str) -> DataFrame:
    """Fill nulls of ``col`` with its exact whole-table median (a one-number statistic)."""
    median = _scalar_median(df, F.col(col))
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(median).cast(df.schema[col].dataType)))


def whole_table_medians(df: DataFrame, ratio_cap: float = RATIO_CAP) -> dict:
    """Exact medians of the capped inflation ratio and of the floored lag, in one pass."""
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("ratio").alias("stat"), capped_inflation_ratio(ratio_cap).alias("v")),
        F.struct(F.lit("lag").alias("stat"), floored_lag_days().alias("v")),
    )).alias("s")).select("s.stat", "s.v")
    rows = exact_quantiles(stacked, "v", [0.5], by=["stat"], names=["m"]).collect()
    found = {r["stat"]: r["m"] for r in rows}
    return {"ratio": found.get("ratio"), "lag": found.get("lag")}


def feature_medians(df: DataFrame, ratio_cap: float = RATIO_CAP) -> tuple[dict, DataFrame]:
    """The two whole-table medians and the benefit-code median invoices, from one selection.

    Each claim row contributes its capped ratio, its floored lag and (under its benefit code)
    its invoice to one stacked column; one exact-quantile pass answers all groups. The two
    whole-table values come back as numbers, the benefit medians stay a DataFrame.
    """
    stacked = df.select(F.explode(F.array(
        F.struct(F.lit("ratio").alias("stat"), F.lit(None).cast(T.StringType()).alias("code"),
                 capped_inflation_ratio(ratio_cap).alias("v")),
        F.struct(F.lit("lag").alias("stat"), F.lit(None).cast(T.StringType()).alias("code"),
                 floored_lag_days().alias("v")),
        F.struct(F.lit("bench").alias("stat"), F.col("benefit_code").cast(T.StringType()).alias("code"),
                 F.when(F.col("benefit_code").isNotNull(), F.col("invoice_amount")).alias("v")),
    )).alias("s")).select("s.stat", "s.code", "s.v")
    result = exact_quantiles(stacked, "v", [0.5], by=["stat", "code"], names=["m"]).cache()
    whole = {r["stat"]: r["m"] for r in result.filter(F.col("stat") != "bench").collect()}
    benchmarks = (result.filter(F.col("stat") == "bench")
                        .select(F.col("code").alias("benefit_code"), F.col("m").alias("benchmark")))
    return {"ratio": whole.get("ratio"), "lag": whole.get("lag")}, benchmarks


def add_invoice_inflation_ratio(df: DataFrame, cap: float = RATIO_CAP, median: float | None = None) -> DataFrame:
    """Capped invoice inflation ratio; nulls take the exact median of the capped ratios."""
    if median is None:
        median = _scalar_median(df, capped_inflation_ratio(cap))
    return df.withColumn("invoice_inflation_ratio",
                         F.coalesce(capped_inflation_ratio(cap), F.lit(median).cast(T.DoubleType())))


def add_claim_lag_days(df: DataFrame, median: float | None = None) -> DataFrame:
    """Floored whole-day filing lag; nulls take the exact median of the floored lags."""
    if median is None:
        median = _scalar_median(df, floored_lag_days())
    return df.withColumn("claim_lag_days",
                         F.coalesce(floored_lag_days(), F.lit(median).cast(T.DoubleType())))


def add_icd_is_vague(df: DataFrame, codes=VAGUE_ICD_CODES) -> DataFrame:
    """0/1 flag of a catch-all ICD code."""
    return df.withColumn("icd_is_vague", icd_is_vague_expr(codes))


def add_provider_avg_inflation(df: DataFrame, global_median: float | None = None) -> DataFrame:
    """Provider mean of the filled inflation ratio, the row itself included.

    A null provider forms no group and gets the whole-table median of the filled ratio. Filling
    nulls with the median of the non-null values leaves the median unchanged, so that is the
    median of the capped ratios.
    """
    if global_median is None:
        global_median = _scalar_median(df, F.col("invoice_inflation_ratio"))
    stats = (df.filter(F.col("provider_name").isNotNull()).groupBy("provider_name")
               .agg(F.avg("invoice_inflation_ratio").alias("provider_avg_inflation")))
    out = attach_group_stat(df, stats, ["provider_name"])
    return out.withColumn("provider_avg_inflation",
                          F.coalesce(F.col("provider_avg_inflation"), F.lit(global_median).cast(T.DoubleType())))


def add_provider_claim_count(df: DataFrame, null_fill: int | None = None) -> DataFrame:
    """Lines with a claim number per provider (not distinct); a null provider gets ``null_fill``."""
    stats = (df.filter(F.col("provider_name").isNotNull()).groupBy("provider_name")
               .agg(F.count("hash_claim_no").alias("provider_claim_count")))
    out = attach_group_stat(df, stats, ["provider_name"])
    if null_fill is not None:
        out = out.withColumn("provider_claim_count",
                             F.coalesce(F.col("provider_claim_count"), F.lit(null_fill).cast(T.LongType())))
    return out


def add_member_claim_count(df: DataFrame) -> DataFrame:
    """Lines with a claim number per member; the shared 'unknown' hash is one group."""
    stats = (df.filter(F.col("hash_membership_no").isNotNull()).groupBy("hash_membership_no")
               .agg(F.count("hash_claim_no").alias("member_claim_count")))
    return attach_group_stat(df, stats, ["hash_membership_no"])


def benefit_benchmarks(df: DataFrame) -> DataFrame:
    """Exact median invoice per benefit code (one row per code with any invoice)."""
    rows = df.filter(F.col("benefit_code").isNotNull()).select("benefit_code", "invoice_amount")
    return exact_quantiles(rows, "invoice_amount", [0.5], by=["benefit_code"],
                           names=["benchmark"]).select("benefit_code", "benchmark")


def benchmark_ratio(invoice: Column, benchmark: Column, cap: float = BENCHMARK_CAP) -> Column:
    """invoice / benchmark capped at ``cap``; a zero benchmark gives ``cap`` for a positive
    invoice and 1.0 otherwise; a missing invoice or benchmark gives 1.0."""
    ratio = cap_above(F.try_divide(invoice, benchmark), cap)
    return (F.when(invoice.isNull() | benchmark.isNull(), F.lit(1.0))
             .when(benchmark == 0, F.when(invoice > 0, F.lit(cap)).otherwise(F.lit(1.0)))
             .otherwise(ratio).cast(T.DoubleType()))


def add_amount_vs_benchmark(df: DataFrame, benchmarks: DataFrame | None = None,
                            cap: float = BENCHMARK_CAP) -> DataFrame:
    """Invoice relative to the median invoice of its benefit code."""
    if benchmarks is None:
        benchmarks = benefit_benchmarks(df)
    out = attach_group_stat(df, benchmarks, ["benefit_code"])
    return (out.withColumn("amount_vs_benchmark", benchmark_ratio(F.col("invoice_amount"), F.col("benchmark"), cap))
               .drop("benchmark"))


def add_proxy_label(df: DataFrame, ratio: float = SUSPICIOUS_RATIO) -> DataFrame:
    """Copy ``is_suspicious`` when present (even if it disagrees with the amounts); else derive it."""
    if "is_suspicious" in df.columns:
        return df.withColumn(LABEL, F.col("is_suspicious").cast(T.IntegerType()))
    return df.withColumn(LABEL, suspicious_expr(ratio))


def backfill_signals(df: DataFrame) -> DataFrame:
    """Supply the two audit flags when the input lacks them."""
    out = df
    if "had_pre_audit_adjustment" not in out.columns:
        if "amount_adjustment" in out.columns:
            flag = F.when(F.coalesce(F.col("amount_adjustment") != 0, F.lit(False)), 1).otherwise(0)
        else:
            flag = F.lit(0)
        out = out.withColumn("had_pre_audit_adjustment", flag.cast(T.IntegerType()))
    if "icd_code_missing" not in out.columns:
        out = out.withColumn("icd_code_missing", F.lit(0).cast(T.IntegerType()))
    return out


def check_required(df: DataFrame, required=REQUIRED_FEATURE_INPUTS) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def coerce_dates(df: DataFrame) -> DataFrame:
    """Text dates (ISO layouts, not day-first) become timestamps without zone."""
    out = df
    for c in ("claim_date", "service_date"):
        if isinstance(out.schema[c].dataType, T.StringType):
            out = out.withColumn(c, F.try_to_timestamp(F.col(c)).cast(T.TimestampNTZType()))
        elif isinstance(out.schema[c].dataType, T.DateType):
            out = out.withColumn(c, F.col(c).cast(T.TimestampNTZType()))
    return out


def engineer_features(df: DataFrame, ratio_cap: float = RATIO_CAP,
                      benchmark_cap: float = BENCHMARK_CAP) -> DataFrame:
    """Input columns plus the nine features and the proxy label.

    Plan: one exact-quantile selection for the two whole-table medians and the benefit
    medians, then the provider and member aggregates joined back; no window over claim rows.
    A null provider gets a provider claim count of 1.
    """
    check_required(df)
    input_cols = list(df.columns)
    df = coerce_dates(df)
    medians, benchmarks = feature_medians(df, ratio_cap)
    out = add_invoice_inflation_ratio(df, ratio_cap, medians["ratio"])
    out = add_claim_lag_days(out, medians["lag"])
    out = add_icd_is_vague(out)
    provider = (out.filter(F.col("provider_name").isNotNull()).groupBy("provider_name")
                   .agg(F.avg("invoice_inflation_ratio").alias("provider_avg_inflation"),
                        F.count("hash_claim_no").alias("provider_claim_count")))
    out = attach_group_stat(out, provider, ["provider_name"],
                            defaults={"provider_claim_count": 1})
    out = out.withColumn("provider_avg_inflation",
                         F.coalesce(F.col("provider_avg_inflation"),
                                    F.lit(medians["ratio"]).cast(T.DoubleType())))
    out = add_member_claim_count(out)
    out = add_amount_vs_benchmark(out, benchmarks, benchmark_cap)
    out = add_proxy_label(out)
    out = backfill_signals(out)
    out = out.withColumn("provider_claim_count", F.col("provider_claim_count").cast(T.LongType()))
    added = [c for c in FULL_FEATURES + [LABEL] if c not in input_cols]
    return out.select(*input_cols, *added)


def select_features(df: DataFrame, variant: str = "full") -> DataFrame:
    """The variant's ordered feature columns, then the label."""
    if variant not in FEATURE_SETS:
        raise ValueError(f"unknown feature set: {variant}")
    df = backfill_signals(df)
    return df.select(*FEATURE_SETS[variant], LABEL)


def null_feature_count(df: DataFrame, cols=FULL_FEATURES + [LABEL]) -> dict:
    """Null count per feature column, in one aggregate."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}
