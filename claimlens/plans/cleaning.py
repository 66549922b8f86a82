"""Cleaning jobs: each privacy or cleaning step shown on the raw export, and the full cleaning run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlens.operators import cleaning as C
from claimlens.plans.inputs import raw_claims
from claimlens.schemas import AMOUNT_COLUMNS, DATE_COLUMNS
from claimlens.sources.claims import load_raw_claims
from claimlens.sources.snapshots import write_snapshot

DEDUP_COLUMNS = [
    "hash_membership_no", "hash_invoice_no", "hash_claim_no", "hash_policy_code", "plan_name",
    "payee", "claim_date", "claim_type", "claim_sub_type", "payment_from", "provider_name",
    "service", "diagnosis_code", "diagnosis", "invoice_amount", "settled_amount", "inv_amount",
    "payable_amount", "prod_currency", "inv_currency", "notes", "group_name", "icd_code",
    "benefit_code", "status", "claim_audit_date", "service_date", "service_date_invalid", "doctor",
]


def loaded_raw_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's thirty text columns with null tokens turned into nulls."""
    return raw_claims(spark, data_dir)


def claims_without_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows without the two personal-name columns."""
    return C.drop_identifiers(raw_claims(spark, data_dir))


def pseudonymized_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names dropped and the four identifiers replaced by 12-digit SHA-256 prefixes."""
    return C.pseudonymize(C.drop_identifiers(raw_claims(spark, data_dir)))


def normalized_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw rows with trimmed, lower-case, underscore-separated column names."""
    return C.normalize_columns(raw_claims(spark, data_dir))


def parsed_claim_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three date texts beside their day-first parses."""
    df = C.parse_dates(raw_claims(spark, data_dir), keep_text=True)
    return df.select(*[c + C.TEXT_SUFFIX for c in DATE_COLUMNS], *DATE_COLUMNS)


def recovered_audit_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit dates with spreadsheet day serials recovered."""
    df = C.recover_excel_dates(C.parse_dates(raw_claims(spark, data_dir), keep_text=True))
    return df.select("claim_audit_date_text", "claim_audit_date")


def backfilled_service_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid-service-date flag and the service date filled from the claim date."""
    df = C.backfill_service_date(C.parse_dates(raw_claims(spark, data_dir), keep_text=True))
    return df.select("service_date_text", "claim_date", "service_date", "service_date_invalid")


def parsed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four money texts beside their parsed values."""
    df = C.parse_amounts(raw_claims(spark, data_dir), keep_text=True)
    return df.select(*[c + C.TEXT_SUFFIX for c in AMOUNT_COLUMNS], *AMOUNT_COLUMNS)


def deduplicated_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct converted rows: names dropped, ids hashed, dates and amounts parsed."""
    converted = C.convert_claims(raw_claims(spark, data_dir))
    return C.drop_exact_duplicates(converted).select(*DEDUP_COLUMNS)


def home_currency_claims(spark: SparkSession, data_dir: str, currency: str = "KES") -> DataFrame:
    """Raw rows whose two currencies both equal the home currency."""
    return C.filter_currency(raw_claims(spark, data_dir), currency)


def adjusted_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pre-audit adjustment and its flag on the parsed amounts."""
    df = C.add_adjustment(C.parse_amounts(raw_claims(spark, data_dir)))
    return df.select("invoice_amount", "inv_amount", "amount_adjustment", "had_pre_audit_adjustment")


def suspicious_labels(spark: SparkSession, data_dir: str, ratio: float = 0.80) -> DataFrame:
    """The proxy fraud label on the parsed amounts."""
    df = C.add_is_suspicious(C.parse_amounts(raw_claims(spark, data_dir)), ratio)
    return df.select("invoice_amount", "settled_amount", "is_suspicious")


def filled_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-code flag and the descriptive fields with defaults filled in."""
    df = C.fill_defaults(C.normalize_columns(raw_claims(spark, data_dir)))
    return df.select("icd_code_missing", "plan_name", "icd_code", "diagnosis", "payee",
                     "group_name", "notes", "diagnosis_code")


def complete_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows that have a benefit code, without the doctor column."""
    return C.drop_incomplete(C.normalize_columns(raw_claims(spark, data_dir)))


def cleaned_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, pseudonymised claims table (32 columns)."""
    return C.clean_claims(raw_claims(spark, data_dir))


def run_cleaning(spark: SparkSession, input_path: str, output_path: str, fmt: str = "parquet",
                 input_format: str = "parquet", multi_line: bool = False) -> dict:
    """Clean the raw export at ``input_path`` and write the cleaned table to ``output_path``.

    Replaces earlier output. Returns the report: rows removed by de-duplication, by the
    currency filter and by the benefit filter, and null counts per cleaned column. Stage row
    counts are observed during the write; the null counts come from one aggregate over the
    written table.
    """
    raw = load_raw_claims(spark, input_path, fmt=input_format, multi_line=multi_line)
    observations: dict = {}
    cleaned = C.clean_claims(raw, observations=observations)
    writer = cleaned.write.mode("overwrite")
    if fmt == "csv":
        writer.option("header", True).option("escape", '"').csv(output_path)
        written = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(output_path)
    else:
        writer.parquet(output_path)
        written = spark.read.parquet(output_path)
    report = C.cleaning_report(observations)
    nulls = written.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in written.columns]).first()
    report["null_counts"] = {c: int(nulls[c]) for c in written.columns if nulls[c]}
    return report


def run_cleaning_snapshot(spark: SparkSession, data_dir: str, table_root: str) -> str:
    """Clean the export of ``data_dir`` into a new snapshot of the cleaned table."""
    return write_snapshot(cleaned_claims_table(spark, data_dir), table_root)

