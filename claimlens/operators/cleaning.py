"""Privacy and cleaning operators for the raw claim export.

Each step is a pure DataFrame -> DataFrame function with its thresholds as parameters;
``clean_claims`` chains them in the order that matters: duplicates are judged after names are
dropped and ids, dates and amounts are converted, but before any default is filled in. The
chain is projections and filters around a single shuffle (the de-duplication).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimlens.functions.columns import (
    excel_serial_to_timestamp,
    parse_amount,
    parse_day_first,
    short_sha256,
)
from claimlens.schemas import (
    AMOUNT_COLUMNS,
    CLEAN_COLUMNS,
    DATE_COLUMNS,
    FILL_DEFAULTS,
    HOME_CURRENCY,
    ID_HASH_COLUMNS,
    NAME_COLUMNS,
    SUSPICIOUS_RATIO,
)
from claimlens.sources.claims import normalized_name

TEXT_SUFFIX = "_text"


def drop_identifiers(df: DataFrame, cols=NAME_COLUMNS) -> DataFrame:
    """Drop the personal-name columns; a column that is already absent is no error."""
    return df.drop(*[c for c in cols if c in df.columns])


def pseudonymize(df: DataFrame, mapping: dict = ID_HASH_COLUMNS, length: int = 12,
                 null_token: str = "unknown", salt: str | None = None) -> DataFrame:
    """Replace identifier columns by short SHA-256 hashes placed first; drop the originals.

    The raw text is hashed exactly as stored, so equal ids stay linkable across tables.
    """
    hashed = [short_sha256(F.col(src), length, null_token, salt).alias(dst)
              for src, dst in mapping.items()]
    rest = [F.col(c) for c in df.columns if c not in mapping]
    return df.select(*hashed, *rest)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Trimmed, lower-case, underscore-separated column names."""
    return df.toDF(*[normalized_name(c) for c in df.columns])


def parse_dates(df: DataFrame, cols=DATE_COLUMNS, keep_text: bool = False) -> DataFrame:
    """Parse day-first date texts in place; optionally keep each raw text as ``<col>_text``."""
    out = df
    for c in cols:
        if keep_text:
            out = out.withColumn(c + TEXT_SUFFIX, F.col(c))
        out = out.withColumn(c, parse_day_first(F.col(c)))
    return out


def recover_excel_dates(df: DataFrame, col: str = "claim_audit_date",
                        raw_col: str = "claim_audit_date_text") -> DataFrame:
    """An unparsed date whose raw text is a spreadsheet day serial becomes that day and time."""
    return df.withColumn(col, F.coalesce(F.col(col), excel_serial_to_timestamp(F.col(raw_col))))


def backfill_service_date(df: DataFrame, min_year: int | None = None, max_year: int | None = None) -> DataFrame:
    """Flag a missing or invalid service date, then fill it from the claim date.

    By default only dates that failed to parse are invalid. With ``min_year``/``max_year`` a
    real but implausible year (a typing slip such as 2202) is treated as invalid too.
    """
    invalid = F.col("service_date").isNull()
    year = F.year("service_date")
    if min_year is not None:
        invalid = invalid | (year < F.lit(min_year))
    if max_year is not None:
        invalid = invalid | (year > F.lit(max_year))
    return (df.withColumn("service_date_invalid", invalid.cast(T.IntegerType()))
              .withColumn("service_date", F.when(invalid, F.col("claim_date")).otherwise(F.col("service_date"))))


def parse_amounts(df: DataFrame, cols=AMOUNT_COLUMNS, keep_text: bool = False) -> DataFrame:
    """Parse money texts in place; optionally keep each raw text as ``<col>_text``."""
    out = df
    for c in cols:
        if keep_text:
            out = out.withColumn(c + TEXT_SUFFIX, F.col(c))
        out = out.withColumn(c, parse_amount(F.col(c)))
    return out


def drop_exact_duplicates(df: DataFrame, exclude=()) -> DataFrame:
    """One row per distinct row over every column except ``exclude`` (null equals null).

    Aggregation is partial per map task, so a large group of copies collapses before the
    shuffle and cannot overload one task.
    """
    keys = [c for c in df.columns if c not in set(exclude)]
    return df.dropDuplicates(keys)


def filter_currency(df: DataFrame, currency: str = HOME_CURRENCY) -> DataFrame:
    """Keep rows whose product and invoice currencies both equal ``currency`` exactly."""
    return df.filter((F.col("prod_currency") == currency) & (F.col("inv_currency") == currency))


def add_adjustment(df: DataFrame) -> DataFrame:
    """Pre-audit change of the invoice, and a flag for changed or unverifiable invoices."""
    same = (F.col("invoice_amount") == F.col("inv_amount"))
    return (df.withColumn("amount_adjustment", F.col("invoice_amount") - F.col("inv_amount"))
              .withColumn("had_pre_audit_adjustment",
                          F.when(F.coalesce(same, F.lit(False)), 0).otherwise(1).cast(T.IntegerType())))


def suspicious_expr(ratio: float = SUSPICIOUS_RATIO):
    """1 when settled is strictly below ``ratio`` of the invoice, both present; else 0."""
    return (F.when(F.col("settled_amount") < F.col("invoice_amount") * F.lit(ratio), 1)
             .otherwise(0).cast(T.IntegerType()))


def add_is_suspicious(df: DataFrame, ratio: float = SUSPICIOUS_RATIO) -> DataFrame:
    """The proxy fraud label."""
    return df.withColumn("is_suspicious", suspicious_expr(ratio))


def flag_missing(df: DataFrame, col: str = "icd_code", flag: str = "icd_code_missing") -> DataFrame:
    """0/1 flag of a missing value, taken before any fill."""
    return df.withColumn(flag, F.col(col).isNull().cast(T.IntegerType()))


def fill_defaults(df: DataFrame, defaults: dict = FILL_DEFAULTS) -> DataFrame:
    """Flag missing ICD codes, then fill missing descriptive fields with their defaults."""
    out = flag_missing(df) if "icd_code" in df.columns else df
    return out.fillna({k: v for k, v in defaults.items() if k in out.columns})


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows without a benefit code and the always-empty doctor column."""
    return df.filter(F.col("benefit_code").isNotNull()).drop("doctor")


def _observe(df: DataFrame, observations: dict | None, name: str) -> DataFrame:
    if observations is None:
        return df
    obs = Observation(name)
    observations[name] = obs
    return df.observe(obs, F.count(F.lit(1)).alias("rows"))


def convert_claims(raw: DataFrame, keep_text: bool = False) -> DataFrame:
    """Names dropped, ids hashed, names normalised, dates and amounts converted (29 columns)."""
    df = drop_identifiers(raw)
    df = pseudonymize(df)
    df = normalize_columns(df)
    df = parse_dates(df, keep_text=True)
    df = recover_excel_dates(df)
    df = backfill_service_date(df)
    df = parse_amounts(df, keep_text=keep_text)
    if not keep_text:
        df = df.drop(*[c + TEXT_SUFFIX for c in DATE_COLUMNS])
    return df


def clean_claims(raw: DataFrame, currency: str = HOME_CURRENCY,
                 observations: dict | None = None) -> DataFrame:
    """The cleaned, pseudonymised claims table of 32 typed columns.

    ``observations``, when given, receives one ``Observation`` per stage boundary
    ('input', 'deduplicated', 'currency', 'complete') holding that stage's row count; they are
    filled by whatever action runs the returned DataFrame, at no extra scan.
    """
    df = convert_claims(raw)
    df = _observe(df, observations, "input")
    df = drop_exact_duplicates(df)
    df = _observe(df, observations, "deduplicated")
    df = filter_currency(df, currency)
    df = _observe(df, observations, "currency")
    df = add_adjustment(df)
    df = add_is_suspicious(df)
    df = fill_defaults(df)
    df = drop_incomplete(df)
    df = df.select(*CLEAN_COLUMNS)
    return _observe(df, observations, "complete")


def cleaning_report(observations: dict) -> dict:
    """Rows removed by each filtering stage, from the observations of one run."""
    rows = {k: int(v.get.get("rows", 0)) for k, v in observations.items()}
    return {
        "input_rows": rows["input"],
        "removed_duplicates": rows["input"] - rows["deduplicated"],
        "removed_currency": rows["deduplicated"] - rows["currency"],
        "removed_no_benefit": rows["currency"] - rows["complete"],
        "output_rows": rows["complete"],
    }
