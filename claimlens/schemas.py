"""Column names, stage schemas and the fixed value lists the operators rely on."""

from __future__ import annotations

from pyspark.sql import types as T

# The thirty columns of the raw claim export, in file order.
RAW_COLUMNS = [
    "policy_code", "plan_name", "membership_no", "patient_name", "principal_member", "payee",
    "claim_date", "claim_type", "claim_sub_type", "payment_from", "provider_name", "service",
    "diagnosis_code", "diagnosis", "invoice_number", "claim_no", "invoice_amount",
    "settled_amount", "inv_amount", "payable_amount", "prod_currency", "inv_currency", "notes",
    "group_name", "icd_code", "benefit_code", "doctor", "status", "claim_audit_date",
    "service_date",
]

# Text values the export uses for "no value"; compared exactly, without trimming.
NULL_TOKENS = ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A"]

# Personal-name columns removed before anything else.
NAME_COLUMNS = ["patient_name", "principal_member"]

# Identifier columns and the names of their pseudonymised replacements.
ID_HASH_COLUMNS = {
    "membership_no": "hash_membership_no",
    "invoice_number": "hash_invoice_no",
    "claim_no": "hash_claim_no",
    "policy_code": "hash_policy_code",
}

DATE_COLUMNS = ["claim_date", "service_date", "claim_audit_date"]
AMOUNT_COLUMNS = ["invoice_amount", "settled_amount", "inv_amount", "payable_amount"]

HOME_CURRENCY = "KES"
SUSPICIOUS_RATIO = 0.80

# Defaults for descriptive fields that are missing after cleaning.
FILL_DEFAULTS = {
    "plan_name": "UNKNOWN",
    "icd_code": "UNKNOWN",
    "diagnosis": "UNKNOWN",
    "payee": "UNKNOWN",
    "group_name": "INDIVIDUAL",
    "notes": "",
    "diagnosis_code": "OTHERS",
}

# Hash written for a missing identifier.
UNKNOWN_HASH = "unknown"

# Catch-all ICD-10 codes treated as vague diagnoses.
VAGUE_ICD_CODES = ["Z51.9", "Z00.0", "Z76.9", "Z71.9", "Z53.9"]
# The narrower list used by the high-value rule.
HIGH_VALUE_VAGUE_CODES = ["Z51.9", "Z00.0", "Z76.9"]

# Columns of the cleaned claims table, in output order.
CLEAN_COLUMNS = [
    "hash_membership_no", "hash_invoice_no", "hash_claim_no", "hash_policy_code", "plan_name",
    "payee", "claim_date", "claim_type", "claim_sub_type", "payment_from", "provider_name",
    "service", "diagnosis_code", "diagnosis", "invoice_amount", "settled_amount", "inv_amount",
    "payable_amount", "prod_currency", "inv_currency", "notes", "group_name", "icd_code",
    "benefit_code", "status", "claim_audit_date", "service_date", "service_date_invalid",
    "amount_adjustment", "had_pre_audit_adjustment", "is_suspicious", "icd_code_missing",
]

_CLEAN_TYPES = {
    "claim_date": T.TimestampNTZType(),
    "claim_audit_date": T.TimestampNTZType(),
    "service_date": T.TimestampNTZType(),
    "invoice_amount": T.DoubleType(),
    "settled_amount": T.DoubleType(),
    "inv_amount": T.DoubleType(),
    "payable_amount": T.DoubleType(),
    "amount_adjustment": T.DoubleType(),
    "service_date_invalid": T.IntegerType(),
    "had_pre_audit_adjustment": T.IntegerType(),
    "is_suspicious": T.IntegerType(),
    "icd_code_missing": T.IntegerType(),
}

CLEAN_SCHEMA = T.StructType(
    [T.StructField(c, _CLEAN_TYPES.get(c, T.StringType()), True) for c in CLEAN_COLUMNS]
)

# Columns the feature job needs in its input.
REQUIRED_FEATURE_INPUTS = [
    "invoice_amount", "settled_amount", "claim_date", "service_date", "icd_code",
    "provider_name", "hash_claim_no", "hash_membership_no", "benefit_code",
]

# The model's features, in the order the model consumes them.
FULL_FEATURES = [
    "invoice_inflation_ratio", "claim_lag_days", "icd_is_vague", "provider_avg_inflation",
    "provider_claim_count", "member_claim_count", "amount_vs_benchmark",
    "had_pre_audit_adjustment", "icd_code_missing",
]
# The conservative set leaves out the two features closest to the label's own formula.
CONSERVATIVE_FEATURES = [
    f for f in FULL_FEATURES if f not in ("invoice_inflation_ratio", "had_pre_audit_adjustment")
]
# How many claims the member filed in the 90 days up to the claim: an optional tenth feature.
CLAIMS_90D = "claims_90d"
FEATURE_SETS = {"full": FULL_FEATURES, "conservative": CONSERVATIVE_FEATURES,
                "with_frequency": [*FULL_FEATURES, CLAIMS_90D]}
LABEL = "proxy_fraud_label"

FEATURE_TYPES = {
    "invoice_inflation_ratio": T.DoubleType(),
    "claim_lag_days": T.DoubleType(),
    "icd_is_vague": T.IntegerType(),
    "provider_avg_inflation": T.DoubleType(),
    "provider_claim_count": T.LongType(),
    "member_claim_count": T.LongType(),
    "amount_vs_benchmark": T.DoubleType(),
    "had_pre_audit_adjustment": T.IntegerType(),
    "icd_code_missing": T.IntegerType(),
    LABEL: T.IntegerType(),
}

# The table that feature engineering writes: cleaned columns, then the features and the label.
FEATURE_TABLE_SCHEMA = T.StructType(CLEAN_SCHEMA.fields + [
    T.StructField(c, t, True) for c, t in FEATURE_TYPES.items() if c not in CLEAN_COLUMNS])

# Bucket edges and labels for the label-rate report (right-closed, lowest edge included).
LAG_BUCKETS = [(0.0, 7.0, "0-7d"), (7.0, 30.0, "8-30d"), (30.0, 90.0, "31-90d"),
               (90.0, 180.0, "91-180d"), (180.0, 1e9, ">180d")]
INFLATION_BUCKETS = [(0.0, 1.0, "=1"), (1.0, 1.5, "1-1.5x"), (1.5, 3.0, "1.5-3x"),
                     (3.0, 10.0, ">3x")]

# The five audit rules, in evaluation order: (name, description).
RULES = [
    ("Claim lag exceeds 90 days", "Claim was filed more than 90 days after the service date"),
    ("Invoice inflation above 3x", "Claimed amount is more than three times the approved amount"),
    ("Vague ICD code used", "Diagnosis uses a catch-all ICD code"),
    ("Claim filed after audit date", "Claim date falls after the audit date"),
    ("High-value claim with vague diagnosis",
     "Claimed amount above 20,000 with a vague diagnosis code"),
]

REVIEW_DECISIONS = ["APPROVE", "REJECT", "ESCALATE"]

REASON_TYPE = T.ArrayType(
    T.StructType([T.StructField("name", T.StringType()), T.StructField("description", T.StringType())])
)

FLAG_COLUMNS = [
    "claim_id", "is_rule_flagged", "rule_flag_reasons", "anomaly_score", "is_ml_anomaly",
    "overall_risk_level", "created_at", "updated_at",
]

FLAG_SCHEMA = T.StructType([
    T.StructField("claim_id", T.LongType()),
    T.StructField("is_rule_flagged", T.BooleanType()),
    T.StructField("rule_flag_reasons", REASON_TYPE),
    T.StructField("anomaly_score", T.DoubleType()),
    T.StructField("is_ml_anomaly", T.BooleanType()),
    T.StructField("overall_risk_level", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("updated_at", T.TimestampNTZType()),
])

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("claim_id", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("updated_at", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("claimed_amount", T.DoubleType()),
    T.StructField("approved_amount", T.DoubleType()),
    T.StructField("date_from", T.DateType()),
    T.StructField("date_to", T.DateType()),
    T.StructField("date_claimed", T.DateType()),
    T.StructField("claim_audit_date", T.DateType()),
    T.StructField("icd_code", T.StringType()),
    T.StructField("icd_code_1", T.StringType()),
    T.StructField("provider_name", T.StringType()),
    T.StructField("member_no", T.StringType()),
    T.StructField("benefit_code", T.StringType()),
])
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

MODEL_VERSION_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("model_file_path", T.StringType()),
    T.StructField("scaler_file_path", T.StringType()),
    T.StructField("precision_score", T.DoubleType()),
    T.StructField("recall_score", T.DoubleType()),
    T.StructField("f1_score", T.DoubleType()),
    T.StructField("training_date", T.TimestampNTZType()),
    T.StructField("is_active", T.BooleanType()),
])
