"""End-to-end jobs over the claim tables of one data folder.

Every function here takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet`` (claim_export, claim_events, fraud_flags, review_decisions,
model_versions, rule_settings) and returns a DataFrame; jobs that write outputs take the
output folder as an argument.
"""
