"""Cleaning and privacy operators on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from claimlens.functions.columns import excel_serial_to_timestamp, parse_amount, parse_day_first, short_sha256
from claimlens.operators import cleaning as C
from claimlens.schemas import CLEAN_COLUMNS, RAW_COLUMNS
from claimlens.sources.claims import load_raw_claims


def raw_row(**values):
    row = {c: None for c in RAW_COLUMNS}
    row.update({"prod_currency": "KES", "inv_currency": "KES", "benefit_code": "OUTP",
                "invoice_amount": "1000", "settled_amount": "1000", "inv_amount": "1000",
                "claim_date": "10/01/2025", "service_date": "08/01/2025"})
    row.update(values)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_COLUMNS))


def test_short_hash_examples(spark):
    df = spark.createDataFrame([("M001",), ("007",), (None,), ("MB01-000001 ",)], "v string")
    got = [r[0] for r in df.select(short_sha256(F.col("v"))).collect()]
    assert got[:3] == ["7591493c4f2a", "629f4cf9337b", "unknown"]
    # A trailing blank is part of the id, so it hashes differently from the trimmed id.
    trimmed = spark.createDataFrame([("MB01-000001",)], "v string").select(short_sha256(F.col("v"))).first()[0]
    assert got[3] != trimmed


def test_day_first_dates(spark):
    texts = ["03/04/2025", "03/04/2025 14:30", "2025-04-03", "03-04-2025", "29/02/2022", "31/04/2023",
             "00/00/0000", "45870", "3/4/2025", None, "29/02/2024"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_day_first(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2025, 4, 3)
    assert got[1] == dt.datetime(2025, 4, 3, 14, 30)
    assert got[2] == dt.datetime(2025, 4, 3)
    assert got[3] == dt.datetime(2025, 4, 3)
    assert got[4:10] == [None] * 6
    assert got[10] == dt.datetime(2024, 2, 29)


def test_excel_serials(spark):
    df = spark.createDataFrame([("45870.5",), ("45870",), ("0",), ("2958466",), ("4587O",), ("1.25",)], "t string")
    got = [r[0] for r in df.select(excel_serial_to_timestamp(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2025, 8, 1, 12, 0)
    assert got[1] == dt.datetime(2025, 8, 1)
    assert got[2] is None and got[3] is None and got[4] is None
    assert got[5] == dt.datetime(1899, 12, 31, 6, 0)


def test_amount_texts(spark):
    texts = ["KES 1,250.50", " 3300 ", "abc", "0.00.0", "-", "17100.00", "-12.5", "+4", "#VALUE!", " ", None, "KES1,000"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_amount(F.col("t"))).collect()]
    assert got == [1250.5, 3300.0, None, None, None, 17100.0, -12.5, 4.0, None, None, None, 1000.0]


def test_null_tokens_exact(spark):
    rows = [raw_row(notes=t) for t in ["", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "<NA>", "#N/A",
                                       " ", " NA", "na", "text"]]
    got = [r["notes"] for r in load_raw_claims(raw_frame(spark, rows)).collect()]
    assert got[:11] == [None] * 11
    assert got[11:] == [" ", " NA", "na", "text"]


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("x",)], "policy_code string")
    with pytest.raises(ValueError):
        load_raw_claims(df)


def test_normalize_names(spark):
    df = spark.createDataFrame([(1,)], "` Claim Sub Type ` int")
    assert C.normalize_columns(df).columns == ["claim_sub_type"]


def test_drop_identifiers_tolerates_absent_columns(spark):
    df = spark.createDataFrame([(1, "a")], "x int, patient_name string")
    assert C.drop_identifiers(df).columns == ["x"]


def test_clean_claims_end_to_end(spark):
    # Patient names, invoice and claim numbers below are made up for the test.
    rows = [
        raw_row(patient_name="Ann", invoice_number="I1", claim_no="C1"),
        raw_row(patient_name="Bea", invoice_number="I1", claim_no="C1"),   # same line, other patient name
        raw_row(invoice_number="I2", service_date="29-02-2022", claim_date="05/03/2022"),
        raw_row(invoice_number="I3", invoice_amount=None, inv_amount=None, settled_amount="10"),
        raw_row(invoice_number="I4", invoice_amount="1000", settled_amount="800"),
        raw_row(invoice_number="I5", invoice_amount="1000", settled_amount="500", icd_code=None),
        raw_row(invoice_number="I6", prod_currency="kes"),
        raw_row(invoice_number="I7", inv_currency=None),
        raw_row(invoice_number="I8", benefit_code=None),
        raw_row(invoice_number="I9", claim_audit_date="45870.5"),
    ]
    obs = {}
    out = C.clean_claims(load_raw_claims(raw_frame(spark, rows)), observations=obs)
    got = {r["hash_invoice_no"]: r for r in out.collect()}
    assert out.columns == CLEAN_COLUMNS
    assert len(got) == 6
    report = C.cleaning_report(obs)
    assert report == {"input_rows": 10, "removed_duplicates": 1, "removed_currency": 2,
                      "removed_no_benefit": 1, "output_rows": 6}
    h = {k: spark.createDataFrame([(k,)], "v string").select(short_sha256(F.col("v"))).first()[0]
         for k in ["I2", "I3", "I4", "I5", "I9"]}
    assert got[h["I2"]]["service_date_invalid"] == 1
    assert got[h["I2"]]["service_date"] == dt.datetime(2022, 3, 5)
    assert got[h["I3"]]["had_pre_audit_adjustment"] == 1 and got[h["I3"]]["is_suspicious"] == 0
    assert got[h["I4"]]["is_suspicious"] == 0
    assert got[h["I5"]]["is_suspicious"] == 1
    assert got[h["I5"]]["icd_code_missing"] == 1 and got[h["I5"]]["icd_code"] == "UNKNOWN"
    assert got[h["I9"]]["claim_audit_date"] == dt.datetime(2025, 8, 1, 12, 0)
    one = got[h["I4"]]
    assert one["group_name"] == "INDIVIDUAL" and one["notes"] == "" and one["diagnosis_code"] == "OTHERS"
    assert one["hash_membership_no"] == "unknown"


def test_backfill_with_plausible_years(spark):
    df = spark.createDataFrame([(dt.datetime(2202, 1, 1), dt.datetime(2022, 1, 5)),
                                (dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 5)),
                                (None, dt.datetime(2022, 1, 5))],
                               "service_date timestamp_ntz, claim_date timestamp_ntz")
    default = [(r["service_date_invalid"], r["service_date"].year) for r in C.backfill_service_date(df).collect()]
    assert default == [(0, 2202), (0, 2022), (1, 2022)]
    bounded = [(r["service_date_invalid"], r["service_date"]) for r in
               C.backfill_service_date(df, min_year=2000, max_year=2030).collect()]
    assert bounded == [(1, dt.datetime(2022, 1, 5)), (0, dt.datetime(2022, 1, 1)), (1, dt.datetime(2022, 1, 5))]


def test_dates_are_cut_by_position(spark):
    """Pattern matches only check the layout; the parts of a date need no further ones."""
    from pyspark.sql import functions as F

    from claimlens.functions.columns import parse_amount, parse_day_first

    texts = ["05/11/2021", "05/11/2021 23:59", "2021-11-05", "05-11-2021", "29/02/2021", "05/11/2021 24:00", "5/11/2021",
             "05/11/2021\n", " 05/11/2021", "", None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    parsed = df.select("i", parse_day_first(F.col("t")).alias("d"))
    assert "regexp_extract" not in parsed._jdf.queryExecution().analyzed().toString()
    found = [str(r["d"]) if r["d"] else None for r in parsed.orderBy("i").collect()]
    day = "2021-11-05 00:00:00"
    assert found == [day, "2021-11-05 23:59:00", day, day] + [None] * 7
    amounts = spark.createDataFrame([("\t KES 1,200.50\r\n",), ("1 2",)], "t string").select(parse_amount(F.col("t")))
    assert [r[0] for r in amounts.collect()] == [1200.5, None]


def test_cleaning_runs_as_compiled_code(spark, scratch, capsys):
    """The JVM only compiles methods of up to 8,000 bytes; larger ones are interpreted for every claim line."""
    raw_frame(spark, [raw_row()]).write.parquet(f"{scratch}/export")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        C.clean_claims(load_raw_claims(spark, f"{scratch}/export")).explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000


def test_blanks_around_amounts_and_incomplete_dates(spark):
    amounts = spark.createDataFrame([("\t1,250.5 KES\r\n",), ("\xa012",), ("1 2",), ("12d",), ("\x1f12",), ("-" + "9" * 400,)], "v string")
    assert [r[0] for r in amounts.select(parse_amount(F.col("v"))).collect()] == [1250.5] + [None] * 5
    dates = spark.createDataFrame([("01-02-2020 10:00",), ("01/02-2020",), ("01/02/2020 24:00",), ("2020-02-30",)], "v string")
    assert [r[0] for r in dates.select(parse_day_first(F.col("v"))).collect()] == [None] * 4
