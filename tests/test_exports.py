"""Exports read back exactly what was written; text files keep their line order."""

from __future__ import annotations

import glob
import os

import pytest

from clinicflow.operators import exports
from clinicflow.session import new_run_dir
from clinicflow.sources.tables import read_table
from tests.compare import rows_of


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.mark.parametrize("fmt", ["csv", "json", "txt"])
@pytest.mark.parametrize("table,key", [("patient", "patient_id"), ("doctor", "doctor_id")])
def test_export_round_trip(spark, folder, fmt, table, key):
    df = read_table(spark, folder, table)
    target = f"{new_run_dir(spark, 'test-export')}/{table}.{fmt.upper()}"
    back = exports.export_table(df, target, [key])
    assert back.columns == [c.lower() for c in df.columns]
    assert rows_of(back.toPandas()) == rows_of(exports.format_for_export(df).toPandas())


def _text(path):
    lines = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines.extend(fh.read().splitlines())
    return lines


def test_pipe_text_file_is_in_order(spark, folder):
    df = read_table(spark, folder, "patient")
    path = f"{new_run_dir(spark, 'test-pipe')}/patients.txt"
    lines = exports.pipe_text_lines(df, ["patient_id"])
    exports.write_lines(lines, path)
    written = _text(path)
    assert written[1] == "=" * 120
    ids = [w.split(" | ", 1)[0] for w in written[2:]]
    assert ids == sorted(ids) and len(ids) == df.count()
    assert [r.line for r in lines.orderBy("line_no").collect()] == written


def test_empty_table_says_so(spark, folder):
    df = read_table(spark, folder, "patient").limit(0)
    assert [r.line for r in exports.pipe_text_lines(df, ["patient_id"]).collect()] == [
        "No records found."]


def test_fixed_width_layout(spark):
    report = spark.createDataFrame(
        [(1, "D1", "Dr. A", 2, "2000.00"), (2, "D2", None, 0, "1150.50")],
        "position long, doctor_id string, doctor_name string, bill_count long, "
        "revenue string").selectExpr("position", "doctor_id", "doctor_name", "bill_count",
                                     "CAST(revenue AS DECIMAL(20,2)) AS revenue")
    lines = [r.line for r in exports.fixed_width_lines(
        report, "T", ["Doctor ID", "Doctor Name", "Bill Count", "Revenue"])
        .orderBy("line_no").collect()]
    widths = [12, 14, 13, 10]
    assert lines[0] == "T" and lines[1] == "=" * sum(widths)
    assert lines[2] == "Doctor ID   Doctor Name   Bill Count   Revenue   "
    assert lines[4] == "D1          Dr. A         2            2000      "
    assert lines[5] == "D2                        0            1150.50   "
    assert lines[-1] == "Total Records: 2"


def test_reports_in_all_three_formats(spark):
    from decimal import Decimal

    rows = [(1, "D001", "Dr. Ann, \"A\"", None, 3, Decimal("1150.50")),
            (2, "D002", "Dr. Zoë", "Skin", 0, Decimal("2000.00"))]
    report = spark.createDataFrame(rows, "position long, doctor_id string, doctor_name string, "
                                         "specialization string, bills long, revenue decimal(12,2)")
    target = f"{new_run_dir(spark, 'test-report')}/all"
    lines = {(r.format, r.line_no): r.line
             for r in exports.export_reports({"doctor_revenue": report}, target).collect()}
    assert lines["csv", 1] == "Doctor ID,Doctor Name,Specialization,Bill Count,Revenue"
    assert lines["csv", 2] == 'D001,"Dr. Ann, ""A""",,3,1150.5'
    assert lines["json", 1] == ('{"Doctor ID":"D001","Doctor Name":"Dr. Ann, \\"A\\"",'
                                '"Specialization":"","Bill Count":3,"Revenue":1150.5}')
    assert lines["json", 2].endswith('"Specialization":"Skin","Bill Count":0,"Revenue":2000}')
    assert lines["txt", 1] == "DOCTOR-WISE REVENUE REPORT" and lines["txt", 8] == "Total Records: 2"
    assert spark.read.text(f"{target}/doctor_revenue.csv").count() == 3
