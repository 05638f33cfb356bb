"""Table dumps and exports: CSV, JSON Lines, pipe text and fixed-width reports.

Executors write part files into a new folder; nothing is collected to the driver
except the handful of column widths a fixed-width report needs. Ordered text
outputs are range-partitioned on their line number and sorted inside each
partition, so part files concatenated in name order give the lines in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.ordering import with_position
from clinicflow.schemas import KEYS

RULE_WIDTH = 120
EMPTY_TEXT = "No records found."


def scan_table(df: DataFrame, name: str) -> DataFrame:
    """Every row with all its columns, plus ``position``: the rank by key as text."""
    return with_position(df, [KEYS[name]]).select("position", *df.columns)


def export_text(c: Column, dtype: T.DataType) -> Column:
    """A value as export text (NULL stays NULL): fixed date and timestamp patterns,
    decimals as plain digits with two places, everything else as its string."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, T.DecimalType):
        return F.round(c, 2).cast(T.DecimalType(38, 2)).cast("string")
    return c.cast("string")


def format_for_export(df: DataFrame, keep_nulls: bool = False) -> DataFrame:
    """Every value as export text; NULL becomes '' unless ``keep_nulls``."""
    cols = []
    for f in df.schema.fields:
        v = export_text(F.col(f.name), f.dataType)
        cols.append((v if keep_nulls else F.coalesce(v, F.lit(""))).alias(f.name))
    return df.select(*cols)


# ------------------------------------------------------------------ ordered text files
def write_lines(lines: DataFrame, path: str) -> None:
    """Write (line_no, line) rows as a text file whose part files keep line order."""
    (lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
     .select("line").write.text(path))


def pipe_text_lines(df: DataFrame, order: list[str], columns: list[str] | None = None
                    ) -> DataFrame:
    """Upper-case header, a rule of '=', then one line per row (values joined by ' | ',
    NULL as ''), in ``order``. ``columns`` are the written columns (default all). An
    empty table gives the single 'No records found.'."""
    spark = df.sparkSession
    columns = columns or df.columns
    if df.isEmpty():
        return spark.createDataFrame([(1, EMPTY_TEXT)], "line_no long, line string")
    keys = df.select(*order, *columns)
    body = with_position(
        keys.select(*order, F.concat_ws(" | ", *[F.coalesce(v, F.lit(""))
                                                 for v in _text_columns(df, columns)])
                    .alias("line")),
        order, "line_no").select((F.col("line_no") + 2).alias("line_no"), "line")
    head = spark.createDataFrame(
        [(1, " | ".join(c.upper() for c in columns)), (2, "=" * RULE_WIDTH)],
        "line_no long, line string")
    return head.unionByName(body)


def _text_columns(df: DataFrame, columns: list[str]) -> list[Column]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return [export_text(F.col(c), types[c]) for c in columns]


def _report_value(c: Column, dtype: T.DataType) -> Column:
    """Report cell text: NULL '', a whole decimal without decimals, another with two."""
    if isinstance(dtype, T.DecimalType):
        whole = c == F.floor(c)
        v = F.when(whole, F.floor(c).cast("decimal(38,0)").cast("string")).otherwise(
            F.round(c, 2).cast(T.DecimalType(38, 2)).cast("string"))
    else:
        v = export_text(c, dtype)
    return F.coalesce(v, F.lit(""))


def fixed_width_lines(report: DataFrame, title: str, headers: list[str],
                      order: str = "position") -> DataFrame:
    """A titled fixed-width table: each column is 3 wider than its longest header or value;
    rules are as wide as the table (or the title + 4); a record-count footer ends it."""
    spark = report.sparkSession
    cols = [c for c in report.columns if c != order]
    cells = report.select(order, *[_report_value(F.col(f.name), f.dataType).alias(f.name)
                                   for f in report.schema.fields if f.name != order])
    stats = cells.agg(F.count(F.lit(1)).alias("__n"),
                      *[F.max(F.length(c)).alias(c) for c in cols]).first()
    n = stats["__n"]
    widths = [3 + max(len(h), stats[c] or 0) for c, h in zip(cols, headers)]
    total = max(sum(widths), len(title) + 4)
    rule = "=" * total
    head = [title, rule]
    if n == 0:
        head += [EMPTY_TEXT, rule, "Total Records: 0"]
        return spark.createDataFrame(list(enumerate(head, 1)), "line_no long, line string")
    head += ["".join(h.ljust(w) for h, w in zip(headers, widths)), rule]
    line = F.concat(*[F.rpad(F.col(c), w, " ") for c, w in zip(cols, widths)])
    body = (with_position(cells.select(order, line.alias("line")), [order], "__r")
            .select((F.col("__r") + len(head)).alias("line_no"), "line"))
    tail = [(len(head) + n + 1, rule), (len(head) + n + 2, f"Total Records: {n}")]
    return (spark.createDataFrame(list(enumerate(head, 1)), "line_no long, line string")
            .unionByName(body)
            .unionByName(spark.createDataFrame(tail, "line_no long, line string")))


# ------------------------------------------------------------------ table exports
def export_table(df: DataFrame, target: str, order: list[str],
                 columns: list[str] | None = None, lower: bool = True) -> DataFrame:
    """Write ``df`` to the new folder ``target`` as CSV, JSON Lines or pipe text, chosen by
    the lower-cased extension of ``target``; return the written files read back, every
    column as text with '' for NULL. ``columns`` are the written columns (default all,
    named in lower case unless ``lower`` is False); ``order`` orders pipe text."""
    ext = target.rsplit(".", 1)[-1].lower() if "." in target.rsplit("/", 1)[-1] else ""
    spark = df.sparkSession
    columns = columns or df.columns
    if lower:
        df = df.toDF(*[c.lower() for c in df.columns])
        order = [o.lower() for o in order]
        columns = [c.lower() for c in columns]
    names = columns
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in names])
    if ext == "csv":
        # The CSV writer trims values unless told otherwise; exports keep them as stored.
        (format_for_export(df.select(*names)).write.option("header", True).option("quote", '"')
         .option("escape", '"').option("emptyValue", "").option("nullValue", "")
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
         .csv(target))
        back = (spark.read.schema(text_schema).option("header", True).option("escape", '"')
                .option("multiLine", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(target))
    elif ext == "json":
        (format_for_export(df.select(*names), keep_nulls=True).write
         .option("ignoreNullFields", False).json(target))
        back = spark.read.schema(text_schema).json(target)
    elif ext == "txt":
        write_lines(pipe_text_lines(df, order, names), target)
        back = read_pipe_text(spark, target, names)
    else:
        raise ValueError(f"unsupported export type: {target}")
    return back.fillna("")


#: Name, title and column labels of the clinic's reports.
REPORTS = {
    "doctor_appointment_count": ("DOCTOR-WISE APPOINTMENT COUNT", [
        "Doctor ID", "Doctor Name", "Specialization", "Total Appointments"]),
    "city_patient_count": ("CITY-WISE PATIENT COUNT", ["City", "Total Patients"]),
    "doctor_revenue": ("DOCTOR-WISE REVENUE REPORT", [
        "Doctor ID", "Doctor Name", "Specialization", "Bill Count", "Revenue"]),
    "daily_summary": ("DAILY APPOINTMENT SUMMARY", ["Date", "Status", "Total"]),
    "weekly_timetable": ("DOCTOR AVAILABILITY WEEKLY REPORT", [
        "Day", "Session", "Room", "Start", "End", "Doctor ID", "Doctor Name", "Specialization",
        "Max", "Status"]),
}
#: The timetable's report leaves out two columns of its query.
TIMETABLE_COLUMNS = ["position", "day_name", "session_type", "room_no", "start_time", "end_time",
                     "doctor_id", "doctor_name", "specialization", "max_patients", "status"]


def _plain_value(c: Column, dtype: T.DataType) -> Column:
    """A value as text: NULL '', decimals without trailing zeros."""
    text = export_text(c, dtype)
    if isinstance(dtype, T.DecimalType):
        text = F.regexp_replace(text, r"\.?0+$", "") if dtype.scale else text
    return F.coalesce(text, F.lit(""))


def csv_report_lines(report: DataFrame, labels: list[str]) -> DataFrame:
    """The labels, then one line per row; values with a comma, quote or line break are quoted."""
    def quoted(v: Column) -> Column:
        return F.when(v.rlike('[,"\r\n]'), F.concat(
            F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(v)

    cells = [quoted(_plain_value(F.col(f.name), f.dataType))
             for f in report.schema if f.name != "position"]
    head = report.sparkSession.createDataFrame([(1, ",".join(labels))], "line_no long, line string")
    return head.unionByName(report.select((F.col("position") + 1).alias("line_no"),
                                          F.concat_ws(",", *cells).alias("line")))


def json_report_lines(report: DataFrame, labels: list[str]) -> DataFrame:
    """One JSON object per row with the labels as keys; numbers are unquoted."""
    parts = []
    for f, label in zip([f for f in report.schema if f.name != "position"], labels, strict=True):
        value = _plain_value(F.col(f.name), f.dataType)
        text = F.to_json(F.array(value))
        text = F.substring(text, F.lit(2), F.length(text) - 2)  # without the array's brackets
        if isinstance(f.dataType, T.NumericType):
            text = F.when(F.col(f.name).isNull(), text).otherwise(value)
        parts.append(F.concat(F.lit(f'"{label}":'), text))
    return report.select(F.col("position").alias("line_no"),
                         F.concat(F.lit("{"), F.concat_ws(",", *parts), F.lit("}")).alias("line"))


def export_reports(reports: dict[str, DataFrame], target: str) -> DataFrame:
    """Write each report (by its name in ``REPORTS``) as fixed-width text, CSV and JSON Lines to
    ``target``/<name>.<format>; return all lines: report, format, line_no, line."""
    out = None
    for name, report in reports.items():
        title, labels = REPORTS[name]
        for kind, lines in (("txt", fixed_width_lines(report, title, labels)),
                            ("csv", csv_report_lines(report, labels)),
                            ("json", json_report_lines(report, labels))):
            write_lines(lines, f"{target}/{name}.{kind}")
            lines = lines.select(F.lit(name).alias("report"), F.lit(kind).alias("format"),
                                 F.col("line_no").cast("long").alias("line_no"), "line")
            out = lines if out is None else out.unionByName(lines)
    return out


def read_pipe_text(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Rows of a pipe-text file (header and rule lines skipped)."""
    lines = spark.read.text(path)
    header = " | ".join(c.upper() for c in names)
    rows = lines.where(~F.col("value").isin(header, "=" * RULE_WIDTH, EMPTY_TEXT))
    parts = F.split(F.col("value"), r" \| ", -1)
    return rows.select(*[F.get(parts, i).alias(c) for i, c in enumerate(names)])


def text_output(spark: SparkSession, lines: DataFrame, path: str) -> DataFrame:
    """Write ordered lines to ``path`` and return them as written (line_no, line)."""
    write_lines(lines, path)
    return lines


SCAN_TABLE_SQL = """
SELECT row_number() OVER (ORDER BY appointment_id) AS position, * FROM appointment
"""

FORMAT_FOR_EXPORT_SQL = """
SELECT bill_id, appointment_id, coalesce(strftime(bill_date, '%Y-%m-%d %H:%M:%S'), '') AS bill_date,
       CAST(consultation_fee AS VARCHAR) AS consultation_fee,
       CAST(medicine_charges AS VARCHAR) AS medicine_charges,
       CAST(test_charges AS VARCHAR) AS test_charges, CAST(gross_amount AS VARCHAR) AS gross_amount,
       CAST(discount AS VARCHAR) AS discount, CAST(final_amount AS VARCHAR) AS final_amount,
       payment_status, coalesce(payment_method, '') AS payment_method,
       coalesce(strftime(payment_date, '%Y-%m-%d %H:%M:%S'), '') AS payment_date
FROM billing
"""
