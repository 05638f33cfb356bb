"""Watching over treatments: courses of a medicine that overlap, and surges of a diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.text import clean_text, trim_text
from clinicflow.operators.changes import Change
from clinicflow.session import materialize
from clinicflow.sources.tables import Clinic

#: Medicine, how often a day, and for how many days; directions may follow.
COURSE = r"(?is)^(.*?\S) (OD|BD|TDS) for ([1-9][0-9]{0,2}) days"
#: Courses meet in periods of so many days. Most last about a week and lie in one or two.
PERIOD = 30

#: Weeks that a surge is measured against, and the fewest patients that make one.
BASELINE_WEEKS, FEWEST = 8, 3


def prescribed_items(c: Clinic) -> DataFrame:
    """Every non-blank item of every prescription whose appointment is stored, with its
    medicine and first and last day. These three are NULL where the item is no course."""
    items = (c.consultation.where(F.col("prescription").isNotNull())
             .select("consultation_id", "appointment_id", F.explode(F.split("prescription", ";")).alias("item"))
             .withColumn("item", trim_text("item")).where("item <> ''"))
    days = F.nullif(F.regexp_extract("item", COURSE, 3), F.lit("")).cast("int")
    return (items.withColumn("days", days)
            .join(c.appointment.select("appointment_id", "patient_id", "appointment_date"), "appointment_id")
            .select("consultation_id", "patient_id", "item",
                    F.when(F.col("days").isNotNull(), F.lower(F.regexp_extract("item", COURSE, 1)))
                    .alias("medicine"),
                    F.when(F.col("days").isNotNull(), F.col("appointment_date")).alias("first_day"),
                    F.date_add("appointment_date", F.col("days") - 1).alias("last_day")))


def overlapping_prescriptions(c: Clinic) -> Change:
    """Pairs of consultations that gave a patient the same medicine for the same days.

    The rejects are the items that could not be read as a course, which someone has to look at.
    A course is compared only with those that begin in the periods it runs through, so a patient
    with a long history does not have every course compared with every other.
    """
    items = materialize(prescribed_items(c))
    courses = (items.where("medicine is not null")
               .groupBy("patient_id", "medicine", "consultation_id", "first_day")
               .agg(F.max("last_day").alias("last_day")))
    period = lambda day: F.floor(F.unix_date(day) / PERIOD)
    running = courses.select(
        "patient_id", "medicine", F.col("consultation_id").alias("first_consultation_id"),
        F.col("first_day").alias("begun"), F.col("last_day").alias("until"),
        F.explode(F.sequence(period("first_day"), period("last_day"))).alias("period"))
    beginning = courses.select(
        "patient_id", "medicine", F.col("consultation_id").alias("second_consultation_id"), "first_day",
        "last_day", period("first_day").alias("period"))
    pairs = running.join(beginning, ["patient_id", "medicine", "period"]).where(
        "first_day <= until and (begun < first_day"
        " or begun = first_day and first_consultation_id < second_consultation_id)")
    return Change(
        pairs.select("patient_id", "medicine", "first_consultation_id", "second_consultation_id",
                     (F.datediff(F.least("until", "last_day"), "first_day") + 1).alias("overlap_days")),
        rejects=items.where("medicine is null").select("consultation_id", "patient_id", "item"))


OVERLAPPING_PRESCRIPTIONS_SQL = rf"""
WITH item AS (
  SELECT consultation_id, appointment_id, trim(unnest(string_split(prescription, ';'))) AS item
  FROM consultation),
course AS (
  SELECT a.patient_id, lower(regexp_extract(item, '{COURSE}', 1)) AS medicine, i.consultation_id,
         a.appointment_date AS d, max(CAST(regexp_extract(item, '{COURSE}', 3) AS INT)) AS n
  FROM item i JOIN appointment a USING (appointment_id)
  WHERE regexp_matches(item, '{COURSE}') GROUP BY ALL)
SELECT x.patient_id, x.medicine, x.consultation_id AS first_consultation_id,
       y.consultation_id AS second_consultation_id,
       CAST(least(x.d + x.n, y.d + y.n) - y.d AS INT) AS overlap_days
FROM course x JOIN course y ON x.patient_id = y.patient_id AND x.medicine = y.medicine
 AND (x.d, x.consultation_id) < (y.d, y.consultation_id) AND y.d < x.d + x.n
"""


def weekly_cases(c: Clinic) -> DataFrame:
    """Distinct patients with each diagnosis per city and week (``week``: Mondays, counted)."""
    found = (c.consultation.where("consultation_status = 'Completed'")
             .select("appointment_id", F.lower(clean_text("diagnosis")).alias("diagnosis"))
             .where("diagnosis is not null")
             .join(c.appointment.select("appointment_id", "patient_id", "appointment_date"), "appointment_id")
             .join(c.patient.select("patient_id", F.lower(clean_text("city")).alias("city"))
                   .where("city is not null"), "patient_id"))
    # 1970-01-01 was a Thursday, three days after a Monday.
    week = F.floor((F.unix_date("appointment_date") + 3) / 7).cast("int")
    return (found.select(week.alias("week"), "city", "diagnosis", "patient_id").distinct()
            .groupBy("week", "city", "diagnosis").agg(F.count(F.lit(1)).alias("cases")))


def diagnosis_surges(c: Clinic) -> DataFrame:
    """Weeks in which a city had far more patients with a diagnosis than in the eight before.

    Far more means three standard deviations above the mean. Both sides are multiplied until
    they are whole numbers, so that no rounding decides about a week that is just as high.
    """
    cases = materialize(weekly_cases(c))
    before = (Window.partitionBy("city", "diagnosis").orderBy("week")
              .rangeBetween(-BASELINE_WEEKS, -1))
    n = BASELINE_WEEKS
    above = n * F.col("cases") - F.col("total")
    return (cases.withColumn("total", F.coalesce(F.sum("cases").over(before), F.lit(0)))
            .withColumn("squares", F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0)))
            .where((F.col("cases") >= FEWEST) & (above > 0)
                   & (above * above > 9 * (n * F.col("squares") - F.col("total") * F.col("total")))
                   & (F.col("week") >= cases.agg(F.min("week")).scalar() + n))
            .select(F.date_from_unix_date(F.col("week") * 7 - 3).alias("week_start"), "city", "diagnosis",
                    "cases", (F.col("total") / n).alias("expected")))


DIAGNOSIS_SURGES_SQL = """
WITH cases AS (
  SELECT CAST(date_trunc('week', a.appointment_date) AS DATE) AS week_start, lower(trim(p.city)) AS city,
         lower(trim(c.diagnosis)) AS diagnosis, count(DISTINCT p.patient_id) AS cases
  FROM consultation c JOIN appointment a USING (appointment_id) JOIN patient p USING (patient_id)
  WHERE c.consultation_status = 'Completed' AND trim(c.diagnosis) <> '' AND trim(p.city) <> ''
  GROUP BY ALL),
compared AS (
  SELECT x.week_start, x.city, x.diagnosis, x.cases, coalesce(sum(y.cases), 0) AS total,
         coalesce(sum(y.cases * y.cases), 0) AS squares
  FROM cases x LEFT JOIN cases y ON x.city = y.city AND x.diagnosis = y.diagnosis
   AND y.week_start BETWEEN x.week_start - 56 AND x.week_start - 7
  GROUP BY ALL)
SELECT week_start, city, diagnosis, cases, total / 8 AS expected FROM compared
WHERE cases >= 3 AND 8 * cases > total AND (8 * cases - total) ** 2 > 9 * (8 * squares - total * total)
  AND week_start >= (SELECT min(week_start) + 56 FROM cases)
"""
