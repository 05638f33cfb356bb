"""Patient records that probably describe the same person.

Records that could match are brought side by side: all are sorted by several keys (the sound of
the name or of one of its words with the year of birth or the city, the e-mail address, the phone's
digits), and each is
compared with the next few that share the key. Comparing sorted neighbours keeps the work even,
however many records share one key.

A pair is judged on all fields. Each field that agrees speaks for one person and each that
differs against it, by the weights below; a field that one record lacks says nothing. Every
record of a group must match the record with the group's smallest ID, so that no chain of
likenesses joins different people.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.functions.ordering import with_position
from clinicflow.session import materialize
from clinicflow.sources.tables import Clinic

#: What a field adds to a pair's score if it agrees and if it differs.
WEIGHTS = {"name": (4.0, -6.0), "born": (2.0, -4.0), "email": (5.0, -2.0), "phone": (4.0, -0.5),
           "city": (1.0, -1.0), "gender": (0.3, -4.0), "blood": (0.7, -4.0), "contact": (1.5, -0.3)}
#: Added for names that are alike, but not equal.
ALIKE = 2.5
#: Pairs from this score on are one person.
SAME = 6.0
#: Sorted neighbours that a record is compared with.
NEIGHBOURS = 4


@F.pandas_udf(T.StringType())
def fold_text(s: pd.Series) -> pd.Series:
    """Case-folded letters and digits with accents removed and single spaces."""
    def fold(v):
        if v is None:
            return None
        decomposed = unicodedata.normalize("NFKD", v)
        kept = "".join(ch if ch.isalnum() else " " for ch in decomposed
                       if not unicodedata.combining(ch))
        out = " ".join(kept.casefold().split())
        return out or None
    return s.map(fold)


def comparable(patient: DataFrame) -> DataFrame:
    """Each record's fields in forms that survive differences in writing."""
    def digits(column: str) -> Column:
        only = F.regexp_replace(column, "[^0-9]", "")
        return F.when(F.length(only) >= 10, F.right(only, F.lit(10)))

    year = F.coalesce(F.year("registration_date"), F.lit(0))
    words = F.split(fold_text("patient_name"), " ")
    return materialize(patient.select(
        "patient_id", F.array_join(F.array_sort(words), " ").alias("name"),
        F.array_sort(F.transform(words, F.soundex)).alias("sounds"),
        (year - F.col("age")).alias("born"), fold_text("city").alias("city"),
        F.nullif(F.lower(F.trim("email")), F.lit("")).alias("email"), digits("phone").alias("phone"),
        digits("emergency_contact").alias("contact"), F.lower("gender").alias("gender"),
        F.upper("blood_group").alias("blood")))


def agreements(a: str, b: str) -> dict[str, Column]:
    """For each field whether the records ``a`` and ``b`` agree, NULL where one has no value."""
    same = {f: F.col(f"{a}.{f}") == F.col(f"{b}.{f}") for f in WEIGHTS}
    # Ages are whole years, so the year of birth may be off by one.
    return same | {"born": F.abs(F.col(f"{a}.born") - F.col(f"{b}.born")) <= 1}


def score(a: str, b: str) -> Column:
    """How strongly two records look like one person."""
    names = F.levenshtein(F.col(f"{a}.name"), F.col(f"{b}.name"))
    alike = (names <= 2) & (F.length(f"{a}.name") >= 8)
    out = F.lit(0.0)
    for field, same in agreements(a, b).items():
        yes, no = WEIGHTS[field]
        points = F.when(same, yes)
        if field == "name":
            points = points.when(alike, ALIKE)
        out = out + F.when(same.isNull(), 0.0).otherwise(points.otherwise(no))
    return out


def likely_pairs(records: DataFrame) -> DataFrame:
    """Pairs (``a``, ``b``) of IDs that stand close together under some key and score as one."""
    # A slip may change how one word of the name sounds, so each word is a key, too.
    sound = F.array_join("sounds", " ")
    words = F.transform(F.coalesce("sounds", F.array()), lambda word: F.concat(
        word, F.lit("|"), F.col("born"), F.lit("|"), "city"))
    keys = F.concat(F.array(F.concat(sound, F.lit("|"), "city"), F.concat(sound, F.lit("|"), "born"),
                            F.col("email"), F.col("phone")), words)
    listed = records.select(F.struct(*records.columns).alias("r"), F.explode(F.array_distinct(keys)).alias("key"))
    placed = materialize(with_position(
        listed.where("key is not null").select("*", "r.name", "r.born", "r.patient_id"),
        ["key", "name", "born", "patient_id"]).select("key", "position", "r"))
    before = placed.select("key", F.col("r").alias("b"), F.explode(F.sequence(
        F.col("position") + 1, F.col("position") + NEIGHBOURS)).alias("position"))
    return (placed.withColumnRenamed("r", "a").join(before, ["position", "key"])
            .where(score("a", "b") >= SAME)
            .select(F.col("a.patient_id").alias("a"), F.col("b.patient_id").alias("b")).distinct())


def smallest_reachable(pairs: DataFrame) -> DataFrame:
    """(``patient_id``, ``first``) for every ID in ``pairs``: the smallest ID linked with it,
    directly or through others. Each round lets every ID take over the least one next to it."""
    links = pairs.union(pairs.select("b", "a")).toDF("patient_id", "other")
    labels = materialize(links.groupBy("patient_id").agg(F.min("other").alias("least")).select(
        "patient_id", F.least("patient_id", "least").alias("first")))
    while True:
        near = (links.join(labels.withColumnRenamed("patient_id", "other"), "other")
                .groupBy("patient_id").agg(F.min("first").alias("least")))
        step = materialize(labels.join(near, "patient_id").select(
            "patient_id", F.least("first", "least").alias("first"), (F.col("least") < F.col("first"))
            .alias("moved")))
        labels = step.drop("moved")
        if step.where("moved").isEmpty():
            return labels


def duplicate_patient_candidates(c: Clinic) -> DataFrame:
    """Groups of two or more patient records that probably are one person: ``patient_id``,
    ``cluster_id`` (smallest ID of the group), ``cluster_size``, and for all but that record the
    ``score`` and the fields it agrees on with it (``matched_on``)."""
    records = comparable(c.patient)
    pairs = materialize(likely_pairs(records))
    found = None
    while found is None or not pairs.isEmpty():
        grouped = smallest_reachable(pairs).where("patient_id <> first")
        judged = materialize(
            grouped.join(records.select("patient_id", F.struct(*records.columns).alias("a")), "patient_id")
            .join(records.select(F.col("patient_id").alias("first"),
                                 F.struct(*records.columns).alias("b")), "first")
            .select("patient_id", F.col("first").alias("cluster_id"), score("a", "b").alias("score"),
                    F.array_compact(F.array(*[F.when(same, field) for field, same in
                                              agreements("a", "b").items()])).alias("matched_on")))
        good = judged.where(F.col("score") >= SAME)
        found = good if found is None else found.union(good)
        # The others may still belong to one another.
        rest = judged.where(F.col("score") < SAME).select("patient_id")
        pairs = materialize(pairs.join(rest.toDF("a"), "a", "left_semi")
                            .join(rest.toDF("b"), "b", "left_semi").select("a", "b"))
    sizes = found.groupBy("cluster_id").agg((F.count(F.lit(1)) + 1).alias("cluster_size"))
    kept = sizes.select(F.col("cluster_id").alias("patient_id"), "cluster_id",
                        F.lit(None).cast("double").alias("score"),
                        F.lit(None).cast("array<string>").alias("matched_on"))
    return found.union(kept).join(sizes, "cluster_id").select(
        "patient_id", "cluster_id", "cluster_size", "score", "matched_on")
