"""Data-quality checks of the clinic tables: constraints, unique keys, orphans, contacts.

Every check is one pass (or one aggregation) per table; results are long tables of
(table, row, rule) so they can be unioned into a single violations table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.text import valid_email, valid_phone
from clinicflow.schemas import (CLINIC_TABLES, FOREIGN_KEYS, KEYS, LENGTHS, RANGES, REQUIRED,
                                UNIQUE_KEYS, VALUE_LISTS)
from clinicflow.sources.tables import Clinic


def _rules(table: str) -> list[tuple[str, Column]]:
    """(rule name, broken) for every NOT NULL, length, range and value-list rule."""
    out = [(f"{c}_null", F.col(c).isNull()) for c in REQUIRED[table]]
    out += [(f"{c}_length", F.length(c) > n) for c, n in LENGTHS[table].items()]
    for c, (lo, hi, inclusive) in RANGES[table].items():
        bad = (F.col(c) < lo) if inclusive else (F.col(c) <= lo)
        if hi is not None:
            bad = bad | (F.col(c) > hi)
        out.append((f"{c}_range", bad))
    out += [(f"{c}_value", ~F.col(c).isin(*vals)) for c, vals in VALUE_LISTS[table].items()]
    return out


def check_table_constraints(c: Clinic) -> DataFrame:
    """Every row that breaks a NOT NULL, length, range or value-list rule; a NULL value
    passes every rule but 'null'."""
    parts = []
    for t in CLINIC_TABLES:
        broken = F.array_compact(F.array(*[
            F.when(F.coalesce(bad, F.lit(False)), F.lit(name)) for name, bad in _rules(t)]))
        parts.append(c.table(t).select(
            F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("row_id"),
            F.explode(broken).alias("rule")))
    return _union(parts)


def check_unique_keys(c: Clinic) -> DataFrame:
    """Rows sharing a primary or unique key value with another row of the same table.
    Values compare exactly; a key with a NULL part never clashes.

    One pass per table: each row contributes one (key name, key value) pair per key, so
    all of a table's keys are counted by a single aggregation and joined back once.
    """
    parts = []
    for t in CLINIC_TABLES:
        keys = [[KEYS[t]]] + UNIQUE_KEYS[t]
        pairs = F.array_compact(F.array(*[
            F.when(_present(cols), F.struct(F.lit("+".join(cols)).alias("key_name"),
                                            F.to_json(F.struct(*cols)).alias("key_value")))
            for cols in keys]))
        rows = c.table(t).select(F.col(KEYS[t]).alias("row_id"), F.inline(pairs))
        dup = (rows.groupBy("key_name", "key_value").agg(F.count(F.lit(1)).alias("occurrences"))
               .where(F.col("occurrences") > 1))
        parts.append(rows.join(dup, ["key_name", "key_value"]).select(
            F.lit(t).alias("table_name"), "key_name", "row_id", "occurrences"))
    return _union(parts)


def _present(cols: list[str]) -> Column:
    out = F.lit(True)
    for col in cols:
        out = out & F.col(col).isNotNull()
    return out


def find_orphans(c: Clinic) -> DataFrame:
    """Child rows whose non-NULL foreign key value has no parent row (exact text)."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        parents = c.table(parent).select(F.col(pcol).alias(col)).distinct()
        parts.append(c.table(child).where(F.col(col).isNotNull())
                     .join(parents, col, "left_anti")
                     .select(F.lit(child).alias("table_name"),
                             F.col(KEYS[child]).alias("row_id"),
                             F.lit(col).alias("fk_column"), F.col(col).alias("missing_value")))
    return _union(parts)


def validate_contacts(c: Clinic) -> DataFrame:
    """Stored phones and e-mails of patients and doctors that fail the contact patterns;
    a patient's emergency contact may be NULL."""
    parts = []
    for t in ("patient", "doctor"):
        df = c.table(t)
        checks = [("phone", ~valid_phone("phone")), ("email", ~valid_email("email"))]
        if t == "patient":
            checks.append(("emergency_contact", F.col("emergency_contact").isNotNull()
                           & ~valid_phone("emergency_contact")))
        for col, bad in checks:
            parts.append(df.where(bad).select(
                F.lit(t).alias("table_name"), F.col(KEYS[t]).alias("row_id"),
                F.lit(col).alias("column_name"), F.col(col).alias("value")))
    return _union(parts)


def violations(c: Clinic) -> DataFrame:
    """All constraint, unique-key and foreign-key findings as (table_name, row_id, rule)."""
    cons = check_table_constraints(c)
    uniq = check_unique_keys(c).select("table_name", "row_id",
                                       F.concat("key_name", F.lit("_unique")).alias("rule"))
    orph = find_orphans(c).select("table_name", "row_id",
                                  F.concat("fk_column", F.lit("_fk")).alias("rule"))
    return cons.unionByName(uniq).unionByName(orph).distinct()


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _sql_union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


FIND_ORPHANS_SQL = _sql_union([
    f"SELECT '{child}' AS table_name, c.{KEYS[child]} AS row_id, '{col}' AS fk_column, "
    f"c.{col} AS missing_value FROM {child} c WHERE c.{col} IS NOT NULL AND NOT EXISTS "
    f"(SELECT 1 FROM {parent} p WHERE p.{pcol} = c.{col})"
    for child, col, parent, pcol in FOREIGN_KEYS])

CHECK_UNIQUE_KEYS_SQL = _sql_union([
    f"SELECT '{t}' AS table_name, '{'+'.join(cols)}' AS key_name, {KEYS[t]} AS row_id, "
    f"count(*) OVER (PARTITION BY {', '.join(cols)}) AS occurrences FROM {t} "
    f"WHERE {' AND '.join(c + ' IS NOT NULL' for c in cols)} QUALIFY occurrences > 1"
    for t in CLINIC_TABLES for cols in [[KEYS[t]]] + UNIQUE_KEYS[t]])
