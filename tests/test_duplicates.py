"""Duplicate patients: planted ones are found, and different people stay apart."""

from __future__ import annotations

import os
import random

from clinicflow.operators.duplicates import duplicate_patient_candidates
from clinicflow.schemas import SCHEMAS
from clinicflow.sources.tables import Clinic, read_clinic


def groups(patient) -> dict[str, str]:
    return {r.patient_id: r.cluster_id
            for r in duplicate_patient_candidates(Clinic(patient=patient)).collect()}


def test_likeness_in_one_field_joins_nobody(spark):
    # Made-up patients. The first two are one person; the others share single values with them.
    rows = [
        ("P001", "José Pérez", 40, "Male", "9100000001", "jp@x.org", None, "Ravenport", None, None, None),
        ("P002", "PEREZ,  Jose", 40, "Male", "+91 9100000009", None, None, "RAVENPORT", None, None, None),
        ("P003", "Ana Lee", 30, "Female", "9100000003", "JP@X.ORG ", None, None, None, None, None),
        ("P004", "Bo Chan", 22, "Male", "+91-9100000003", None, None, "Elm", None, None, None),
        ("P005", "Jose Perez", 71, "Male", "123", None, None, "Ravenport", None, None, None),
        ("P006", None, None, None, None, None, None, None, None, None, None),
        ("P007", None, None, None, None, None, None, None, None, None, None),
    ]
    assert groups(spark.createDataFrame(rows, SCHEMAS["patient"])) == {"P001": "P001", "P002": "P001"}
    assert groups(spark.createDataFrame([], SCHEMAS["patient"])) == {}


def test_planted_duplicates_are_found_and_others_left_alone(spark):
    stored = read_clinic(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).patient
    pick = random.Random(2)
    rows = [r.asDict() for r in stored.collect()]
    planted, copies = {}, []
    for i, r in enumerate(pick.sample([r for r in rows if r["age"] and r["city"]], 200)):
        # The same patient registered again, with a slip in the name and a new phone.
        name = r["patient_name"]
        at = pick.randrange(1, len(name) - 1)
        slip = pick.choice([name.upper(), name[:at] + name[at + 1:], name[:at] + name[at] + name[at:],
                            " ".join(reversed(name.split()))])
        copy = r | {"patient_id": f"PX{i:04}", "patient_name": slip, "phone": f"98{i:08}",
                    "city": r["city"].lower(), "email": pick.choice([r["email"], None])}
        copies.append(copy)
        planted[copy["patient_id"]] = r["patient_id"]
    table = spark.createDataFrame([tuple(r[f] for f in stored.columns) for r in rows + copies],
                                  stored.schema)
    found = {a: b for a, b in groups(table).items() if a != b}
    right = sum(planted.get(a) == b for a, b in found.items())
    assert right >= 0.85 * len(planted) and right >= 0.98 * len(found), (right, len(found))
