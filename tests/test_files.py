"""Upload files read from a folder follow the same rules as uploaded bodies."""

from __future__ import annotations

from clinicflow.sources.files import read_upload_folder, upload_folder_formats


def test_folder_of_mixed_files(spark, tmp_path):
    # Made-up upload files for the test.
    (tmp_path / "a.csv").write_text("Name,Phone\nA,9100000001\nB,9100000002\n", encoding="utf-8")
    (tmp_path / "b.txt").write_text("\ufeffName|Phone\nC|9100000003\n", encoding="utf-8")
    (tmp_path / "c.json").write_text('{"data": [{"name": "D"}]}', encoding="utf-8")
    (tmp_path / "d.pdf").write_text("%PDF junk", encoding="utf-8")
    fmt = {r.extension: (r.reader, r.delimiter, r.has_bom, r.records)
           for r in upload_folder_formats(spark, str(tmp_path)).collect()}
    assert fmt == {"csv": ("csv", ",", False, 2), "txt": ("delimited", "|", True, 1),
                   "json": ("json", None, False, 1), "pdf": ("unsupported", None, False, 0)}
    rec = read_upload_folder(spark, str(tmp_path))
    assert sorted(r.value for r in rec.where("header = 'NAME'").collect()) == ["A", "B", "C", "D"]
