"""Reading export files whose shape differs from the usual one."""

from __future__ import annotations

import pytest

from salesmart.schema import FIELDS
from salesmart.sources.files import HeaderWarning, header_faults, read_exports


def test_wide_file_and_short_record_with_long_text(spark, tmp_path):
    """Made-up files: one has a column in front of the 50, one a record that ends after a long description."""
    values = [f"v{i}" for i in range(len(FIELDS))]
    (tmp_path / "wide.csv").write_text(",".join(["extra", *FIELDS]) + "\n" + ",".join(["x", *values]) + "\n")
    at = FIELDS.index("product_description")
    text = "long, text " * 2000
    (tmp_path / "short.csv").write_text(",".join(FIELDS) + "\n" + ",".join([*values[:at], f'"{text}"']) + "\n")
    with pytest.warns(HeaderWarning, match=r"1 files .* wide.csv \(unknown: extra\)"):
        found = {r["file_name"]: list(r)[1:] for r in read_exports(spark, str(tmp_path)).collect()}
    assert found["wide.csv"] == values
    assert found["short.csv"] == [*values[:at], text] + [None] * (len(FIELDS) - at - 1)


def test_fields_are_bound_by_each_files_header(spark, tmp_path):
    """Made-up files: shuffled names, unknown and repeated ones with a comma, quotes and a line break, records longer than the header, and no records."""
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "odd.csv").write_text(
        '"odd, ""name""\nof two lines",store_name,id,id\n1,"A ""B""\n",7,8,beyond,the,header\n,"",\nonly\n')
    (tmp_path / "one.csv").write_text("id\n5\n")
    (tmp_path / "headed.csv").write_text(",".join(FIELDS) + "\n")
    (tmp_path / "nothing.csv").write_text("")
    with pytest.warns(HeaderWarning, match="2 files"):
        records, files = read_exports(spark, str(tmp_path), with_files=True)
    got = sorted((r.file_name, r.id, r.store_name) for r in records.where("id is not null").collect())
    assert got == [("a b+c/odd.csv", "", ""), ("a b+c/odd.csv", "7", 'A "B"\n'), ("one.csv", "5", None)]
    assert records.where("id is null").select("file_name", "store_name").collect() == [("a b+c/odd.csv", None)]
    assert {r.file_name for r in files.collect()} == {"a b+c/odd.csv", "one.csv", "headed.csv"}
    faults = {r.file_name: r for r in header_faults(files).collect()}
    assert faults["a b+c/odd.csv"].unknown == ['odd, "name"\nof two lines']
    assert faults["a b+c/odd.csv"].repeated == ["id"]
    assert faults["one.csv"].missing == FIELDS[1:]


def test_a_folder_without_records(spark, tmp_path):
    (tmp_path / "nothing.csv").write_text("")
    records, files = read_exports(spark, str(tmp_path), with_files=True)
    assert records.columns == ["file_name", *FIELDS]
    assert (records.count(), files.count()) == (0, 0)
