import os
import time

from churnlens.schema import LANDED_SCHEMA, RECORD_COLUMNS
from churnlens.sources.landed import csv_scan

HEADER = ",".join(RECORD_COLUMNS)


def write_csv(folder, name, rows, mtime):
    """Write a landed file; the records are made up for the test."""
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(HEADER + "\n")
        for r in rows:
            f.write(r + "\n")
    os.utime(path, (mtime, mtime))
    return path


def row(cid, age="30", feedback="fine"):
    return f"{cid},{age},Male,12,3,1,2,Basic,Monthly,100.5,5,1,{feedback}"


def test_csv_scan_declared_schema_and_line_numbers(spark, scratch_dir):
    base = time.time() - 100
    write_csv(scratch_dir, "node/a.csv", [row("007"), row("8", age="30.0"), row(" 9 ", feedback='"two, parts"')], base)
    write_csv(scratch_dir, "node/old_customer_data.csv", [row("1")], base)
    write_csv(scratch_dir, "node/b.txt", [row("2")], base)
    df = csv_scan(spark, scratch_dir)
    assert [f.name for f in df.schema.fields] == [f.name for f in LANDED_SCHEMA.fields]
    got = sorted((r.source_file.rsplit("/", 1)[1], r.file_row, r.customer_id, r.age, r.customer_feedback)
                 for r in df.collect())
    assert ("a.csv", 1, "007", 30, "fine") in got
    assert ("a.csv", 2, "8", None, "fine") in got
    assert ("a.csv", 3, " 9 ", 30, "two, parts") in got
    assert all(name != "b.txt" for name, *_ in got)
