"""Finding files in a folder tree and in a listing table."""

import datetime as dt
import os

from quayside.sources.listing import files_in_folder, find_files, find_in_listing, list_files


def touch(root, rel, data=b"x"):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_file_system_listing(spark, scratch):
    for rel in ["b1/a.csv", "b1/x.CSV", "b1/notes.txt", "b1/_hidden.csv", "b1/sub/deep.csv", "b2/c.csv.gz"]:
        touch(scratch, rel)
    touch(scratch, "b1/empty.csv", b"")
    top = {r.file_name for r in list_files(spark, os.path.join(scratch, "b1")).collect()}
    assert top == {"a.csv", "x.CSV", "notes.txt"}
    found = {r.file_name for r in find_files(spark, scratch, "*.csv").collect()}
    assert found == {"a.csv", "deep.csv"}
    assert find_files(spark, os.path.join(scratch, "missing"), "*.csv").count() == 0


def test_listing_table(spark):
    t = dt.datetime(2020, 1, 1)
    rows = [
        ("/w/raw/m/b1/a.csv", "/w/raw/m/b1", "a.csv", 10, t),
        ("/w/raw/m/b1/x.CSV", "/w/raw/m/b1", "x.CSV", 10, t),
        ("/w/raw/m/b1/_a.csv", "/w/raw/m/b1", "_a.csv", 10, t),
        ("/w/raw/m/b1/e.csv", "/w/raw/m/b1", "e.csv", 0, t),
        ("/w/raw/m/b1/s/d.csv", "/w/raw/m/b1/s", "d.csv", 10, t),
        ("/w/raw/mx/b/f.csv", "/w/raw/mx/b", "f.csv", 10, t),
    ]
    listing = spark.createDataFrame(rows, "file_path string, folder string, file_name string, size_bytes bigint, modified_at timestamp_ntz")
    assert {r.file_name for r in files_in_folder(listing, "/w/raw/m/b1").collect()} == {"a.csv", "x.CSV"}
    assert {r.file_name for r in find_in_listing(listing, "/w/raw/m", "*.csv").collect()} == {"a.csv", "d.csv"}
    assert find_in_listing(listing, "/nowhere").count() == 0


def test_missing_folder_raises_unless_allowed(spark, scratch):
    import pytest

    missing = os.path.join(scratch, "nowhere")
    with pytest.raises(Exception):
        list_files(spark, missing).collect()
    assert list_files(spark, missing, missing_ok=True).count() == 0
