"""Reading delivered GBK CSV files: text kept exactly, bad lines kept visible.

All rows below are made up for the tests.
"""

import gzip
import os

import pytest

from quayside.sources import deliveries
from quayside.sources.deliveries import read_delivery_files

HEADER = "supplier_name,part_name,group_no,sample_numble,measure_data,update_time\n"


def write(folder, name, text, gz=False):
    data = text.encode("gbk")
    if gz:
        data = gzip.compress(data)
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def rows_by_file(df):
    out = {}
    for r in df.collect():
        out.setdefault(r.file_path, []).append(tuple(r)[1:])
    return out


def test_fields_nulls_and_corrupt_lines(spark, scratch):
    body = (
        HEADER
        + 'KLM,转向节,1,1,"1,2..",2019-12-01 12:37:11\n'
        + 'KLM,转向节,1,,"",x\n'
        + ' KLM ,乗,1, 2,12.5 ,"a""b"\n'
        + "A,B,1,2,3,4,EXTRA,11\n"
        + "A,B\n"
        + ",,,,,\n"
    )
    p = write(scratch, "land/b1/klm-x-measuredate-20191201.csv", body)
    df = read_delivery_files(spark, [p], root=os.path.join(scratch, "land"))
    got = rows_by_file(df)["/b1/klm-x-measuredate-20191201.csv"]
    assert got == [
        ("KLM", "转向节", "1", "1", "1,2..", "2019-12-01 12:37:11", None),
        ("KLM", "转向节", "1", None, "", "x", None),
        (" KLM ", "乗", "1", " 2", "12.5 ", 'a"b', None),
        (None, None, None, None, None, None, "A,B,1,2,3,4,EXTRA,11"),
        (None, None, None, None, None, None, "A,B"),
        (None, None, None, None, None, None, None),
    ]


def test_corrupt_lines_stay_visible_when_few_columns_are_used(spark, scratch):
    p = write(scratch, "land/f.csv", HEADER + "A,B,1,2,3,4,EXTRA\nA,B,1,5,3,4\n")
    df = read_delivery_files(spark, [p], root=os.path.join(scratch, "land"))
    assert sorted((r.sample_numble or "-") for r in df.select("sample_numble").collect()) == ["-", "5"]


def test_names_hidden_files_compression_and_empty_files(spark, scratch):
    land = os.path.join(scratch, "land")
    line = "KLM,转向节,1,1,2.5,2019-12-01 12:37:11\n"
    paths = [
        write(land, "b/a b.csv", HEADER + line),
        write(land, "b/a+b.csv", HEADER + line),
        write(land, "b/n%o.CSV", HEADER + line),
        write(land, "b/_hidden.csv", HEADER + line + line),
        write(land, "b/z.csv.gz", HEADER + line, gz=True),
        write(land, "b/header-only.csv", HEADER),
        write(land, "b/empty.csv", ""),
    ]
    got = rows_by_file(read_delivery_files(spark, paths, root=land))
    assert {k: len(v) for k, v in got.items()} == {
        "/b/a b.csv": 1,
        "/b/a+b.csv": 1,
        "/b/n%o.CSV": 1,
        "/b/_hidden.csv": 2,
        "/b/z.csv.gz": 1,
    }
    assert got["/b/_hidden.csv"][0] == ("KLM", "转向节", "1", "1", "2.5", "2019-12-01 12:37:11", None)


def test_hidden_file_parses_like_visible_ones(spark, scratch):
    land = os.path.join(scratch, "land")
    body = HEADER + 'KLM,转向节,1,,"",x\nA,B,1,2,3,4,EXTRA\n\n   \n"a""b",乗,1,2,3,4\n'
    visible = rows_by_file(read_delivery_files(spark, [write(land, "v.csv", body)], root=land))["/v.csv"]
    hidden = rows_by_file(read_delivery_files(spark, [write(land, "_h.csv", body)], root=land))["/_h.csv"]
    assert sorted(visible, key=repr) == sorted(hidden, key=repr)


@pytest.mark.parametrize("prefix", ["", "_"])
def test_columns_are_bound_by_header_name(spark, scratch, prefix):
    land = os.path.join(scratch, f"land{prefix}")
    other = "Part_Name,note,supplier_name,group_no,sample_numble,measure_data,update_time\n"
    paths = [
        write(land, f"{prefix}usual.csv", HEADER + "KLM,转向节,1,1,2.5,x\n"),
        write(land, f"{prefix}other.csv", other + "转向节,n,KLM,1,1,2.5,x\n转向节,KLM,1,1,2.5,x\n"),
    ]
    got = rows_by_file(read_delivery_files(spark, paths, root=land))
    line = ("KLM", "转向节", "1", "1", "2.5", "x", None)
    assert got == {
        f"/{prefix}usual.csv": [line],
        f"/{prefix}other.csv": [line, (None,) * 6 + ("转向节,KLM,1,1,2.5,x",)],
    }


@pytest.mark.parametrize("prefix", ["", "_"])
def test_a_bad_header_spoils_only_its_own_file(spark, scratch, prefix):
    land = os.path.join(scratch, f"land{prefix}")
    line = 'KLM,"转,向节",1,1,2.5,x'
    paths = [
        write(land, f"{prefix}good.csv", HEADER + line + "\n"),
        write(land, f"{prefix}short.csv", "supplier_name,part_name\nKLM,转向节\n"),
        write(land, f"{prefix}misspelt.csv", HEADER.replace("measure_data", "measuredata") + line + "\n\n" + line + "\n"),
        write(land, f"{prefix}twice.csv", HEADER.strip() + ",part_name\n" + line + ",y\n"),
    ]
    got = rows_by_file(read_delivery_files(spark, paths, root=land))
    none = (None,) * 6
    assert got == {
        f"/{prefix}good.csv": [("KLM", "转,向节", "1", "1", "2.5", "x", None)],
        f"/{prefix}short.csv": [(*none, "KLM,转向节")],
        f"/{prefix}misspelt.csv": [(*none, line)] * 2,
        f"/{prefix}twice.csv": [(*none, line + ",y")],
    }


def test_only_hidden_files_are_opened_outside_spark(spark, scratch, monkeypatch):
    opened = []
    monkeypatch.setattr(deliveries, "_hidden_lines", lambda *a, **k: opened.append(a) or pytest.fail("opened"))
    land = os.path.join(scratch, "land")
    assert read_delivery_files(spark, [write(land, "a.csv", HEADER + "a,b,1,1,1,x\n")], root=land).count() == 1
    with pytest.raises(pytest.fail.Exception):
        read_delivery_files(spark, [write(land, "_a.csv", HEADER)], root=land)


def test_files_without_header(spark, scratch):
    land = os.path.join(scratch, "land")
    paths = [write(land, "a.csv", "1,转\n2,乗\n"), write(land, "_b.csv", "3,\n")]
    got = rows_by_file(read_delivery_files(spark, paths, root=land, columns=("no", "name"), header=False))
    assert got == {"/a.csv": [("1", "转", None), ("2", "乗", None)], "/_b.csv": [("3", None, None)]}


def test_hidden_compressed_file(spark, scratch):
    land = os.path.join(scratch, "land")
    body = HEADER + "KLM,转向节,1,1,2.5,2019-12-01 12:37:11\nKLM,转向节,1,2,2.6,2019-12-01 12:38:11\n"
    got = rows_by_file(read_delivery_files(spark, [write(land, "_z.csv.gz", body, gz=True)], root=land))
    assert [r[3] for r in got["/_z.csv.gz"]] == ["1", "2"]


def test_missing_listed_file_fails(spark, scratch):
    land = os.path.join(scratch, "land")
    present = write(land, "a.csv", HEADER)
    with pytest.raises(Exception):
        read_delivery_files(spark, [present, os.path.join(land, "gone.csv")], root=land).collect()


@pytest.mark.parametrize("header", [True, False])
def test_mounted_folder_reads_like_other_stores(spark, scratch, monkeypatch, header):
    """Tasks open the files of a mounted folder themselves, in parts, and paths stay out of the caller's process."""
    monkeypatch.setattr(deliveries, "PART_BYTES", 100)
    line = 'KLM,"转,向节",1,,"",x\n'
    swapped = "Part_Name,note,supplier_name,group_no,sample_numble,measure_data,update_time\n"
    files = {
        "/b/a b.csv": HEADER + line + "A,B,1,2,3,4,EXTRA\n \n\n" + "".join(f"乗,B,{i},2,3, 4\r\n" for i in range(60)),
        "/b/_h+%.csv": " \n\n" + HEADER + line + "A,B", "/b/z.csv.gz": HEADER + line * 30, "/b/empty.csv": "", "/b/bare.csv": HEADER,
        "/b/swapped.csv": swapped + "转向节,n,KLM,1,1,2.5,x\n" * 30 + line, "/b/short.csv": "part_name\nKLM\n", "/b/twice.csv": "a,a\n1,2\n",
    }
    for name, text in files.items():
        write(scratch, name[1:], text, gz=name.endswith(".gz"))
    listing = spark.createDataFrame([(name,) for name in files], "file_path string")
    expected = read_delivery_files(spark, [scratch + name for name in files], scratch, header=header).collect()
    monkeypatch.setattr(deliveries, "listed_paths", lambda *a: pytest.fail("collected"))
    got = deliveries.read_deliveries(spark, listing, f"file:{scratch}", header=header).collect()
    assert len(got) == (127 if header else 134) and sorted(map(repr, got)) == sorted(map(repr, expected))


def test_files_in_a_mounted_folder_reach_spark_without_pandas(spark, scratch):
    land = os.path.join(scratch, "land")
    write(land, "a.csv", HEADER + "KLM,转向节,1,2,3.5,t\nA,B\n")
    write(land, "b.csv.gz", "\r\ngroup_no,more," + HEADER.replace("group_no,", "") + '7,x,KLM,"",,3.5,t\n', gz=True)
    write(land, "empty.csv", "")
    paths = ["/a.csv", "/b.csv.gz", "/empty.csv", "/a.csv"]
    listing = spark.createDataFrame([(p,) for p in paths], "file_path string")
    df = deliveries.read_deliveries(spark, listing, f"file:{land}")
    assert rows_by_file(df) == {
        "/a.csv": [("KLM", "转向节", "1", "2", "3.5", "t", None), (None,) * 6 + ("A,B",)],
        "/b.csv.gz": [("KLM", "", "7", None, "3.5", "t", None)],
    }
    assert deliveries.read_deliveries(spark, listing.limit(0), f"file:{land}").count() == 0
    # Importing pandas would cost each worker more than reading thousands of files.
    assert "MapInPandas" not in df._jdf.queryExecution().toString()
