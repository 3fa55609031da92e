"""Folders of daily CSV files with different layouts.  All files are made up for the tests."""

import datetime as dt
from gapcast.sources.daily_csv import EQUITY_COLUMNS, column_names, file_headers, read_daily_folder
from gapcast.sources.store import read_by_date, write_by_date


def folder_with(path, files):
    path.mkdir()
    for name, text in files.items():
        (path / name).write_text(text)
    return str(path)


def test_columns_are_matched_by_name(spark, tmp_path):
    folder = folder_with(tmp_path / "equities", {
        "cm04JAN2024bhav.csv": 'SYMBOL,OPEN,TOTALTRADES,\nAAA,10.5,7,\n" B,""B"" ",,x,\n',
        "cm05JAN2024bhav.csv": "NEW,OPEN,SYMBOL\nn1,20,ccc\n",
        "cm06JAN2024bhav.csv": "SYMBOL,OPEN,TOTALTRADES,\n",
        "cm07JAN2024bhav.csv": "",
        "cm08JAN2024bhav.csv.part": "SYMBOL,OPEN\nDDD,1\n",
    })
    rows = read_daily_folder(spark, folder, EQUITY_COLUMNS)
    assert dict(rows.dtypes)["OPEN"] == "double" and dict(rows.dtypes)["NEW"] == "string"
    got = sorted(map(tuple, rows.select("DATE", "SYMBOL", "OPEN", "TOTALTRADES", "NEW", "CLOSE").collect()))
    assert got == [
        (dt.date(2024, 1, 4), ' B,"B" ', None, None, None, None),
        (dt.date(2024, 1, 4), "AAA", 10.5, 7, None, None),
        (dt.date(2024, 1, 5), "ccc", 20.0, None, "n1", None),
    ]


def test_a_large_file_is_read_by_several_tasks(spark, tmp_path):
    lines = "".join(f"S{i},{i}\n" for i in range(20_000))
    folder = folder_with(tmp_path / "equities", {"cm04JAN2024bhav.csv": "SYMBOL,OPEN\n" + lines})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        rows = read_daily_folder(spark, folder, EQUITY_COLUMNS)
        assert rows.count() == rows.select("SYMBOL").distinct().count() == 20_000
        assert rows.where("SYMBOL IS NOT NULL").rdd.getNumPartitions() > 3
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_only_first_lines_are_read_for_the_headers(spark, tmp_path):
    folder = folder_with(tmp_path / "daily files", {
        "cm04JAN2024bhav.csv": "SYMBOL,OPEN\r\nAAA,1\r\n",
        "cm05JAN2024 bhav.csv": "\ufeffSYMBOL,OPEN\nBBB,2\n",
        "cm06JAN2024bhav.csv": "\nOPEN\n",
        "cm07JAN2024bhav.csv": "",
        "cm08JAN2024bhav.csv": "ÖPEN",
    })
    spark.sparkContext.setJobGroup("headers", "")
    try:
        found = file_headers(spark, folder)
        assert not spark.sparkContext.statusTracker().getJobIdsForGroup("headers")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    names = {header: [file.rsplit("/", 1)[1] for file in files] for header, files in found.items()}
    assert names == {
        "": ["cm06JAN2024bhav.csv"], "SYMBOL,OPEN": ["cm04JAN2024bhav.csv", "cm05JAN2024%20bhav.csv"], "ÖPEN": ["cm08JAN2024bhav.csv"],
    }


def test_unnamed_and_repeated_header_names():
    assert column_names("﻿A, B ,,A") == ["A", "B", " 2", " 3"]


def test_rows_that_lie_by_session_are_stored_where_they_are(spark, tmp_path):
    rows = spark.range(0, 30, 1, 3).selectExpr("id", "DATE'2024-01-04' AS DATE")
    write_by_date(rows, str(tmp_path / "stored"), gathered=True)
    assert len(list((tmp_path / "stored" / "DATE=2024-01-04").glob("*.parquet"))) == 3
    assert read_by_date(spark, str(tmp_path / "stored"), ["id", "DATE"]).exceptAll(rows).isEmpty()
