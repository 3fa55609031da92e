"""Unpacking daily archives built here: good, reordered, empty, corrupt, extra members."""

from __future__ import annotations

import datetime as dt
import io
import tracemalloc
import zipfile

from gapcast.sources import archives


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


# Made-up daily files for the test; symbols and prices are invented.
EQ_A = ("SYMBOL,SERIES,OPEN,HIGH,LOW,CLOSE,LAST,PREVCLOSE,TOTTRDQTY,TOTTRDVAL,TIMESTAMP,TOTALTRADES,ISIN,\n"
        "AAA,EQ,10.5,11,10,10.8,10.8,10.4,100,1075.5,04-JAN-2024,7,X1,\n"
        "BBB,BE,,5,4,4.5,4.5,4.4,0,0,04-JAN-2024,0,X2,\n")
EQ_B = ("OPEN,HIGH,LOW,CLOSE,SYMBOL,SERIES,LAST,PREVCLOSE,TOTTRDQTY,TOTTRDVAL,TIMESTAMP,TOTALTRADES,ISIN,\n"
        "20,21,19,20.5,CCC ,EQ,20.5,20,50,1010,05-JAN-2024,3,X3,\n")
FO_A = ("INSTRUMENT,SYMBOL,EXPIRY_DT,STRIKE_PR,OPTION_TYP,OPEN,HIGH,LOW,CLOSE,SETTLE_PR,CONTRACTS,"
        "VAL_INLAKH,OPEN_INT,CHG_IN_OI,TIMESTAMP\n"
        "OPTIDX,IDX,25-Jan-2024,100.0,CE,1,1,1,1,1,3,0.1,500,10,04-JAN-2024\n")


def test_unpack_outputs_and_rejects(spark):
    good = _zip({"cm04JAN2024bhav.csv": EQ_A})
    reordered = _zip({"cm05JAN2024bhav.csv": EQ_B})
    with_notice = _zip({"fo04JAN2024bhav.csv": FO_A, "notice.txt": "not data"})
    truncated = _zip({"fo05JAN2024bhav.csv": FO_A})[:40]
    rows = [
        ("l/d0/EQUITIES/2024/JAN/cm04JAN2024bhav.csv.zip", good),
        ("l/d0/EQUITIES/2024/JAN/cm05JAN2024bhav.csv.zip", reordered),
        ("l/d0/DERIVATIVES/2024/JAN/fo04JAN2024bhav.csv.zip", with_notice),
        ("l/d0/DERIVATIVES/2024/JAN/fo05JAN2024bhav.csv.zip", truncated),
        ("l/d0/EQUITIES/2024/JAN/cm08JAN2024bhav.csv.zip", b""),
    ]
    landing = spark.createDataFrame(rows, "path string, content binary").repartition(3)
    unpacked = archives.unpack(landing).cache()
    eq = {(r.path.split("/")[-1], r.line): r for r in archives.equity_lines(unpacked).collect()}
    assert len(eq) == 3
    a1 = eq[("cm04JAN2024bhav.csv.zip", 1)]
    assert (a1.SYMBOL, a1.DATE, a1.OPEN, a1.TOTTRDQTY, a1.TOTTRDVAL) == ("AAA", dt.date(2024, 1, 4), 10.5, 100, 1075.5)
    assert eq[("cm04JAN2024bhav.csv.zip", 2)].OPEN is None
    c = eq[("cm05JAN2024bhav.csv.zip", 1)]
    assert (c.SYMBOL, c.CLOSE, c.DATE) == ("CCC ", 20.5, dt.date(2024, 1, 5))
    fo = archives.derivative_lines(unpacked).collect()
    assert [(r.INSTRUMENT, r.STRIKE_PR, r.OPEN_INT) for r in fo] == [("OPTIDX", 100.0, 500)]
    rejects = sorted(r.path.split("/")[-1] for r in archives.rejects(unpacked).collect())
    assert rejects == ["cm08JAN2024bhav.csv.zip", "fo05JAN2024bhav.csv.zip"]
    status = {r.path.split("/")[-1]: (r.readable, r.csv_members)
              for r in archives.archive_status(landing).collect()}
    assert status["fo04JAN2024bhav.csv.zip"] == (True, 1)
    assert status["fo05JAN2024bhav.csv.zip"][0] is False
    assert status["cm08JAN2024bhav.csv.zip"] == (False, 0)


def test_lines_keep_their_numbers_across_blocks():
    text = "SYMBOL,OPEN,,\nA,1\n\n,,\nB,2,x,y\nC\n\"D\nE\",4\n"
    content = _zip({"cm04JAN2024bhav.csv": text, "cm05JAN2024bhav.csv": "", "cm06JAN2024bhav.csv": "SYMBOL\nZ\n"})
    assert archives.check_archive(content) == (3, None)
    for size in (1, 2, 100):
        found = [r for m, h, n, lines in archives.csv_blocks(content, size) if lines
                 for r in archives.line_rows("p", m, h, n, lines).to_pylist()]
        assert [(r["member"][2:4], r["line"], r["SYMBOL"], r["OPEN"]) for r in found] == [
            ("04", 1, "A", "1"), ("04", 2, "B", "2"), ("04", 3, "C", None), ("04", 4, "D\nE", "4"), ("06", 1, "Z", None)]


def test_a_long_file_is_read_in_blocks_and_rejected_whole_when_its_end_is_damaged():
    text = EQ_A.splitlines()[0] + "\n" + EQ_A.splitlines()[1].join(["", "\n"]) * 200_000
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        z.writestr("cm04JAN2024bhav.csv", text)
    content = buf.getvalue()
    tracemalloc.start()
    count = sum(archives.line_rows("p", m, h, n, lines).num_rows for m, h, n, lines in archives.csv_blocks(content, 1_000) if lines)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert count == 200_000 and peak < len(text) / 4
    # The checksum of the member is made wrong for the test.
    place = content.index(b"PK\x01\x02") + 16
    damaged = content[:place] + bytes([content[place] ^ 1]) + content[place + 1:]
    assert archives.check_archive(damaged)[1].startswith("unreadable archive")
