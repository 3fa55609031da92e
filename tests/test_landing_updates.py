"""Files that land, split or break while a session runs.  All rows are made up for the tests."""

import datetime as dt
import io
import zipfile

from gapcast.plans import model
from gapcast.sources import archives
from gapcast.sources.deliveries import current_file_rows
from gapcast.sources.tables import market_version, read_table

AT = dt.datetime(2024, 1, 5, 12, tzinfo=dt.timezone.utc)


def file_rows(spark, sf_small, day, symbols, landed=AT):
    """One made-up equity file shaped like the given table."""
    like = read_table(spark, sf_small, "eq_bhav")
    values = {"file_name": f"cm{day:02d}JAN2024bhav.csv", "SERIES": "EQ", "TOTTRDQTY": 10, "TOTTRDVAL": 1000.0,
              "OPEN": 100.0 + day, "HIGH": 110.0, "LOW": 90.0, "CLOSE": 100.0, "landed_at": landed}
    rows = [tuple({**values, "SYMBOL": s}.get(c) for c in like.columns) for s in symbols]
    return spark.createDataFrame(rows, like.schema)


def test_files_landed_in_the_same_session_are_seen(spark, sf_small, tmp_path):
    table = str(tmp_path / "eq_bhav.parquet")
    file_rows(spark, sf_small, 2, ["AB"]).write.parquet(table)
    assert current_file_rows(spark.read.parquet(table)).count() == 1
    file_rows(spark, sf_small, 3, ["AB", "CD"]).write.mode("append").parquet(table)
    assert current_file_rows(spark.read.parquet(table)).count() == 3


def test_new_deliveries_change_the_version_that_models_are_kept_by(spark, sf_small, tmp_path):
    for name in ("eq_bhav", "fo_bhav", "watchlists"):
        read_table(spark, sf_small, name).write.parquet(f"{tmp_path}/{name}.parquet")
    before = market_version(spark, str(tmp_path))
    assert market_version(spark, str(tmp_path)) == before
    file_rows(spark, sf_small, 3, ["AB"]).write.mode("append").parquet(f"{tmp_path}/eq_bhav.parquet")
    assert market_version(spark, str(tmp_path)) != before


def test_damaged_compressed_archives_are_rejects(spark, tmp_path):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("cm02JAN2024bhav.csv", "SYMBOL,OPEN\n" + "".join(f"S{i},{i * 7919}\n" for i in range(500)))
    good = content.getvalue()
    folder = tmp_path / "EQUITIES"
    folder.mkdir()
    (folder / "good.csv.zip").write_bytes(good)
    for at in range(60, 900, 60):
        (folder / f"bad{at}.csv.zip").write_bytes(good[:at] + bytes(b ^ 0xFF for b in good[at : at + 20]) + good[at + 20 :])
    landed = archives.landed_archives(spark, str(tmp_path))
    unpacked = archives.unpack(landed)
    assert unpacked.where("kind = 'row'").count() == 500
    assert archives.rejects(unpacked).count() == 14
    assert archives.archive_status(landed).where("readable").count() == 1


def test_forecast_without_tables_warns_and_writes_nothing(spark, tmp_path, caplog):
    report = model.gap_forecast_report(spark, str(tmp_path / "none"), str(tmp_path / "out"))
    assert report.count() == 0 and report.schema == model.REPORT_SCHEMA
    assert "no report written" in caplog.text and not (tmp_path / "out").exists()
