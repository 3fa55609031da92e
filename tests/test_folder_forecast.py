"""Forecast from a folder of archives.  All archives are made up for the test."""

import io
import zipfile

import pytest

from gapcast.plans import folder_forecast, model


def write_archive(folder, segment, name, lines):
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr(name, "\n".join(lines))
    (folder / segment).mkdir(parents=True, exist_ok=True)
    (folder / segment / f"{name}.zip").write_bytes(content.getvalue())


def test_every_bar_with_all_features_is_ranked(spark, sf_small, tmp_path):
    landed = tmp_path / "landed"
    header = "SYMBOL,SERIES,OPEN,HIGH,LOW,CLOSE,TOTTRDQTY,TOTTRDVAL"
    options = "INSTRUMENT,SYMBOL,EXPIRY_DT,STRIKE_PR,OPTION_TYP,OPEN_INT"
    for day in ("02", "03"):
        bars = [header, "AB,EQ,10,12,9,11,5,55", "AB,EQ,10,12,9,11,5,55", "CD,EQ,20,22,19,21,5,105", "EF,EQ,,1,1,1,1,1"]
        write_archive(landed / "a", "EQUITIES", f"cm{day}JAN2024bhav.csv", bars)
        calls = [f"OPTSTK,{s},25-Jan-2024,10,CE,4" for s in ("AB", "CD", "EF")]
        write_archive(landed / "b", "DERIVATIVES", f"fo{day}JAN2024bhav.csv", [options, *calls, "OPTSTK,AB,25-Jan-2024,10,PE,6"])
    (landed / "b" / "DERIVATIVES" / "fo04JAN2024bhav.csv.zip").write_bytes(b"PK damaged")
    fitted = model.trained_run(spark, sf_small)["model"]
    rows = folder_forecast.forecast_landing_folder(spark, str(landed), fitted, str(tmp_path / "out")).collect()
    assert sorted((r.DATE.day, r.SYMBOL, r.VWAP, r.PCR) for r in rows) == [
        (d, *r) for d in (2, 3) for r in (("AB", 11.0, 1.5), ("AB", 11.0, 1.5), ("CD", 21.0, 0.0))
    ]
    assert [r.position for r in rows] == [0, 1, 2] * 2
    for r in rows:
        chances = {"GAP_UP": r.PROB_GAP_UP, "GAP_DOWN": r.PROB_GAP_DOWN, "FLAT": r.PROB_FLAT}
        assert sum(chances.values()) == pytest.approx(1) and chances[r.GAP_LABEL] == max(chances.values())
    assert spark.read.parquet(str(tmp_path / "out" / "rejects")).count() == 1


def test_a_missing_table_gives_a_warning_and_no_report(spark, tmp_path, caplog):
    found = folder_forecast.forecast_stored_features(spark, str(tmp_path / "none"), None, str(tmp_path / "report"))
    assert found.count() == 0 and found.schema == folder_forecast.FOLDER_REPORT_SCHEMA
    assert "no report written" in caplog.text and not (tmp_path / "report").exists()
