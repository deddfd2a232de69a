"""Field-list reports count users and sessions without copying hits, and export them compressed."""

import datetime as dt
import glob

from sitepulse import jobs
from sitepulse.session import fresh_dir

D1, D2 = dt.date(2025, 1, 1), dt.date(2025, 1, 2)


def test_export_is_compressed(spark, monkeypatch):
    report = spark.createDataFrame([(D1, "A", 1), (D2, "B", 2)], "date date, pageTitle string, sessions long")
    monkeypatch.setattr(jobs, "field_report", lambda *args: report)
    root = fresh_dir(spark, "field-export")
    stored = jobs.legacy_field_export(spark, "unused", out_dir=root)
    assert sorted(map(tuple, stored.collect())) == [(D1, "A", 1), (D2, "B", 2)]
    files = glob.glob(f"{root}/export/field_report/part-*")
    assert files and all(f.endswith(".csv.gz") for f in files)
    exported = spark.read.option("header", True).csv(f"{root}/export/field_report")
    assert sorted((r["pageTitle"], r["sessions"]) for r in exported.collect()) == [("A", "1"), ("B", "2")]
