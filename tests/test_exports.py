import os
import tempfile

from glucose_engine.plans import datasets, reports


def test_workbook_files_round_trip(spark, sf001):
    rows = reports.measurement_workbook_export(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="ge-wb-"), "books")
    reports.write_measurement_workbooks(rows, out)
    users = [d for d in os.listdir(out) if d.startswith("user_id=")]
    assert len(users) == rows.select("user_id").distinct().count()
    for d in users[:5]:
        files = [f for f in os.listdir(os.path.join(out, d)) if f.endswith(".csv")]
        assert len(files) == 1
        with open(os.path.join(out, d, files[0]), encoding="utf-8") as fh:
            assert fh.readline().strip() == "datetime,glucose,drug,note"
    back = reports.read_measurement_workbooks(spark, out)
    assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0


def test_period_report_json_round_trip(spark, sf001):
    rep = reports.period_report(spark, sf001)
    out = os.path.join(tempfile.mkdtemp(prefix="ge-json-"), "period")
    reports.write_json_documents(rep, out)
    back = spark.read.schema(rep.schema).json(out)
    assert back.exceptAll(rep).count() == 0 and rep.exceptAll(back).count() == 0


def test_risk_csv_has_fixed_header(spark, sf001):
    from glucose_engine.plans.grid import device_grid

    rows = datasets.build_risk_training_export(device_grid(spark, sf001))
    out = os.path.join(tempfile.mkdtemp(prefix="ge-csv-"), "risk")
    datasets.write_risk_training_csv(rows, out)
    part = sorted(f for f in os.listdir(out) if f.endswith(".csv"))[0]
    with open(os.path.join(out, part), encoding="utf-8") as fh:
        assert fh.readline().strip().split(",") == [*datasets.CANONICAL_FEATURES, "risk_label"]
    assert spark.read.option("header", True).csv(out).count() == rows.count()
