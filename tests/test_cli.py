"""The command-line stages run end to end on CSV input read by header."""

from __future__ import annotations

import os
import tempfile

from tarmac import cli


def _write_inputs(folder, duckdb_dir):
    """CSV copies of the small tables, columns in a shuffled order."""
    import duckdb

    con = duckdb.connect()
    flights = os.path.join(folder, "flights.csv")
    carriers = os.path.join(folder, "carriers.csv")
    con.execute(
        f"COPY (SELECT Origin, ArrDelay, DepDelay, Distance, CRSDepTime, Cancelled, DayofMonth, Month, "
        f"Year, UniqueCarrier, record_id, Dest FROM read_parquet('{duckdb_dir}/flight_rows.parquet')) "
        f"TO '{flights}' (HEADER, DELIMITER ',')"
    )
    con.execute(
        f"COPY (SELECT Description, Code FROM read_parquet('{duckdb_dir}/carrier_lookup.parquet')) "
        f"TO '{carriers}' (HEADER, DELIMITER ',')"
    )
    return flights, carriers


def test_stages_from_csv(spark, small_dir):
    work = tempfile.mkdtemp(prefix="tarmac-cli-")
    flights, carriers = _write_inputs(work, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    labelled, test, model, metrics = (os.path.join(work, x) for x in ("labelled", "test", "model", "metrics"))
    assert cli.main(["prepare", "--flights", flights, "--carriers", carriers, "--out", labelled], spark) == 0
    assert spark.read.parquet(labelled).count() > 0
    assert cli.main(["train", "--labelled", labelled, "--test", test, "--model", model], spark) == 0
    code = cli.main(["evaluate", "--model", model, "--test", test, "--metrics", metrics], spark)
    record = spark.read.json(metrics).collect()[0]
    assert code == (0 if record["status"] == "passed" else 1)
    assert cli.main(["evaluate", "--model", model, "--test", test, "--metrics", metrics,
                     "--threshold", "1.01"], spark) == 1
    assert spark.read.json(metrics).collect()[0]["status"] == "failed"
    reports = os.path.join(work, "reports")
    assert cli.main(["reports", "--flights", flights, "--carriers", carriers, "--out", reports], spark) == 0
    assert spark.read.csv(os.path.join(reports, "carrier"), header=True).count() > 0


def test_ingest_splits_typed_and_rejected(spark):
    work = tempfile.mkdtemp(prefix="tarmac-cli-")
    flights, _ = _write_inputs(work, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    out = os.path.join(work, "ingested")
    assert cli.main(["ingest", "--flights", flights, "--out", out], spark) == 0
    typed = spark.read.parquet(os.path.join(out, "tagged", "accepted=typed"))
    rejected = spark.read.parquet(os.path.join(out, "tagged", "accepted=rejected"))
    total = spark.read.csv(flights, header=True).count()
    assert typed.count() + rejected.count() == total
    assert typed.where("reject_reason IS NOT NULL").count() == 0
    assert rejected.where("reject_reason IS NULL").count() == 0


def test_one_shot_command(spark):
    work = tempfile.mkdtemp(prefix="tarmac-cli-")
    flights, carriers = _write_inputs(work, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    out = os.path.join(work, "run")
    assert cli.main(["one-shot", "--flights", flights, "--carriers", carriers, "--out", out], spark) == 0
    assert spark.read.json(os.path.join(out, "metrics")).collect()[0]["auroc"] > 0.5
    assert spark.read.parquet(os.path.join(out, "reports", "carrier")).count() > 0
