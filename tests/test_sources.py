"""File listings, report exports, table profiles and snapshots."""

import os

from pyspark.sql import functions as F

from aqualedger.operators import payments
from aqualedger.plans import reports
from aqualedger.sources import exports, profile, snapshots, tables


def test_proof_listing_reads_metadata_and_checks_types(spark, scratch_dir):
    files = {("41", "receipt.JPG"): 10, ("41", "scan [1].pdf"): 20, ("42", "notes.txt"): 5,
             ("42", "big.png"): 6 * 1024 * 1024, ("43", "no_extension"): 1}
    for (cust, name), size in files.items():
        os.makedirs(os.path.join(scratch_dir, cust), exist_ok=True)
        with open(os.path.join(scratch_dir, cust, name), "wb") as fh:
            fh.write(b"\0" * size)
    listing = payments.list_proof_files(spark, scratch_dir)
    assert set(listing.columns) == {"customer_id", "file_name", "file_path", "file_size", "created_at"}
    checked = payments.catalogue_proof_files(listing.withColumn("id", F.monotonically_increasing_id()))
    got = {(r.customer_id, r.file_name): (r.file_type, r.reason) for r in checked.collect()}
    assert got == {(41, "receipt.JPG"): ("image/jpeg", None), (41, "scan [1].pdf"): ("application/pdf", None),
                   (42, "notes.txt"): (None, "bad_type"), (42, "big.png"): ("image/png", "too_large"),
                   (43, "no_extension"): (None, "bad_type")}


def test_export_round_trip(spark, scratch_dir):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    report = reports.monthly_revenue(spark, root)
    folder = exports.export_report(report, scratch_dir, "revenue", "2025-01-15 02:00:00")
    assert os.path.basename(folder) == "revenue-2025-01-15"
    back = exports.read_export(spark, folder, "month timestamp_ntz, revenue decimal(18,2), billed decimal(18,2), "
                                              "collected decimal(18,2), collection_rate double")
    assert sorted(back.collect()) == sorted(report.collect())
    with open(next(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))) as fh:
        assert fh.readline().strip() == "month,revenue,billed,collected,collection_rate"


def test_profile_and_samples(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    prof = {(r.table_name, r.column_name): r for r in profile.table_profile(spark, root).collect()}
    assert prof[("billing", "amount_due")].data_type == "decimal(18,2)"
    assert prof[("billing", "created_at")].data_type == "timestamp_ntz"
    assert prof[("readings", "seq")].ordinal == 1
    samples = profile.table_samples(spark, root)
    ids = [r.bill_id for r in samples["billing"].collect()]
    assert ids == sorted(ids) and len(ids) == 3
    assert ids[0] == tables.read_table(spark, root, "billing").agg(F.min("bill_id")).first()[0]


def test_missing_columns_read_as_typed_nulls(spark, scratch_dir):
    partial = spark.createDataFrame([(1, "a")], "setting_key_x bigint, setting_key string")
    partial.select("setting_key").write.parquet(os.path.join(scratch_dir, "system_settings.parquet"))
    df = tables.read_table(spark, scratch_dir, "system_settings")
    assert df.schema["updated_at"].dataType.simpleString() == "timestamp_ntz"
    assert df.first()["updated_at"] is None and df.first()["setting_key"] == "a"


def test_snapshot_never_reads_an_unfinished_attempt(spark, scratch_dir):
    base = os.path.join(scratch_dir, "snap")
    assert snapshots.committed_attempt(spark, base, "run1") is None
    # An attempt that stopped before its commit record is ignored.
    spark.range(3).write.parquet(os.path.join(base, "run1", "attempt=stopped", "t"))
    assert snapshots.committed_attempt(spark, base, "run1") is None
    out = snapshots.publish(spark, {"t": spark.range(5)}, base, "run1")
    assert out["t"].count() == 5
    again = snapshots.publish(spark, {"t": spark.range(7)}, base, "run1")
    assert again["t"].count() == 5
    assert snapshots.read_snapshot(spark, base, "run1", "t").count() == 5


def test_conform_casts_and_adds_typed_nulls(spark):
    # What a relational store may hand back: ids as int, money as double, a missing column.
    raw = spark.createDataFrame([(1, 7, 12.5, "Paid")], "bill_id int, customer_id int, amount_due double, status string")
    out = tables.conform(raw, tables.SCHEMAS["billing"])
    assert out.columns == tables.SCHEMAS["billing"].fieldNames()
    assert dict(out.dtypes)["bill_id"] == "bigint" and dict(out.dtypes)["amount_due"] == "decimal(18,2)"
    row = out.first()
    assert row.amount_due == 12.5 and row.penalty is None and dict(out.dtypes)["penalty"] == "decimal(18,2)"


def test_tables_stored_as_plain_folders(spark, scratch_dir):
    src = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    tables.read_table(spark, src, "employees").write.parquet(os.path.join(scratch_dir, "employees"))
    assert tables.read_table(spark, scratch_dir, "employees").count() == tables.read_table(spark, src, "employees").count()


def test_profile_job_writes_sample_rows(spark, scratch_dir):
    from aqualedger.plans import jobs, publish
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert jobs.table_profile(spark, root).filter("table_name = 'billing'").first().row_count == tables.Tables(spark, root).billing.count()
    out = snapshots.publish(spark, publish.table_profile(spark, root), scratch_dir, "profile")
    lowest = sorted(row.bill_id for row in tables.Tables(spark, root).billing.select("bill_id").collect())[:3]
    assert sorted(row.bill_id for row in out["sample_billing"].collect()) == lowest
    assert all(out[f"sample_{name}"].count() == 3 for name in ("audit_logs", "readings", "employees"))
