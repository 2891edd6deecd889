"""The command-line runner."""

import os

from aqualedger.__main__ import main, registry


def test_registry_lists_the_jobs():
    jobs = registry()
    for name in ("billing_run", "penalty_sweep", "monthly_revenue", "login_lockouts", "receivables_aging"):
        assert name in jobs
    assert "run_billing" not in jobs and "table_stream" not in jobs


def test_run_one_job_to_a_folder(spark, scratch_dir, capsys):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    main(["monthly_revenue", root, scratch_dir, "--format", "parquet"])
    folder = capsys.readouterr().out.strip()
    assert os.path.basename(folder) == "monthly_revenue-2025-01-15"
    assert spark.read.parquet(folder).count() > 0
