import os
import tempfile

import pytest
from pyspark.sql import SparkSession

TABLES = ["customer_accounts", "employees", "water_rates", "system_settings", "billing", "cashier_billing",
          "payment_submissions", "customer_files", "customer_credit_transactions", "audit_logs", "readings",
          "auth_events", "users", "approval_requests", "credit_applications"]


def data_root(sf: str = "sf0.01") -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="aqualedger-test-")
    session = (SparkSession.builder.master("local[8]").appName("aqualedger-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.driver.memory", "4g")
               .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
               .getOrCreate())
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def duck(root):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="aqualedger-run-")


@pytest.fixture(scope="session")
def duck_large():
    import duckdb
    root = data_root("sf0.1")
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(root, name)}.parquet')")
    return con
