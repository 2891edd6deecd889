import pytest

from aqualedger.plans import jobs
from aqualedger.plans.oracle import available, reference_sql
from tests.compare import assert_same

JOBS = [name for name in available() if hasattr(jobs, name)]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, duck, root, name):
    df = getattr(jobs, name)(spark, root)
    assert_same(df, duck, reference_sql(name), min_rows=1)
