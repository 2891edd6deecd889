"""Approximate per-month distinct counts and quantiles against exact answers."""

import math
import os

from aqualedger.plans import reports


def _root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_distinct_customer_estimates_within_five_percent(spark, duck_large):
    got = {r.month: r.customers_estimate for r in reports.approx_monthly_customers(spark, _root()).collect()}
    exact = dict(duck_large.sql("SELECT date_trunc('month', created_at), COUNT(DISTINCT customer_id) FROM billing GROUP BY 1")
                 .fetchall())
    assert set(got) == set(exact)
    for month, n in exact.items():
        assert abs(got[month] - n) <= 0.05 * n


def test_quantiles_within_rank_tolerance(spark, duck_large):
    got = {r.month: r for r in reports.consumption_quantiles(spark, _root()).collect()}
    rows = duck_large.sql("SELECT date_trunc('month', created_at) AS m, list(consumption ORDER BY consumption) "
                         "FROM billing WHERE consumption IS NOT NULL GROUP BY 1").fetchall()
    assert set(got) == {m for m, _ in rows}
    for month, values in rows:
        n = len(values)
        assert got[month]["values"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact_rank = math.ceil(q * n)
            tol = max(1, math.floor(0.01 * n))
            allowed = {values[i - 1] for i in range(max(1, exact_rank - tol), min(n, exact_rank + tol) + 1)}
            assert got[month][col] in allowed


def test_consumption_spikes_against_exact_medians(spark, duck_large):
    from aqualedger.plans import jobs
    got = {r.bill_id for r in jobs.consumption_spikes(spark, _root()).collect()}
    rows = duck_large.sql("""
        WITH h AS (SELECT customer_id, list(consumption ORDER BY consumption) AS v, COUNT(*) AS n FROM billing
                   WHERE consumption IS NOT NULL AND customer_id IS NOT NULL GROUP BY 1 HAVING COUNT(*) >= 3)
        SELECT b.bill_id, b.consumption, h.v, h.n FROM billing b JOIN h USING (customer_id)
        WHERE b.consumption IS NOT NULL""").fetchall()
    sure_in, sure_out = set(), set()
    for bill_id, c, values, n in rows:
        # The sketch may return any value within 1% of n ranks of the exact median.
        lo, hi = values[max(0, math.ceil(0.5 * n) - 2)], values[min(n - 1, math.ceil(0.5 * n))]
        if lo > 0 and c > 3 * hi:
            sure_in.add(bill_id)
        if c <= 3 * lo:
            sure_out.add(bill_id)
    assert sure_in <= got and not (got & sure_out)
    assert sure_in
