"""Staff report over approval requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqualedger.operators.common import Span, in_span, top


def approval_requests_report(requests: DataFrame, employees: DataFrame, span: Span = None,
                             limit: int | None = None) -> DataFrame:
    """Requests created in a range, with requestor and approver as 'last name, first name'.

    Requests whose requestor isn't on the staff are left out; an unknown or
    missing approver is NULL.
    """
    staff = employees.select("id", F.concat("last_name", F.lit(", "), "first_name").alias("name"))
    req = staff.select(F.col("id").alias("_rid"), F.col("name").alias("requestor"))
    app = staff.select(F.col("id").alias("_aid"), F.col("name").alias("approver"))
    out = (requests.filter(in_span(F.col("created_at"), span))
           .join(req, F.col("requestor_id") == F.col("_rid"))
           .join(app, F.col("approver_id") == F.col("_aid"), "left")
           .select(F.col("id").alias("request_id"), F.col("created_at").alias("date"), "requestor",
                   F.col("request_type").alias("type"), "approver", "status"))
    return top(out, [F.col("date").desc(), F.col("request_id").desc()], limit)
