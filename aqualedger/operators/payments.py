"""Counter payments, online submissions and their proof files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqualedger.functions.dates import ts_lit
from aqualedger.functions.text import is_blank, spaced_name
from aqualedger.operators.audit import audit_events
from aqualedger.operators.changes import keyed_update
from aqualedger.operators.common import max_value, with_account
from aqualedger.sources.schemas import SCHEMAS

MONEY = "decimal(18,2)"
PROOF_FOLDER = "payment-proofs/"
MAX_PROOF_BYTES = 5 * 1024 * 1024

# Allowed proof file extensions and the content type each is catalogued under.
PROOF_TYPES = {
    "jpg": "image/jpeg",
    "jpeg": "image/jpeg",
    "png": "image/png",
    "gif": "image/gif",
    "pdf": "application/pdf",
    "doc": "application/msword",
    "docx": "application/vnd.openxmlformats-officedocument.wordprocessingml.document",
}


def _falsy(col: Column) -> Column:
    return col.isNull() | (col.cast("string") == F.lit(""))


def list_payments(payments: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Counter payments as recorded, all or one customer's."""
    rows = payments if customer_id is None else payments.filter(F.col("customer_id") == customer_id)
    return rows.select("id", "customer_id", "bill_id", "payment_date", "payment_method", "amount_paid", "penalty_paid",
                       "change_given", "receipt_number", "status", "created_by")


def list_submissions(submissions: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Online payment submissions as recorded, all or one customer's."""
    rows = submissions if customer_id is None else submissions.filter(F.col("customer_id") == customer_id)
    return rows.select("id", "bill_id", "customer_id", "amount", "payment_proof", "payment_method", "reference_number",
                       "status", "submitted_at")


def payment_fault() -> Column:
    """The first rule that a counter payment breaks on its own, or NULL."""
    missing = F.col("customer_id").isNull() | F.col("bill_id").isNull() | is_blank(F.col("receipt_number"))
    return F.when(missing, "missing_field").when(F.coalesce(F.col("amount_paid") == 0, F.lit(True)), "invalid_amount")


def post_payments(cmds: DataFrame, payments: DataFrame | None, as_of: str,
                  order: tuple[str, ...] = ("seq",)) -> DataFrame:
    """Validate counter payments, one accepted payment per bill, and fill defaults.

    Rules: customer, bill and receipt present ('missing_field'); a non-zero
    amount ('invalid_amount'); no earlier accepted payment of the bill, in the
    stored table or earlier in ``order`` ('duplicate_payment'). Accepted rows
    default the payment date to as_of, the method to 'Cash', penalty and change
    to 0 and the status to 'Paid'; ``paid_total`` is amount plus penalty.
    The first eligible command per bill is a partially aggregated ``min_by``.
    """
    df = cmds.withColumn("_fault", payment_fault())
    key = F.struct(*[F.col(c) for c in order])
    eligible = df.filter(F.col("_fault").isNull())
    first = eligible.groupBy(F.col("bill_id").alias("_fb")).agg(F.min_by(F.col("seq"), key).alias("_first_seq"))
    df = df.join(first, F.col("bill_id") == F.col("_fb"), "left")
    dup = F.coalesce(F.col("_first_seq") != F.col("seq"), F.lit(False))
    if payments is not None:
        paid = payments.select(F.col("bill_id").alias("_pb")).distinct()
        df = df.join(paid, F.col("bill_id") == F.col("_pb"), "left")
        dup = dup | F.col("_pb").isNotNull()
    df = df.withColumn("reason", F.coalesce("_fault", F.when(dup, "duplicate_payment")))
    ok = F.col("reason").isNull()
    zero = F.lit(0).cast(MONEY)
    penalty = F.coalesce(F.col("penalty_paid"), zero)
    return (df.withColumns({
        "payment_date": F.when(ok, F.coalesce(F.col("payment_date"), ts_lit(as_of))),
        "payment_method": F.when(ok, F.when(_falsy(F.col("payment_method")), F.lit("Cash")).otherwise(F.col("payment_method"))),
        "penalty_paid": F.when(ok, penalty),
        "change_given": F.when(ok, F.coalesce(F.col("change_given"), zero)),
        "status": F.when(ok, F.when(_falsy(F.col("status")), F.lit("Paid")).otherwise(F.col("status"))),
        "paid_total": F.when(ok, (F.col("amount_paid") + penalty).cast(MONEY)),
    }).drop("_fault", "_fb", "_first_seq", "_pb"))


def bills_paid_by(outcomes: DataFrame, bills: DataFrame, as_of: str) -> DataFrame:
    """The billing table with every bill of an accepted payment set to 'Paid'."""
    paid = outcomes.filter(F.col("reason").isNull()).select("bill_id", F.lit("Paid").alias("status")).distinct()
    return keyed_update(bills, paid, "bill_id", ["status"], as_of)


def submit_payments(cmds: DataFrame, bills: DataFrame, as_of: str) -> DataFrame:
    """Accept online payment claims that carry a proof and name an existing bill.

    Accepted rows get the proof path 'payment-proofs/<as_of epoch ms>-<file name>'
    and status 'pending'; the bill's owner is not checked.
    """
    known = bills.select(F.col("bill_id").alias("_bid"))
    df = cmds.join(known, cmds["bill_id"] == known["_bid"], "left")
    reason = (F.when(_falsy(F.col("payment_proof")), F.lit("missing_proof"))
              .when(F.col("_bid").isNull(), F.lit("unknown_bill")))
    df = df.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    millis = F.unix_millis(ts_lit(as_of).cast("timestamp")).cast("string")
    name = F.regexp_extract(F.col("payment_proof"), r"([^/]*)$", 1)
    return df.withColumns({
        "file_path": F.when(ok, F.concat(F.lit(PROOF_FOLDER), millis, F.lit("-"), name)),
        "new_status": F.when(ok, F.lit("pending")),
    }).drop("_bid")


def proof_register(files: DataFrame, customers: DataFrame, customer_id: int | None = None) -> DataFrame:
    """Uploaded files of known customers with the owner's name and email."""
    rows = files if customer_id is None else files.filter(F.col("customer_id") == customer_id)
    return (with_account(rows, customers, "first_name", "last_name", "email", how="inner")
            .select("id", "customer_id", spaced_name(F.col("acct_first_name"), F.col("acct_last_name")).alias("customer_name"),
                    F.col("acct_email").alias("email"), "file_name", "file_path", "file_type", "file_size", "created_at"))


def _file_submissions(files: DataFrame, submissions: DataFrame, how: str = "left") -> DataFrame:
    """Files joined to every submission of the same customer whose proof path equals the file path."""
    s = submissions.select(F.col("id").alias("submission_id"), F.col("customer_id").alias("s_customer_id"),
                           F.col("payment_proof").alias("s_proof"), F.col("bill_id").alias("s_bill_id"),
                           F.col("amount").alias("s_amount"), F.col("payment_method").alias("s_method"),
                           F.col("notes").alias("s_notes"), F.col("status").alias("s_status"),
                           F.col("created_at").alias("s_created_at"))
    return files.join(s, (files["customer_id"] == s["s_customer_id"]) & (files["file_path"] == s["s_proof"]), how)


def first_submission_per_file(files: DataFrame, submissions: DataFrame) -> DataFrame:
    """Per file id, the lowest-id submission of the same customer and proof path (files without one are absent).

    The lowest id depends only on (customer, path), so submissions are reduced
    to one row per key before the join: files never meet every submission of
    a busy key.
    """
    cols = ["submission_id", "s_bill_id", "s_amount", "s_method", "s_notes", "s_status", "s_created_at"]
    firsts = (submissions.filter(F.col("payment_proof").isNotNull())
              .select(F.col("customer_id").alias("s_customer_id"), F.col("payment_proof").alias("s_proof"),
                      F.struct(F.col("id").alias("submission_id"), F.col("bill_id").alias("s_bill_id"),
                               F.col("amount").alias("s_amount"), F.col("payment_method").alias("s_method"),
                               F.col("notes").alias("s_notes"), F.col("status").alias("s_status"),
                               F.col("created_at").alias("s_created_at")).alias("s"))
              .groupBy("s_customer_id", "s_proof").agg(F.min_by("s", F.col("s.submission_id")).alias("s")))
    f = files.select(F.col("id").alias("file_id"), "customer_id", "file_path")
    j = f.join(firsts, (f["customer_id"] == firsts["s_customer_id"]) & (f["file_path"] == firsts["s_proof"]), "inner")
    return j.select("file_id", "customer_id", *[F.col(f"s.{c}").alias(c) for c in cols])


def proof_review_queue(files: DataFrame, customers: DataFrame, submissions: DataFrame) -> DataFrame:
    """Files of known customers whose submission is pending, has no status, or does not exist.

    The status test runs after the two-key left join, so a file matched only
    by decided submissions drops out.
    """
    f = with_account(files, customers, "first_name", "last_name", how="inner")
    j = _file_submissions(f, submissions, "left")
    keep = F.col("submission_id").isNull() | F.col("s_status").isNull() | (F.col("s_status") == "pending")
    return j.filter(keep).select(
        F.col("id").alias("file_id"), "submission_id", "customer_id",
        spaced_name(F.col("acct_first_name"), F.col("acct_last_name")).alias("customer_name"), "file_path",
        F.col("s_status").alias("submission_status"), "created_at")


def proof_bill_link(files: DataFrame, submissions: DataFrame, file_id: int | None = None) -> DataFrame:
    """Bill, amount, method, notes and creation time of the first submission behind each file."""
    rows = files if file_id is None else files.filter(F.col("id") == file_id)
    first = first_submission_per_file(rows, submissions)
    return first.select("file_id", "submission_id", F.col("s_bill_id").alias("bill_id"),
                        F.col("s_amount").alias("amount"), F.col("s_method").alias("payment_method"),
                        F.col("s_notes").alias("notes"), F.col("s_created_at").alias("submitted_at"))


def review_proofs(reviews: DataFrame, files: DataFrame, submissions: DataFrame) -> DataFrame:
    """Apply proof reviews ``(seq, file_id, status)`` to the submissions behind the files.

    One row per review: the file's first matching submission (NULL when none,
    in which case a placeholder submission is created), the new status, and
    the bill settled when the review approves a submission that names one.
    """
    first = first_submission_per_file(files, submissions)
    df = reviews.join(first.select(F.col("file_id").alias("_fid"), "submission_id", "s_bill_id"),
                      reviews["file_id"] == F.col("_fid"), "left")
    return df.select("seq", "file_id", "submission_id", F.col("submission_id").isNull().alias("placeholder"),
                     F.col("status").alias("new_status"),
                     F.when((F.col("status") == "approved") & F.col("s_bill_id").isNotNull(),
                            F.col("s_bill_id")).alias("settled_bill_id"))


def apply_reviews(outcomes: DataFrame, files: DataFrame, submissions: DataFrame, bills: DataFrame,
                  as_of: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New submissions and billing tables after reviews, plus the audit rows.

    A submission reviewed several times ends with the highest seq's status.
    Placeholders get ids after the stored maximum (stored max + file id keeps
    them unique without a global ordering).
    """
    latest = (outcomes.filter(F.col("submission_id").isNotNull()).groupBy("submission_id")
              .agg(F.max_by("new_status", "seq").alias("status")))
    updated = keyed_update(submissions.withColumnRenamed("id", "submission_id"), latest, "submission_id",
                           ["status"], as_of).withColumnRenamed("submission_id", "id")
    max_id = max_value(submissions, "id")
    f = files.select(F.col("id").alias("_fid"), "customer_id", "file_path")
    placeholders = (outcomes.filter(F.col("placeholder"))
                    .groupBy("file_id").agg(F.max_by("new_status", "seq").alias("status"))
                    .join(f, F.col("file_id") == F.col("_fid"))
                    .select((F.lit(max_id) + F.col("file_id")).alias("id"), F.lit(None).cast("bigint").alias("bill_id"),
                            "customer_id", F.lit(0).cast(MONEY).alias("amount"), F.col("file_path").alias("payment_proof"),
                            F.lit("Proof Upload").alias("payment_method"), F.lit(None).cast("string").alias("reference_number"),
                            F.lit(None).cast("string").alias("notes"), "status", ts_lit(as_of).alias("submitted_at"),
                            ts_lit(as_of).alias("created_at"), ts_lit(as_of).alias("updated_at")))
    new_submissions = updated.unionByName(placeholders)
    settled = outcomes.filter(F.col("settled_bill_id").isNotNull()).select(
        F.col("settled_bill_id").alias("bill_id"), F.lit("Paid").alias("status")).distinct()
    new_bills = keyed_update(bills, settled, "bill_id", ["status"], as_of)
    return new_submissions, new_bills, outcomes


def settle_by_file(file_ids: DataFrame, files: DataFrame, bills: DataFrame, latest_only: bool = False) -> DataFrame:
    """Mark every not-yet-paid bill of each listed file's owner 'Paid'; NULL statuses are skipped.

    Returns the owners' bills with ``old_status`` and ``new_status``. With
    ``latest_only`` only each owner's newest bill is settled.
    """
    owners = (files.join(file_ids.select(F.col("file_id")), files["id"] == F.col("file_id"), "left_semi")
              .select(F.col("customer_id").alias("_owner")).distinct())
    rows = bills.join(owners, bills["customer_id"] == owners["_owner"], "left_semi")
    settle = F.col("status").isNotNull() & (F.col("status") != "Paid")
    if latest_only:
        newest = rows.groupBy(F.col("customer_id").alias("_c")).agg(F.max_by("bill_id", F.struct("created_at", "bill_id")).alias("_nb"))
        rows = rows.join(newest, F.col("customer_id") == F.col("_c"), "left")
        settle = settle & (F.col("bill_id") == F.col("_nb"))
    return rows.select("bill_id", "customer_id", F.col("status").alias("old_status"),
                       F.when(settle, F.lit("Paid")).otherwise(F.col("status")).alias("new_status"))


def remove_proofs(requests: DataFrame, files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Drop catalogue rows at their owner's request; requests by others change nothing.

    ``requests`` carries (file_id, requester). Returns the outcomes with
    ``removed`` and the new catalogue.
    """
    f = files.select(F.col("id").alias("_fid"), F.col("customer_id").alias("_owner"))
    outcomes = (requests.join(f, requests["file_id"] == f["_fid"], "left")
                .withColumn("removed", F.coalesce(F.col("requester") == F.col("_owner"), F.lit(False)))
                .drop("_fid", "_owner"))
    gone = outcomes.filter(F.col("removed")).select(F.col("file_id").alias("_gone")).distinct()
    catalogue = files.join(gone, files["id"] == gone["_gone"], "left_anti")
    return outcomes, catalogue


def path_key(path: Column) -> Column:
    """A stored path without one leading 'payment-proofs/' folder."""
    return F.regexp_replace(path, r"^payment-proofs/", "")


def reconcile_proof_paths(listing: DataFrame, files: DataFrame) -> DataFrame:
    """Match stored files (``listing.path``) to catalogue rows with or without the folder prefix.

    One row per key found on either side: on disk, in the catalogue, the
    lowest catalogue id with that key and its content type ('image/png' when
    unknown).
    """
    disk = listing.select(path_key(F.col("path")).alias("d_key")).filter(F.col("d_key").isNotNull()).distinct()
    cat = (files.select(path_key(F.col("file_path")).alias("c_key"), "id", "file_type")
           .groupBy("c_key").agg(F.min_by(F.struct("id", "file_type"), F.col("id")).alias("c")))
    j = disk.join(cat, disk["d_key"] == cat["c_key"], "full_outer")
    return j.select(F.coalesce(F.col("d_key"), F.col("c_key")).alias("path_key"),
                    F.col("d_key").isNotNull().alias("on_disk"), F.col("c_key").isNotNull().alias("in_catalogue"),
                    F.col("c.id").alias("file_id"),
                    F.coalesce(F.col("c.file_type"), F.lit("image/png")).alias("content_type"))


def catalogue_proof_files(listing: DataFrame, max_bytes: int = MAX_PROOF_BYTES) -> DataFrame:
    """Type and size checks for proof files ``(id, customer_id, file_name, file_size)``.

    ``file_type`` comes from the lower-cased extension; ``reason`` is
    'bad_type' for other extensions, then 'too_large' for a missing size or one
    above ``max_bytes``; NULL when accepted.
    """
    ext = F.lower(F.regexp_extract(F.col("file_name"), r"\.([^.]*)$", 1))
    ftype = F.element_at(F.create_map(*[F.lit(x) for kv in PROOF_TYPES.items() for x in kv]), ext)
    ftype = F.when(F.col("file_name").contains("."), ftype)
    df = listing.withColumn("file_type", ftype)
    reason = (F.when(F.col("file_type").isNull(), F.lit("bad_type"))
              .when(F.col("file_size").isNull() | (F.col("file_size") > max_bytes), F.lit("too_large")))
    return df.withColumn("reason", reason)


def list_proof_files(spark, path: str) -> DataFrame:
    """List stored proof files under ``path/<customer id>/`` without reading their contents.

    Only the binary-file source's metadata columns are selected, so file
    contents are never loaded.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
             .select("path", "length", "modificationTime"))
    return files.select(
        F.regexp_extract("path", r"/([0-9]+)/[^/]+$", 1).cast("bigint").alias("customer_id"),
        F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
        F.col("path").alias("file_path"), F.col("length").alias("file_size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("created_at"))


def accepted_payment_rows(outcomes: DataFrame) -> DataFrame:
    """Counter payment rows to write for accepted payment commands, with defaults filled."""
    acc = outcomes.filter(F.col("reason").isNull())
    return acc.select(*[(F.col(f.name) if f.name in acc.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                        for f in SCHEMAS["cashier_billing"].fields])


def submission_and_file_rows(outcomes: DataFrame, submissions: DataFrame, files: DataFrame,
                             as_of: str) -> tuple[DataFrame, DataFrame]:
    """A submission row and a catalogue row sharing the new proof path, per accepted claim.

    New ids continue after each table's stored maximum (max + seq).
    """
    now = ts_lit(as_of)
    acc = outcomes.filter(F.col("reason").isNull())
    sub_max, file_max = max_value(submissions, "id"), max_value(files, "id")
    new_subs = acc.select(
        (F.lit(sub_max) + F.col("seq")).alias("id"), F.col("bill_id").cast("bigint"), F.col("customer_id").cast("bigint"),
        F.col("amount").cast(MONEY), F.col("file_path").alias("payment_proof"), "payment_method", "reference_number",
        "notes", F.col("new_status").alias("status"), now.alias("submitted_at"), now.alias("created_at"),
        now.alias("updated_at"))
    name = F.regexp_extract(F.col("file_path"), r"^payment-proofs/[0-9]+-(.*)$", 1)
    new_files = acc.select(
        (F.lit(file_max) + F.col("seq")).alias("id"), F.col("customer_id").cast("bigint"), name.alias("file_name"),
        "file_path", F.lit(None).cast("string").alias("file_type"), F.lit(None).cast("bigint").alias("file_size"),
        now.alias("created_at"))
    return new_subs, new_files


def payment_audit(outcomes: DataFrame, as_of: str, number: str | None = None) -> DataFrame:
    """One 'payment_processed' audit row per accepted counter payment; details carry the total paid."""
    acc = outcomes.filter(F.col("reason").isNull()).withColumn("total", F.col("paid_total"))
    actor = F.col("created_by") if "created_by" in acc.columns else None
    return audit_events(acc, "payment_processed", "cashier_billing", as_of, actor=actor, bill_id=F.col("bill_id"),
                        entity_id=F.col("seq"), details=["customer_id", "amount_paid", "penalty_paid", "total",
                                                         "payment_method", "receipt_number"], number=number)


def review_audit(outcomes: DataFrame, as_of: str, number: str | None = None) -> DataFrame:
    """One audit row per review: 'payment_approved' for approvals, 'payment_rejected' for anything else."""
    action = F.when(F.col("new_status") == "approved", F.lit("payment_approved")).otherwise(F.lit("payment_rejected"))
    return audit_events(outcomes, action, "payment_submissions", as_of, bill_id=F.col("settled_bill_id"),
                        entity_id=F.col("submission_id"), details=["file_id", "submission_id", "new_status", "placeholder"], number=number)
