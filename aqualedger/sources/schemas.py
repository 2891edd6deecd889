"""Declared schemas of the billing service's tables.

Types are declared, never inferred: money is decimal(18,2), meter readings
decimal(12,2), timestamps are wall-clock ``timestamp_ntz`` and ids ``bigint``.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
QTY = T.DecimalType(12, 2)
TS = T.TimestampNTZType()
ID = T.LongType()
STR = T.StringType()
BOOL = T.BooleanType()
DATE = T.DateType()
INT = T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customer_accounts": _schema(
        ("id", ID), ("user_id", ID), ("first_name", STR), ("middle_name", STR), ("last_name", STR),
        ("username", STR), ("email", STR), ("phone_number", STR), ("street", STR), ("barangay", STR),
        ("city", STR), ("province", STR), ("birthdate", DATE), ("meter_number", STR),
        ("senior_citizen", BOOL), ("role", STR), ("status", STR), ("credit_balance", MONEY),
        ("credit_limit", MONEY), ("created_at", TS), ("updated_at", TS)),
    "employees": _schema(
        ("id", ID), ("first_name", STR), ("last_name", STR), ("username", STR), ("email", STR),
        ("role", STR), ("created_at", TS)),
    "water_rates": _schema(
        ("id", ID), ("consumption_min", INT), ("consumption_max", INT), ("rate_per_cubic_meter", MONEY),
        ("fixed_amount", MONEY), ("is_active", BOOL), ("created_by", STR), ("updated_by", STR),
        ("created_at", TS), ("updated_at", TS)),
    "system_settings": _schema(
        ("setting_key", STR), ("setting_value", STR), ("updated_by", STR), ("updated_at", TS)),
    "billing": _schema(
        ("bill_id", ID), ("customer_id", ID), ("meter_number", STR), ("previous_reading", QTY),
        ("current_reading", QTY), ("consumption", QTY), ("amount_due", MONEY), ("penalty", MONEY),
        ("due_date", DATE), ("status", STR), ("payment_method", STR), ("payment_date", TS),
        ("archived", BOOL), ("created_at", TS), ("updated_at", TS)),
    "cashier_billing": _schema(
        ("id", ID), ("customer_id", ID), ("bill_id", ID), ("payment_date", TS), ("payment_method", STR),
        ("amount_paid", MONEY), ("penalty_paid", MONEY), ("change_given", MONEY),
        ("receipt_number", STR), ("status", STR), ("created_by", ID), ("created_at", TS)),
    "payment_submissions": _schema(
        ("id", ID), ("bill_id", ID), ("customer_id", ID), ("amount", MONEY), ("payment_proof", STR),
        ("payment_method", STR), ("reference_number", STR), ("notes", STR), ("status", STR),
        ("submitted_at", TS), ("created_at", TS), ("updated_at", TS)),
    "customer_files": _schema(
        ("id", ID), ("customer_id", ID), ("file_name", STR), ("file_path", STR), ("file_type", STR),
        ("file_size", ID), ("created_at", TS)),
    "customer_credit_transactions": _schema(
        ("id", ID), ("customer_id", ID), ("transaction_type", STR), ("amount", MONEY),
        ("previous_balance", MONEY), ("new_balance", MONEY), ("description", STR),
        ("reference_type", STR), ("reference_id", ID), ("created_by", ID), ("created_at", TS),
        ("updated_at", TS)),
    "audit_logs": _schema(
        ("id", ID), ("user_id", ID), ("bill_id", ID), ("action", STR), ("entity", STR),
        ("entity_id", STR), ("details", STR), ("ip_address", STR), ("timestamp", TS)),
    "readings": _schema(
        ("seq", ID), ("customer_id", ID), ("meter_number", STR), ("previous_reading", STR),
        ("current_reading", STR), ("due_date", DATE), ("role", STR), ("actor_id", ID)),
    "auth_events": _schema(
        ("seq", ID), ("event_time", TS), ("event_type", STR), ("username", STR), ("phone_number", STR),
        ("code_token", STR), ("purpose", STR), ("client_ip", STR)),
    "users": _schema(("id", ID), ("username", STR), ("email", STR), ("role", STR), ("name", STR)),
    "approval_requests": _schema(
        ("id", ID), ("requestor_id", ID), ("approver_id", ID), ("request_type", STR), ("status", STR),
        ("created_at", TS)),
    "credit_applications": _schema(
        ("seq", ID), ("customer_id", ID), ("bill_id", ID), ("amount", MONEY), ("created_by", ID),
        ("requested_at", TS)),
}

# The first column of each table is its key (readings, auth_events and
# credit_applications repeat a seq only for identical copies of a row).
KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

# The tables that the load report and the table profile cover.
TABLE_NAMES: tuple[str, ...] = (
    "customer_accounts", "employees", "water_rates", "system_settings", "billing", "cashier_billing",
    "payment_submissions", "customer_files", "customer_credit_transactions", "audit_logs", "readings", "auth_events")
