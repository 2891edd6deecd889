"""Tables read back from a plain-text database dump; its content is made up for the tests."""

import os
from datetime import datetime
from decimal import Decimal

import pytest

from aqualedger.sources.dumps import lines_for, part_index, read_dump

DUMP = r'''-- a dump
SET client_encoding = 'UTF8';
COPY public.users (name, id, "email", extra) FROM stdin;
COPY public.audit_logs (id) FROM stdin;	1	\N	x
	2		x
tab\there\\n \\\n end\\	3	é "q" 'q'	x
\.

COPY archive.users (id) FROM stdin;
9
\.
COPY public.audit_logs (id, "timestamp", details) FROM stdin;
1	2024-01-02 03:04:05.123456	{"a": "b\\nc"}
\.
COPY customer_accounts (senior_citizen, id, credit_balance) FROM stdin;
t	1	10.50
f	2	\N
\.
COPY public.employees (id) FROM stdin;
\.
'''


@pytest.fixture()
def dump(scratch_dir):
    path = os.path.join(scratch_dir, "dump.sql")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write(DUMP.replace("'q'", "'q'\r".replace("\r", "\\r")))
    return path


@pytest.mark.parametrize("split", ["128m", "40b"])
def test_values_survive_in_any_column_order_and_split(spark, dump, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        users = {row.id: (row.name, row.email, row.role) for row in read_dump(spark, dump, "users").collect()}
        assert users == {1: ("COPY public.audit_logs (id) FROM stdin;", None, None), 2: ("", "", None),
                         3: ("tab\there\\n \\\n end\\", "é \"q\" 'q'\r", None)}
        audit = read_dump(spark, dump, "audit_logs").collect()
        assert [(row.id, row.timestamp, row.details) for row in audit] == [(1, datetime(2024, 1, 2, 3, 4, 5, 123456), '{"a": "b\\nc"}')]
        accounts = read_dump(spark, dump, "customer_accounts").collect()
        assert {(row.id, row.senior_citizen, row.credit_balance) for row in accounts} == {(1, True, Decimal("10.50")), (2, False, None)}
        assert read_dump(spark, dump, "employees").isEmpty() and read_dump(spark, dump, "billing").isEmpty()
        assert [row.id for row in read_dump(spark, dump, "users", namespace="archive").collect()] == [9]
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_dump_in_parts_reads_as_one(spark, scratch_dir):
    """Tables go on over the parts, and the parts' order is that of their names and not of their sizes."""
    parts = ["COPY public.users (id, name) FROM stdin;\n1\ta\n", "2\tb\n" * 50, "3\tCOPY x (id) FROM stdin;\n",
             "4\td\n\\.\n\nCOPY public.employees (id) FROM stdin;\n", "7\n8\n", "\\.\n"]
    for number, text in enumerate(parts):
        with open(os.path.join(scratch_dir, f"dump.sql.{number:02d}"), "w", encoding="utf-8") as file:
            file.write(text)
    users = read_dump(spark, scratch_dir, "users", in_parts=True).collect()
    assert sorted((row.id, row.name) for row in users) == [(1, "a"), *[(2, "b")] * 50, (3, "COPY x (id) FROM stdin;"), (4, "d")]
    assert sorted(row.id for row in read_dump(spark, scratch_dir, "employees", in_parts=True).collect()) == [7, 8]
    with pytest.raises(Exception, match="ends inside the table users"):
        read_dump(spark, scratch_dir, "users").collect()


@pytest.mark.parametrize("split", ["128m", "40b"])
def test_parts_that_hold_only_other_tables_are_left_out(spark, scratch_dir, split):
    """Rows that look like the start of another table don't mislead the index."""
    like = "COPY public.employees (id) FROM stdin;\n"
    parts = ["COPY public.users (name) FROM stdin;\na\n", like + "b\n" * 50, like + "\\N\n\\.\n\nCOPY archive.users (name) FROM stdin;\n",
             "c\n" * 5, "\\.\nCOPY public.employees (id) FROM stdin;\n7\n", "8\n8\n", "\\.\nCOPY public.billing (bill_id) FROM stdin;\n", "9\n"]
    for number, text in enumerate(parts):
        with open(os.path.join(scratch_dir, f"dump.sql.{number:02d}"), "w", encoding="utf-8") as file:
            file.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        index = part_index(spark, scratch_dir)
        read = lambda name, **more: read_dump(spark, scratch_dir, name, in_parts=True, index=index, **more)
        assert sorted(row.name or "" for row in read("users").collect()) == ["", *[like.strip()] * 2, "a", *["b"] * 50]
        assert [row.name for row in read("users", namespace="archive").collect()] == ["c"] * 5
        assert sorted(row.id for row in read("employees").collect()) == [7, 8, 8]
        assert read("audit_logs").isEmpty()
        with pytest.raises(Exception, match="ends inside the table billing"):
            read("billing").collect()
        lines = {row.value for row in lines_for(spark, scratch_dir, "employees", index)[1].collect()}
        assert {"7", "8"} < lines and not {"b", "c", "9"} & lines
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_dump_that_ends_inside_the_table_stops_the_job(spark, scratch_dir):
    path = os.path.join(scratch_dir, "cut.sql")
    with open(path, "w", encoding="utf-8") as file:
        file.write("COPY public.users (id) FROM stdin;\n1\n2")
    with pytest.raises(Exception, match="ends inside the table users"):
        read_dump(spark, path, "users").collect()
