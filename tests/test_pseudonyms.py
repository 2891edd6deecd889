"""Copies without names; people and details are made up for the tests."""

import json

import pytest

from aqualedger.operators.pseudonyms import deidentified_audit, deidentified_people, details_without_names, pseudonym
from tests.test_worked_examples import rows

SECRET = "made up for the test"


def test_only_texts_under_name_keys_change():
    details = r'''{"UserName" : "ana", "amount": 1.10, "big": 12345678901234567890123, "note": "\"name\": \"ana\"", "name": ["ana", {"Full_Name": "Ana \"A\" Cruz"}],
      "lastName": "", "reviewed_by": null, "customer_name": "ana", "name": "ben", "username": 7}'''
    found = details_without_names(details, SECRET)
    expected = json.loads(details)
    expected["UserName"] = expected["customer_name"] = pseudonym("ana", SECRET)
    expected["name"] = pseudonym("ben", SECRET)
    assert json.loads(found) == expected
    assert '"amount": 1.10, "big": 12345678901234567890123' in found
    assert pseudonym('Ana "A" Cruz', SECRET) in found and "Cruz" not in found


@pytest.mark.parametrize("text", ["", "ana", "{'name': 'ana'}", '{"name": "ana"', '{"name": "ana"} x', '{"name": NaN}', "[" * 200_000])
def test_details_that_are_not_json_are_dropped(text):
    assert details_without_names(text, SECRET) is None


def test_long_details_take_linear_time():
    text = json.dumps({"note": "\\\"" * 500_000, "name": "a" * 1_000_000})
    assert json.loads(details_without_names(text, SECRET))["name"] == pseudonym("a" * 1_000_000, SECRET)


def test_tables_share_pseudonyms_and_lose_contact_data(spark):
    people = rows(spark, "customer_accounts", {"id": 1, "username": "ana", "first_name": "Ana", "last_name": "", "email": "a@x.ph", "city": "Lipa"},
                  {"id": 2, "username": None, "first_name": "ana ", "phone_number": "0917"})
    logs = rows(spark, "audit_logs", {"id": 5, "user_id": 1, "action": "login", "details": '{"username": "ana"}'}, {"id": 6, "details": None})
    first, second = deidentified_people(people, SECRET).orderBy("id").collect()
    assert {"email", "phone_number", "street", "birthdate"}.isdisjoint(first.asDict()) and first.city == "Lipa"
    assert first.last_name == "" and second.username is None
    assert len({first.username, first.first_name, second.first_name, "ana", "Ana", "ana "}) == 6
    audit = deidentified_audit(logs, SECRET).orderBy("id").collect()
    assert [row.details and json.loads(row.details) for row in audit] == [{"username": first.username}, None]
    assert pseudonym("ana", SECRET) == first.username != pseudonym("ana", "another secret")
