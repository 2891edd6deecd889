import base64
import gzip
import hashlib
import io

import pytest

from aqualedger.llm import warc

SCHEMA = "page_id bigint, url string, html string, digest string"


def archived(spark, rows):
    found = warc.read_archives(warc.normalise_archives(warc.write_archives(spark.createDataFrame(rows, SCHEMA))))
    return sorted(((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in found.collect()), key=str)


def test_round_trip_with_copies_nulls_and_long_pages(spark):
    long = "é\r\n\r\nWARC/1.1\r\n" * 100_000
    rows = [(1, "http://a/", "same", "x"), (5, "http://b/ c\n", "same", None), (3, None, "same", "x"), (2, "u", None, "x"),
            (4, "u", "", "x"), (6, "u", long, "x"), (None, "u", "same", "x"), (7, "u", "own", "x"), (7, "u", "own", "x")]
    last = {"same": 5, "": 4, long: 6, "own": 7}
    expected = []
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        refers = last[html or ""] if page_id is not None and page_id < last[html or ""] else None
        expected.append((page_id, len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode(),
                         "revisit" if refers else "response", refers))
    assert archived(spark, rows) == sorted(expected, key=str)
    assert archived(spark, []) == []


def test_normalised_records_open_alone():
    records = [warc.record(i, "http://a/", b"x" * i * 1000) for i in range(50)]
    whole = gzip.compress(b"".join(records[:20])) + gzip.compress(b"".join(records[20:]) + b"\r\n")
    sink = io.BytesIO()
    index = list(warc.normalise(io.BytesIO(whole), sink))
    assert [gzip.decompress(sink.getvalue()[e["offset"]:e["offset"] + e["length"]]) for e in index] == records
    assert warc.read_record(sink, index[7]["offset"], index[7]["length"])[1] == records[7]


def test_cut_archives_are_refused():
    with pytest.raises(ValueError):
        list(warc.normalise(io.BytesIO(gzip.compress(warc.record(1, "u", b"text")[:-20])), io.BytesIO()))
