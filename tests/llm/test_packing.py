import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from aqualedger.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def best_fit_decreasing(sizes, length):
    """Number of sequences if every piece, from the largest on, goes to the fullest sequence that holds it."""
    rooms = []
    for size in sorted(sizes, reverse=True):
        fitting = [room for room in rooms if room >= size]
        room = min(fitting, default=length)
        if fitting:
            rooms.remove(room)
        rooms.append(room - size)
    return len(rooms)


@pytest.mark.parametrize("sizes", [
    [random.Random(1).randrange(1, 65) for _ in range(400)],
    [random.Random(2).randrange(1, 5) for _ in range(300)] + [64] * 10 + [40] * 20,
])
def test_packs_like_best_fit_decreasing(spark, sizes):
    pieces = spark.createDataFrame(list(enumerate(sizes)), "row bigint, size bigint")
    found = packing.sequences(pieces, 64).collect()
    assert sorted((row.row, row.size) for row in found) == list(enumerate(sizes))
    filled = {}
    for row in found:
        filled[row.sequence_id] = filled.get(row.sequence_id, 0) + row.size
    assert max(filled.values()) <= 64
    assert len(filled) <= 1.02 * best_fit_decreasing(sizes, 64) + 1


def test_sequences_hold_the_tokens(spark):
    texts = ["", None, "some words", "some words", "Word " * 50, "ΑΣ naïve 東京 <|endoftext|> it's", "a b c " * 11]
    rows = [(i % 6, text, "x") for i, text in enumerate(texts)] + [(None, "no id", None)]
    packed = packing.pack(spark.createDataFrame(rows, "doc_id bigint, text string, offset string"), TOKENIZER, 0, length=16)
    encode = Tokenizer.from_file(TOKENIZER).encode
    expected = []
    for doc_id, text, _ in rows:
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected += [(doc_id, at // 16, at, ids[at:at + 16].tobytes()) for at in range(0, len(ids), 16)]
    pieces = packed.collect()
    assert sorted(map(str, ((r.doc_id, r.piece, r.start, bytes(r.ids)) for r in pieces))) == sorted(map(str, expected))
    assert all(r.length == len(r.ids) // 4 and r.ids_crc32 == zlib.crc32(r.ids) for r in pieces)
    for sequence in packing.packed_ids(packed).collect():
        own = sorted((r for r in pieces if r.sequence_id == sequence.sequence_id), key=lambda r: r.offset)
        assert bytes(sequence.ids) == b"".join(r.ids for r in own) and len(sequence.ids) <= 64
        assert [r.offset for r in own] == [sum(r.length for r in own[:i]) for i in range(len(own))]
        assert sequence.doc_ids == [r.doc_id for r in own]


def test_no_documents(spark):
    assert packing.pack(spark.createDataFrame([], "doc_id bigint, text string"), TOKENIZER, 0).collect() == []
