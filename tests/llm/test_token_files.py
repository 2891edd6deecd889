import os
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard
from pyarrow import fs
from tokenizers import Tokenizer

from aqualedger.llm import token_files

TEXTS = ["", None, "plain words in a row", "  two  spaces   three\n \n and\tlines \n", " ", "a\x1cb \x1d c\x85 d e   f", "it's we'll DON'T 123,456",
         "naïve – 東京 🎉🎉  emoji", "<|endoftext|> is a token of its own <|endoftext|>", "trailing ", "\n\n x", "word " * 40_000]


def plain_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return tokenizer.encode(text or "", add_special_tokens=False).ids + [2]


@pytest.fixture(scope="module")
def files(spark):
    rows = [(i * 7 % 12, text, "extra") for i, text in enumerate(TEXTS)] + [(None, "no id", None), (3, "same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, start string")
    return rows, token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)


def test_reads_back_what_the_tokenizer_gives(spark, files):
    rows, written = files
    order = sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0, row[1] is not None, row[1] or ""))
    ids = [plain_ids(text) for _, text, _ in order]
    starts = accumulate(map(len, ids), initial=0)
    expected = [(row[0], start, len(found), zlib.crc32(np.array(found, "<u4").tobytes())) for row, start, found in zip(order, starts, ids)]
    found = token_files.read_token_files(spark, written)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(map(tuple, found.collect()), key=lambda row: row[1]) == expected


def test_single_documents_and_plain_decompression(files):
    _, written = files
    for path, count in written:
        where, name = fs.FileSystem.from_uri(path)
        with where.open_input_file(name) as source:
            reader = token_files.TokenFileReader(source)
            alone = [reader.ids(row).tolist() for row in reversed(range(len(reader.counts)))][::-1]
            source.seek(0)
            content = zstandard.ZstdDecompressor().stream_reader(source.read(), read_across_frames=True).read()
        assert np.frombuffer(content, "<u2").tolist() == [i for ids in alone for i in ids]
        assert len(content) == 2 * count


def test_damage_is_noticed(files, tmp_path):
    path = max(files[1], key=lambda file: file[1])[0]
    where, name = fs.FileSystem.from_uri(path)
    content = bytearray(where.open_input_stream(name, compression=None).read())
    reader = token_files.TokenFileReader(fs.LocalFileSystem().open_input_file(name))
    table = len(content) - 9 - 12 * len(reader.frames)
    content[table + 8] ^= 1  # the first frame's checksum
    (tmp_path / "damaged").write_bytes(content)
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "damaged")) as source, pytest.raises(ValueError):
        token_files.TokenFileReader(source).ids(0)


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    written = token_files.write_token_files(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    assert written == [] and token_files.read_token_files(spark, written).collect() == []
