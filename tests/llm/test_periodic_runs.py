import random
from hashlib import sha256

import pytest

from aqualedger.llm import periodic_runs, queries


def plain_runs(words):
    """Every run of at least 12 words, found by trying all periods."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        i = 0
        while i + period < len(words):
            start = i
            while i + period < len(words) and words[i] == words[i + period]:
                i += 1
            if i + period - start >= max(12, 2 * period):
                found.setdefault((start, i + period - start), period)
            i += 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def plain_rest(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in dropped)


def random_words(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randrange(150))]
    for _ in range(rng.randrange(4)):
        start, period = rng.randrange(150), rng.randrange(1, 40)
        for i in range(start + period, min(len(words), start + rng.randrange(1, 120))):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("seed", range(5))
def test_equals_trying_all_periods(seed):
    rng = random.Random(seed)
    for _ in range(20):
        texts = [random_words(rng) for _ in range(rng.randrange(1, 40))]
        found = periodic_runs.collapsed([" ".join(words).encode() for words in texts])
        for words, (runs, rest) in zip(texts, found):
            expected = plain_runs(words)
            assert [tuple(run) for run in runs] == expected and rest.decode() == plain_rest(words, expected)


def test_neighbouring_stretches_of_one_period():
    words = "a b a b a b a b a b a a b a b a b a b a b a b".split()
    assert [tuple(run) for run in next(periodic_runs.collapsed([" ".join(words).encode()]))[0]] == plain_runs(words)


def test_long_texts():
    text = b"la " * 300_000 + b"end " + b"one two three " * 100_000
    runs, rest = next(periodic_runs.collapsed([text]))
    assert [tuple(run) for run in runs] == [(0, 300_000, 1), (300_001, 300_000, 3)] and rest == b"la end one two three"


def test_odd_rows(spark):
    loop = "x y z " * 5
    rows = [(1, None, "a"), (2, "", "a"), (3, " \n ", None), (4, loop, "a"), (4, loop, "a"), (None, "ä b\tc\r\n" * 6, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    found = periodic_runs.periodic_runs(docs).collect()
    assert sorted(map(str, ((r.doc_id, [tuple(run) for run in r.runs], r.text) for r in found))) == sorted(map(str, [
        (1, [], ""), (2, [], ""), (3, [], ""), (4, [(0, 15, 3)], "x y z"), (4, [(0, 15, 3)], "x y z"), (None, [(0, 12, 2)], "ä b c")]))
    digests = {r.doc_id: r for r in queries.run_digests(docs).collect()}
    assert tuple(digests[4])[1:6] == (1, 0, 15, 3, 5000) and tuple(digests[1])[1:6] == (0, None, None, None, None)
    assert digests[4].runs_sha256 == sha256(b"0,15,3\n").hexdigest() and digests[1].runs_sha256 == sha256(b"").hexdigest()
    assert periodic_runs.periodic_runs(docs.limit(0)).collect() == []
