import random
import re

import xxhash

from aqualedger.llm import simhash

SCHEMA = "doc_id bigint, text string, component_id string"


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(prints, max_bits):
    """Smallest id reachable from each id, by comparing all pairs."""
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= max_bits and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def test_fingerprints_and_groups_equal_brute_force(spark):
    rng = random.Random(3)
    words = [f"Wörd{i}" for i in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    texts = [None, "", "\t \n", "one", "one two", "A\x0bB\x0cc", "word " * 30_000, *base, *base[:10]]
    for text in base[:20]:  # near copies
        parts = text.split()
        texts += [" ".join([*parts, rng.choice(words)]), text.upper()]
    rows = [(i, text, "x") for i, text in enumerate(texts)]
    prints = {i: plain_fingerprint(text) for i, text, _ in rows}
    expected = components(prints, 2)
    found = {r.doc_id: (r.bits % (1 << 64), r.component_id)
             for r in simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {i: (prints[i], expected[i]) for i in prints}


def test_links_of_any_allowed_distance(spark):
    rng = random.Random(4)
    start = [rng.getrandbits(64) for _ in range(15)]
    values = {value ^ sum(1 << bit for bit in rng.sample(range(64), flips)) for value in start for flips in (0, 1, 2, 3, 4, 5)}
    signed = {simhash._signed(value) for value in values}
    for max_bits in (1, 2, 3):
        edges = simhash.linked_fingerprints(spark.createDataFrame([(v,) for v in signed], "bits bigint"), max_bits)
        roots = {r.node: r.root for r in simhash.connected_components(edges).collect()}
        expected = components({v: v % (1 << 64) for v in signed}, max_bits)
        assert {v: roots.get(v, v) for v in signed} == expected


def test_no_documents(spark):
    assert simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA)).collect() == []
