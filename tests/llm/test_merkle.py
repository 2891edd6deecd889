from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from aqualedger.llm import merkle

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, leaf int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def climb(nodes):
    """Root of ``nodes`` and the sibling digests of each on the way up."""
    above, proofs = [(node, [i]) for i, node in enumerate(nodes)], [[] for _ in nodes]
    while len(above) > 1:
        runs = [above[i:i + 3] for i in range(0, len(above), 3)]
        for run in runs:
            for place, (_, leaves) in enumerate(run):
                for i in leaves:
                    proofs[i].append(("".join(d for d, _ in run[:place]), "".join(d for d, _ in run[place + 1:])))
        above = [(digest(*(d for d, _ in run)), [i for _, leaves in run for i in leaves]) for run in runs]
    return above[0][0], proofs


def expected(rows):
    sources = sorted({row[1] for row in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = []
    for source in sources:
        own = sorted((row for row in rows if row[1] == source), key=lambda row: (row[0] is not None, row[0] or 0, leaf(row)))
        trees.append((own, *climb([leaf(row) for row in own])))
    root, tops = climb([subroot for _, subroot, _ in trees])
    return sorted((str(row[0]), leaf(row), subroot, root, proof + top)
                  for (own, subroot, proofs), top in zip(trees, tops) for row, proof in zip(own, proofs))


def found(spark, rows):
    out = merkle.manifest(spark.createDataFrame(rows, SCHEMA)).collect()
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, [tuple(step) for step in r.proof]) for r in out)


@pytest.mark.parametrize("sizes", [[1], [3, 1], [100, 4, 1, 9, 2]])
def test_equals_plain_trees(spark, sizes):
    rows = [(1000 * s + i * 7 % 1000, f"ß{s}" if s else None, None if i % 5 else "en", i, f"text {i}\n–" if i % 4 else None, 0)
            for s, n in enumerate(sizes) for i in range(n)]
    assert found(spark, rows) == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a", "en", 1, "x", 0)] * 5 + [(None, "a", None, None, "", 1), (None, None, None, None, None, 1), (1, "a", "en", 1, "y", 0)]
    assert found(spark, rows) == expected(rows)


def test_no_rows(spark):
    assert found(spark, []) == []


def test_changed_documents_are_noticed(spark):
    rows = [(i, "a" if i % 3 else "b", "en", 3, f"{i}", 0) for i in range(20)]
    text = F.when(F.col("doc_id") == 7, F.lit("changed")).otherwise(F.col("text"))
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("now", merkle.leaf_digest(text=text))
    valid = F.col("root") == merkle.folded_root(F.col("now"), F.col("proof"))
    assert {row.doc_id for row in merkle.manifest(docs, keep=("now",)).filter(~valid).collect()} == {7}
