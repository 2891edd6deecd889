"""The corpus pipeline's stages on odd rows, and repeated runs."""

import os

import pytest

import corpus_pipeline
from aqualedger.session import checkpoint_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES[:-1], ids=lambda stage: stage[0])
def test_odd_rows_and_any_partitions(spark, root, stage):
    prose = "the old bridge opened again at noon and bands played on both banks until the rain came"
    rows = [(1, prose, "en", "a", 5), (1, prose, "en", "a", 5), (1, prose + " again", "en", "b", 5), (None, prose, None, None, None), (2, None, None, "a", 0),
            (3, "", "en", None, 0), (4, "word " * 30_000, "en", "b", 150_000)] + [(9, f"number {i} of many texts", "en", "a", 1) for i in range(40)]
    docs = spark.createDataFrame(rows, DOCS)
    runs = [stage[1](spark, docs.repartition(n), root) for n in (1, 5)]
    found = [sorted(map(str, run.collect())) for run in runs]
    assert found[0] == found[1] and 0 < len(found[0]) and runs[0].columns == docs.columns
    assert {*found[0]} <= {*map(str, docs.collect())}
    assert stage[1](spark, docs.limit(0), root).collect() == []


def test_a_run_leaves_only_its_result(spark, root):
    base = checkpoint_dir(spark).removeprefix("file:")
    before = set(os.listdir(base)) if os.path.isdir(base) else set()
    result = corpus_pipeline.run(spark, root.replace("sf0.01", "sf0.001"))
    assert result.count() > 0
    assert sorted(name.rsplit("-", 1)[0] for name in set(os.listdir(base)) - before) == ["stage-token_files", "token-files"]
