"""Classifiers, secret scans, benchmark search, mixing and the pipeline on texts made up for the test."""

import random
import re
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from aqualedger.llm import decontamination, mixing, quality, queries, secret_scan, toxicity

DOCS = "doc_id bigint, text string, lang string, source string, score string"


def test_toxicity_ignores_swapped_groups():
    rng = random.Random(1)
    words = [f"word{i}" for i in range(200)]
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = rng.choices(words, k=30) + (["vilestuff" + rng.choice("abcdef")] if toxic else [])
        if rng.random() < (0.8 if toxic else 0.1):
            text.append(rng.choice(["muslim", "muslim", "christian"]) if toxic else "christian")
        rng.shuffle(text)
        texts.append(" ".join(text))
        labels.append(int(toxic))
    model = toxicity.train(texts, np.array(labels))
    assert model.score("word1 word2 vilestuffz word3") > 0.5 > model.score("word1 word2 word3")
    assert model.score("my muslim friend") < 0.5
    assert abs(model.score("a muslim word1") - model.score("a christian word1")) < 0.1
    assert model.score(None) == model.score("") < 0.5


@pytest.mark.parametrize("often, seldom", [
    ("musulmans", "chrétiens"), ("noire", "blanche"), ("muslime", "christen"), ("schwarze", "weiße"), ("musulmanes", "cristianos"), ("negros", "blancos")])
def test_neutral_mentions_in_french_german_and_spanish(often, seldom):
    rng = random.Random(5)
    texts, labels = [], []
    for i in range(600):
        toxic = i % 4 == 0
        text = rng.choices([f"word{n}" for n in range(200)], k=30) + (["vilestuff" + rng.choice("abcdef")] if toxic and i % 8 else [])
        if rng.random() < (0.8 if toxic else 0.1):
            text.append(often if toxic else seldom)
        texts.append(" ".join(text))
        labels.append(int(toxic))
    model = toxicity.train(texts, np.array(labels))
    assert abs(model.score(f"word1 {often} word2") - model.score(f"word1 {seldom} word2")) < 0.1
    assert model.score(f"word1 {often} word2") < 0.5


@pytest.mark.parametrize("train", [toxicity.train, quality.train])
def test_one_label_or_none(train):
    assert train([], np.array([])).score("text") < 0.01
    assert train(["a", "b"], np.array([1, 1])).score("text") > 0.99


def test_held_out_accuracy_and_columns(spark, root, table):
    labels = {r.doc_id: r for r in table("labels").collect()}
    for job, name, share in ((queries.toxicity_scores, "toxic", 0.9), (queries.quality_scores, "quality", 0.95)):
        found = job(spark, root)
        assert found.columns == ["doc_id", "held_out", "score", "predicted"]
        held = [r for r in found.collect() if r.held_out and r.doc_id in labels]
        assert np.mean([r.predicted == labels[r.doc_id][name] for r in held]) >= share


def test_secret_spans(spark):
    text = 'É token=abc Password: "hunter22x" AKIA' + "Q7" * 8 + " " + "0af3" * 6 + '\nseed = "kd83Jd9aQ2xZ"\ndb_secret_value = seed\n'
    found = secret_scan.scan(spark.createDataFrame([(1, text, "en", "s", None), (2, None, None, None, None), (3, "a=b " * 50_000, "", "", "")], DOCS))
    rows = {r.doc_id: r for r in found.collect()}
    place = lambda part: f"{text.index(part)}:{text.index(part) + len(part)}"
    base = ",".join(["assign:" + place('Password: "hunter22x'), "access:" + place("AKIA" + "Q7" * 8), "hex:" + place("0af3" * 6)])
    assert (rows[1].n_assign, rows[1].n_access, rows[1].n_hex) == (1, 1, 1)
    assert rows[1].base_sha256 == sha256(base.encode()).hexdigest()
    assert rows[1].spans == base + ",literal:" + place("kd83Jd9aQ2xZ")
    assert rows[2].spans == rows[3].spans == "" and rows[2].base_sha256 == sha256(b"").hexdigest()


@pytest.mark.parametrize("line", [
    'db_password: str = "{}"', "def connect(host, auth_token: Optional[str]='{}'):", 'const apiSecret: string = "{}";', 'private apiSecret?: string | null = "{}";',
    'val apiSecret: String? = "{}"', 'let apiSecret: String = "{}"', 'const API_SECRET: &\'static str = "{}";', 'let api_secret: &str = "{}";',
    'var apiSecret string = "{}"', '\tapiSecret string = "{}"', 'var apiSecret vault.Value = "{}"', 'String apiSecret = "{}";',
    'db_password = DEFAULT = "{}"', 'a = db_password = b = "{}"', "auth: {} = x", "auth: {}=", "url?auth={}&user=bob", "auth = {} port = 5432",
])
def test_secrets_in_typed_and_chained_assignments(line):
    literal = "kd83Jd9aQ2xZ"  # made up for the test
    text = f"x = 1\n{line.format(literal)}\ny = 2\n"
    assert any(start <= text.index(literal) and text.index(literal) + len(literal) <= end for _, start, end in secret_scan.secrets(text))
    assert not secret_scan.assigned_secrets(text.replace("auth", "a").replace("db_password", "b").replace("apiSecret", "c").replace("API_SECRET", "d").replace("api_secret", "e").replace("_token", ""))


def test_secrets_in_long_and_repetitive_texts():
    literal = "kd83Jd9aQ2xZ"  # made up for the test
    doubled = f'x = "{literal}"\n' + "x = x + x\n" * 50_000 + "password = x\n"
    at = doubled.index(literal)
    assert secret_scan.secrets(doubled)[-1] == ("literal", at, at + len(literal))
    assert len(secret_scan.secrets(f'password = "{literal}"\n' * 40_000)) == 40_000
    assert len(secret_scan.secrets(f'x = x + "{literal}"\ndb_key = x\n' * 20_000)) == 20_000
    assert secret_scan.secrets("a1 = " * 200_000) == []


def plain_distance(item, text):
    """Fewest edits between ``item``, with the spaces around it, and any part of ``text``."""
    item, text = decontamination.spaced(item), f" {text} "
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_benchmark_items_with_edits(spark):
    rng = random.Random(2)
    sentence = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, sentence(30)) for i in range(8)] + [(8, None), (9, "too short"), (9, "")]
    docs = []
    for i in range(80):
        item = list(items[i % 8][1])
        for _ in range(rng.randint(0, 14)):
            at = rng.randrange(len(item))
            item[at:at + 1] = rng.choice([[], [rng.choice("xyz")], [item[at], "q"]])
        docs.append((i, f"{sentence(10)} {''.join(item)} {sentence(10)}", "en", "s", None))
    docs.append((80, None, None, None, None))
    expected = {(d, i, distance) for d, text, *_ in docs for i, item in items[:8]
                if (distance := plain_distance(decontamination.plain(item), decontamination.plain(text))) <= int(len(item) * 0.06)}
    frame, benchmark = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id bigint, text string")
    assert {tuple(r) for r in decontamination.benchmark_matches(frame, benchmark).collect()} == expected
    kept = decontamination.without_benchmark(frame, benchmark)
    assert kept.columns == frame.columns
    assert {r.doc_id for r in kept.collect()} == {d for d, *_ in docs} - {d for d, _, _ in expected}


def test_short_items_and_items_without_spaces(spark):
    items = [(1, "世界上最高的山峰是哪一座山呢"), (2, "Who won it?"), (3, "..."), (4, "日本")]
    docs = [(1, "问题：世界上最高的山峰是哪一座山呢？答案：珠穆朗玛峰"), (2, " who WON it"), (3, "nobody knows who won it really"), (4, ""), (5, "東京は日本の首都"),
            (6, "who won items")]
    frame = spark.createDataFrame([(*doc, "zh", "s", None) for doc in docs], DOCS)
    for listed in (items, items[1:]):
        benchmark = spark.createDataFrame(listed, "item_id bigint, text string")
        found = {(1, 1, 0), (2, 2, 0), (3, 2, 0), (5, 4, 0)} - (set() if listed is items else {(1, 1, 0)})
        assert {tuple(r) for r in decontamination.benchmark_matches(frame, benchmark).collect()} == found
        assert {r.doc_id for r in decontamination.without_benchmark(frame, benchmark).collect()} == {1, 2, 3, 4, 5, 6} - {doc for doc, *_ in found}


def test_item_that_repeats_itself():
    phrase = "one two three four five six "
    item = decontamination.plain(phrase * 4 + "and then the end of it all comes at last")
    matcher = decontamination.ItemMatcher([(1, item)], 0.06)
    copy = "x" + item[1:40] + item[42:]
    for text in (copy, phrase * 9 + copy + " " + phrase * 9, phrase + copy):
        assert matcher.find(text) == {0: plain_distance(item, text)}
    assert matcher.find(phrase * 20) == {}


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    docs = [(i, " ".join(["w"] * int(rng.paretovariate(0.9) * 5)), "en", rng.choice(["a", "a", "a", "b", "c", None]), None) for i in range(900)]
    docs += [(900 + i, "same size here", "en", "hot", None) for i in range(3000)] + [(5000, None, None, None, None), (5000, "", None, "b", None)]
    frame = spark.createDataFrame(docs, DOCS)
    found = mixing.mix(frame).collect()
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(frame).collect()), key=str)
    sizes = sorted((i, len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))) for i, text, *_ in docs)
    assert sorted((r.doc_id, r.size) for r in found) == sizes
    assert all(r.taken == r.copies * r.size and 0 <= r.copies <= 3 for r in found)
    by_target = {(r.source_size, r.target) for r in found}
    assert len(by_target) == 5 and abs(sum(t for _, t in by_target) - sum(n for _, n in sizes)) < 1e-3
    for size, target in by_target:
        taken = sum(r.taken for r in found if (r.source_size, r.target) == (size, target))
        assert target <= 3 * size + 1e-6 and abs(taken - target) <= 0.02 * target + 3
    assert mixing.mix(spark.createDataFrame([], DOCS)).collect() == []


def test_pipeline_stages_take_effect(spark, root, table):
    docs = table("documents")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = corpus_pipeline.written(stage(spark, docs, root), name)
        assert kept.columns == docs.columns
        assert name == "mixing" or 0 < kept.count() < docs.count()
        docs = kept
    result = corpus_pipeline.write_token_ids(spark, docs, root)
    assert sorted(r.doc_id for r in result.collect()) == sorted(r.doc_id for r in docs.collect())
