"""Secrets in text: known shapes, and literals assigned to names that promise a secret.

Besides three fixed patterns, the text is read as source code or configuration:
``name = "literal"``, ``"name": "literal"``, ``name: literal``, ``name: type = "literal"``,
``name = other = "literal"``. A value can be a sum of literals and names of earlier constants. If the target's name is sensitive,
every literal that reaches it is scored by how random it looks.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "literal")

OPERAND = r"""(?:"(?:[^"\\\n]|\\.)*"|'(?:[^'\\\n]|\\.)*'|[^\s"'`,;:=(){}\[\]<>+]+)"""
NAME = r"[A-Za-z_][\w.-]*+"
SET = r"""(?:[ \t]+=(?![=~>])[ \t]*(?=[^\s,;)])|=(?=["']))"""
"""An equals sign that gives a type or a second name a value; the one that pads a Base64 text doesn't."""
BRACKETS = r"""(?:\[[^\n="]{0,80}\]|<[^\n="]{0,80}>)"""
TYPE = rf"""(?:[&*](?:'\w+[ \t]+)?(?:mut[ \t]+)?)?(?:[A-Za-z_][\w.]*+(?:::\w+)*+{BRACKETS}?|{BRACKETS}\w*)[?!]?(?:\[\])*(?:[ \t]*\|[ \t]*[A-Za-z_][\w.]*{BRACKETS}?)*"""
PLAIN_TYPE = r"(?:\*|\[\d*\])?(?:string|byte|rune|any)\b"
PAIR = re.compile(rf"""(?<![\w.-])(?:(var)[ \t]+)?(["']?)(?P<name>{NAME})\2
    (?:[?!]?[ \t]*:[ \t]*(?P<type>{TYPE}){SET}|[ \t]+(?(1){TYPE}|{PLAIN_TYPE}){SET}|[ \t]*(?::=|=>|=(?!=)|:(?![:/]))[ \t]*)
    (?:(?<=[= \t])(?={NAME}{SET})|(?P<value>{OPERAND}(?:[ \t]*\+[ \t]*{OPERAND})*))""".replace("\n    ", ""))
"""A name, perhaps with its type, and its value; no value if that is itself a name that is given one."""
PART = re.compile(OPERAND)
NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 0.9, "credential": 1.0,
    "credentials": 1.0, "apikey": 1.0, "key": 0.7, "auth": 0.6, "bearer": 0.9, "private": 0.6, "signature": 0.5, "salt": 0.5,
}
"""How strongly a part of a name suggests a secret."""
PLACEHOLDER = re.compile(r"(?i)^(?:\$|%|<|\{|x+$|\*+$)|example|changeme|placeholder|your[_-]|dummy|none|null|true|false")
LEAST_LENGTH, LEAST_SCORE = 8, 1.6


def name_score(name: str) -> float:
    return max((SENSITIVE.get(part.lower(), 0.0) for part in NAME_PART.findall(name)), default=0.0)


def literal_score(literal: str) -> float:
    """Bits per character of a literal that could be a secret, else 0."""
    if len(literal) < LEAST_LENGTH or re.search(r"\s", literal) or PLACEHOLDER.search(literal):
        return 0.0
    bits = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    return bits if re.search(r"\d", literal) else bits / 2


class Value:
    """What a name stands for: spans of literals, and the values of the constants that it is made of."""

    __slots__ = ("spans", "constants", "weight")

    def __init__(self):
        self.spans: list[tuple[int, int]] = []
        self.constants: list[Value] = []
        self.weight = 0.0  # of the most sensitive name that it has been scored for

    def reaching(self, weight: float) -> Iterator[tuple[int, int]]:
        """All spans in the value that have not yet been scored for a name of such ``weight``."""
        values = [self]
        while values:
            value = values.pop()
            if value.weight < weight:
                value.weight = weight
                yield from value.spans
                values += value.constants


def assigned_secrets(text: str) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through constants."""
    constants: dict[str, Value] = {}
    found = set()
    names, value, end = [], Value(), -1  # of a chain such as ``a = b = "literal"``
    for pair in PAIR.finditer(text):
        if pair.start() != end:
            names, value = [], Value()
        # What looks like a type or a second name can be a bare value before an equals sign.
        value.spans += [pair.span(group) for group in (["name"] if names else []) + ["type"] if re.search(r"\d", pair[group] or "")]
        names.append(pair["name"])
        if pair["value"] is None:
            end = pair.end()
            continue
        assigned = Value()
        for part in PART.finditer(text, *pair.span("value")):
            if part[0][0] in "\"'":
                assigned.spans.append((part.start() + 1, part.end() - 1))
            elif constant := constants.get(part[0]):
                assigned.constants.append(constant)
            else:
                assigned.spans.append(part.span())
        value.constants.append(assigned)
        constants |= dict.fromkeys(names, assigned)
        if weight := max(map(name_score, names)):
            found.update((start, end) for start, end in value.reaching(weight) if weight * literal_score(text[start:end]) >= LEAST_SCORE)
        end = -1
    return found


def secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret by position; an assigned literal inside another match isn't repeated."""
    marked = "=" in text or ":" in text
    base = [("assign", *match.span()) for match in ASSIGN.finditer(text) if len(match[2]) >= 6] if marked else []
    base += [("access", *match.span()) for match in ACCESS.finditer(text)] if "AKIA" in text else []
    base += [("hex", *match.span()) for match in HEX.finditer(text)]
    literals = assigned_secrets(text) if marked else ()
    spans = sorted(base + [("literal", start, end) for start, end in literals], key=lambda span: (span[1], KINDS.index(span[0]), span[2]))
    found, covered = [], 0  # covered: where the matches so far end
    for span in spans:
        if span[0] != "literal":
            covered = max(covered, span[2])
        elif span[2] <= covered:
            continue
        found.append(span)
    return found


def written_out(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def scan(docs: DataFrame) -> DataFrame:
    """Secrets of every row of ``docs`` (``doc_id``, ``text``; null text: empty; other columns are ignored).

    Returns ``doc_id``, the numbers ``n_assign``, ``n_access`` and ``n_hex`` of
    matches of the fixed patterns, ``base_sha256`` (digest of their spans) and
    ``spans``: every secret as ``kind:start:end`` in code points.
    """
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[] for _ in range(5)]
            for text in batch.column(1):
                found = secrets(text.as_py() or "")
                base = [span for span in found if span[0] != "literal"]
                kinds = Counter(span[0] for span in base)
                row = (*(kinds[kind] for kind in KINDS[:3]), sha256(written_out(base).encode()).hexdigest(), written_out(found))
                for column, value in zip(columns, row):
                    column.append(value)
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)
