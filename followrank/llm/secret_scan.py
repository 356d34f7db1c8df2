"""Secrets in texts, found through a trigram index of each block of documents.

Every rule's expression gives a query of trigrams that its matches must hold.
A block of documents gets an inverted index of just those trigrams; the
postings are intersected, and only documents that pass are searched with the
expression. Rules without such trigrams search every document.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.tables import read_table, text_blocks, text_or_empty
from followrank.llm.trigram_queries import Clauses, compiled, trigram_clauses


class Rule(NamedTuple):
    """A kind of secret: matches whose ``group`` has fewer than ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False


#: In the order in which spans with the same start are listed.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6, True),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)


class _Scanner:
    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.queries: list[Clauses] = [trigram_clauses(r.pattern) for r in rules]
        self.trigrams = sorted({t for query in self.queries for clause in query for t in clause})
        self.search: list[Callable[[str], Iterator[re.Match]]] = []
        for r in rules:
            pattern = r.pattern
            if re.fullmatch(r"\[[^\]]+\]\+", pattern) and r.group == 0:
                pattern = f"{pattern[:-1]}{{{r.least},}}"  # a run of one class: shorter runs need no match of their own
            self.search.append(compiled(pattern, r.any_case).finditer)

    def candidates(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each rule, the places in ``texts`` of those that may match."""
        folded = [t.lower() for t in texts]
        postings = {t: np.fromiter((t in text for text in folded), bool, len(texts)) for t in self.trigrams}
        for query in self.queries:
            passed = np.ones(len(texts), bool)
            for clause in query:
                passed &= np.logical_or.reduce([postings[t] for t in clause])
            yield np.flatnonzero(passed)

    def spans(self, texts: list[str]) -> list[list[dict]]:
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for order, (rule, search, places) in enumerate(zip(self.rules, self.search, self.candidates(texts))):
            for i in places.tolist():
                for m in search(texts[i]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[i].append((m.start(), order, m.end()))
        return [[{"kind": self.rules[order].kind, "start": a, "end": b} for a, order, b in sorted(spans)] for spans in found]


def secret_spans(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, spans`` for each input row: all secrets as ``(kind, start, end)`` in code points, end exclusive.

    Each rule's matches are leftmost and do not overlap; different rules may
    overlap. Spans come by start, then in the order of the rules. Null and empty
    texts have none. Repeated rows each come back; other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _Scanner(rules)
        for batch in batches:
            for part in text_blocks(batch.column(1)):
                rows = batch.slice(part.start, part.stop - part.start)
                spans = pa.array(scanner.spans(rows.column(1).to_pylist()), kind)
                yield pa.RecordBatch.from_arrays([rows.column(0), spans], [id_col, "spans"])

    rows = docs.select(id_col, text_or_empty(text_col).alias("text"))
    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(scan, f"`{id_col}` {id_type}, spans array<struct<kind:string,start:int,end:int>>")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many secrets each document holds and where; the first three kinds are also counted and hashed apart."""
    base = [r.kind for r in RULES[:3]]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_spans(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        *map(number, base),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
