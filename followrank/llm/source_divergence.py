"""How far the sources of a language differ in their words.

Each source of a language has a smoothed share for every term that the
language keeps. Two sources differ by ``floor((p - q)^2 / (p + q))``, summed
over all terms. Most terms occur in few sources, so the sum starts from what
two absent terms add, and only the terms that one of both holds correct it.

Terms lie in an index: one row for each term, with the sources that hold it.
A task takes its part of the index. It goes source by source, follows the
source's terms through the index to the other sources, and adds up one number
for each of them. These sums leave the task, never the single meetings.

Shares are integers in billionths, and all arithmetic is exact for up to 9e15
words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.tables import read_table, saved, text_blocks, text_or_empty

#: Documents of a language that must hold a term, at least, and terms that are listed for a source.
LEAST_DOCS, TOP_TERMS = 10, 10

#: Terms that a task counts before it passes them on, and meetings of sources and terms that it compares at once.
MOST_COUNTED, MOST_POSTINGS = 250_000, 2_000_000

#: Bytes of a long text that are split into terms at once.
SPLIT_BYTES = 1 << 20

#: ASCII letters in lower case and all bytes of other characters belong to terms; all else separates them.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in UTF-8, in one or more lists."""
    text, at = text.translate(TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + SPLIT_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def term_index(docs: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang, term, postings``: the sources that hold a term and how often, if enough documents of the language do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[tuple, Counter] = defaultdict(Counter)
        holders: dict[tuple, Counter] = defaultdict(Counter)

        def counted() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in words.items():
                held = holders[lang, source]
                columns = [
                    pa.repeat(pa.scalar(lang, pa.string()), len(found)), pa.repeat(pa.scalar(source, pa.string()), len(found)),
                    pa.array(found, pa.binary()).cast(pa.string()), pa.array(found.values(), pa.int64()),
                    pa.array([held[term] for term in found], pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "term", "count", "docs"])
            words.clear()
            holders.clear()

        for batch in batches:
            for part in text_blocks(batch.column(2)):
                rows = batch.slice(part.start, part.stop - part.start)
                for lang, source, text in zip(*(c.to_pylist() for c in rows.columns)):
                    held: set[bytes] = set()
                    for some in terms(text):
                        words[lang, source].update(some)
                        held.update(some)
                    holders[lang, source].update(held)
                if sum(map(len, words.values())) > MOST_COUNTED:
                    yield from counted()
        yield from counted()

    rows = docs.select("lang", "source", F.col("text").cast("binary"))
    return (
        rows.mapInArrow(count, "lang string, source string, term string, count long, docs long")
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("count").alias("count"), F.sum("docs").alias("docs"))
        .groupBy("lang", "term")
        .agg(F.collect_list(F.struct("source", "count")).alias("postings"), F.sum("docs").alias("docs"))
        .filter(F.col("docs") >= least_docs)
        .select("lang", "term", "postings")
    )


def shares(count: np.ndarray, total: np.ndarray | int, kept: int) -> np.ndarray:
    """``1 + floor(10^9 * (count + 2) / (total + 2 * kept))``, by long division in three digits at a time."""
    rest, divisor = np.asarray(count, np.int64) + 2, np.asarray(total, np.int64) + 2 * kept
    share = np.zeros_like(rest)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, divisor)
        share = share * 1000 + digits
    return share + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    """What a term with these two shares adds to the difference of two sources."""
    return (p - q) ** 2 // (p + q)


class Language(NamedTuple):
    """The sources of a language in ascending order, the words that each has in kept terms, and the number of these terms."""

    sources: list[str]
    totals: np.ndarray
    kept: int


def _compared(language: Language, term: pa.Array, postings: pa.ListArray, top: int) -> Iterator[tuple[int, list[dict], list[int]]]:
    """For each source its number, its most marked terms, and what these index rows add to its difference from each later source."""
    flat = postings.flatten()
    count = flat.field("count").to_numpy()
    holder = pc.index_in(flat.field("source"), pa.array(language.sources)).to_numpy()
    starts = postings.offsets.to_numpy() - postings.offsets[0].as_py()
    row = np.repeat(np.arange(len(term)), np.diff(starts))
    share = shares(count, language.totals[holder], language.kept)
    overall = shares(np.add.reduceat(count, starts[:-1]), int(language.totals.sum()), language.kept)
    absent = shares(np.zeros(len(language.sources)), language.totals, language.kept)
    # How many terms each source has with each share.
    kinds, times = np.unique(np.stack([holder, share]), axis=1, return_counts=True)
    by_holder = np.argsort(holder, kind="stable")
    ends = np.searchsorted(holder[by_holder], np.arange(len(absent) + 1))
    for i, base in enumerate(absent):
        own = by_holder[ends[i] : ends[i + 1]]
        both_absent = difference(base, absent)
        sums = len(term) * both_absent
        # Terms that the others hold, against a term that is absent here.
        np.add.at(sums, kinds[0], times * (difference(base, kinds[1]) - both_absent[kinds[0]]))
        # Terms held here, against terms that are absent there.
        for p, n in zip(kinds[1][kinds[0] == i], times[kinds[0] == i]):
            sums += n * (difference(p, absent) - both_absent)
        # Terms that both hold: through the index to all their holders, instead of the two corrections above.
        width = np.diff(starts)[row[own]]
        met = np.repeat(starts[row[own]] - np.r_[0, np.cumsum(width)[:-1]], width) + np.arange(width.sum()) if own.size else own
        p, q, peer = np.repeat(share[own], width), share[met], holder[met]
        np.add.at(sums, peer, difference(p, q) - difference(p, absent[peer]) - difference(base, q) + both_absent[peer])
        marked = own[share[own] > overall[row[own]]]
        value = difference(share[marked], overall[row[marked]])
        if value.size > top:
            least = np.partition(value, -top)[-top]
            marked, value = marked[value >= least], value[value >= least]
        named = zip(value.tolist(), term.take(pa.array(row[marked])).to_pylist())
        best = sorted(named, key=lambda x: (-x[0], x[1].encode()))[:top]
        yield i, [{"item": item, "value": v} for v, item in best], sums[i + 1 :].tolist()


def _languages(docs: DataFrame, index: DataFrame) -> dict[str, Language]:
    """One entry for each source of each language; the result has a row for every two of them."""
    posting = F.explode("postings").alias("posting")
    totals = index.select("lang", posting).groupBy("lang", F.col("posting.source").alias("source")).agg(F.sum("posting.count").alias("total"))
    kept = {r["lang"]: r["count"] for r in index.groupBy("lang").count().collect()}
    found = defaultdict(dict)
    for r in docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").collect():
        found[r["lang"]][r["source"]] = r["total"] or 0
    return {
        lang: Language(names := sorted(by_source), np.array([by_source[s] for s in names], np.int64), kept.get(lang, 0))
        for lang, by_source in found.items()
    }


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source apart within its language.

    Part "pair" has a row for each other source, the most different first. Part
    "term" lists up to ``top_terms`` terms that the source uses more than its
    language as a whole. Equal values rank by item. ``docs`` has text, lang and
    source; null reads as empty in each, and an empty name is a name like any
    other. A source without kept terms has all shares alike; a language without
    any has differences of 0. An empty table gives an empty result; other
    columns are ignored.
    """
    docs = docs.select(*(text_or_empty(c).alias(c) for c in ("lang", "source", "text")))
    index = saved(term_index(docs, least_docs), "term-index")
    languages = _languages(docs, index)
    known = docs.sparkSession.sparkContext.broadcast(languages)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[pa.RecordBatch]] = defaultdict(list)

        def results(lang: str) -> pa.RecordBatch:
            rows = pa.Table.from_batches(waiting.pop(lang)).combine_chunks().to_batches()[0]
            number, best, sums = zip(*_compared(known.value[lang], rows.column(1), rows.column(2), top_terms))
            columns = [
                pa.repeat(pa.scalar(lang, pa.string()), len(number)), pa.array(number, pa.int32()),
                pa.array(best, pa.list_(pa.struct({"item": pa.string(), "value": pa.int64()}))), pa.array(sums, pa.list_(pa.int64())),
            ]
            return pa.RecordBatch.from_arrays(columns, ["lang", "number", "best", "sums"])

        for batch in batches:
            for lang in pc.unique(batch.column(0)).to_pylist():
                waiting[lang].append(batch.filter(pc.equal(batch.column(0), lang)))
                if sum(len(b.column(2).flatten()) for b in waiting[lang]) > MOST_POSTINGS:
                    yield results(lang)
        yield from map(results, list(waiting))

    found = saved(
        index.mapInArrow(compare, "lang string, number int, best array<struct<item: string, value: long>>, sums array<long>"),
        "source-differences",
    )
    names = docs.sparkSession.createDataFrame(
        [(lang, i, name) for lang, language in languages.items() for i, name in enumerate(language.sources)],
        "lang string, number int, source string",
    )
    sums = (
        found.select("lang", "number", F.posexplode("sums").alias("further", "value"))
        .groupBy("lang", "number", (F.col("number") + F.col("further") + 1).alias("peer"))
        .agg(F.sum("value").alias("value"))
    )
    peers = names.select("lang", F.col("number").alias("peer"), F.col("source").alias("item"))
    pairs = (
        names.join(peers, "lang")
        .filter("number <> peer")
        .join(
            sums.unionByName(sums.select("lang", F.col("peer").alias("number"), F.col("number").alias("peer"), "value")),
            ["lang", "number", "peer"],
            "left",
        )
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    marked = (
        found.select("lang", "number", F.inline("best"))
        .join(F.broadcast(names), ["lang", "number"])
        .select("lang", "source", F.lit("term").alias("part"), "item", "value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (
        marked.withColumn("rank", F.row_number().over(order))
        .filter(F.col("rank") <= top_terms)
        .unionByName(pairs.withColumn("rank", F.row_number().over(order)))
    )


def document_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
