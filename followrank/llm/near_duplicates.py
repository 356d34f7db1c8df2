"""Near duplicates by SimHash, found through deletion variants of fingerprint halves.

Fingerprints of 64 bits link when at most three bits differ. Cut into two
halves, one half then differs by at most one bit. So every half is indexed as
it is and once for each of its bits with that bit left out: two halves with at
most one different bit meet under one of these keys. Fingerprints that meet
are verified on all 64 bits.

Many fingerprints can share a half. Such a bucket is dealt out again by the
same rule over quarters of the other half. What then still meets differs in
18 bits at most, so no bucket can outgrow a task, and none is cut short.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.components import components
from followrank.llm.tables import join_groups, read_table, saved, text_blocks, text_or_empty

SHINGLE_WORDS = 3
MOST_BITS = 3

#: Buckets with more fingerprints than this are dealt out again.
LARGE_BUCKET = 2000

#: Shingles whose bits are counted at once.
COUNTED_AT_ONCE = 1 << 15

LINKS = "a long, b long, bucket long"


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text as a signed 64-bit number; 0 for a text without words.

    A-Z are lower-cased. A shingle is a run of words with single spaces between
    them; a shorter text is one shingle. Bit i is set if it is set in over half
    of the shingles' XXH64 values (seed 42).
    """
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, runs), repeat(42)))
    rows = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(rows), COUNTED_AT_ONCE):
        counts += np.unpackbits(rows[start : start + COUNTED_AT_ONCE], axis=1).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(rows)).view(">i8")[0])


def fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id, print``: the SimHash of every text, as a long; a null text is read as empty."""

    def simhash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = batch.columns
            for part in text_blocks(texts):
                prints = [fingerprint(t, shingle_words) for t in texts[part].to_pylist()]
                yield pa.RecordBatch.from_arrays([ids[part], pa.array(prints, pa.int64())], ["id", "print"])

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(simhash, f"id {rows.schema['id'].dataType.simpleString()}, print long")


def _variants(print_: Column) -> Column:
    """The 66 keys of a fingerprint: each half as it is (place 32), and without bit 0 to 31."""
    keys = []
    for half in range(2):
        bits = F.shiftrightunsigned(print_, 32 * half).bitwiseAND(F.lit(0xFFFFFFFF))
        for place in range(33):
            left = bits if place == 32 else bits.bitwiseAND(F.lit(0xFFFFFFFF ^ (1 << place)))
            keys.append(F.lit((half * 33 + place) << 32).bitwiseOR(left))
    return F.array(*keys)


def _quarter_variants(keys: np.ndarray, prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For rows of large buckets: 34 finer keys each, from the two quarters of the half that the key leaves open."""
    open_half = np.where(keys >> 32 < 33, prints >> np.uint64(32), prints & np.uint64(0xFFFFFFFF)).astype(np.int64)
    fine = []
    for quarter in range(2):
        bits = open_half >> 16 * quarter & 0xFFFF
        for place in range(17):
            left = bits if place == 16 else bits & ~(1 << place)
            fine.append(keys << 22 | (quarter * 17 + place) << 16 | left)
    return np.concatenate(fine), np.tile(prints, len(fine))


def _linked(prints: np.ndarray, most_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all fingerprints of a bucket that can reach each other, one less than their number.

    Goes from fingerprint to fingerprint and compares each with those not yet
    reached, so a bucket of near copies takes about one comparison for each.
    """
    while prints.size > 1:
        reached, prints = [prints[0]], prints[1:]
        while reached and prints.size:
            one = reached.pop()
            near = np.bitwise_count(prints ^ one) <= most_bits
            if near.any():
                found = prints[near]
                yield one, found
                reached.extend(found)
                prints = prints[~near]


def _bucket_links(batches: Iterator[pa.RecordBatch], most_bits: int, large: int | None) -> Iterator[pa.RecordBatch]:
    """Links within the buckets of rows sorted by key; rows of buckets over ``large`` come back with finer keys."""

    def out(a, b, bucket=None) -> pa.RecordBatch:
        a, b = np.asarray(a, np.uint64).view(np.int64), np.asarray(b, np.uint64).view(np.int64)
        bucket = pa.nulls(len(a), pa.int64()) if bucket is None else pa.array(bucket)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), bucket], ["a", "b", "bucket"])

    def buckets(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if keys.size else np.array([], int)
        sizes = np.diff(np.r_[starts, keys.size])
        two = starts[sizes == 2]
        near = two[np.bitwise_count(prints[two] ^ prints[two + 1]) <= most_bits]
        if near.size:
            yield out(prints[near], prints[near + 1])
        a, b = [], []
        for start, size in zip(starts[sizes > 2], sizes[sizes > 2]):
            for one, found in _linked(prints[start : start + size], most_bits):
                a.append(np.full(found.size, one))
                b.append(found)
        if a:
            yield out(np.concatenate(a), np.concatenate(b))

    def finer(keys: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        for start in range(0, keys.size, 10_000):
            key, print_ = _quarter_variants(keys[start : start + 10_000], prints[start : start + 10_000])
            yield out(print_, print_, key)

    held_keys, held_prints, hot = np.array([], np.int64), np.array([], np.uint64), None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.r_[held_keys, batch.column(0).to_numpy()]
        prints = np.r_[held_prints, batch.column(1).to_numpy().view(np.uint64)]
        if hot is not None:  # the rest of a bucket that is already being dealt out again
            end = np.searchsorted(keys, hot, "right")
            yield from finer(keys[:end], prints[:end])
            keys, prints = keys[end:], prints[end:]
            if not keys.size:
                held_keys, held_prints = keys, prints
                continue
            hot = None
        last = np.searchsorted(keys, keys[-1])
        if large is not None:
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            sizes = np.diff(np.r_[starts, keys.size])
            over = np.repeat(sizes > large, sizes)
            if over.any():
                yield from finer(keys[over], prints[over])
                hot = keys[-1] if over[-1] else None
                keys, prints = keys[~over], prints[~over]
                last = np.searchsorted(keys, keys[-1]) if keys.size and hot is None else keys.size
        yield from buckets(keys[:last], prints[:last])
        held_keys, held_prints = keys[last:], prints[last:]
    yield from buckets(held_keys, held_prints)


def fingerprint_links(prints: DataFrame, most_bits: int = MOST_BITS, large: int = LARGE_BUCKET) -> DataFrame:
    """Links ``(a, b)`` between the distinct longs ``print``; they connect all that differ in at most ``most_bits`` bits.

    ``most_bits`` can be 0 to 3, for which two halves suffice.
    """
    if not 0 <= most_bits <= 3:
        raise ValueError("two halves find at most three different bits")

    def linked(rows: DataFrame, limit: int | None) -> DataFrame:
        dealt = rows.repartition("bucket").sortWithinPartitions("bucket")
        return dealt.mapInArrow(lambda batches: _bucket_links(batches, most_bits, limit), LINKS)

    keyed = prints.select(F.explode(_variants(F.col("print"))).alias("bucket"), "print")
    first = saved(linked(keyed, large), "fingerprint-links")
    again = first.filter("bucket IS NOT NULL").select("bucket", F.col("a").alias("print"))
    return first.filter("bucket IS NULL").select("a", "b").unionByName(linked(again, None).select("a", "b"))


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    most_bits: int = MOST_BITS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per input row: ``id_col, fingerprint, component_id``.

    ``component_id`` is the smallest id that can be reached over linked
    fingerprints, its own included. Null and empty texts have fingerprint 0,
    which links like any other. Repeated rows each come back; an empty table
    gives an empty result; other columns are ignored.
    """
    marked = saved(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = saved(marked.groupBy("print").agg(F.count("*").alias("size"), F.min("id").alias("first_id")), "distinct-fingerprints")
    roots = components(fingerprint_links(distinct.select("print"), most_bits)).withColumnRenamed("node", "print")
    rooted = distinct.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    firsts = rooted.groupBy("root").agg(F.count("*").alias("size"), F.min("first_id").alias("component_id"))
    named = join_groups(rooted.select("root", "print", F.col("size").alias("rows")), firsts, ["root"], distinct.count())
    groups = saved(named.select("print", F.col("rows").alias("size"), "component_id"), "fingerprint-components")
    return join_groups(marked, groups, ["print"], marked.count()).select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The document with the smallest id of each component, with all columns; of rows that repeat its id, one."""
    found = near_duplicates(docs, id_col=id_col, text_col=text_col)
    kept = found.filter(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.col(id_col).alias("kept_id")).distinct()
    return docs.join(kept, docs[id_col].eqNullSafe(kept["kept_id"]), "left_semi").dropDuplicates([id_col])


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
