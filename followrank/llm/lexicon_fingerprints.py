"""Document fingerprints by the I-Match method, over several randomised lexicons.

A term says something about a document when it is neither common nor nearly
unique, so only terms within a band of inverse document frequency count. The
band's terms form the lexicon, from which random subsets are drawn. A document's
distinct terms in a subset, sorted, are hashed to one part of its fingerprint.
An edit changes only the parts whose subsets hold a changed term. Subsets come
in three sizes, so that long texts too have parts with few terms. About half of
the lexicon is in no subset; a text with such terms only is known by all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from followrank.llm.tables import saved, text_or_empty

#: Natural logarithm of documents per document that holds the term: lowest and highest.
IDF_BAND = (3.0, 7.0)

#: One in so many lexicon terms is in a subset; there are ``SUBSETS_EACH`` of every size.
SUBSET_SIZES = (32, 128, 512)
SUBSETS_EACH = 16
SUBSETS = SUBSETS_EACH * len(SUBSET_SIZES)

#: What ``xxhash64`` gives for an empty array: its seed.
EMPTY_HASH = 42


def _terms(text: Column) -> Column:
    """The distinct lower-case runs of letters and digits, and the empty term."""
    return F.array_distinct(F.concat(F.array(F.lit("")), F.split(F.lower(text), r"[^\p{L}\p{N}]+")))


def _code(subset: Column, hashed: Column) -> Column:
    """A number that sorts by subset, then by hash."""
    return F.shiftleft(subset.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(hashed, 8))


def build_lexicon(docs: DataFrame, idf_band: tuple[float, float] = IDF_BAND, text_col: str = "text") -> DataFrame:
    """``term, code`` for every subset that a term of the band is in, or else for the number ``SUBSETS``, from all documents.

    A term in the band is in at least one of ``e ** idf_band[1]`` documents, so
    there are at most that many times the mean number of distinct terms of a
    document, however many documents there are.
    """
    texts = docs.select(text_or_empty(text_col).alias("text"))
    low, high = (F.exp(F.lit(-idf)) * F.lit(docs.count()) for idf in reversed(idf_band))
    counted = texts.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy("term").count()
    drawn = F.array(
        *(
            F.when(F.pmod(F.xxhash64("term", F.lit(i)), F.lit(SUBSET_SIZES[i // SUBSETS_EACH])) == 0, F.lit(i))
            for i in range(SUBSETS)
        )
    )
    return saved(
        counted.filter((F.col("term") != "") & F.col("count").between(low, high))
        .select("term", F.array_compact(drawn).alias("subsets"))
        .select("term", F.explode(F.when(F.size("subsets") == 0, F.array(F.lit(SUBSETS))).otherwise(F.col("subsets"))).alias("subset"))
        .select("term", _code(F.col("subset"), F.xxhash64("term")).alias("code")),
        "lexicon",
    )


def lexicon_fingerprints(
    docs: DataFrame, lexicon: DataFrame, id_col: str = "doc_id", text_col: str = "text", carried: tuple[str, ...] = ()
) -> DataFrame:
    """``id_col``, the ``carried`` columns and ``fingerprint``: a hash for each lexicon subset, comma-separated, empty where the text has no term.

    A text whose lexicon terms are in no subset has a hash of these terms instead,
    after a tilde. One without any lexicon term has a hash of the whole text, after
    an equals sign; null counts as the empty text. Equal texts have equal
    fingerprints. Rows that repeat id, text and carried columns come once.
    """
    # The empty term, which every text has, brings in the hash of the whole text.
    entries = lexicon.unionByName(lexicon.sparkSession.range(1).select(F.lit("").alias("term"), F.lit(None).cast("long").alias("code")))
    text = text_or_empty(text_col)
    found = (
        docs.select(F.col(id_col).alias("id"), *carried, F.xxhash64(text).alias("whole"), F.explode(_terms(text)).alias("term"))
        .join(F.broadcast(entries), "term")
        .groupBy("id", *carried, "whole")
        .agg(F.array_sort(F.collect_set("code")).alias("codes"))
    )
    parts = F.transform(
        F.sequence(F.lit(0), F.lit(SUBSETS - 1)),
        lambda i: F.xxhash64(F.filter("codes", lambda code: F.shiftright(code, 56) == i)),
    )
    as_text = F.transform(parts, lambda h: F.when(h == EMPTY_HASH, "").otherwise(F.right(F.lpad(F.hex(h), 16, "0"), F.lit(8))))
    return found.select(
        F.col("id").alias(id_col),
        *carried,
        F.lower(
            F.when(F.size("codes") == 0, F.concat(F.lit("="), F.lpad(F.hex("whole"), 16, "0")))
            .when(F.shiftright(F.get("codes", F.lit(0)), 56) == SUBSETS, F.concat(F.lit("~"), F.lpad(F.hex(F.xxhash64("codes")), 16, "0")))
            .otherwise(F.array_join(as_text, ","))
        ).alias("fingerprint"),
    )


def likeness(one: Column, other: Column) -> Column:
    """The share of equal parts of two fingerprints, among the subsets of which either has a term."""
    both = F.arrays_zip(F.split(one, ",").alias("a"), F.split(other, ",").alias("b"))
    used = F.filter(both, lambda p: (F.coalesce(p["a"], F.lit("")) != "") | (F.coalesce(p["b"], F.lit("")) != ""))
    same = F.size(F.filter(used, lambda p: p["a"].eqNullSafe(p["b"])))
    return F.when(one == other, 1.0).otherwise(F.coalesce(same / F.size(used), F.lit(0.0)))
