"""Mixing sources to target weights in blocks of equally many words (Sainte-Lague apportionment).

Every source gets a target from its weight. Blocks are handed out to sources,
and within a source to its shards, each time to the highest quotient
``votes / (2 * blocks so far + 1)``. The documents of a shard stand in an
order drawn by the seed, and the shard's blocks are cut from the front of
that stream, which starts over when the quota exceeds the shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from followrank.llm.tables import BLANKS, join_groups, read_table, saved, text_or_empty

#: Words in a block.
BLOCK_WORDS = 64

#: Documents that share a shard, about.
SHARD_DOCS = 4096


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(f"[^{BLANKS}]+")).cast("long")


def capped_targets(sources: DataFrame, budget: Column, most_repeats: int) -> DataFrame:
    """Add ``target``: the budget shared by ``weight``, at most ``most_repeats`` times ``words``.

    What a capped source cannot take goes to the others by weight. In the order
    of words per weight, ``level`` is what a unit of weight would get if all
    sources before were capped. It is highest at the first source that is not,
    so that value is the true one. Holds one row per source.
    """
    cap = F.col("words") * most_repeats
    upward = Window.partitionBy(F.lit(0)).orderBy(cap / F.col("weight"), "key")
    everything = Window.partitionBy(F.lit(0))
    before = F.coalesce(F.sum(cap).over(upward.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(upward.rowsBetween(0, Window.unboundedFollowing))
    leveled = sources.withColumn("budget", budget).withColumn("level", (F.col("budget") - before) / weight_left)
    return leveled.withColumn(
        "target", F.least(cap.cast("double"), F.col("weight") * F.max("level").over(everything))
    ).drop("level", "budget")


def apportion(parties: DataFrame, group: list[str], party: str, votes: str, seats: str) -> DataFrame:
    """Add ``blocks``: the ``seats`` of each group handed out to its parties by the Sainte-Lague method.

    A party's result differs from its exact share by at most one half plus
    half its share of the votes times the number of parties. Seats below that
    range are sure, so only the quotients within it are ranked: about three for
    each party, however many seats there are. Equal quotients go by name.
    """
    whole = Window.partitionBy(*(F.col(c) for c in group)) if group else Window.partitionBy(F.lit(0))
    share = F.col(votes) / F.sum(votes).over(whole)
    near = (
        parties.filter(F.col(votes) > 0)
        .withColumn("_share", share)
        .withColumn("_slack", F.ceil(1 + F.col("_share") * F.count("*").over(whole) / 2))
        .withColumn("_exact", F.floor(F.col("_share") * F.col(seats)))
        .withColumn("_sure", F.greatest(F.col("_exact") - F.col("_slack"), F.lit(0)))
        .withColumn("_open", F.col(seats) - F.sum("_sure").over(whole))
    )
    quotients = near.withColumn("_seat", F.explode(F.expr("sequence(_sure + 1, _exact + _slack + 1)"))).withColumn(
        "_quotient", F.col(votes) / (2 * F.col("_seat") - 1)
    )
    rank = F.row_number().over(whole.orderBy(F.desc("_quotient"), party, "_seat"))
    won = quotients.withColumn("_won", (rank <= F.col("_open")).cast("long"))
    kept = [F.first(c).alias(c) for c in parties.columns if c not in (*group, party)]
    return won.groupBy(*group, party).agg(*kept, (F.first("_sure") + F.sum("_won")).alias("blocks"))


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most_repeats: int = 2,
    seed: int = 7,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``id_col, size, source_size, target, taken``, all in words.

    Sources in ascending order, null last, take ``weights`` in turn. The mix
    holds ``share`` times the words of all documents. ``taken`` counts repeats
    and is at most ``most_repeats`` times ``size``. At most one document of
    each shard is taken in part. Null and empty texts have size 0 and are never
    taken; repeated rows are documents of their own; an empty table gives an
    empty result. The same input and seed give the same mix.
    """
    sizes = saved(
        docs.select(
            F.col(id_col).alias("id"),
            # A source's name after a sign, so that null can be a key as well and sorts last.
            F.coalesce(F.concat(F.lit("="), F.col(source_col).cast("string")), F.lit("~")).alias("key"),
            word_count(text_or_empty(text_col)).alias("words"),
        ),
        "document-words",
    )
    turn = (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("key")) - 1) % len(weights)
    sources = (
        sizes.groupBy("key")
        .agg(F.count("*").alias("size"), F.sum("words").alias("words"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn + 1).cast("int")))
    )
    budget = F.sum("words").over(Window.partitionBy(F.lit(0))) * share
    wanted = capped_targets(sources, budget, most_repeats).withColumn(
        "all_blocks", F.round(F.sum("target").over(Window.partitionBy(F.lit(0))) / BLOCK_WORDS).cast("long")
    )
    quotas = apportion(wanted, [], "key", "target", "all_blocks").select("key", F.col("blocks").alias("source_blocks"))
    by_source = saved(
        wanted.join(quotas, "key", "left").select(
            "key",
            "size",
            F.col("words").alias("source_words"),
            "target",
            F.coalesce("source_blocks", F.lit(0)).alias("source_blocks"),
            F.ceil(F.col("size") / SHARD_DOCS).alias("shards"),
        ),
        "source-quotas",
    )

    draw = F.xxhash64(F.lit(seed), F.col("id"))
    placed = join_groups(sizes, by_source, ["key"], sizes.count()).select(
        "id", "key", "words", "source_words", "target", "source_blocks", draw.alias("draw"),
        F.pmod(F.xxhash64(draw), F.col("shards")).alias("shard"),
    )
    shards = placed.groupBy("key", "shard").agg(
        F.sum("words").alias("shard_words"), F.first("source_blocks").alias("source_blocks")
    )
    shard_quotas = apportion(shards, ["key"], "shard", "shard_words", "source_blocks").select(
        "key", "shard", "shard_words", F.least(F.col("blocks") * BLOCK_WORDS, F.col("shard_words") * most_repeats).alias("quota")
    )
    stream = Window.partitionBy("key", "shard").orderBy("draw", "id", "words")
    start = F.coalesce(F.sum("words").over(stream.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rounds = F.floor(F.col("quota") / F.col("shard_words"))
    last = F.col("quota") - rounds * F.col("shard_words")
    taken = rounds * F.col("words") + F.greatest(F.lit(0), F.least(F.col("words"), last - F.col("start")))
    return (
        placed.withColumn("start", start)
        .join(shard_quotas, ["key", "shard"], "left")
        .select(
            F.col("id").alias(id_col),
            F.col("words").alias("size"),
            F.col("source_words").alias("source_size"),
            "target",
            F.coalesce(taken, F.lit(0)).cast("long").alias("taken"),
        )
    )


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix, whole and as often as it takes them, with all their columns.

    A document that the mix takes in part comes as often as rounding gives.
    Rows that repeat an id come as often as the mix takes that id on average.
    """
    takes = (
        mix_sources(docs, id_col=id_col, text_col=text_col, **options)
        .groupBy(F.col(id_col).alias("taken_id"))
        .agg(F.round(F.try_divide(F.sum("taken"), F.sum("size"))).cast("int").alias("times"))
        .filter("times > 0")
        .select("taken_id", F.explode(F.expr("sequence(1, times)")).alias("time"))
    )
    return docs.join(takes, docs[id_col].eqNullSafe(takes["taken_id"])).select(*(docs[c] for c in docs.columns))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
