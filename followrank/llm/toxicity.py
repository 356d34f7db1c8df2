"""Toxicity by gradient-boosted trees over dense features, with isotonic calibration.

The lexicon is learned from labelled documents: words, and beginnings of words
for forms and compounds, that toxic documents hold far more often. Further
features are how close its words stand to a second person, capitals,
punctuation, and words spelled with signs in place of letters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.tables import held_out, labelled_sample, read_table, saved, text_or_empty

#: Labelled documents that lexicon, trees and calibration learn from, at most.
TRAINING_DOCS = 20_000

#: Lexicon entries, at most, and how many standard errors the log odds of an entry must be above zero.
MOST_ENTRIES, LEAST_EVIDENCE = 5000, 3.0

#: Letters of a word's beginning that count as an entry of its own.
STEM = 4

#: Words for "you" and "your".
SECOND_PERSON = frozenset(
    "you your yours yourself u ur du dich dir dein deine ihr euch tu te toi ton ta tes vous votre vos tú ti tus usted ustedes".split()
)

#: Insults that count from the start, with this log odds, so that few labels suffice.
INSULTS = frozenset(
    """asshole bastard bitch clown coward creep disgusting dumb fool garbage idiot imbecile jerk loser moron pathetic pig scum
    stupid trash ugly vermin worthless abschaum arschloch blöd dumm idiotisch trottel connard crétin débile imbécile ordure
    basura cerdo escoria estúpido idiota tonto""".split()
)
INSULT_ODDS = 4.0

#: Signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")

#: Letters with signs or digits between them. A match starts where letters start, so a long word is tried once.
ODD_WORD = re.compile(r"(?<![^\W\d_])[^\W\d_]++(?:[\d@$*]++[^\W\d_]++)+")
EDGES = ".,;:!?\"'()[]«»¡¿-"
SIGNS = np.frombuffer(b"!?*#.,", np.uint8)
NEAR = 3


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Entries and their log odds, the insults included; a beginning of a word ends in a star."""
    known = dict.fromkeys(INSULTS, INSULT_ODDS)
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))
    stems = F.transform(F.filter(words, lambda w: F.length(w) > STEM), lambda w: F.concat(F.substring(w, 1, STEM), F.lit("*")))
    toxic, clean = (F.sum(F.when(F.col("label") == i, 1).otherwise(0)) for i in (1, 0))
    all_toxic, all_clean = sample.agg(toxic, clean).first()
    if not all_toxic or not all_clean:
        return known
    counted = sample.select("label", F.explode(F.array_union(words, stems)).alias("entry")).groupBy("entry")
    odds = F.log((F.col("t") + 0.5) / (F.col("c") + 0.5)) - float(np.log(all_toxic / all_clean))
    error = F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5))
    found = (
        counted.agg(toxic.alias("t"), clean.alias("c"))
        .select("entry", odds.alias("odds"), (odds / error).alias("evidence"))
        .filter((F.col("evidence") > LEAST_EVIDENCE) & (F.length("entry") > 1))
        .orderBy(F.desc("evidence"), "entry")
        .limit(MOST_ENTRIES)
    )
    return known | {r["entry"]: r["odds"] for r in found.collect()}


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """The dense features of a text; all but the first are 0 for an empty one."""
    odd = ODD_WORD.findall(text)
    words = [w.strip(EDGES) for w in text.lower().split()]
    words += [w.lower().translate(LOOKALIKES) for w in odd]
    n = max(len(words), 1)
    hits = [(i, lexicon.get(w) or lexicon[w[:STEM] + "*"]) for i, w in enumerate(words) if w in lexicon or len(w) > STEM and w[:STEM] + "*" in lexicon]
    whole = sum(words[i] in lexicon for i, _ in hits)
    addressed = sum(not SECOND_PERSON.isdisjoint(words[max(i - NEAR, 0) : i + NEAR + 1]) for i, _ in hits)
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    counts = np.bincount(raw, minlength=256) / max(raw.size, 1)
    return [
        float(np.log1p(len(words))), len(hits) / n, float(len(hits)), whole / n, float(whole),
        sum(odds for _, odds in hits) / n, max((odds for _, odds in hits), default=0.0),
        addressed / n, addressed / max(len(hits), 1), len(odd) / n,
        float(counts[ord("A") : ord("Z") + 1].sum()), *(counts[SIGNS].tolist()),
    ]


def _with_features(rows: DataFrame, lexicon: dict[str, float]) -> DataFrame:
    """Replace ``text``, the last column, by the vector ``features``."""
    known = rows.sparkSession.sparkContext.broadcast(lexicon)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = pa.array([features(t.as_py(), known.value) for t in batch.column(batch.num_columns - 1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], made], [*batch.schema.names[:-1], "dense"])

    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[:-1])
    made = rows.mapInArrow(extract, f"{kept}, dense array<double>")
    return made.select(*rows.columns[:-1], array_to_vector("dense").alias("features"))


class ToxicityModel:
    """Learned from ``labels (doc_id, toxic)``, on at most ``training_docs`` documents with their whole texts.

    Three quarters of them grow the trees, the others calibrate. Without labels
    of both kinds every score is 0.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS):
        sample = labelled_sample(docs, labels, "toxic", training_docs)
        self.lexicon = learn_lexicon(sample)
        self.trees = None
        rows = saved(_with_features(sample.select("id", "label", "text"), self.lexicon), "toxicity-features")
        for_trees = F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(4)) > 0
        if rows.filter(for_trees).select("label").distinct().count() == 2 and rows.filter(~for_trees).count():
            self.trees = GBTClassifier(maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(rows.filter(for_trees))
            held = self.trees.transform(rows.filter(~for_trees)).select("label", self._probability().alias("margin"))
            self.calibration = IsotonicRegression(featuresCol="margin", predictionCol="score").fit(held)

    @staticmethod
    def _probability() -> Column:
        return vector_to_array("probability")[1]

    def scores(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """``id_col, score`` for each input row, from its whole text alone; null counts as the empty text."""
        rows = docs.select(id_col, text_or_empty(text_col).alias("text"))
        if self.trees is None:
            return rows.select(id_col, F.lit(0.0).alias("score"))
        margins = self.trees.transform(_with_features(rows, self.lexicon)).select(id_col, self._probability().alias("margin"))
        return self.calibration.transform(margins).select(id_col, "score")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    scored = ToxicityModel(docs, labels.filter(~held_out())).scores(docs)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
