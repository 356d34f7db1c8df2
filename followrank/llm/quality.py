"""Document quality by attention over passages, learned from document labels alone.

A document is a bag of passages. Each passage is encoded as a vector; a gated
attention layer gives it a weight; the weighted sum of the vectors is scored.
Labels say only whether a document is good, and training finds out which
passages tell. See Ilse et al., "Attention-based Deep Multiple Instance
Learning" (2018).
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.tables import held_out, labelled_sample, read_table, text_blocks, text_or_empty

#: Bytes of text in a passage.
PASSAGE_BYTES = 512

#: Passages whose characters are counted at once.
COUNTED_PASSAGES = 2048

#: Labelled documents that the model learns from, at most.
TRAINING_DOCS = 6000

#: Bytes of text in these documents together, at most. Their passages take about a third of that on the driver.
TRAINING_BYTES = 256 << 20

HIDDEN, ATTENTION = 24, 16
STEPS, BATCH, RATE = 1200, 128, 0.01

Model = dict[str, np.ndarray]


def _byte_classes() -> np.ndarray:
    """A class for each byte: every ASCII sign its own; capitals, small letters, digits, blanks and the rest one each."""
    classes = np.full(256, 4)
    classes[ord("A") : ord("Z") + 1] = 0
    classes[ord("a") : ord("z") + 1] = 1
    classes[ord("0") : ord("9") + 1] = 2
    classes[[9, 10, 11, 12, 13, 32]] = 3
    signs = [b for b in range(33, 127) if not chr(b).isalnum()]
    classes[signs] = np.arange(5, 5 + len(signs))
    return classes


CLASSES = _byte_classes()
FEATURES = int(CLASSES.max()) + 1 + 4


def passage_features(text: str) -> np.ndarray:
    """A row for each passage: shares of characters by class, repetition of words, word length. An empty text is one passage."""
    raw = text.encode("utf-8", "replace")
    parts = [raw[i : i + PASSAGE_BYTES] for i in range(0, len(raw), PASSAGE_BYTES)] or [b""]
    rows = np.zeros((len(parts), FEATURES))
    for at in range(0, len(parts), COUNTED_PASSAGES):
        some = rows[at : at + COUNTED_PASSAGES]
        part = np.frombuffer(raw, np.uint8)[at * PASSAGE_BYTES : (at + len(some)) * PASSAGE_BYTES]
        kinds = CLASSES[part] + np.arange(part.size) // PASSAGE_BYTES * FEATURES
        some += np.bincount(kinds, minlength=some.size).reshape(some.shape)
    for row, part in zip(rows, parts):
        words = part.split()
        n = max(len(words), 1)
        row /= max(len(part), 1)
        row[-4:] = len(set(words)) / n, sum(map(eq, words, words[1:])) / n, len(part) / n / 10, np.log1p(n)
    return np.sqrt(rows)  # rare signs then weigh more


def _forward(m: Model, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
    """Scores of the documents whose passages begin at ``starts``, and all that training needs."""
    owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(x)]))
    h = np.tanh((x - m["mean"]) / m["spread"] @ m["W"] + m["b"])
    t, g = np.tanh(h @ m["V"]), 1 / (1 + np.exp(-h @ m["U"]))
    e = (t * g) @ m["w"]
    a = np.exp(e - np.maximum.reduceat(e, starts)[owner])
    a /= np.add.reduceat(a, starts)[owner]
    z = np.add.reduceat(a[:, None] * h, starts)
    return {"owner": owner, "h": h, "t": t, "g": g, "a": a, "z": z, "score": 1 / (1 + np.exp(-(z @ m["c"] + m["d"])))}


def _gradients(m: Model, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> Model:
    """Of the mean log loss, for every learned array."""
    f = _forward(m, x, starts)
    h, t, g, a, owner = f["h"], f["t"], f["g"], f["a"], f["owner"]
    off = (f["score"] - labels) / len(labels)
    dz = off[:, None] * m["c"]
    da = (dz[owner] * h).sum(1)
    de = a * (da - np.add.reduceat(a * da, starts)[owner])
    dt, dg = de[:, None] * m["w"] * g * (1 - t * t), de[:, None] * m["w"] * t * g * (1 - g)
    dh = (a[:, None] * dz[owner] + dt @ m["V"].T + dg @ m["U"].T) * (1 - h * h)
    scaled = (x - m["mean"]) / m["spread"]
    return {"W": scaled.T @ dh, "b": dh.sum(0), "V": h.T @ dt, "U": h.T @ dg, "w": (t * g).T @ de, "c": f["z"].T @ off, "d": off.sum()}


def train(passages: list[np.ndarray], labels: np.ndarray, seed: int = 1) -> Model:
    """Fit by Adam on documents given as passage rows. Without labels of both kinds every score is one half."""
    rng = np.random.default_rng(seed)
    every = np.concatenate([*passages, np.zeros((1, FEATURES))])
    m: Model = {"mean": every.mean(0), "spread": every.std(0) + 0.01}
    shapes = {"W": (FEATURES, HIDDEN), "b": (HIDDEN,), "V": (HIDDEN, ATTENTION), "U": (HIDDEN, ATTENTION), "w": (ATTENTION,), "c": (HIDDEN,), "d": ()}
    m |= {k: rng.normal(0, 1 / np.sqrt(s[0]), s) if len(s) == 2 or k == "w" else np.zeros(s) for k, s in shapes.items()}
    if len(set(labels)) < 2:
        return m
    moment = {k: (np.zeros(s), np.zeros(s)) for k, s in shapes.items()}
    for step in range(1, STEPS + 1):
        picked = rng.integers(0, len(passages), BATCH)
        bags = [passages[i] for i in picked]
        starts = np.cumsum([0, *map(len, bags[:-1])])
        for k, slope in _gradients(m, np.concatenate(bags), starts, labels[picked]).items():
            slope = slope + 1e-4 * m[k]
            first, second = moment[k] = 0.9 * moment[k][0] + 0.1 * slope, 0.99 * moment[k][1] + 0.01 * slope**2
            rate = RATE * (1 - step / STEPS) + 1e-4
            m[k] = m[k] - rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return m


def _beyond(sizes: list[int], most: int) -> list[bool]:
    """Which documents to leave out so that the others hold at most ``most`` bytes; one that doesn't fit is passed over."""
    left_out, held = [], 0
    for size in sizes:
        left_out.append(held + size > most)
        held += 0 if left_out[-1] else size
    return left_out


def fit_quality(
    docs: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS, training_bytes: int = TRAINING_BYTES
) -> Model:
    """Learn from ``labels (doc_id, quality)``, on documents with their whole texts.

    At most ``training_docs`` documents are drawn; those that would take their
    texts over ``training_bytes`` in all are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [passage_features(t).astype("<f4").tobytes() for t in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1), batch.column(2)], ["rows", "label", "id"])

    sample = labelled_sample(docs, labels, "quality", training_docs).withColumn("id", F.xxhash64("id"))
    sizes = sorted(sample.select("id", F.octet_length("text")).collect())  # no more rows than documents drawn
    over = [row[0] for row, out in zip(sizes, _beyond([size for _, size in sizes], training_bytes)) if out]
    encoded = sample.filter(~F.col("id").isin(over)).select("text", "label", "id").mapInArrow(encode, "rows binary, label double, id long")
    found = sorted(encoded.collect(), key=lambda r: r["id"])
    bags = [np.frombuffer(r["rows"], "<f4").reshape(-1, FEATURES).astype(float) for r in found]
    return train(bags, np.array([r["label"] for r in found]))


def score_texts(texts: list[str], model: Model) -> np.ndarray:
    """Scores from 0 to 1; higher means that a label of 1 is likelier."""
    bags = [passage_features(t) for t in texts]
    return _forward(model, np.concatenate(bags), np.cumsum([0, *map(len, bags[:-1])]))["score"]


def quality_scores(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for each input row, from its whole text alone; null counts as the empty text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.column(1)):
                rows = batch.slice(part.start, part.stop - part.start)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(score_texts(rows.column(1).to_pylist(), model))], [id_col, "score"])

    rows = docs.select(id_col, text_or_empty(text_col).alias("text"))
    return rows.mapInArrow(score, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, score double")


def good_documents(docs: DataFrame, model: Model, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows whose text scores at least ``least``, with all their columns; null counts as the empty text."""
    place = docs.columns.index(text_col)

    def good(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(place).fill_null("")
            for part in text_blocks(texts):
                scores = score_texts(texts[part].to_pylist(), model)
                yield batch.slice(part.start, part.stop - part.start).filter(pa.array(scores >= least))

    return docs.mapInArrow(good, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document, learning from two thirds of the labels."""
    docs, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = fit_quality(docs, labels.filter(~held_out()))
    return quality_scores(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
