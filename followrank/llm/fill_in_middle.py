"""Documents rearranged so that a model learns to fill in the middle.

A text is cut at two ends of lines into prefix, middle and suffix, and the
middle is moved to the end, behind marks that tell the parts. A hash of the
document's id draws the cuts and the order of the parts, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from followrank.llm.boundary_sets import BoundarySet
from followrank.llm.tables import read_table, text_blocks, text_or_empty

#: Marks before prefix, suffix and middle. A text that holds one of them stays as it is.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


def rearranged(text: str, draws: list[int], moved_percent: int, suffix_first_percent: int) -> tuple:
    """``n, form, prefix_chars, middle_chars, output`` of a text, by four drawn numbers."""
    places = BoundarySet(text)
    n = len(places) - 1
    if not text or draws[2] % 100 >= moved_percent or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    first, second = sorted(places.select(draw % (n + 1)) for draw in draws[:2])
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if draws[3] % 100 < suffix_first_percent:
        return n, "spm", first, second - first, "".join((SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle))
    return n, "psm", first, second - first, "".join((PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle))


def fill_in_middle(
    docs: DataFrame,
    seed: int = 7,
    moved_percent: int = 100,
    suffix_first_percent: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id_col, n, form, prefix_chars, middle_chars, output`` for each input row.

    ``n`` counts the lines. ``form`` is "psm" or "spm" by the order of the parts,
    or "plain" for a text that stays as it is: an empty one, one that holds a
    mark, or one that is not among the ``moved_percent``; its lengths are null.
    A null text is empty; a null id draws like an empty one. Rows that repeat an
    id draw the same numbers. Texts of any length are cut as a whole. Other
    columns are ignored.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    rows = docs.select(id_col, drawn.alias("drawn"), text_or_empty(text_col).alias("text"))

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_blocks(batch.column(2)):
                ids, drawn, texts = (c.slice(part.start, part.stop - part.start) for c in batch.columns)
                made = [
                    rearranged(text, [int(digits[i : i + 8], 16) for i in (0, 8, 16, 24)], moved_percent, suffix_first_percent)
                    for digits, text in zip(drawn.to_pylist(), texts.to_pylist())
                ]
                kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string())
                columns = [pa.array(values, kind) for values, kind in zip(zip(*made), kinds)]
                yield pa.RecordBatch.from_arrays([ids, *columns], [id_col, "n", "form", "prefix_chars", "middle_chars", "output"])

    id_type = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(
        rearrange, f"`{id_col}` {id_type}, n long, form string, prefix_chars long, middle_chars long, output string"
    )


def restored(output: Column, form: Column) -> Column:
    """The original text, from a rearranged one and its form."""
    parts = F.split(output, "|".join((PREFIX, SUFFIX, MIDDLE)))
    return (
        F.when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
        .when(form == "spm", F.concat(parts[2], parts[3], parts[1]))
        .otherwise(output)
    )


def document_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document rearranged and restored, as lengths and hashes."""
    return fill_in_middle(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )
