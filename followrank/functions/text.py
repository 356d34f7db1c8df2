"""Column expressions for the plain-text formats the ranking job reads and writes.

Three line formats exist:

* edge lines ``<user> <follower> [ignored ...]``;
* state lines ``<id>\\t<rank> <id>,<id>,...,`` (a lone ``,`` for an empty list);
* rank lines ``<id>\\t<rank>`` (result files; state lines also read this way).

Fields are runs of characters other than space, tab, LF, CR and form feed.
Everything here is a built-in Spark expression, so parsing stays inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The five separator characters: space, tab, line feed, carriage return, form feed.
FIELD_PATTERN = r"[^ \t\n\r\f]+"

# ASCII decimal integer with an optional sign; range is checked by the cast.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

# Only digits, signs and commas, with a comma at the end.
ID_LIST_PATTERN = r"^[0-9,+-]*,$"

# Decimal or E-notation number, as written for ranks (``1.0``, ``2.5E7``).
DOUBLE_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fields(line: Column | str) -> Column:
    """Split a line into its whitespace-separated fields (array<string>)."""
    return F.regexp_extract_all(_col(line), F.lit(FIELD_PATTERN), 0)


def field(line: Column | str, i: int) -> Column:
    """Field ``i`` (0-based) of a line, or null when the line has fewer fields."""
    return F.get(fields(line), i)


def with_parsed(rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with more columns, each computed once per row however often later steps name it.

    Spark would copy a plain column into every filter and column that uses it, and
    parse long lines again for each.
    """
    return rows.select("*", F.inline(F.array(F.struct(*(c.alias(name) for name, c in columns.items())))))


def parse_long(token: Column) -> Column:
    """A signed 64-bit integer from ASCII digits, or null when invalid or out of range.

    The pattern rejects forms Spark's cast would otherwise accept (``1.5``,
    padded text, non-ASCII digits); ``try_cast`` rejects overflow.
    """
    return F.when(token.rlike(INTEGER_PATTERN), token.try_cast("bigint"))


def parse_double(token: Column) -> Column:
    """A double written in decimal or E-notation, or null when not of that form."""
    return F.when(token.rlike(DOUBLE_PATTERN), token.try_cast("double"))


def integer_reason(token: Column) -> Column:
    """Why a token is not a valid id: ``not_an_integer``, ``out_of_range`` or null."""
    return (
        F.when(~token.rlike(INTEGER_PATTERN), F.lit("not_an_integer"))
        .when(token.try_cast("bigint").isNull(), F.lit("out_of_range"))
    )


def edge_reject_reason(line: Column | str, toks: Column | None = None) -> Column:
    """Reason an edge line cannot be loaded, by the first failing check, or null when valid.

    Checks in order: null line, fewer than two fields, then the first field,
    then the second, each for being an ASCII integer and for fitting 64 bits.
    ``toks`` are the line's fields, if at hand.
    """
    line = _col(line)
    toks = fields(line) if toks is None else toks
    first = F.get(toks, 0)
    second = F.get(toks, 1)
    return (
        F.when(line.isNull(), F.lit("null_line"))
        .when(F.size(toks) < 2, F.lit("too_few_fields"))
        .otherwise(F.coalesce(integer_reason(first), integer_reason(second)))
    )


def decode_id_list(text: Column) -> Column:
    """Decode a comma-terminated id list into array<bigint>.

    ``","`` is the empty list. The result is null when the text is not a
    list of ASCII integers each followed by a comma, or an id overflows.
    Spark's ``split`` keeps trailing empty strings, so the final comma is
    removed before splitting.
    """
    entries = F.split(F.substring(text, F.lit(1), F.length(text) - 1), ",")
    # Among texts of these characters, the cast accepts just what parse_long does, and takes whole lists at a time.
    ids = entries.try_cast("array<bigint>")
    # The one-element array lets the check and the result share one decoded list.
    checked = F.transform(F.array(ids), lambda found: F.when(~F.exists(found, lambda x: x.isNull()), found))
    return F.when(text == ",", F.array().cast("array<bigint>")).when(text.rlike(ID_LIST_PATTERN), F.get(checked, F.lit(0)))


def encode_id_list(ids: Column | str) -> Column:
    """Encode array<bigint> as a comma-terminated list; an empty array gives ``","``."""
    return F.concat(F.array_join(_col(ids).cast("array<string>"), ","), F.lit(","))


def format_state_line(id_col: Column | str, rank: Column | str, ids: Column | str) -> Column:
    """``<id>\\t<rank> <list>``, with the rank printed the way Java prints a double."""
    return F.concat(
        _col(id_col).cast("string"),
        F.lit("\t"),
        _col(rank).cast("string"),
        F.lit(" "),
        encode_id_list(ids),
    )


def format_rank_line(id_col: Column | str, rank: Column | str) -> Column:
    """``<id>\\t<rank>``: one line of a result file."""
    return F.concat(_col(id_col).cast("string"), F.lit("\t"), _col(rank).cast("string"))


def fail_unless(valid: Column, message: Column) -> Column:
    """A boolean column that is true when ``valid`` holds and raises ``message`` otherwise.

    Used as a filter condition: unlike a projection, a filter is never
    pruned away, so counting rows still validates every line.
    """
    return F.when(valid, F.lit(True)).otherwise(F.raise_error(message))
