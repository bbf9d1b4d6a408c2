"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything that is neither an ASCII digit or lower-case letter nor beyond ASCII parts words.
WORD_BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def folded(text: str | Column) -> Column:
    """The text with A-Z in lower case and every other character as it is; null gives the empty text."""
    return F.translate(F.coalesce(text if isinstance(text, Column) else F.col(text), F.lit("")), UPPER, LOWER)


def words(text: str | Column) -> Column:
    """The words of a text in order; none for null."""
    return F.array_remove(F.split(folded(text), WORD_BREAKS), "")


def held_out(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """Whether a document is kept from training: the CRC-32 of its id as text is a multiple of `folds`."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def row_key(*columns: str) -> Column:
    """A 128-bit key of some columns, equal for equal values, nulls included."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def computed_once(df: DataFrame, keep: str, **columns: Column) -> DataFrame:
    """The column `keep` and new ones, made in a step that Spark doesn't repeat for a later filter on them."""
    return df.select(keep, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def broadcast_below(df: DataFrame, rows: int) -> DataFrame:
    """Marks a stored table for broadcast if it has at most `rows` rows; else Spark joins it by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
