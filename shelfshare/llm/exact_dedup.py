"""Documents with equal text, grouped without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A group of equal texts is merged, and told its result, in this many parts; at most 63.
SALTS = 32
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character as it is."""
    only_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(only_ascii, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Each document's group of equal texts and whether it is the one that stays.

    Texts are equal if they are identical once A-Z is lower-cased; a null text
    counts as empty.  The largest doc_id of a group stays.  Equal texts are
    merged within each task first, then in ``SALTS`` parts of each group, then
    across the parts; every merge groups by the whole text, not by its digest
    alone, and what moves is at most one row per text, part and task.  The result
    goes back to the documents part by part, so no task holds a whole group.

    Returns ``doc_id``, ``keep_id``, ``group_size`` (rows with this text),
    ``kept`` and ``text_sha256`` for every input row.  Repeated rows count each
    time and stay or go together.  A row without a doc_id stays only if its
    whole group has none.  Other columns are ignored.
    """
    text = ascii_lower(F.coalesce("text", F.lit("")))
    rows = docs.select("doc_id", text.alias("content"))
    rows = rows.withColumns({"digest": F.unhex(F.sha2("content", 256)),
                             "salt": F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int")})
    parts = rows.groupBy("digest", "salt", "content").agg(
        F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    groups = parts.groupBy("digest", "content").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"),
        F.bit_or(F.expr("shiftleft(1L, salt)")).alias("salts"))
    present = F.filter(F.sequence(F.lit(0), F.lit(SALTS - 1)), lambda salt: F.getbit("salts", salt) == 1)
    results = groups.select("digest", "keep_id", "group_size", F.explode(present).alias("salt"))
    return rows.select("doc_id", "digest", "salt").join(results, ["digest", "salt"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
