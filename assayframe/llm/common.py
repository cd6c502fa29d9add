"""Words, scratch tables and id joins shared by the corpus operators."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, functions as F

from assayframe.sources.tables import read_table, scratch_dir

#: What separates words once A-Z are lower-cased: all of ASCII but digits and letters.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: The same words, as a pattern for Python code.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

ASCII_LOWER = {ord(a): ord(b) for a, b in zip(string.ascii_uppercase, string.ascii_lowercase)}


def word_array(text: str | Column) -> Column:
    """The words of a text in order, A-Z lower-cased; null and empty texts have none."""
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    lower = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lower, SEPARATORS), "")


def documents(spark, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared scratch folder and read back.

    Later readers do not compute it again, a lost executor loses nothing, and
    Spark knows the table's size when it chooses a join.
    """
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def same_id(left: DataFrame, right: DataFrame, key: str) -> Column:
    """Join condition on an id column in which null equals null."""
    return left[key].eqNullSafe(right[key])


def held_out(doc_id: str) -> Column:
    """Whether labels of this id are kept for testing: a third of all ids, by checksum; never a null id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, column: str, most: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of ``docs`` with a training label: all, or a random ``most`` of them.

    Ids whose labels are null, disagree or are held out are not used.  A repeated row
    of ``docs`` is used as often as it occurs.
    """
    known = (
        labels.filter(~held_out("doc_id"))
        .groupBy(F.col("doc_id").alias("labelled_id"))
        .agg(F.min(column).alias("label"), F.max(column).alias("other"))
        .filter("label = other")
        .drop("other")
    )
    chosen = known.orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(most)
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id"))
    return staged(sample.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "label"), f"{column}-sample")
