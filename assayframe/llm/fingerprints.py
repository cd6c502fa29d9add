"""Document fingerprints from closed syncmers over words.

A run of ``K`` words is selected if the smallest of its inner runs of ``S``
words, by hash, is its first or its last one.  Whether a run is selected depends
on its own words alone, so an edit elsewhere never moves the anchors, and two
texts that share a passage share its anchors.  A fingerprint holds every anchor
together with its distance from the one before, so only passages whose anchors
lie alike count as shared.  All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from assayframe.llm.common import word_array

K = 6
S = 2


def let(value: Column, body) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def anchors(text: str | Column) -> Column:
    """The selected runs of a text, in order: array of ``(hash, pos)``, ``pos`` in words from 0.

    A text of fewer than ``K`` words, or without a selected run, has its whole word
    list as its only run, so texts without words (null, empty, punctuation only) agree.
    """
    words = word_array(text)
    inner = K - S + 1
    with_inner = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - S), lambda i: F.xxhash64(*[F.get(w, i + j) for j in range(S)]))

    def closed(h: Column) -> Column:
        edge = lambda i: F.least(F.get(h, i), F.get(h, i + inner - 1)) <= F.least(*[F.get(h, i + j) for j in range(1, inner - 1)])
        starts = F.filter(F.sequence(F.lit(0), F.size(h) - inner), edge)
        run = lambda i: F.xxhash64(*[F.get(h, i + j) for j in range(0, inner, S)], F.get(h, i + inner - 1))
        return F.transform(starts, lambda i: F.struct(run(i).alias("hash"), i.alias("pos")))

    whole = lambda w: F.array(F.struct(F.xxhash64(F.array_join(w, " ")).alias("hash"), F.lit(0).alias("pos")))
    some = lambda found, w: let(found, lambda a: F.when(F.size(a) > 0, a).otherwise(whole(w)))
    return let(words, lambda w: F.when(F.size(w) < K, whole(w)).otherwise(some(let(with_inner(w), closed), w)))


def fingerprint(text: str | Column) -> Column:
    """A 32-bit hash for each anchor of a text and its distance from the anchor before, in the text's order."""
    distance = lambda a, i: F.coalesce(F.get(a, i)["pos"] - F.get(a, i - 1)["pos"], F.lit(0))
    return let(anchors(text), lambda a: F.transform(a, lambda x, i: F.hash(x["hash"], distance(a, i))))


def written(hashes: str | Column) -> Column:
    """A fingerprint as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.hex(h.bitwiseAND(F.lit(2**32 - 1))), 8, "0")), "")


def likeness(left: str | Column, right: str | Column) -> Column:
    """Share of the distinct hashes of two fingerprints that both have, 0 to 1; 1 if they are equal."""
    return F.size(F.array_intersect(left, right)) / F.size(F.array_union(left, right))


def document_fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_chars`` (code points) and ``fingerprint`` (as text) of every row.

    A null text counts as empty.  Repeated rows stay, other columns are ignored.
    """
    n_chars = F.length(F.coalesce("text", F.lit(""))).cast("long")
    return docs.select("doc_id", n_chars.alias("n_chars"), written(fingerprint("text")).alias("fingerprint"))


def shared_passages(left: DataFrame, right: DataFrame) -> DataFrame:
    """Where texts of two tables agree: anchors joined by hash and lined up by position.

    Returns ``left_id``, ``right_id``, ``shift`` (words that the passage is further on
    in the right text), ``start`` and ``stop`` (words of the left text) and
    ``anchors`` (how many support it).
    """
    rows = lambda df, side: df.select(F.col("doc_id").alias(f"{side}_id"), F.explode(anchors("text")).alias("a")).select(
        f"{side}_id", F.col("a.hash").alias("hash"), F.col("a.pos").alias(f"{side}_pos")
    )
    shift = F.col("right_pos") - F.col("left_pos")
    return (
        rows(left, "left")
        .join(rows(right, "right"), "hash")
        .groupBy("left_id", "right_id", shift.alias("shift"))
        .agg(F.min("left_pos").alias("start"), (F.max("left_pos") + K).alias("stop"), F.count("*").alias("anchors"))
    )
