"""Finding benchmark passages inside documents.

Every run of ``WINDOW`` consecutive words of a benchmark item is a window; a
shorter item is one window.  A document contains a window only if it contains
the window's rarest word, at the window's own offset.  So each window joins the
corpus on that one word (the prefix that an exact containment needs), the
offset bounds where it can start, and only there are all its words compared.
All steps are built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from assayframe.llm.common import documents, staged, word_array
from assayframe.sources.tables import read_table

WINDOW = 13
#: Windows sent to the executors at once; more are searched for in further passes.
WINDOWS_PER_PASS = 100_000
#: A document is contaminated if at least one word in so many is part of a passage.
MAX_CLEAN_RATIO = 20


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct window and item: ``window_id``, ``item_id``, ``gram``."""
    items = benchmark.select("item_id", word_array("text").alias("w")).filter(F.size("w") > 0)
    length = F.least(F.size("w"), F.lit(window))
    starts = F.explode(F.sequence(F.lit(1), F.size("w") - length + 1))
    grams = items.select("item_id", "w", length.alias("len"), starts.alias("s"))
    return grams.select("item_id", F.slice("w", F.col("s"), F.col("len")).alias("gram")).distinct().withColumn(
        "window_id", F.sha2(F.array_join("gram", " "), 256)
    )


def anchored(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Each distinct window with its rarest word in ``docs`` and that word's offset."""
    grams = windows.select("window_id", "gram").distinct()
    vocabulary = staged(grams.select(F.explode("gram").alias("word")).distinct(), "benchmark-words")
    counts = (
        docs.select(F.explode(word_array("text")).alias("word"))
        .join(vocabulary, "word", "left_semi")
        .groupBy("word")
        .count()
    )
    placed = grams.select("window_id", "gram", F.posexplode("gram").alias("offset", "word"))
    rarest = F.min(F.struct(F.coalesce("count", F.lit(0)).alias("n"), "word", "offset"))
    return (
        placed.join(counts, "word", "left")
        .groupBy("window_id")
        .agg(F.first("gram").alias("gram"), rarest.alias("a"))
        .select("window_id", "gram", F.col("a.word").alias("word"), F.col("a.offset").alias("offset"))
    )


def passages(docs: DataFrame, windows: DataFrame, per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Every place where a window occurs: ``doc_id``, ``window_id``, ``start``, ``stop`` (word positions)."""
    anchors = staged(anchored(docs, windows), "benchmark-anchors")
    passes = -(-anchors.count() // per_pass) or 1
    part = F.pmod(F.xxhash64("window_id"), F.lit(passes))
    found = None
    for k in range(passes):
        block = F.broadcast(anchors.filter(part == k))
        words = docs.select("doc_id", word_array("text").alias("words"))
        placed = words.select("doc_id", "words", F.posexplode("words").alias("pos", "word"))
        start = F.col("pos") - F.col("offset")
        fits = (start >= 0) & (start + F.size("gram") <= F.size("words"))
        same = F.when(fits, F.slice("words", start + 1, F.size("gram")) == F.col("gram"))
        hits = placed.join(block, "word").filter(same)
        hits = hits.select("doc_id", "window_id", start.alias("start"), (start + F.size("gram")).alias("stop"))
        found = hits if found is None else found.union(hits)
    return found


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document consists of benchmark passages.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring
    window), ``n_items`` and ``items_sha256`` (the items with occurring windows,
    their ids sorted as strings) and ``contaminated``.  Null and empty texts have
    no words and are clean; items without words, and an empty benchmark, hit
    nothing.  Repeated items count once.  Rows that share a doc_id share the hits
    of all of them.  Other columns of the inputs are ignored.
    """
    windows = staged(item_windows(benchmark), "benchmark-windows")
    found = staged(passages(docs, windows), "benchmark-passages")
    before = Window.partitionBy("doc_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    fresh = F.col("stop") - F.greatest(F.col("start"), F.coalesce(F.max("stop").over(before), F.lit(0)))
    hit = (
        found.groupBy("doc_id", "start")
        .agg(F.max("stop").alias("stop"))
        .select("doc_id", F.greatest(fresh, F.lit(0)).alias("n"))
        .groupBy("doc_id")
        .agg(F.sum("n").alias("n_hit"))
    )
    items = (
        found.select("doc_id", "window_id")
        .distinct()
        .join(windows.select("window_id", F.col("item_id").cast("string").alias("item")), "window_id")
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    sizes = docs.select("doc_id", F.size(word_array("text")).cast("long").alias("n_words"))
    hit, items = hit.withColumnRenamed("doc_id", "hit_id"), items.withColumnRenamed("doc_id", "item_doc")
    joined = sizes.join(hit, F.col("doc_id").eqNullSafe(F.col("hit_id")), "left").join(
        items, F.col("doc_id").eqNullSafe(F.col("item_doc")), "left"
    )
    listed = F.coalesce("items", F.array().cast("array<string>"))
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return joined.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size(listed).cast("long").alias("n_items"),
        F.sha2(F.array_join(listed, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * MAX_CLEAN_RATIO >= F.col("n_words"))).alias("contaminated"),
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the contaminated ones, columns unchanged."""
    bad = contamination(docs, benchmark).filter("contaminated").select(F.col("doc_id").alias("bad_id")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("bad_id")), "left_anti")


def benchmark_contamination(spark, sf_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark items of the same folder."""
    return contamination(documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark"))
