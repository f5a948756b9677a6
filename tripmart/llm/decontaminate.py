"""Removal of benchmark passages from training documents.

The benchmark's word windows become a set of 64-bit keys.  Documents are
scanned window by window against it; a hit counts only if its words equal the
benchmark's.  Up to ``SET_LIMIT`` windows go out with the tasks; those of a
larger benchmark stay a table.

Every occurrence of a 10-word window holds each of its six 5-word parts, and
one of these starts at a multiple of six words.  So only every sixth position
is looked up at first, in the tasks or by a join, and only texts with such a
part are scanned in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import run_dir
from tripmart.llm.tables import id_and_text, keyed_rows, read_texts
from tripmart.llm.words import ascii_lower, split_words, window_keys

WINDOW = 10
#: Windows that are sent to all tasks at most, counted once for each item that has them.
SET_LIMIT = 100_000
PART = 5
#: What separates words once A-Z are in lower case: ASCII other than letters and digits.
SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn("words", split_words(ascii_lower(F.col("text")), SEPARATOR))


def _with_hashes(texts: DataFrame) -> DataFrame:
    return texts.withColumn("hashes", F.transform("words", lambda w: F.xxhash64(w)))


def _part_key(at: Column, n: int) -> Column:
    return F.xxhash64(*[F.get(F.col("words"), at + k) for k in range(min(PART, n))])


def _part_starts(n: int) -> Column:
    """Positions of which each window of ``n`` words has the start of one part."""
    last = F.size("words") - min(PART, n)
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(n - min(PART, n) + 1))).otherwise(F.array().cast("array<int>"))


def _may_hold(n: int, parts: list[int]) -> Column:
    """Whether a text can hold a window of ``n`` words, by the parts at every so many positions."""
    return F.exists(_part_starts(n), lambda at: _part_key(at, n).isin(parts))


def _benchmark_parts(windows: DataFrame, n: int) -> DataFrame:
    """Distinct ``key`` of all parts of the windows of ``n`` words."""
    starts = F.explode(F.sequence(F.lit(0), F.lit(n - min(PART, n)))).alias("at")
    passages = windows.where(F.col("n") == n).select(F.split("passage", " ").alias("words"), starts)
    return passages.select(_part_key(F.col("at"), n).alias("key")).distinct()


def _rows_with_parts(texts: DataFrame, windows: DataFrame, lengths: list[int]) -> DataFrame:
    """``row`` of each of the ``texts`` (``row``, ``words``) that may hold a window of one of these lengths."""
    found = None
    for n in lengths:
        keys = texts.select("row", F.explode(F.transform(_part_starts(n), lambda at: _part_key(at, n))).alias("key"))
        rows = keys.join(_benchmark_parts(windows, n), "key", "left_semi").select("row")
        found = rows if found is None else found.union(rows)
    return found.distinct()


def _passage(at: Column, n: Column | int) -> Column:
    return F.array_join(F.slice(F.col("words"), at + 1, n), " ")


def benchmark_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``item_id``, ``n``, ``key`` and ``passage`` of each window of the benchmark items.

    An item of fewer words than a window is one window of its own length; one
    without words has none.
    """
    items = _with_hashes(_with_words(id_and_text(benchmark, "item_id").withColumnRenamed("doc_id", "item_id")))
    full = F.transform(window_keys(F.col("hashes"), window), lambda key, i: F.struct(
        F.lit(window).alias("n"), key.alias("key"), _passage(i, window).alias("passage")))
    for n in range(1, window):
        short = F.array(F.struct(F.lit(n).alias("n"), F.get(window_keys(F.col("hashes"), n), F.lit(0)).alias("key"),
                                 F.array_join("words", " ").alias("passage")))
        full = F.when(F.size("hashes") == n, short).otherwise(full)
    return items.select("item_id", F.inline(full)).distinct()


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       set_limit: int = SET_LIMIT) -> DataFrame:
    """Words of ``docs`` (``doc_id``, ``text``) that lie in a window of ``benchmark`` (``item_id``, ``text``).

    One row for each input row, repeated ones too: ``doc_id``, ``n_words``,
    ``n_hit`` words inside an occurrence, ``items`` found and ``hits``, the
    merged word ranges (``begin``, ``end``).  NULL texts have no words.  The
    windows of a benchmark item without id count, but it is not among ``items``.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "contamination")
    benchmark_windows(benchmark, window).write.parquet(f"{folder}/windows")
    windows = spark.read.parquet(f"{folder}/windows")
    # Short items are few in most benchmarks, and their windows stand at more positions: they are sent first.
    sent, joined, total = [], [], 0
    for n, count in sorted(map(tuple, windows.groupBy("n").count().collect())):
        total += count
        (sent if total <= set_limit else joined).append(n)
    keys = windows.where(F.col("n").isin(sent)).select("n", "key").distinct().collect()

    def candidates(n: int) -> Column:
        found = F.transform(window_keys(F.col("hashes"), n), lambda key, i: F.struct(
            i.alias("begin"), F.lit(n).alias("n"), key.alias("key")))
        if n in sent:
            found = F.filter(found, lambda w: w["key"].isin([k.key for k in keys if k.n == n]))
        return F.transform(found, lambda w: F.struct(w["begin"], w["n"], w["key"], _passage(w["begin"], n).alias("passage")))

    texts = id_and_text(docs).withColumn("row", F.monotonically_increasing_id())
    if joined:  # rows are looked up again, so their numbers have to last
        texts.write.parquet(f"{folder}/texts")
        texts = spark.read.parquet(f"{folder}/texts")
    scanned = _with_words(texts).select("row", "doc_id", "words", F.size("words").cast("long").alias("n_words"))
    may_hold = F.lit(False)
    for n in sent:
        may_hold |= _may_hold(n, [p.key for p in _benchmark_parts(windows, n).collect()])
    if joined:
        near = _rows_with_parts(scanned, windows, joined).withColumn("near", F.lit(True))
        scanned = scanned.join(near, "row", "left")
        may_hold |= F.col("near").isNotNull()
    scanned = scanned.withColumn("words", F.when(may_hold, F.col("words")).otherwise(F.array().cast("array<string>")))
    none = F.array().cast("array<struct<begin:int,n:int,key:bigint,passage:string>>")
    scanned = _with_hashes(scanned).select(
        "row", "doc_id", "n_words", F.explode_outer(F.concat(none, *map(candidates, [*sent, *joined]))).alias("w"))
    # Texts without candidates keep one row; its key is the row's own, so that these rows spread over all tasks.
    scanned = scanned.select("row", "doc_id", "n_words", "w.begin", F.coalesce("w.n", F.lit(0)).alias("n"),
                             F.coalesce("w.key", "row").alias("key"), F.coalesce("w.passage", F.lit("")).alias("passage"))
    windows = windows.withColumn("found", F.lit(True))
    hits = scanned.join(windows if joined else F.broadcast(windows), ["n", "key", "passage"], "left")
    found = hits.groupBy("row", "doc_id", "n_words").agg(
        F.collect_set("item_id").alias("items"),
        F.array_sort(F.collect_set(F.when(F.col("found"), F.struct(
            "begin", (F.col("begin") + F.col("n")).alias("end"))))).alias("ranges"))
    start = F.array().cast("array<struct<begin:int,end:int>>")

    def merge(ranges: Column, new: Column) -> Column:
        last = F.element_at(ranges, -1)
        joined = F.struct(last["begin"].alias("begin"), F.greatest(last["end"], new["end"]).alias("end"))
        return (F.when(F.size(ranges) == 0, F.array(new))
                .when(new["begin"] <= last["end"], F.concat(F.slice(ranges, 1, F.size(ranges) - 1), F.array(joined)))
                .otherwise(F.concat(ranges, F.array(new))))

    found = found.withColumn("hits", F.aggregate("ranges", start, merge))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["begin"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), "items", "hits")


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the rows that hold a benchmark window; all columns stay.

    Each row is judged by its own text, whatever its ``doc_id``.
    """
    rows = keyed_rows(docs)
    found = find_contamination(rows.select(F.col("key").alias("doc_id"), "row.text"), benchmark, window)
    hit = found.where("n_hit > 0").select(F.col("doc_id").alias("key"))
    return rows.join(hit, "key", "left_anti").select("row.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark words and items found in each document."""
    found = find_contamination(read_texts(spark, data_dir, "documents", "doc_id", "text"),
                               read_texts(spark, data_dir, "benchmark", "item_id", "text"))
    names = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
