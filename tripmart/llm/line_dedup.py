"""Removal of boilerplate lines, judged by how many sites carry them.

A HyperLogLog sketch of the sites of each line merges by plain aggregation,
whatever the number of sites.  Where a sketch's estimate lies so near the
threshold that its error could decide, the distinct sites are counted exactly.

Short lines recur by chance, but then anywhere in a text.  They are boilerplate
if they mostly stand at the start or end of documents, and on more sites.

Pages copied as a whole to many sites consist of widespread lines, too.  So a
text that would lose most of itself is compared with others like it, and stays
whole if it has an equal or near-duplicate one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.config import run_dir
from tripmart.llm.tables import read_texts
from tripmart.llm.words import WHITE_SPACE, ascii_lower, split_words, window_keys

MIN_SITES = 5
#: Lines of fewer words are short: they need SHORT_TIMES as many sites, within EDGE lines of the start or end.
MIN_WORDS, SHORT_TIMES, EDGE = 5, 2, 2
#: Share of a document's characters up to which boilerplate is cut out of it, copy or not.
MAX_SHARE = 0.5
#: Percent of their united shingles, runs of SHINGLE words, that near duplicates share.
ALIKE, SHINGLE = 80, 5
#: Text keys that are sent to all tasks at most, 8 bytes each; more are joined.
MOST_KEYS = 1_000_000
SKETCH_BITS = 10
#: Four standard errors of a sketch with 2 ** SKETCH_BITS registers.
MARGIN = 4 * 1.04 / 2 ** (SKETCH_BITS / 2)


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``site``, position, size and key of each line that is not blank.

    ``short`` marks lines of fewer than ``min_words`` words, ``edge`` those at the start or end of a text.
    """
    split = F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), line.alias("line")))
    filled = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.length("text").alias("text_size"), "site",
                         F.filter(split, lambda x: x["line"].rlike(r"\S")).alias("filled"))
    lines = filled.select("doc_id", "text_key", "text_size", "site", F.size("filled").alias("n"),
                          F.posexplode("filled").alias("i", "x"))
    return lines.select("doc_id", "text_key", "text_size", "site", "x.at", F.length("x.line").alias("size"),
                        F.xxhash64(F.trim("x.line")).alias("line_key"),
                        (~F.col("x.line").rlike(rf"^\s*(?:\S+\s+){{{min_words - 1}}}\S")).alias("short"),
                        ((F.col("i") < EDGE) | (F.col("i") >= F.col("n") - EDGE)).alias("edge"))


def widespread_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """The ``line_key`` values found on at least ``min_sites`` distinct sites.

    Short lines need SHORT_TIMES as many with the line at an edge, and at least half of all their places there.
    """
    lines = lines.withColumn("site", F.when(~F.col("short") | F.col("edge"), F.col("site")))
    least = F.when(F.col("short"), min_sites * SHORT_TIMES).otherwise(min_sites)
    spread = lines.groupBy("line_key", "short").agg(
        F.hll_sketch_agg("site", F.lit(SKETCH_BITS)).alias("sites"), F.avg(F.col("edge").cast("int")).alias("at_edge"))
    spread = spread.where(~F.col("short") | (F.col("at_edge") >= 0.5))
    spread = spread.select("line_key", least.alias("least"), F.hll_sketch_estimate("sites").alias("n"))
    spread = spread.where(F.col("n") >= F.col("least") * (1 - MARGIN) - 1)
    path = run_dir(lines.sparkSession, "line-spread")
    spread.write.parquet(path)
    spread = lines.sparkSession.read.parquet(path)
    sure = F.col("n") > F.col("least") * (1 + MARGIN) + 1
    near = spread.where(~sure).select("line_key", "least")
    exact = (lines.where("site IS NOT NULL").select("line_key", "site").join(near, "line_key").distinct()
             .groupBy("line_key", "least").count().where(F.col("count") >= F.col("least")))
    return spread.where(sure).select("line_key").union(exact.select("line_key"))


def _sendable(keys: DataFrame) -> DataFrame:
    return F.broadcast(keys) if keys.count() <= MOST_KEYS else keys


def _copied_texts(docs: DataFrame, marked: DataFrame, max_share: float) -> DataFrame:
    """The ``text_key`` of texts that would lose more than half of ``max_share`` and have a copy that would, too.

    A copy that loses less keeps the passage by itself.  Texts are compared if
    they share one of the shingles that near duplicates have in common at
    least one of, each with the two outermost texts of that shingle.
    """
    spark = docs.sparkSession
    folder = run_dir(spark, "copied-texts")
    heavy = marked.where(F.col("lost") > F.col("text_size") * max_share / 2)
    heavy.groupBy("text_key").agg(F.sum("times").alias("times")).write.parquet(f"{folder}/heavy")
    heavy = spark.read.parquet(f"{folder}/heavy")
    texts = docs.select(F.xxhash64("text").alias("text_key"), "text").join(
        _sendable(heavy.select("text_key")), "text_key", "left_semi")
    words = texts.select("text_key", split_words(ascii_lower(F.col("text")), WHITE_SPACE).alias("words"))
    hashes = words.select("text_key", F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"))
    shingles = hashes.select("text_key", F.sort_array(F.array_distinct(window_keys(F.col("hashes"), SHINGLE))).alias("shingles"))
    shingles.dropDuplicates(["text_key"]).write.parquet(f"{folder}/shingles")
    shingles = spark.read.parquet(f"{folder}/shingles")

    # Near duplicates miss a fifth of their own shingles in each other at most, so they share one of the first.
    spare = F.floor(F.size("shingles") * (100 - ALIKE) / 100).cast("int")
    first = shingles.select("text_key", F.explode(F.slice("shingles", 1, spare + 1)).alias("shingle"))
    ends = first.groupBy("shingle").agg(F.min("text_key").alias("low"), F.max("text_key").alias("high")).where("low < high")
    pairs = first.join(ends, "shingle").select("text_key", F.explode(F.array("low", "high")).alias("other"))
    pairs = pairs.where("text_key <> other").select(
        F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b")).distinct()
    both = pairs.join(shingles.select(F.col("text_key").alias("a"), F.col("shingles").alias("x")), "a").join(
        shingles.select(F.col("text_key").alias("b"), F.col("shingles").alias("y")), "b")
    both = both.select("a", "b", (F.size("x") + F.size("y")).alias("sizes"), F.size(F.array_intersect("x", "y")).alias("shared"))
    near = both.where(100 * F.col("shared") >= ALIKE * (F.col("sizes") - F.col("shared")))
    equal = heavy.where("times > 1").select("text_key")
    equal.union(near.select(F.explode(F.array("a", "b")))).distinct().write.parquet(f"{folder}/copied")
    return _sendable(spark.read.parquet(f"{folder}/copied"))


def remove_boilerplate(docs: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES,
                       min_words: int = MIN_WORDS, max_share: float = MAX_SHARE) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, a site column) with widespread lines cut out of ``text``.

    Lines count as equal without surrounding blanks; those of fewer than
    ``min_words`` words go only from the start and end of texts.  A document of which
    more than ``max_share`` would go stays as it is if it is a copy as a whole,
    for document deduplication to judge.  All rows and columns stay; NULL and
    empty texts are unchanged, and a NULL site is no site.  ``n_lines`` and
    ``n_removed`` are added and replace columns of those names.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text", F.col(site_col).cast("string").alias("site"))
    lines = _lines(texts, min_words)
    marked = lines.where(~F.col("short") | F.col("edge")).join(widespread_lines(lines, min_sites), "line_key", "left_semi")
    marked = marked.groupBy("doc_id", "text_key", "text_size").agg(
        F.collect_set(F.struct("at", "size")).alias("gone"), F.count("*").alias("n"))
    path = run_dir(spark, "marked-lines")
    marked.select(
        "doc_id", "text_key", "text_size", F.col("gone.at").alias("_removed"), (F.col("n") / F.size("gone")).alias("times"),
        F.least("text_size", F.aggregate("gone", F.lit(0), lambda total, g: total + g["size"] + 1)).alias("lost"),
    ).write.parquet(path)
    marked = spark.read.parquet(path)
    much = F.col("lost") > F.col("text_size") * max_share
    copied = _copied_texts(texts, marked, max_share)
    marked = marked.where(~much).union(marked.where(much).join(copied, "text_key", "left_anti").select(marked.columns))
    marked = marked.select("doc_id", "text_key", "_removed")
    split = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    joined = split.alias("d").join(marked.alias("m"), F.col("d.doc_id").eqNullSafe(F.col("m.doc_id"))
                                   & (F.col("d.text_key") == F.col("m.text_key")), "left")
    cut = joined.select("d.row", "_removed", F.split("d.row.text", "\n").alias("lines"))
    rest = F.array_join(F.filter("lines", lambda line, i: ~F.array_contains(F.col("_removed"), i)), "\n")
    text = F.when(F.col("_removed").isNotNull(), rest).otherwise(F.col("row.text")).alias("text")
    return cut.select(
        *[text if c == "text" else F.col("row")[c].alias(c) for c in docs.columns if c not in ("n_lines", "n_removed")],
        F.coalesce(F.size("lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.size("_removed"), F.lit(0)).cast("long").alias("n_removed"))


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without lines that many sources share."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text", "source")
    return remove_boilerplate(docs).select("doc_id", "n_lines", "n_removed", "text")
