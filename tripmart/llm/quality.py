"""Quality rules for documents: a table of thresholds compiled into one projection.

Every rule bounds the ratio of two counted columns.  The counts are built-in
Spark expressions over the row itself, so nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.tables import id_and_text, read_texts
from tripmart.llm.words import WHITE_SPACE, split_words, window_keys


@dataclass(frozen=True)
class Rule:
    """A document passes while ``low <= part / whole <= high``; a bound of None is open.

    A ``whole`` of less than ``least`` always passes.
    """

    name: str
    part: str
    whole: str
    low: float | None = None
    high: float | None = None
    least: int = 0

    def broken(self) -> Column:
        part, whole = F.col(self.part), F.col(self.whole)
        low = part < whole * self.low if self.low is not None else F.lit(False)
        outside = low | (part > whole * self.high) if self.high is not None else low
        return outside & (whole >= self.least) if self.least else outside


#: What running text in English, German, French and Spanish keeps to.
#: In under 25 words, a single missing stop word would decide.
RULES = (
    Rule("word_length", "word_chars", "n_words", low=2.5, high=12.0),
    Rule("symbols", "n_symbols", "n_words", high=0.1),
    Rule("stop_words", "n_stop_words", "n_words", low=0.04, least=25),
    Rule("repeated_lines", "n_dup_lines", "n_lines", high=0.5),
)

#: Frequent function words of the four languages.
STOP_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from or an not "
    "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als "
    "de la le et les des en un du une que pour est dans qui par au sur pas avec "
    "el y los se las del por con no una su para al es lo"
).split()
#: Punctuation that may surround a stop word.
AROUND = ".,;:!?¡¿…\"'`()[]{}«»‹›“”„‘’‚*_-–—"


def measure_quality(docs: DataFrame, *keep: str) -> DataFrame:
    """Counts of each text: words, symbols, lines, stop words and words in repeated 5-word windows.

    Columns named in ``keep`` are carried along.
    """
    texts = docs.withColumn("text", F.coalesce("text", F.lit(""))).select(
        *keep,
        split_words(F.col("text"), WHITE_SPACE).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.size(F.split("text", "[#*$%&|<>]")) - 1).cast("long").alias("n_symbols"),
    )
    counted = texts.select(
        *keep, "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter("words", lambda w: F.btrim(F.lower(w), F.lit(AROUND)).isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
    )
    # Most texts repeat no window; only for the others are the windows ordered to find which.
    windows = counted.withColumn("keys", window_keys(F.col("hashes"), 5)).drop("hashes")
    windows = windows.withColumn("keys", F.when(
        F.size(F.array_distinct("keys")) < F.size("keys"),
        F.sort_array(F.transform("keys", lambda key, i: F.struct(key.alias("key"), i.alias("at"))))))

    def key(i: Column) -> Column:
        return F.get(F.col("keys"), i)["key"]

    starts = windows.withColumn("starts", F.sort_array(F.transform(
        F.filter("keys", lambda w, i: (key(i + 1) == w["key"]) | ((i > 0) & (key(i - 1) == w["key"]))),
        lambda w: w["at"]))).drop("keys")
    covered = F.transform("starts", lambda at, i: F.least(
        F.lit(5), F.coalesce(F.get(F.col("starts"), i + 1) - at, F.lit(5))))
    return starts.withColumn("n_repeat_words", F.coalesce(
        F.aggregate(covered, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long")).drop("starts")


def _judge(docs: DataFrame, rules: tuple[Rule, ...], *keep: str) -> DataFrame:
    broken = F.array_compact(F.array(*[F.when(rule.broken(), F.lit(rule.name)) for rule in rules]))
    judged = measure_quality(docs, *keep).withColumns({
        "base_failed": (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")),
        "broken_rules": broken,
    })
    # Always true, but the optimiser moves no filter below it: there it would count words once a word.
    in_place = F.monotonically_increasing_id() >= 0
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0) & in_place)


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure each text of ``docs`` (``doc_id``, ``text``) and apply the rules.

    One row for each input row, repeated ones too.  ``base_failed`` marks
    texts of under ten words, so NULL and empty ones, and texts of which more
    than a fifth lies in repeated 5-word windows.  ``broken_rules`` names the
    rules broken, and ``kept`` is true if there is none and the base held.
    Windows are compared by 64-bit hashes within their own text.
    """
    return _judge(id_and_text(docs), rules, "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_lines", "n_stop_words", "broken_rules")


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` whose ``text`` passes, with all their columns."""
    row = docs.select(F.struct(*docs.columns).alias("_row"), "text")
    return _judge(row, rules, "_row").where("kept").select("_row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of all documents."""
    return judge_quality(read_texts(spark, data_dir, "documents", "doc_id", "text"))
