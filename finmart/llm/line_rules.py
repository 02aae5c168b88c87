"""Line-first quality rules.

Every line of a document is judged by itself: it fails when it is written in symbols or
shouted, is a navigation bar, is a boilerplate notice, or is a fragment without closing
punctuation. Failing lines are taken out, and a document that loses too much of its text that
way is rejected. Cheap counts over the whole text reject documents that are short or repeat
themselves. Everything is built from column functions, so it runs inside the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITE = " \t\n\x0b\f\r"
WHITE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
#: End of a finished sentence, also before closing quotes or brackets.
CLOSED = r"[.!?:;…。！？؟।][\"'”’»)\]]*$"
#: Two or more marks in a row, as in `word###` or `WORD!!`.
MARKS = r"[#*$%&|<>=~^_]{2,}|!{2,}|\?{2,}"
#: A separator between menu entries.
SEPARATOR = r"\s[|»›>•·/]\s"
#: Signs without which a line has neither.
SUSPECT = r"[#*$%&|<>=~^_!?»›•·/]"
#: Notices that sites repeat on every page.
NOTICES = ("uses? cookies", "accept (all )?cookies", "cookie policy", "enable javascript", "javascript is disabled",
           "all rights reserved", "terms of use", "terms of service", "privacy policy", "copyright ©",
           "please (sign|log) in", "(sign|log) in to", "subscribe to our newsletter", "lorem ipsum")
#: Longest array that Spark can hold.
MAX_LENGTH = 2**31 - 16
#: Letters up to which a line may be a notice, and up to which it may be a mere fragment.
NOTICE_CHARS, FRAGMENT_CHARS = 200, 50


def _line_ok(line: Column) -> Column:
    """Whether one line passes the punctuation, navigation and boilerplate rules."""
    marks = F.regexp_count(line, F.lit(MARKS))
    marked = (marks > 0) & (2 * marks > F.size(F.split(F.trim(line), WHITE_RUN)))
    menu = F.regexp_count(line, F.lit(SEPARATOR)) >= 2
    notice = (F.char_length(line) <= NOTICE_CHARS) & F.lower(line).rlike(rf"\b({'|'.join(NOTICES)})")
    end = F.substring(F.rtrim(line, F.lit(WHITE)), -3, 3)
    fragment = (F.char_length(line) <= FRAGMENT_CHARS) & ~end.rlike(CLOSED)
    suspect = line.rlike(SUSPECT)
    return ~((suspect & (marked | menu)) | notice | fragment)


def _chars_without(text: Column, chars: str) -> Column:
    return F.char_length(F.translate(text, chars, ""))


def judge(docs: DataFrame, text: str = "text", min_words: int = 50, max_repeated_percent: int = 50,
          max_lost_percent: int = 50) -> DataFrame:
    """Add the rule columns and the verdict ``kept`` to every document.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` describe
    the whole text; ``base_failed`` is true below ``min_words`` words or when more than
    ``max_repeated_percent`` of them lie in three-word windows that occur again;
    ``clean_text`` is the text without its failing lines, and ``lost_chars`` counts the word
    characters in those. A null or empty text has zeros throughout, an empty ``clean_text``,
    and fails. Columns of these names in the input are replaced.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    has_word = lambda line: F.length(F.translate(line, WHITE, "")) > 0
    step = docs.withColumns({
        "_word": F.transform(F.array_remove(F.split(body, WHITE_RUN), ""), lambda w: F.xxhash64(w)),
        "_line": F.filter(F.split(body, "\n"), has_word)})
    step = step.withColumn("_window", F.when(F.size("_word") >= 3, F.transform(
        F.sequence(F.lit(0), F.size("_word") - 3),
        lambda i: F.xxhash64(F.get("_word", i), F.get("_word", i + 1), F.get("_word", i + 2)))))
    # windows sorted by content stand beside their repeats
    step = step.withColumn("_sorted", F.when(
        F.size(F.array_distinct("_window")) < F.size("_window"),
        F.sort_array(F.transform("_window", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    shifted = lambda column: F.slice(column, 2, MAX_LENGTH)
    step = step.withColumn("_twice", F.filter(
        F.arrays_zip(F.col("_sorted").alias("a"), shifted("_sorted").alias("b")), lambda x: x["a"]["h"] == x["b"]["h"]))
    step = step.withColumn("_place", F.sort_array(F.array_distinct(F.concat(
        F.transform("_twice", lambda x: x["a"]["i"]), F.transform("_twice", lambda x: x["b"]["i"])))))
    covered = F.zip_with("_place", shifted("_place"), lambda p, q: F.least(F.lit(3), F.coalesce(q - p, F.lit(3))))
    total = lambda items: F.aggregate(items, F.lit(0).cast("long"), lambda a, b: a + b)
    # failing lines become null, which the join leaves out; blank lines stay
    passing = F.transform(F.split(body, "\n"), lambda line: F.when(~has_word(line) | _line_ok(line), line))
    step = step.withColumns({
        "n_words": F.size("_word").cast("long"),
        "word_chars": _chars_without(body, WHITE).cast("long"),
        "n_symbols": (F.char_length(body) - _chars_without(body, SYMBOLS)).cast("long"),
        "n_dup_lines": (F.size("_line") - F.size(F.array_distinct("_line"))).cast("long"),
        "n_repeat_words": F.coalesce(total(covered), F.lit(0).cast("long")),
        "clean_text": F.array_join(passing, "\n")})
    step = step.withColumn("lost_chars", F.col("word_chars") - _chars_without(F.col("clean_text"), WHITE))
    step = step.withColumn("base_failed", (F.col("n_words") < min_words) | (
        100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
    step = step.withColumn("kept", ~F.col("base_failed") & (
        100 * F.col("lost_chars") <= max_lost_percent * F.col("word_chars")))
    return step.drop("_word", "_line", "_window", "_sorted", "_twice", "_place")


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, without their failing lines, with the columns they came with."""
    # the row number keeps the filter above the rules; pushed below, it would repeat them many times
    judged = judge(docs).withColumn("_row", F.monotonically_increasing_id())
    return judged.where(F.col("kept") & (F.col("_row") >= 0)).withColumn("text", F.col("clean_text")).select(*docs.columns)


def quality_rules_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule measures, verdict and cleaned text of every document, to filter a crawl before training."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    return judge(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                              "n_repeat_words", "base_failed", "kept", "lost_chars", "clean_text")
