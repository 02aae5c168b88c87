"""Groups spelling variants of words over a whole corpus.

Two words are near when one inserted, deleted or replaced letter turns one into the other.
Comparing all words with each other is out of the question, and looking up every possible edit
takes the whole alphabet for each place. So letters are first hashed to a few symbols: a reduced
word has few possible edits, and near words have reduced words that are equal or one edit apart.
Only words whose reduced words meet are compared letter by letter.
"""

from __future__ import annotations

from math import ceil, log2

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.scratch import settle

#: A word is a run of basic and Western European letters.
BETWEEN_WORDS = r"[^A-Za-zÀ-ÿ]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Letters are hashed to these. More symbols mean more edits to look up, but fewer chance meetings.
SYMBOLS = "abcd"
#: All letters, the frequent ones first, so that dealing them out in turn keeps symbols about equally frequent.
LETTERS = "etaoinsrhldcumfpgwybvkxjqz" + "".join(map(chr, range(0xC0, 0x100)))


def document_words(docs: DataFrame) -> DataFrame:
    """Every ``word`` of every text with its ``doc_id``, A-Z in lower case; null texts have none."""
    words = F.split(F.translate("text", UPPER, UPPER.lower()), BETWEEN_WORDS)
    return docs.select("doc_id", F.explode(words).alias("word")).where("word != ''")


def vocabulary(words: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Distinct words that are long and frequent enough, with their number ``n``."""
    return (words.where(F.char_length("word") >= min_length)
            .groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def _reduced(word: Column) -> Column:
    """The word with each letter hashed to one of the symbols."""
    return F.translate(word, LETTERS, "".join(SYMBOLS[i % len(SYMBOLS)] for i in range(len(LETTERS))))


def _neighbourhood(word: Column) -> Column:
    """Hashes of a reduced word and of everything that one edit makes of it."""
    places = F.sequence(F.lit(1), F.char_length(word) + 1)

    def edits(i: Column) -> Column:
        left, right = F.substring(word, F.lit(1), i - 1), F.substring(word, i, F.char_length(word))
        shorter = F.substring(word, i + 1, F.char_length(word))
        made = [F.concat(left, shorter)]  # past the last letter this is the word itself
        for symbol in SYMBOLS:
            made += [F.concat(left, F.lit(symbol), right), F.concat(left, F.lit(symbol), shorter)]
        return F.array(*map(F.xxhash64, made))

    return F.array_distinct(F.flatten(F.transform(places, edits)))


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs (``word``, ``near``) of near words, with their numbers ``n`` and ``near_n``.

    ``words`` has distinct words and their ``n``.
    """
    words = words.withColumn("reduced", _reduced(F.col("word"))).withColumn("key", F.xxhash64("reduced"))
    reduced = words.select("reduced", "key").distinct()
    edits = reduced.select("key", F.explode(_neighbourhood(F.col("reduced"))).alias("near_key"))
    meeting = edits.join(reduced.select(F.col("key").alias("near_key")), "near_key")
    near = words.select(F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("key").alias("near_key"))
    return (words.select("word", "n", "key").join(meeting, "key").join(near, "near_key")
            .where(F.levenshtein("word", "near", 1) == 1).select("word", "n", "near", "near_n"))


def spelling_variants(words: DataFrame) -> DataFrame:
    """Per word the more frequent spelling it is probably a variant of.

    ``words`` has distinct words and their ``n``. ``form`` is a word's near word of largest ``n``
    (ties: the smallest in code-point order) if that is at least twice as frequent, else null.
    ``root`` follows forms from word to word up to the last. ``n_near`` counts near words. Null
    words are left out, further columns are ignored; no words give no rows.
    """
    words = settle(words.where("word IS NOT NULL").select("word", "n"))
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    frequent = -F.col("best.less") >= 2 * F.col("n")
    forms = settle(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("best.near")).alias("form"), F.when(frequent, -F.col("best.less")).alias("form_n")))
    roots = _last_forms(forms)
    return forms.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _last_forms(forms: DataFrame) -> DataFrame:
    """The ``root`` of every word that has a form.

    Each step leads to a word at least twice as frequent, so paths are at most log2(n) long, and
    every pass doubles the distance that is covered.
    """
    roots = forms.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    for _ in range(ceil(log2(max(2, log2(most + 1))))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = settle(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def spelling_variants_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(vocabulary(document_words(spark.read.parquet(f"{source_dir}/documents.parquet"))))
