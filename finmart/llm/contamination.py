"""Passages of benchmark items inside documents, found by winnowed fingerprints.

Documents that quote a benchmark teach a model its answers. A window is ``span`` consecutive
words of an item; a document word inside any occurrence of a window is hit. Instead of looking
up every window of every document, both sides keep only the smallest hash of ``GRAM`` words in
each run of ``span`` words. Equal runs keep equal hashes, so no shared window is missed. Only
the surroundings of a matching fingerprint are then compared word by word. Everything is built
from column functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.scratch import settle

#: Words are runs of digits, letters and all characters beyond ASCII.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Words per fingerprint.
GRAM = 4
#: Benchmark windows up to which they are broadcast (about 100 bytes each).
BROADCAST_WINDOWS = 1_000_000
#: Hash buckets for the first words of items that are shorter than a window.
FIRST_WORD_BUCKETS = 1024


def _words(text: Column) -> Column:
    """Words in reading order, A-Z in lower case; a null text has none."""
    plain = F.translate(F.coalesce(text, F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(plain, BETWEEN_WORDS), "")


def _over(df: DataFrame, name: str, n: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace each array element by the combination of itself and its ``n - 1`` successors.

    Spans double from pass to pass; ``combine`` may see an element twice.
    """
    span = 1
    while span < n:
        step = min(span, n - span)
        rest = F.slice(name, step + 1, F.greatest(F.size(name) - step, F.lit(0)))
        df = df.withColumn(name, F.zip_with(name, rest, combine))
        span += step
    return df


def _fingerprints(df: DataFrame, span: int) -> DataFrame:
    """Add ``marks``: for each run of ``span`` words its smallest hash, with the place below it."""
    df = _over(df.withColumn("marks", F.col("words")), "marks", GRAM, lambda a, b: F.hash(a, b))
    df = df.withColumn("marks", F.transform("marks", lambda h, i: F.shiftleft(h.cast("long"), 32) + i))
    df = _over(df, "marks", span - GRAM + 1, lambda a, b: F.when(b < a, b).otherwise(a))
    return df.withColumn("marks", F.array_distinct("marks"))


def _hash_of(mark: Column) -> Column:
    return F.shiftright(mark, 32).cast("int")


def _phrase(words: Column, start: Column, length: Column | int) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def benchmark_windows(items: DataFrame, span: int) -> DataFrame:
    """Every distinct ``phrase`` of the items with its ``length`` and the ``items`` that have it."""
    words = items.select(F.col("item_id").cast("string").alias("item"), _words(F.col("text")).alias("words"))
    length = F.least(F.size("words"), F.lit(span))
    starts = words.where(F.size("words") > 0).select(
        "item", "words", length.alias("length"), F.explode(F.sequence(F.lit(0), F.size("words") - length)).alias("start"))
    return (starts.groupBy(_phrase(F.col("words"), F.col("start"), F.col("length")).alias("phrase"), "length")
            .agg(F.collect_set("item").alias("items")))


def find_passages(docs: DataFrame, items: DataFrame, span: int = 10) -> DataFrame:
    """Per document its words, the words inside benchmark passages, and the items they are from.

    An item with fewer than ``span`` words, but at least one, is a single window. Null and empty
    texts have no words and no hits. Repeated rows each get a row, also with a null ``doc_id``.
    Words of an item without an ``item_id`` are hits that count for no item. Further columns are
    ignored; without documents the result is empty, without items nothing is hit.
    """
    windows = settle(benchmark_windows(items, span))
    n_windows, short = windows.agg(F.count("*"), F.collect_set(F.when(F.col("length") < span, F.col("length")))).first()
    at_hand = F.broadcast if n_windows <= BROADCAST_WINDOWS else lambda df: df

    as_words = windows.select("length", F.split("phrase", " ").alias("words"))
    marks = _fingerprints(as_words.where(F.col("length") == span), span).select(F.explode("marks").alias("mark"))
    known = marks.select(_hash_of(F.col("mark")).alias("hash"))

    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _words(F.col("text")).alias("words"))
    reach = span - GRAM  # words by which a window can begin before its fingerprint

    def around(mark: Column) -> Column:
        place = mark.bitwiseAND(0xFFFFFFFF).cast("int")
        first = F.greatest(place - reach, F.lit(0))
        return F.struct(_hash_of(mark).alias("hash"), first.alias("first"),
                        F.slice("words", first + 1, place - first + span).alias("near"))

    # The leading null stands for the document itself, so that one without hits keeps its row.
    found = [F.array(F.lit(None).cast("struct<hash:int,first:int,near:array<string>>")), F.transform("marks", around)]
    if short:
        first_words = as_words.where(F.col("length") < span).select(F.hash(F.col("words")[0]).alias("hash"))
        known = known.union(first_words)
        bucket = lambda h: F.pmod(h, F.lit(FIRST_WORD_BUCKETS))
        buckets = first_words.agg(F.collect_set(bucket(F.col("hash")))).first()[0]
        begins = F.transform("words", lambda w, i: F.struct(F.hash(w).alias("hash"), i.alias("first")))
        begins = F.filter(begins, lambda b: bucket(b["hash"]).isin(buckets))
        found.append(F.transform(begins, lambda b: F.struct(
            b["hash"].alias("hash"), b["first"].alias("first"), F.slice("words", b["first"] + 1, max(short)).alias("near"))))
    spots = (_fingerprints(texts, span)
             .select("doc_id", "text_hash", F.size("words").cast("long").alias("n_words"), F.explode(F.concat(*found)).alias("spot"))
             .select("doc_id", "text_hash", "n_words", "spot.*"))
    spots = (spots.join(at_hand(known.distinct().withColumn("is_known", F.lit(True))), "hash", "left")
             .where("is_known OR first IS NULL"))

    def phrases(length: int) -> Column:
        """Windows of one length: anywhere near a fingerprint, or right at the first word of a short item."""
        last = F.size("near") - length if length == span else F.lit(0)
        return F.when(F.size("near") >= length, F.transform(F.sequence(F.lit(0), last), lambda i: F.struct(
            (F.col("first") + i).alias("start"), F.lit(length).alias("length"), _phrase(F.col("near"), i, length).alias("phrase"))))

    every = F.concat(*(F.coalesce(phrases(n), F.array().cast("array<struct<start:int,length:int,phrase:string>>"))
                       for n in sorted({span, *short})))
    spots = spots.select("doc_id", "text_hash", "n_words", F.col("first").isNull().alias("is_text"),
                         F.explode_outer(every).alias("at"))
    spots = spots.select("doc_id", "text_hash", "n_words", "is_text", "at.*")
    hits = spots.join(at_hand(windows.drop("length")), "phrase", "left").where("is_text OR items IS NOT NULL")
    per_text = hits.groupBy("doc_id", "text_hash", "n_words").agg(
        F.count_if("is_text").alias("copies"),
        F.sort_array(F.collect_set(F.when(F.col("items").isNotNull(), F.struct("start", "length")))).alias("places"),
        F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    return per_text.select(
        "doc_id", "n_words", _covered(F.col("places")).alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("places") > 0).alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))).alias("copy")).drop("copy")


def _covered(places: Column) -> Column:
    """Number of words inside at least one of the places, which are in order of their start."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(sofar: Column, place: Column) -> Column:
        end = F.greatest(sofar["end"], place["start"] + place["length"])
        fresh = end - F.greatest(sofar["end"], place["start"])
        return F.struct((sofar["words"] + fresh).alias("words"), end.alias("end"))

    return F.aggregate(places, start, add, lambda sofar: sofar["words"])


def benchmark_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents quote the benchmark, and how much of them."""
    return find_passages(spark.read.parquet(f"{source_dir}/documents.parquet"),
                         spark.read.parquet(f"{source_dir}/benchmark.parquet"))
