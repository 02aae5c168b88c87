"""Removal of long passages that occur more than once in a corpus.

A byte goes when it lies in a string of ``length`` bytes that also starts somewhere else. Equal
strings hold the same anchor, the short piece with the smallest hash, at the same place; where a
common phrase would be the anchor of many strings, a longer piece is. So only surroundings of
anchors that occur again are brought together. There the suffixes are sorted by a merge sort that
compares them by hashes: binary search over prefix hashes finds how far two suffixes agree, and
the next byte decides. Neighbours that agree over the whole length are repeats, which their bytes
confirm.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.scratch import settle
from finmart.llm.text import flat, mix, slices

LENGTH = 400
#: Bytes of an anchor piece.
PIECE = 32
#: Bytes of text whose anchors are found at once. The tables made for them take about a hundred
#: times as much, and smaller ones stay in the processor's cache.
ANCHORED_BYTES = 1 << 17
#: Bytes of surroundings that one task sorts.
SORTED_BYTES = 1 << 19
#: Occurrences of an anchor up to which its surroundings are sorted in one task.
SORTED_PLACES = 5_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_HIGH = np.uint64(0xFFFFFFFF00000000)


@lru_cache(2)
def powers(base: int, count: int) -> np.ndarray:
    """The first powers of a number, kept for the next buffer of about the same size."""
    return np.cumprod(np.append(np.uint64(1), np.full(count - 1, base, np.uint64)))


class PrefixHash:
    """Polynomial hashes of all substrings of a buffer."""

    def __init__(self, data: np.ndarray):
        n = len(data)
        self.back = powers(pow(int(_BASE), -1, 1 << 64), 1 << n.bit_length())
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(int(_BASE), 1 << n.bit_length())[:n], out=self.sums[1:])

    def __call__(self, start: np.ndarray, length) -> np.ndarray:
        return (self.sums[start + length] - self.sums[start]) * self.back[start]

    def every(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, in order."""
        return (self.sums[length:] - self.sums[:-length]) * self.back[:len(self.sums) - length]


def window_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest value of every run of ``width`` neighbours."""
    least, covered = values, 1
    while 2 * covered <= width:
        least = np.minimum(least[:-covered], least[covered:])
        covered *= 2
    n = len(values) - width + 1
    return np.minimum(least[:n], least[width - covered:])


def least_pieces(hashed: PrefixHash, length: int, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all pieces of a buffer, and for every string the place of its piece with the smallest one."""
    grams = mix(hashed.every(piece))
    least = window_minimum((grams & _HIGH) | np.arange(len(grams), dtype=np.uint64), length - piece + 1)
    return grams, (least & ~_HIGH).astype(np.int64)


def anchors(hashed: PrefixHash, offsets: np.ndarray, length: int, piece: int,
            common: np.ndarray = np.zeros(0, np.int64)) -> tuple[np.ndarray, ...]:
    """Runs of string starts with the same anchor: its hash, text number, place, first and last start.

    Places count from the beginning of their text. A string whose anchor is one of ``common`` gets
    a piece of half its length instead, which reaches beyond a common phrase.
    """
    if offsets[-1] < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    grams, place = least_pieces(hashed, length, piece)
    changes = lambda x: np.flatnonzero(x[1:] != x[:-1]) + 1  # neighbours mostly share their anchor
    first = np.union1d(changes(place), offsets[offsets < len(place)])
    at, anchor = place[first], grams[place[first]]
    often = np.isin(anchor.view(np.int64), common)
    if often.any():
        longer, far = least_pieces(hashed, length, max(piece, length // 2))
        starts = np.union1d(first, changes(far))
        run = np.searchsorted(first, starts, "right") - 1
        first, often = starts, often[run]
        at, anchor = np.where(often, far[first], at[run]), np.where(often, longer[far[first]], anchor[run])
    text = np.searchsorted(offsets, first, "right") - 1
    edge = np.ones(len(first), bool)
    edge[1:] = (at[1:] != at[:-1]) | (often[1:] != often[:-1]) | (text[1:] != text[:-1])
    first, at, anchor, text = first[edge], at[edge], anchor[edge], text[edge]
    last = np.minimum(np.append(first[1:], len(place)) - 1, offsets[text + 1] - length)
    begin, inside = offsets[text], first <= last
    return tuple(x[inside] for x in (anchor.view(np.int64), text, at - begin, first - begin, last - begin))


def copied(data: np.ndarray, hashed: PrefixHash, start: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For stretches of a buffer how many are equal, itself included, and whether an earlier one can stand for it."""
    key = hashed(start, size)
    order = np.lexsort((np.arange(len(key)), size, key))
    a, b = order[:-1], order[1:]
    alike = np.flatnonzero((key[a] == key[b]) & (size[a] == size[b]))
    body = data.tobytes()
    same = np.array([body[i:i + n] == body[j:j + n] for i, j, n in zip(
        start[a[alike]].tolist(), start[b[alike]].tolist(), size[a[alike]].tolist(), strict=True)], bool)
    later = np.zeros(len(key), bool)
    later[b[alike[same]]] = True
    group, copies = np.cumsum(~later[order]) - 1, np.zeros(len(key), np.int64)
    copies[order] = np.bincount(group)[group]
    return copies, later


def agree(hashed: PrefixHash, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """How many bytes, up to ``length``, the suffixes at ``a`` and ``b`` have in common."""
    low, high = np.zeros(len(a), np.int64), np.full(len(a), length)
    for _ in range(int(length).bit_length()):
        middle = (low + high + 1) // 2
        same = hashed(a, middle) == hashed(b, middle)
        low, high = np.where(same, middle, low), np.where(same, high, np.minimum(high, middle - 1))
        high = np.maximum(low, high)
    return low


def sort_suffixes(data: np.ndarray, hashed: PrefixHash, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Order ``starts`` by their suffixes within each group; ``group`` is sorted.

    A bottom-up merge sort whose merges all run side by side: every suffix finds its place among
    those of the neighbouring run by binary search.
    """
    starts = starts.copy()
    begin = np.searchsorted(group, group, "left")
    end = np.searchsorted(group, group, "right")
    width = 1
    while len(at := np.flatnonzero(end - begin > width)):
        base, own = begin[at], starts[at]
        run = (at - base) // width
        low = np.minimum(base + (run ^ 1) * width, end[at])
        found, high = low.copy(), np.minimum(low + width, end[at])
        while len(todo := np.flatnonzero(found < high)):
            middle = (found[todo] + high[todo]) // 2
            a, b = starts[middle], own[todo]
            common = agree(hashed, a, b, length)
            last = np.minimum(common, length - 1)
            before = np.where(common == length, run[todo] % 2 == 1, data[a + last] < data[b + last])
            found[todo] = np.where(before, middle + 1, found[todo])
            high[todo] = np.where(before, high[todo], middle)
        starts[base + (run & ~1) * width + (at - base) % width + found - low] = own
        width *= 2
    return starts


def repeated_starts(data: np.ndarray, starts: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Sorted starts of strings that also start elsewhere in the same group."""
    if not len(starts):
        return starts
    order = np.argsort(group, kind="stable")
    hashed, group = PrefixHash(data), group[order]
    ranked = sort_suffixes(data, hashed, starts[order], group, length)
    pair = np.flatnonzero(group[1:] == group[:-1])
    pair = pair[hashed(ranked[pair], length) == hashed(ranked[pair + 1], length)]
    found = []
    for at in range(0, len(pair), 10_000):  # the bytes decide, not their hashes
        a, b = ranked[pair[at:at + 10_000]], ranked[pair[at:at + 10_000] + 1]
        view = np.lib.stride_tricks.sliding_window_view(data, length)
        same = (view[a] == view[b]).all(axis=1)
        found += [a[same], b[same]]
    return np.unique(np.concatenate(found)) if found else np.zeros(0, np.int64)


PLACE = "anchor long, doc long, place long, first long, last long, copies long"
SPAN = "doc long, start long, stop long"


def find_anchors(docs: DataFrame, length: int, common: np.ndarray = np.zeros(0, np.int64)) -> DataFrame:
    """Places of anchors with the strings around them.

    Where texts read together hold equal surroundings, as a text that repeats a few words does
    throughout, one place stands for all ``copies``. What they cover comes as rows without an anchor.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=ANCHORED_BYTES):
            docs, rows = np.unique(batch.column("doc").to_numpy(), return_index=True)
            if len(docs) < batch.num_rows:  # the same document, not a copy
                batch = batch.take(pa.array(np.sort(rows)))
            data, offsets = flat(batch.column("text"))
            hashed = PrefixHash(data)
            anchor, text, place, first, last = anchors(hashed, offsets, length, min(PIECE, length), common)
            doc = batch.column("doc").to_numpy()[text]
            copies, later = copied(data, hashed, offsets[text] + first, last - first + length)
            at = np.flatnonzero(copies > 1)
            edge = np.ones(len(at), bool)
            edge[1:] = (text[at[1:]] != text[at[:-1]]) | (first[at[1:]] > last[at[:-1]] + length)
            begin, end = at[edge], at[np.append(edge[1:], True)[:len(at)]]
            none = pa.nulls(len(begin), pa.int64())
            for columns in ([pa.array(x[~later]) for x in (anchor, doc, place, first, last, copies)],
                            [none, pa.array(doc[begin]), none, pa.array(first[begin]), pa.array(last[end]), none]):
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "doc", "place", "first", "last", "copies"])

    return docs.mapInArrow(find, PLACE)


def surroundings(docs: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """The bytes of all strings around each place, as ``around``."""
    of_doc = places.groupBy("doc").agg(F.collect_list(F.struct("anchor", "place", "first", "last", "n")).alias("places"))
    body = F.col("text").cast("binary")
    cut = docs.join(of_doc, "doc").select("doc", body.alias("_body"), F.explode("places").alias("p")).select(
        "doc", "p.*", F.expr(f"substring(_body, cast(p.first + 1 as int), cast(p.last - p.first + {length} as int))").alias("around"))
    return cut


def sorted_spans(around: DataFrame, size: int, length: int) -> DataFrame:
    """Spans of repeated strings, found by sorting the surroundings of equal anchors."""
    def sort(part: pa.Table) -> pa.Table:
        rows = part.to_pydict()
        known: dict[tuple, list[int]] = {}
        for i, key in enumerate(zip(rows["anchor"], (p - f for p, f in zip(rows["place"], rows["first"], strict=True)), rows["around"], strict=True)):
            known.setdefault(key, []).append(i)
        one = [places[0] for places in known.values()]  # equal surroundings are sorted once
        spans = [(rows["doc"][i], rows["first"][i], rows["last"][i] + length)
                 for places in known.values() if len(places) > 1 for i in places]
        data = np.frombuffer(b"".join(rows["around"][i] for i in one), np.uint8)
        column = lambda name: np.array(rows[name], np.int64)[one]
        first, last, place = column("first"), column("last"), column("place")
        count = last - first + 1
        begin = np.cumsum(count + length - 1) - (count + length - 1)
        step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        ahead = np.repeat(place - first, count) - step  # from a string's start to its anchor
        group = np.unique(column("anchor"), return_inverse=True)[1]
        repeated = repeated_starts(data, np.repeat(begin, count) + step, np.repeat(group, count) * length + ahead, length)
        edge = np.flatnonzero(np.diff(repeated) > 1)
        own = np.searchsorted(begin, repeated, "right") - 1
        for a, b in zip(np.append(0, edge + 1), np.append(edge, len(repeated) - 1), strict=True):
            if len(repeated):
                at = own[a]
                shift = first[at] - begin[at]
                spans.append((rows["doc"][one[at]], int(repeated[a] + shift), int(repeated[b] + shift + length)))
        columns = list(zip(*spans, strict=True)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("doc", "start", "stop"), columns, strict=True)})

    tasks = F.pmod(F.xxhash64("anchor"), F.lit(1 + size // SORTED_BYTES))
    return around.withColumn("task", tasks).groupBy("task").applyInArrow(sort, SPAN)


def counted_spans(around: DataFrame, length: int) -> DataFrame:
    """Spans of repeated strings around anchors with too many places for one task.

    Surroundings that occur again as a whole are repeated throughout, and one of them stands for
    all. Its strings are counted by a digest, which Spark adds up before it shuffles.
    """
    around = around.withColumn("whole", F.md5("around"))
    copies = around.groupBy("whole").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "first")).alias("one"))
    around = settle(around.join(copies, "whole"))
    copied = around.where("copies > 1").select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    around = around.where(F.col("one") == F.struct("doc", "first"))
    start = F.explode(F.sequence(F.lit(0).cast("long"), F.col("last") - F.col("first"))).alias("at")
    strings = settle(around.select("doc", "first", "around", start).select(
        "doc", (F.col("first") + F.col("at")).alias("start"),
        F.unhex(F.md5(F.expr(f"substring(around, cast(at + 1 as int), {length})"))).alias("digest")).distinct())
    twice = strings.groupBy("digest").count().where("count > 1").select("digest")
    return copied.union(strings.join(twice, "digest").select("doc", "start", (F.col("start") + length).alias("stop")))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Per document its sorted spans, joined where they overlap or touch."""
    order = Window.partitionBy("doc").orderBy("start", "stop")
    before = F.max("stop").over(order.rowsBetween(Window.unboundedPreceding, -1))
    runs = spans.withColumn("_new", F.coalesce(F.col("start") > before, F.lit(True)).cast("long")).withColumn(
        "_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy("doc", "_run").agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
    return merged.groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("spans"))


def with_repeated_spans(docs: DataFrame, length: int = LENGTH, sorted_places: int = SORTED_PLACES) -> DataFrame:
    """Add ``spans``: the byte ranges of ``text`` that a repeated string of ``length`` covers.

    Texts are compared as UTF-8 bytes and judged as they came, so every copy of a passage is
    marked, also within one text. A null or short text has no spans. A row that repeats an
    earlier one with the same ``doc_id`` and text is the same document, not a second copy.
    Other columns are kept; one named ``spans`` or ``doc`` is replaced.
    """
    docs = docs.drop("spans", "doc").withColumn("doc", F.xxhash64("doc_id", "text"))
    texts = docs.select("doc", "text")
    places = settle(find_anchors(texts, length))
    # at most one anchor for every ``sorted_places`` places, so the driver can hold them
    common = places.where("anchor is not null").groupBy("anchor").agg(F.sum("copies").alias("n")).where(
        F.col("n") > sorted_places).select("anchor").toPandas()["anchor"].to_numpy()
    if len(common):
        places = settle(find_anchors(texts, length, common))
    known = places.where("anchor is null").select("doc", F.col("first").alias("start"), (F.col("last") + length).alias("stop"))
    places = places.where("anchor is not null").drop("copies")
    often = places.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    places = settle(places.join(often, "anchor").dropDuplicates(["doc", "first"]))
    size = places.agg(F.sum(F.col("last") - F.col("first") + length)).first()[0] or 0
    around = settle(surroundings(texts.dropDuplicates(["doc"]), places, length))
    spans = sorted_spans(around.where(F.col("n") <= sorted_places), size, length).union(
        counted_spans(around.where(F.col("n") > sorted_places), length)).union(known)
    return docs.join(merge_spans(settle(spans)), "doc", "left").drop("doc").withColumn(
        "spans", F.coalesce("spans", F.array().cast("array<struct<start:bigint,stop:bigint>>")))


def without_spans(text: str | None, spans: list[dict]) -> bytes:
    """The bytes of a text outside its spans."""
    body, at, kept = (text or "").encode(), 0, []
    for span in spans:
        kept.append(body[at:span["start"]])
        at = span["stop"]
    return b"".join([*kept, body[at:]])


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Documents without their repeated passages, with the columns they came with.

    A character that a cut would split is removed whole.
    """
    @F.udf("string")
    def rest(text, spans):
        return without_spans(text, spans).decode("utf-8", "ignore")

    marked = with_repeated_spans(docs, length)
    text = F.when(F.size("spans") > 0, rest("text", "spans")).otherwise(F.col("text"))
    return marked.withColumn("text", text).select(*docs.columns)


def repeated_passages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that occur again."""
    marked = with_repeated_spans(spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, spans = batch.column("text").to_pylist(), batch.column("spans").to_pylist()
            kept = [without_spans(t, s) for t, s in zip(texts, spans, strict=True)]
            n = [len((t or "").encode()) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n, pa.int64()),
                 pa.array([a - len(b) for a, b in zip(n, kept, strict=True)], pa.int64()),
                 pa.array([len(s) for s in spans], pa.int64()),
                 pa.array([hashlib.sha256(b).hexdigest() for b in kept])],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    return marked.mapInArrow(digest, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
