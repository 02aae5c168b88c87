"""Packing documents into sequences of a fixed length by non-negative least squares.

The histogram of piece lengths has at most as many bins as a sequence has tokens, however many
documents there are. On that histogram the plan is made: patterns of a few lengths that fill a
sequence are enumerated, their repeat counts are fitted to the histogram and rounded down, and
what remains goes best-fit into the gaps. Spark then ranks the pieces of each length and looks
their places up in the plan.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from finmart.llm.scratch import settle
from finmart.llm.text import flat, slices, words

#: Pieces ranked together in one window; longer lists of equal lengths are split.
RANK_ROWS = 50_000
#: Words whose ids a task remembers.
CACHE_WORDS = 400_000
_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


class WordEncoder:
    """Token ids of texts, for lower-casing tokenizers that split at white space and punctuation.

    Each distinct word of a slice is encoded once; ids of recent words are remembered.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks use the cores
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known: dict[int, np.ndarray] = {}

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in one array, and where each text's ids begin and end."""
        raw = data.tobytes()
        # a comma or full stop after a letter is a token of its own; special tokens depend on case
        mark = np.flatnonzero((data[1:] == 44) | (data[1:] == 46)) + 1
        found = words(data, offsets, lower=b"<|" not in raw, cuts=mark[_LETTER[data[mark - 1]]])
        keys, first, place = np.unique(found.key, return_index=True, return_inverse=True)
        if len(self.known) > CACHE_WORDS or b"<|" in raw:
            self.known.clear()
        known = self.known
        new = [i for i, key in enumerate(keys.tolist()) if key not in known]
        spans = zip(found.start[first[new]].tolist(), found.end[first[new]].tolist(), strict=True)
        texts = [raw[a:b].decode("utf-8") for a, b in spans]
        for at in range(0, len(new), 20_000):
            coded = self.tokenizer.encode_batch_fast(texts[at:at + 20_000], add_special_tokens=False)
            known.update(zip(keys[new[at:at + 20_000]].tolist(), (np.array(c.ids, np.uint32) for c in coded), strict=True))
        ids = [known[key] for key in keys.tolist()]
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        table = np.concatenate([*ids, np.zeros(0, np.uint32)])
        each = size[place] if len(place) else np.zeros(0, np.int64)
        total = np.concatenate([[0], np.cumsum(each)])
        begin = np.cumsum(size) - size
        at = np.repeat(begin[place] - total[:-1], each) + np.arange(total[-1]) if len(place) else np.zeros(0, np.int64)
        return table[at], total[found.bounds]


def tokenize_pieces(docs: DataFrame, tokenizer_json: str, length: int, end_id: int) -> DataFrame:
    """Token pieces of at most ``length`` ids per document, with their place in it.

    Every text is encoded whole and closed with ``end_id``; a null or empty text is that id
    alone. ``ids`` holds a piece's ids as unsigned little-endian 32-bit numbers, ``ids_crc32`` their
    checksum. Repeated rows give their pieces each.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = WordEncoder(tokenizer.value)
        for batch in slices(batches):
            ids, bounds = encode(*flat(batch.column("text")))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            size = np.diff(bounds) + 1
            pieces = -(-size // length)
            doc = np.repeat(np.arange(len(size)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            start = piece * length
            cuts = 4 * np.append((np.cumsum(size) - size)[doc] + start, len(ids))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(doc)), pa.array(piece, pa.int32()), pa.array(start),
                 pa.array(np.diff(cuts) // 4),
                 pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(ids)])],
                ["doc_id", "piece", "start", "length", "ids"])

    return docs.select("doc_id", "text").mapInArrow(
        tokenize, "doc_id long, piece int, start long, length long, ids binary").withColumn("ids_crc32", F.crc32("ids"))


def fill_patterns(bins: int, most: int) -> list[tuple[int, ...]]:
    """All descending tuples of up to ``most`` bin numbers that add up to ``bins``."""
    def extend(rest: int, top: int, left: int) -> Iterator[tuple[int, ...]]:
        if rest == 0:
            yield ()
        elif left:
            for b in range(min(rest, top), (rest - 1) // left, -1):
                for more in extend(rest - b, b, left - 1):
                    yield b, *more
    return list(extend(bins, bins, most))


def fit_repeats(patterns: list[tuple[int, ...]], histogram: np.ndarray, steps: int = 400) -> np.ndarray:
    """Non-negative repeat counts whose patterns come closest to the histogram.

    Multiplicative least-squares steps keep the counts non-negative.
    """
    use = np.zeros((len(histogram), len(patterns)))
    for j, pattern in enumerate(patterns):
        for b in pattern:
            use[b, j] += 1
    weight = 1 / np.sqrt(histogram + 1)  # a miss counts in proportion to the bin
    use, target = use * weight[:, None], histogram * weight
    repeats, goal = np.full(len(patterns), histogram.sum() / max(1, len(patterns))), use.T @ target
    for _ in range(steps):
        repeats *= goal / np.maximum(use.T @ (use @ repeats), 1e-12)
    return repeats


class _Lengths:
    """Pieces still to place, by exact length."""

    def __init__(self, counts: dict[int, int]):
        self.left = dict(counts)

    def take(self, lengths: list[int], n: int) -> list[tuple[int, int]]:
        """Up to ``n`` pieces of the given lengths, in that order, as (length, count)."""
        runs = []
        for x in lengths:
            if n and (m := min(n, self.left.get(x, 0))):
                runs.append((x, m))
                self.left[x] -= m
                n -= m
        return runs


def _without(runs: list[list[tuple[int, int]]], n: int) -> list[list[tuple[int, int]]]:
    """Runs after the first ``n`` pieces of each; none of them may end inside those."""
    if not n:
        return runs
    return [([(run[0][0], run[0][1] - n)] if run[0][1] > n else []) + run[1:] for run in runs]


def plan_sequences(counts: dict[int, int], length: int, bins: int = 256, most: int = 3) -> list[tuple[tuple[int, ...], int]]:
    """Which piece lengths share a sequence, and how often: [((length, ...), repeats), ...].

    ``counts`` has the number of pieces of every length from 1 to ``length``.
    """
    width = -(-length // bins)
    bins = length // width
    todo = _Lengths(counts)
    histogram = np.zeros(bins + 1)
    for x, n in counts.items():
        histogram[min(bins, -(-x // width))] += n
    patterns = fill_patterns(bins, most)
    repeats = np.floor(fit_repeats(patterns, histogram)).astype(int)
    open_: dict[int, dict[tuple[int, ...], int]] = defaultdict(lambda: defaultdict(int))  # by free tokens
    of_bin = lambda b: list(range(min(b * width, length) if b < bins else length, (b - 1) * width, -1))
    for j in np.argsort(-repeats, kind="stable"):
        pattern = patterns[j]
        n = int(min([repeats[j], *(sum(todo.left.get(x, 0) for x in of_bin(b)) // pattern.count(b) for b in set(pattern))]))
        if n <= 0:
            continue
        # the last slot is not drawn from its bin's order but fitted to what the others leave
        runs = [todo.take(of_bin(b)[::-1] if k % 2 else of_bin(b), n) for k, b in enumerate(pattern[:-1])]
        while n:
            m = min([n, *(run[0][1] for run in runs)])
            group = tuple(run[0][0] for run in runs)
            rest = length - sum(group)
            for x, fitted in todo.take(list(range(rest, max(0, rest - width), -1)), m):
                open_[rest - x][(*group, x)] += fitted
                m -= fitted
                runs, n = _without(runs, fitted), n - fitted
            for x in group:  # no partner left: these go with the residuals
                todo.left[x] += m
            runs, n = _without(runs, m), n - m
    free = np.zeros(length + 1, np.int64)
    for gap, groups in open_.items():
        free[gap] = sum(groups.values())
    for x in sorted((x for x, n in todo.left.items() if n), reverse=True):
        while (n := todo.left[x]) > 0:
            fits = np.flatnonzero(free[x:])
            if len(fits):
                gap = x + int(fits[0])
                group, m = next(iter(open_[gap].items()))
                m = min(m, n)
                open_[gap][group] -= m
                if not open_[gap][group]:
                    del open_[gap][group]
                free[gap] -= m
            else:  # as many new sequences as it takes, each with as many copies as fit
                gap, each = length, min(n, length // x)
                group, m = (x,) * (each - 1), n // each
            added = len(group) + 1 - (len(group) if gap == length else len(group))
            used = each if gap == length else added
            open_[gap - x * used][(*group, x)] += m
            free[gap - x * used] += m
            todo.left[x] -= m * used
    return [(group, n) for gap in sorted(open_) for group, n in open_[gap].items()]


def place_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``length`` tokens.

    Every piece gets exactly one place; the pieces of a sequence leave no gap between them.
    An empty table stays empty. ``pieces`` must be a written table, as it is read twice.
    """
    spark = pieces.sparkSession
    parts = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1 + pieces.count() // RANK_ROWS))
    pieces = pieces.withColumn("_part", parts)
    sizes = pieces.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    counts = {r[0]: r[1] for r in sizes.groupBy("length").agg(F.sum("_n")).collect()}  # at most `length` rows
    slots, taken, sequence = [], defaultdict(int), 0
    for group, n in plan_sequences(counts, length) if counts else []:
        offset = 0
        for x in group:
            slots.append((x, taken[x], taken[x] + n, sequence - taken[x], offset))
            taken[x] += n
            offset += x
        sequence += n
    plan = spark.createDataFrame(slots, "length long, _from long, _to long, _shift long, offset long")
    before = sizes.withColumn("_before", F.sum("_n").over(
        Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
    ranked = pieces.withColumn("_rank", F.row_number().over(
        Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1).join(
        before.drop("_n"), ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.coalesce("_before", F.lit(0)))
    placed = ranked.join(F.broadcast(plan), "length").where("_rank >= _from and _rank < _to")
    return placed.select(*(c for c in pieces.columns if c != "_part"),
                         (F.col("_rank") + F.col("_shift")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Tokenize and pack whole documents; only texts longer than a sequence are cut.

    Every piece comes with its token ids. They are left out while places are sought and joined
    back by row, as documents may repeat.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        pieces = tokenize_pieces(docs, f.read(), length, end_id)
    pieces = settle(pieces.withColumn("_row", F.monotonically_increasing_id()))
    placed = place_pieces(pieces.drop("ids"), length)
    return placed.join(pieces.select("_row", "ids").hint("merge"), "_row").drop("_row")


def sequence_packing_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place every document in a training sequence of 4,096 tokens, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/word_bpe_49k.json", encoding="utf-8") as f:
        pieces = tokenize_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"), f.read(), 4096, 1)
    return place_pieces(settle(pieces.drop("ids")), 4096)
