"""Groups of near copies by exact Jaccard similarity of word n-gram sets.

Candidates come from PartEnum signatures. Sets are put into size bands in which similar ones can
differ in at most ``k`` elements. The element domain is dealt into groups of three parts, more
groups than half of ``k``; so in some group at most one element, and one part, differs, and
enumerating the pairs of parts of every group gives a signature that both sets share. Sets
that signatures bring together are then compared exactly.

Tables of sets and documents grow with the corpus, so join hints keep them from being broadcast:
a driver would have to hold them. Texts and shingles are not sorted for a join, which takes much
memory, but looked up in a hash table of the narrow side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.components import connected_components
from finmart.llm.scratch import settle
from finmart.llm.text import Words, chain, flat, mix, pack, slices, unpack, words

#: Signatures that one task sorts.
OWNED_SIGNATURES = 750_000
#: Bytes of text whose signatures a task makes at once.
SIGNED_BYTES = 2 << 20
#: Sets that may share a signature before it counts as common.
COMMON_SETS = 50
#: Sets, and elements of sets, in a block; a task compares two blocks.
BLOCK_SETS, BLOCK_ELEMENTS = 1000, 4_000_000
#: Sets that may have an element before it is counted by a product, and columns of a product.
RARE_SETS, PRODUCT_COLUMNS = 16, 2048


def shingles(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-word shingles of every text and where each text's begin and end.

    A text with fewer words has one shingle, all its words; a text without words has none.
    """
    size = np.diff(found.bounds)
    text = np.repeat(np.arange(len(size)), size)
    left = np.repeat(found.bounds[1:], size) - np.arange(len(found.key))  # words to the text's end
    whole, key = found.key, found.key
    for step in range(1, n):
        ahead = np.roll(whole, -step)
        key = np.where(left > step, chain(key, ahead), key)
    full = (left >= n) | ((size[text] < n) & (left == size[text]))
    text, key = text[full], key[full]
    order = np.lexsort((key, text))
    text, key = text[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (key[1:] != key[:-1]) | (text[1:] != text[:-1])
    return key[new], np.searchsorted(text[new], np.arange(len(size) + 1))


class Bands:
    """Size bands and the number of element groups each needs, for one similarity."""

    def __init__(self, percent: int):
        self.percent = percent
        self.first = [1]

    def of(self, size: int) -> int:
        while self.first[-1] <= size:
            self.first.append(self.first[-1] * 10_000 // self.percent**2 + 1)
        return int(np.searchsorted(self.first, size, "right")) - 1

    @lru_cache(None)
    def plan(self, size: int) -> list[tuple[int, int, int]]:
        """(band, groups, spare groups) under which a set of this size leaves signatures.

        A set also signs for the next band when a partner can lie there.
        """
        plans, band = [], self.of(size)
        for b in (band, band + 1):
            self.of(self.first[b])
            largest = self.first[b + 1] - 1
            if b == band or size * 100 // self.percent >= self.first[b]:
                differ = (100 - self.percent) * 2 * largest // (100 + self.percent)
                spare = 1 + differ // 12
                plans.append((b, differ // 2 + 1 + spare, spare))
        return plans


def signatures(keys: np.ndarray, bounds: np.ndarray, bands: Bands) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Signatures of all sets of a slice, and whose they are.

    An entry is a set in one of its bands: a row of set number, band and spare groups. Every
    signature has the number of its entry and of its element group.
    """
    plans = [[(i, *p) for p in bands.plan(int(n))] if n else [] for i, n in enumerate(np.diff(bounds))]
    which, band, groups, spare = np.array([p for own in plans for p in own], np.int64).reshape(-1, 4).T
    size = np.diff(bounds)[which]
    at = np.repeat(bounds[which] - (np.cumsum(size) - size), size) + np.arange(size.sum())
    entry = np.repeat(np.arange(len(which)), size)
    element = keys[at]
    part = (mix(element + np.repeat(band, size).astype(np.uint64)) % np.repeat(3 * groups, size).astype(np.uint64)).astype(np.int64)
    start = np.cumsum(3 * groups) - 3 * groups
    parts = np.zeros(int((3 * groups).sum()), np.uint64)
    np.add.at(parts, start[entry] + part, mix(element ^ np.uint64(0xA5A5A5A5)))
    parts = parts.reshape(-1, 3)
    owner = np.repeat(np.arange(len(which)), groups)
    group = np.arange(len(owner)) - np.repeat(np.cumsum(groups) - groups, groups)
    place = (band[owner] << 32 | group).astype(np.uint64)
    pairs = [chain(place * np.uint64(3) + np.uint64(j), chain(parts[:, j], parts[:, (j + 1) % 3])) for j in range(3)]
    return np.concatenate(pairs), np.tile(owner, 3), np.tile(group, 3), np.column_stack([which, band, spare])


def _signed(numbers: np.ndarray) -> np.ndarray:
    return numbers.astype(np.uint64).view(np.int64)


def shingle_sets(docs: DataFrame, n: int) -> DataFrame:
    """Per document its number of distinct shingles and a hash of the set (null when empty)."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, bounds = shingles(words(*flat(batch.column("text"))), n)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.diff(bounds)), pa.array(set_keys(keys, bounds), mask=np.diff(bounds) == 0)],
                ["doc_id", "n_shingles", "set"])

    return docs.mapInArrow(count, "doc_id long, n_shingles long, set long")


def set_keys(keys: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.add.reduceat(np.append(mix(keys), np.uint64(0)), bounds[:-1])
    return _signed(mix(total + np.diff(bounds).astype(np.uint64)))


def shared_signatures(docs: DataFrame, n: int, percent: int, n_shingles: int) -> DataFrame:
    """Signatures that two or more different sets have, with those sets.

    ``signature`` and ``set``, plus ``band``, ``part`` (the element group), ``spare`` and
    ``n``, the number of sets with the signature. Tasks exchange signatures in packed blocks.
    """
    owners = 1 + n_shingles // (2 * OWNED_SIGNATURES)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = Bands(percent)
        for batch in slices(batches, limit=SIGNED_BYTES):
            keys, bounds = shingles(words(*flat(batch.column("text"))), n)
            sets = set_keys(keys, bounds)
            signature, entry, group, entries = signatures(keys, bounds, bands)
            owner = (signature % np.uint64(owners)).astype(np.int64)
            order = np.lexsort((entry, owner))
            cut = np.searchsorted(owner[order], np.arange(owners + 1))
            for i in np.flatnonzero(np.diff(cut)):
                own = order[cut[i]:cut[i + 1]]
                used, place = np.unique(entry[own], return_inverse=True)
                which, band, spare = entries[used].T
                columns = {"signature": signature[own].view(np.int64), "entry": place.astype(np.int32), "part": group[own].astype(np.int32),
                           "set": sets[which], "band": band.astype(np.int32), "spare": spare.astype(np.int32)}
                yield pa.RecordBatch.from_pydict({"owner": [int(i)]} | {k: [pack(v)] for k, v in columns.items()})

    def match(parts: pa.Table) -> pa.Table:
        rows = {name: [unpack(x, kind) for x in parts.column(name).to_pylist()] for name, kind in (
            ("signature", np.int64), ("entry", np.int32), ("part", np.int32), ("set", np.int64), ("band", np.int32), ("spare", np.int32))}
        of_entry = lambda name: np.concatenate([x[e] for x, e in zip(rows[name], rows["entry"], strict=True)])
        signature, sets = np.concatenate(rows["signature"]), of_entry("set")
        order = np.lexsort((sets, signature))
        same = signature[order][1:] == signature[order][:-1]
        order = order[np.append(True, ~same | (sets[order][1:] != sets[order][:-1]))]
        _, group, count = np.unique(signature[order], return_inverse=True, return_counts=True)
        keep = count[group] > 1
        order, group = order[keep], group[keep]
        return pa.table({"signature": signature[order], "set": sets[order], "band": of_entry("band")[order],
                         "part": np.concatenate(rows["part"])[order], "spare": of_entry("spare")[order], "n": count[group]})

    sent = docs.mapInArrow(send, "owner long, signature binary, entry binary, part binary, set binary, band binary, spare binary")
    return sent.groupBy("owner").applyInArrow(match, "signature long, set long, band int, part int, spare int, n long")


def drop_needless(shared: DataFrame) -> DataFrame:
    """Leave out sets that can have no partner, and common signatures where others suffice.

    Similar sets agree in more groups than are spare. So a set that shares signatures in no more
    groups than that has no partner. And one whose common signatures lie in no more groups than
    that still meets every partner in a rarer one.
    """
    common = F.when(F.col("n") > COMMON_SETS, F.col("part"))
    groups = shared.groupBy("set", "band").agg(F.count_distinct("part").alias("all"), F.count_distinct(common).alias("common"))
    return shared.join(groups.hint("merge"), ["set", "band"]).where(F.col("all") > F.col("spare")).where(
        (F.col("n") <= COMMON_SETS) | (F.col("common") > F.col("spare"))).select("signature", "set")


def with_possible_partner(sets: DataFrame, percent: int) -> DataFrame:
    """The sets that have at least ``percent`` of their shingles in common with the others.

    A set with more shingles of its own cannot reach that similarity with any other.
    """
    holders = sets.select("set", F.explode("shingles").alias("element")).groupBy("element").agg(
        F.count("*").alias("n"), F.min("set").alias("set"))
    own = holders.where("n = 1").groupBy("set").agg(F.count("*").alias("own"))
    shared = F.size("shingles") - F.coalesce("own", F.lit(0))
    return sets.join(own.hint("shuffle_hash"), "set", "left").where(100 * shared >= percent * F.size("shingles")).drop("own")


def overlaps(keys: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many elements any two of the sets have in common, as a square table.

    Elements of many sets are counted by a product of incidence tables, others pair by pair.
    """
    n = len(sizes)
    owner = np.repeat(np.arange(n), sizes)
    _, element, often = np.unique(keys, return_inverse=True, return_counts=True)
    both = np.zeros((n, n), np.int32)
    rare = (often[element] > 1) & (often[element] <= RARE_SETS)
    order = np.argsort(element[rare], kind="stable")
    ordered, sets = element[rare][order], owner[rare][order]
    for step in range(1, RARE_SETS):
        same = np.flatnonzero(ordered[step:] == ordered[:-step])
        np.add.at(both, (sets[same], sets[same + step]), 1)
    both += both.T.copy()
    column = np.cumsum(often > RARE_SETS) - 1
    frequent = often[element] > RARE_SETS
    row, column = owner[frequent], column[element[frequent]]
    for start in range(0, int(column.max(initial=-1)) + 1, PRODUCT_COLUMNS):
        here = (column >= start) & (column < start + PRODUCT_COLUMNS)
        has = np.zeros((n, PRODUCT_COLUMNS), np.float32)
        has[row[here], column[here] - start] = 1
        both += (has @ has.T).astype(np.int32)
    return both


def spanning_links(linked: np.ndarray) -> list[tuple[int, int]]:
    """Fewest of the links of a square table that keep together what the table connects."""
    new, links = np.ones(len(linked), bool), []
    for root in range(len(linked)):
        reached = [root] if new[root] else []
        new[root] = False
        while reached:
            at = reached.pop()
            found = np.flatnonzero(linked[at] & new)
            new[found] = False
            reached += found.tolist()
            links += [(at, int(other)) for other in found]
    return links


def link_sets(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components of similar sets, given the sets that share each signature.

    Sets that signatures connect form a neighbourhood, outside which none has a partner. Large
    neighbourhoods are cut into blocks, and any two blocks meet in one task, which compares their
    sets exactly and returns only as many links as it takes to connect them.
    """
    lowest = members.groupBy("signature").agg(F.min("set").alias("b"))
    near = connected_components(members.join(lowest.hint("merge"), "signature").select(F.col("set").alias("a"), "b"))
    near = near.withColumnsRenamed({"node": "set", "component": "near"})
    placed = settle(near.join(sets.select("set", F.size("shingles").alias("size")).hint("merge"), "set"))
    blocks = placed.groupBy("near").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("size") / BLOCK_ELEMENTS)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block")))
    meetings = placed.join(blocks.hint("merge"), "near").withColumn("block", block).withColumn("other", F.explode(others)).select(
        "set", "near", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        sizes = pc.list_value_length(rows.column("shingles")).to_numpy().astype(np.int64)
        both = overlaps(pc.list_flatten(rows.column("shingles")).to_numpy(), sizes)
        linked = np.zeros(both.shape, bool)
        for i, row in enumerate(both):  # row by row, as wider numbers for the whole table take much memory
            linked[i] = (100 + percent) * row.astype(np.int64) >= percent * (sizes[i] + sizes)
        links = np.array(spanning_links(linked), np.int64).reshape(-1, 2)
        ids = rows.column("set").to_numpy()
        return pa.table({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    return connected_components(meetings.hint("shuffle_hash").join(sets, "set").select("near", "low", "high", "set", "shingles").groupBy(
        "near", "low", "high").applyInArrow(compare, "a long, b long"))


def near_copy_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Per document the number of its distinct word n-grams and its group of near copies.

    Two documents are linked when their sets' Jaccard similarity is at least ``percent`` / 100;
    ``component_id`` is the smallest ``doc_id`` reachable by links. Words are compared with A-Z
    in lower case. Texts of fewer than ``n`` words are one n-gram; null, empty and blank texts
    have none and are linked with nothing. Documents with equal sets are compared once. Rows
    with a repeated ``doc_id`` are kept each; further columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    of_doc = settle(shingle_sets(docs, n))
    total = of_doc.agg(F.sum("n_shingles")).first()[0] or 0
    members = settle(drop_needless(settle(shared_signatures(docs, n, percent, total))))
    needed = of_doc.join(members.select("set").distinct().hint("merge"), "set").groupBy("set").agg(F.min("doc_id").alias("doc_id"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys, bounds = shingles(words(*flat(batch.column("text"))), n)
            yield pa.RecordBatch.from_arrays(
                [pa.array(set_keys(keys, bounds)), pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(keys.view(np.int64)))],
                ["set", "shingles"])

    texts = docs.join(needed.select("doc_id").hint("shuffle_hash"), "doc_id").mapInArrow(extract, "set long, shingles array<long>")
    sets, before = settle(texts), None
    while (left := sets.count()) and (before is None or left < 0.9 * before):
        sets, before = settle(with_possible_partner(sets, percent)), left
    members = members.join(sets.select("set").hint("merge"), "set").select("signature", "set")
    components = link_sets(members, sets, percent)
    group = of_doc.join(components.withColumnRenamed("node", "set").hint("merge"), "set", "left").withColumn(
        "component", F.coalesce("component", "set"))
    lowest = group.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("low"))
    return group.join(lowest.hint("merge"), "component", "left").select("doc_id", "n_shingles", F.coalesce("low", "doc_id").alias("component_id"))


def keep_one_per_group(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Documents without the near copies: the one with the smallest id of each group stays."""
    groups = near_copy_groups(docs, n, percent)
    return docs.join(groups.where("doc_id = component_id").select("doc_id").distinct().hint("shuffle_hash"), "doc_id").select(*docs.columns)


def near_copies_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-copy groups of all documents: 4-word n-grams, similarity of at least 0.85."""
    return near_copy_groups(spark.read.parquet(f"{source_dir}/documents.parquet"), n=4, percent=85)
