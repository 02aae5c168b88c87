"""Log-probabilities of texts under an n-gram model of the corpus itself.

The model is a weighted backoff automaton. Its states are the n-grams seen in training; a state
has an arc for every word seen after it and a failure arc, with the backoff weight, to the state
of its longest suffix. A text is read once from left to right: the automaton is always in the
state of the longest known suffix of what it has read, and the weights of the arcs taken add up
to the text's log-probability.

The model grows with the corpus, so no task holds all of it. Texts are encoded in blocks. Every
block sends its distinct n-grams, with their training counts, to the tasks that own them, and
gets back their totals over all blocks: exactly the part of the automaton its texts run through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm.scratch import settle
from finmart.llm.text import chain, flat, pack, slices, unpack, words

#: Tokens of a block, and n-grams that one task adds up.
BLOCK_TOKENS = 500_000
OWNED_NGRAMS = 1_500_000
#: Longer texts are read in stretches of this many words.
STRETCH = 256
END = np.uint64(0x5851F42D4C957F2D)
_ONE = np.uint64(1)


BLOCK = "block long, docs binary, named binary, learn binary, n_tokens binary, vocabulary binary, codes binary"


def encode_blocks(docs: DataFrame) -> DataFrame:
    """Texts as word numbers, with an end mark each, in blocks of about `BLOCK_TOKENS`."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        block = TaskContext.get().partitionId() << 32
        flags = lambda column: column.to_numpy(zero_copy_only=False).astype(np.uint8)

        def closed() -> pa.RecordBatch:
            doc, named, learn, size, keys = (np.concatenate(x) for x in zip(*held, strict=True))
            vocabulary, codes = np.unique(keys, return_inverse=True)
            values = [doc, named, learn, size, vocabulary, codes.astype(np.uint32)]
            return pa.RecordBatch.from_arrays([pa.array([block]), *(pa.array([pack(v)], pa.binary()) for v in values)],
                                              ["block", "docs", "named", "learn", "n_tokens", "vocabulary", "codes"])

        for batch in slices(batches):
            found = words(*flat(batch.column("text")))
            held.append((batch.column("doc_id").fill_null(0).to_numpy(), flags(batch.column("doc_id").is_valid()), flags(batch.column("learn")),
                         np.diff(found.bounds) + 1, np.insert(found.key, found.bounds[1:], END)))
            if sum(len(h[-1]) for h in held) >= BLOCK_TOKENS:
                yield closed()
                held, block = [], block + 1
        if held:
            yield closed()

    return docs.mapInArrow(encode, BLOCK)


class Block:
    """The texts of one block and their n-grams of every order up to ``order``.

    The end mark also stands for what precedes a text, so n-grams may begin with it.
    ``place`` has, for every order and token, the n-gram that ends there (-1 if the text has
    too few words before it).
    """

    def __init__(self, row: dict, order: int):
        self.docs, self.size = unpack(row["docs"], np.int64), unpack(row["n_tokens"], np.int64)
        self.named, self.learn = (unpack(row[c], np.uint8).astype(bool) for c in ("named", "learn"))
        self.first = np.cumsum(self.size) - self.size
        self.vocabulary, self.codes = unpack(row["vocabulary"], np.uint64), unpack(row["codes"], np.uint32)
        word = self.vocabulary[self.codes]
        key, there = word | _ONE, np.ones(len(word), bool)  # single words have an odd key
        keys, present = [key], [there]
        for n in range(2, order + 1):
            key, there = np.roll(key, 1), np.roll(there, 1)
            key[self.first], there[self.first] = END | _ONE, n == 2
            key = chain(key, word) & ~_ONE
            keys.append(key[there])
            present.append(there)
        self.keys, place = np.unique(np.concatenate(keys), return_inverse=True)
        self.place = np.full((order, len(word)), -1, np.int32)
        self.place[np.array(present)] = place

    def counts(self) -> np.ndarray:
        """How often each distinct n-gram occurs in the texts that are learned from."""
        learned = self.place[:, np.repeat(self.learn, self.size)]
        return np.bincount(learned[learned >= 0], minlength=len(self.keys))


def count_ngrams(blocks: DataFrame, order: int) -> DataFrame:
    """Totals over all blocks for the n-grams of every block, by ``owner`` in key order.

    The row without a block has an owner's distinct and total numbers of single words.
    """
    size = F.octet_length("codes") / 4
    owners = 1 + int((blocks.agg(F.sum(size)).first()[0] or 0) * order // OWNED_NGRAMS)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for at in range(batch.num_rows) for r in batch.slice(at, 1).to_pylist()):
            block = Block(row, order)
            counts = block.counts().astype(np.uint32)
            owner = ((block.keys >> np.uint64(32)) * np.uint64(owners) >> np.uint64(32)).astype(np.int64)
            to, cut = np.unique(owner, return_index=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(to), pa.array(np.full(len(to), row["block"])),
                 *(pa.array([pack(part) for part in np.split(x, cut[1:])], pa.binary()) for x in (block.keys, counts))],
                ["owner", "block", "keys", "counts"])

    def add(parts: pa.Table) -> pa.Table:
        keys = [unpack(x.as_py(), np.uint64) for x in parts.column("keys")]
        distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
        counts = np.concatenate([unpack(x.as_py(), np.uint32) for x in parts.column("counts")])
        totals = np.bincount(place, counts, len(distinct)).astype(np.int64)
        edges = np.cumsum([len(k) for k in keys])[:-1]
        single = totals[(distinct & _ONE) == _ONE]
        return pa.table({"owner": pa.array([parts.column("owner")[0].as_py()] * (len(keys) + 1), pa.int64()),
                         "block": pa.array([*parts.column("block").to_pylist(), None], pa.int64()),
                         "totals": pa.array([*(pack(t) for t in np.split(totals[place], edges)), None], pa.binary()),
                         "n_words": pa.array([None] * len(keys) + [int((single > 0).sum())], pa.int64()),
                         "n_tokens": pa.array([None] * len(keys) + [int(single.sum())], pa.int64())})

    sent = blocks.mapInArrow(send, "owner long, block long, keys binary, counts binary")
    return settle(sent.groupBy("owner").applyInArrow(add, "owner long, block long, totals binary, n_words long, n_tokens long"))


class Automaton:
    """The part of the backoff automaton that the texts of one block run through.

    States are numbered like the block's n-grams; the root, which remembers nothing, comes last.
    The root has an arc for every word: known words have their discounted frequency, and what
    the discounts set free is spread evenly over all words, of which it takes as many to be
    unseen as seen. So an unseen word is rarer than any known one. A longer state mixes the
    counts of its own arcs with the weights of its suffix's state; the share of the latter is
    the weight of its failure arc. All weights are log10 probabilities.
    """

    def __init__(self, block: Block, totals: np.ndarray, n_tokens: int, discount: float, strength: float):
        self.order, self.n_codes, self.root = len(block.place), len(block.vocabulary), len(block.keys)
        self.begin = int(np.searchsorted(block.keys, END | _ONE)) if self.order > 1 else self.root
        before, word = np.full(self.root, self.root), np.zeros(self.root, np.int64)
        self.fail, chance = np.full(self.root + 1, self.root), np.ones(self.root + 1)
        for n, gram in enumerate(block.place):
            at = np.flatnonzero(gram >= 0)
            at = at[np.unique(gram[at], return_index=True)[1]]  # each n-gram once
            gram = gram[at]
            word[gram] = block.codes[at]
            if n == 0:
                if n_tokens:
                    chance[gram] = (np.maximum(totals[gram] - discount, 0) + discount / 2) / n_tokens
                continue
            shorter = block.place[n - 1]
            before[gram] = np.where(np.isin(at, block.first), self.begin, shorter[at - 1])
            self.fail[gram] = shorter[at]
            chance[gram] = (totals[gram] + strength * chance[shorter[at]]) / (totals[before[gram]] + strength)
            longest = gram
        self.weight = np.log10(chance)
        self.failure_weight = np.log10(strength / (np.append(totals, 0) + strength))
        # an arc leads to the state of the longest n-gram that can still matter
        self.target = np.append(np.where(totals > 0, np.arange(self.root), self.root), self.root)
        if self.order == 1:
            self.target[:] = self.root
        else:
            self.target[longest] = self.fail[longest]
        arcs = np.flatnonzero((totals > 0) | (before == self.root))
        key = before[arcs] * self.n_codes + word[arcs]
        order = np.argsort(key)
        self.arc_key, self.arc = key[order], arcs[order]

    def step(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word in each of many states: the next states, and the weights on the way."""
        state, weight, left = state.copy(), np.zeros(len(state)), np.arange(len(state))
        while len(left):
            key = state[left] * self.n_codes + word[left]
            near = np.minimum(np.searchsorted(self.arc_key, key), len(self.arc_key) - 1)
            found = self.arc_key[near] == key
            taken, arc = left[found], self.arc[near[found]]
            weight[taken] += self.weight[arc]
            state[taken] = self.target[arc]
            left = left[~found]
            weight[left] += self.failure_weight[state[left]]
            state[left] = self.fail[state[left]]
        return state, weight

    def read(self, block: Block) -> np.ndarray:
        """Log10 probability of every text, read from left to right, many texts side by side.

        A state depends on no more than the last ``order - 1`` words. So a long text is read in
        stretches that start from the root that many words early, without counting those.
        """
        n_parts = -(-block.size // STRETCH)
        text = np.repeat(np.arange(len(block.size)), n_parts)
        nth = np.arange(len(text)) - np.repeat(np.cumsum(n_parts) - n_parts, n_parts)
        start = block.first[text] + nth * STRETCH
        stop = np.minimum(start + STRETCH, (block.first + block.size)[text])
        at = np.where(nth > 0, start - (self.order - 1), start)
        longest_first = np.argsort(at - stop, kind="stable")
        text, nth, start, stop, at = (x[longest_first] for x in (text, nth, start, stop, at))
        state, total = np.where(nth > 0, self.root, self.begin), np.zeros(len(text))
        for step in range(int((stop - at).max(initial=0))):
            going = slice(0, int(np.searchsorted(at - stop, -step)))
            place = at[going] + step
            state[going], weight = self.step(state[going], block.codes[place])
            total[going] += np.where(place >= start[going], weight, 0)
        return np.bincount(text, total, len(block.size))


def score_texts(docs: DataFrame, learn: Column, order: int = 2, discount: float = 0.5, strength: float = 20.0) -> DataFrame:
    """Log10 probability of every text under the model of the texts where ``learn`` holds.

    Words are compared with A-Z in lower case; every text closes with an end mark, so a null or
    empty text is that mark alone. ``base_score`` is the text's probability under single-word
    frequencies with half a count added. Repeated rows, and rows without an id, are scored and
    learned each. Without anything to learn from, scores are zero. ``order`` is the length of
    the longest n-grams.
    """
    blocks = settle(encode_blocks(docs.select("doc_id", "text", F.coalesce(learn, F.lit(False)).alias("learn"))))
    totals = count_ngrams(blocks, order)
    n_words, n_tokens = (x or 0 for x in totals.where("block is null").agg(F.sum("n_words"), F.sum("n_tokens")).first())

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        rows = []
        for row in texts.to_pylist():
            block = Block(row, order)
            parts = sorted(zip(found.column("owner").to_pylist(), found.column("totals").to_pylist(), strict=True))
            of_key = np.concatenate([unpack(t, np.int64) for _, t in parts])
            single = of_key[block.place[0]]
            automaton = Automaton(block, of_key, n_tokens, discount, strength)
            base = np.log10((single + 0.5) / (n_tokens + 0.5 * (n_words + 1)))
            add = lambda x: np.add.reduceat(x, block.first)
            rows.append(pa.table({
                "doc_id": pa.array(block.docs, mask=~block.named), "learned": block.learn, "n_tokens": block.size,
                "n_known": add((single > 0).astype(np.int64)), "train_tokens": np.full(len(block.docs), n_tokens, np.int64),
                "base_score": add(base), "score": automaton.read(block)}))
        return pa.concat_tables(rows) if rows else pa.table(
            {"doc_id": pa.array([], pa.int64()), "learned": pa.array([], pa.bool_()), "n_tokens": pa.array([], pa.int64()),
             "n_known": pa.array([], pa.int64()), "train_tokens": pa.array([], pa.int64()),
             "base_score": pa.array([], pa.float64()), "score": pa.array([], pa.float64())})

    return blocks.groupBy("block").cogroup(totals.where("block is not null").groupBy("block")).applyInArrow(
        score, "doc_id long, learned boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_probability_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability of every document under a model of the corpus, to find unusual text.

    A fifth of the ids is held out of the model to measure it.
    """
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return score_texts(docs, ~held_out).withColumn("held_out", ~F.col("learned")).drop("learned")
