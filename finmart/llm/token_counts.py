"""Word-piece token counts without building the pieces.

The vocabulary becomes a trie. Every node knows its failure link, the node to go on from when
no child matches, and how many pieces are finished by following it. Reading a word once, left
to right, then gives the length of its greedy longest-match split in linear time.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Marks a piece that starts a word in SentencePiece vocabularies.
WORD_START = "▁"
_ROOT, _START, _NONE = 0, 1, -1


class PieceCounter:
    """Counts the pieces of a word's greedy longest-match split.

    ``pieces`` that begin with the word-start mark match only at the start of a word, all
    others only after another piece. A word that the vocabulary cannot split is one token.
    """

    def __init__(self, pieces: Iterable[str]):
        self.children: list[dict[str, int]] = [{}, {}]
        final = set()
        for piece in pieces:
            node, rest = (_START, piece[1:]) if piece.startswith(WORD_START) else (_ROOT, piece)
            if not piece or WORD_START in rest:
                continue
            for letter in rest:
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                node = self.children[node][letter]
            final.add(node)
        self._link(final)

    def _link(self, final: set[int]) -> None:
        n = len(self.children)
        self.fail, self.popped, self.rest = [_NONE] * n, [0] * n, [_NONE] * n
        self.rest[_ROOT] = 0
        if _START in final:
            self.fail[_START], self.popped[_START], self.rest[_START] = _ROOT, 1, 1
        for top in (_ROOT, _START):  # links lead to the root's trie, so it comes first
            level = [top]
            while level:
                for node in level:
                    for letter, child in self.children[node].items():
                        self._link_child(node, letter, child, child in final)
                level = [c for node in level for c in self.children[node].values()]

    def _link_child(self, node: int, letter: str, child: int, is_piece: bool) -> None:
        if is_piece:
            to, popped = _ROOT, 1
        else:
            to, popped = self.fail[node], self.popped[node]
            while to != _NONE and letter not in self.children[to]:
                popped += self.popped[to]
                to = self.fail[to]
            to = _NONE if to == _NONE else self.children[to][letter]
        self.fail[child], self.popped[child] = to, popped
        if to != _NONE and self.rest[to] != _NONE:
            self.rest[child] = popped + self.rest[to]

    def __call__(self, word: str) -> int:
        children, fail, popped = self.children, self.fail, self.popped
        node, count = _START, 0
        for letter in word:
            while (to := children[node].get(letter)) is None:
                count += popped[node]
                node = fail[node]
                if node == _NONE:
                    return 1
            node = to
        return 1 if self.rest[node] == _NONE else count + self.rest[node]


def sentencepiece_vocabulary(model_file: str) -> list[str]:
    """The ordinary pieces of a SentencePiece model (no control, unknown or byte pieces)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.vocab_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


def count_tokens(docs: DataFrame, pieces: list[str], cache_words: int = 1 << 17) -> DataFrame:
    """Per document its ``n_words`` and ``n_tokens``.

    Texts are read whole. A null or empty text has no words and no tokens; repeated rows are
    counted each; further columns are ignored. An empty table gives an empty result. The
    vocabulary is broadcast (its size does not depend on the data); each task remembers the
    counts of at most ``cache_words`` recent words.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(pieces)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_word = lru_cache(cache_words)(PieceCounter(vocabulary.value))
        for batch in batches:
            n_words, n_tokens = [], []
            for text in batch.column("text"):
                found = WORD.findall(text.as_py() or "")
                n_words.append(len(found))
                n_tokens.append(sum(map(of_word, found)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_words long, n_tokens long")


def token_counts_job(spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Word-piece lengths of all documents, to size training runs and context windows."""
    import os

    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(spark.read.parquet(f"{source_dir}/documents.parquet"),
                        sentencepiece_vocabulary(f"{folder}/piece_bpe_32k.model"))
