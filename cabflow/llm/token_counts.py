"""Count the tokens a unigram tokenizer gives, without building the tokens.

An Aho-Corasick automaton over the vocabulary lists every piece that ends at
each character of a word. Going through the characters, the best score and the
number of pieces behind it are carried along; that is all a count needs. Words
repeat, so each distinct word of a slice of texts is counted once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import find_words, hash_words, slices

SPACE = "▁"
# A character without a piece costs this much more than the least likely piece.
UNKNOWN_PENALTY = 10.0


class Vocabulary(NamedTuple):
    """Pieces with their log probabilities; a word starts with the mark for a space."""

    pieces: tuple[tuple[str, float], ...]


def read_vocabulary(path: str) -> Vocabulary:
    """The text pieces of a SentencePiece model file, most frequent first.

    A model trained by merging ranks its pieces instead of giving them
    probabilities; the rank then stands for a frequency by Zipf's law.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size())
           if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return Vocabulary(tuple((model.id_to_piece(i), -math.log(rank + 2.0)) for rank, i in enumerate(ids)))


class Counter:
    """Token counts of words under a vocabulary."""

    def __init__(self, vocabulary: Vocabulary):
        self.matches = ahocorasick.Automaton()
        for piece, score in vocabulary.pieces:
            self.matches.add_word(piece, (len(piece), score))
        self.matches.make_automaton()
        self.unknown = min(score for _, score in vocabulary.pieces) - UNKNOWN_PENALTY
        self.count = lru_cache(300_000)(self._count)

    def _count(self, word: str) -> int:
        """Pieces of the best split of a word.

        Of equally good splits the one whose last piece is longest wins, at
        every character. A character that no piece covers alone may be unknown,
        and neighbouring unknown characters make one token.
        """
        ends: list[list[tuple[int, float]]] = [[] for _ in word]
        for end, piece in self.matches.iter(word):
            ends[end].append(piece)
        best = [(0.0, 0, False)]
        for end, pieces in enumerate(ends):
            choice = None
            for length, score in sorted(pieces, reverse=True):
                before = best[end + 1 - length]
                if choice is None or before[0] + score > choice[0]:
                    choice = (before[0] + score, before[1] + 1, False)
            if not any(length == 1 for length, _ in pieces):
                score, count, unknown = best[end]
                if choice is None or score + self.unknown > choice[0]:
                    choice = (score + self.unknown, count + (not unknown), True)
            best.append(choice)
        return best[-1][1]


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` but the text, with ``n_words`` and ``n_tokens``; such columns are replaced.

    Words are split at ASCII white space and each is tokenized with a leading
    space mark. NULL and empty texts have no tokens.
    """
    docs = docs.drop("n_words", "n_tokens")
    names = [c for c in docs.columns if c != text_col]
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = Counter(shared.value)
        for batch in slices(batches, text_col):
            words = find_words(batch.column(text_col))
            _, one, place = np.unique(hash_words(words), return_index=True, return_inverse=True)
            text = words.data.tobytes()
            tokens = np.array([counter.count(SPACE + text[a:b].decode())
                               for a, b in zip(words.starts[one].tolist(), words.ends[one].tolist())], np.int64)
            total = np.concatenate([[0], np.cumsum(tokens[place])])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(np.diff(words.first).astype(np.int64)),
                 pa.array(np.diff(total[words.first]).astype(np.int64))], [*names, "n_words", "n_tokens"])

    schema = docs.drop(text_col).withColumns({c: F.lit(0).cast("long") for c in ("n_words", "n_tokens")}).schema
    return docs.mapInArrow(count, schema)


def document_tokens(spark, data_dir: str, model: str | None = None) -> DataFrame:
    """Tokens of every document, under the 32,000 pieces in the folder that TOKENIZER_DIR names unless ``model`` is given."""
    import os

    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, read_vocabulary(path))
