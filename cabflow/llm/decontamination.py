"""Remove benchmark passages from training text with an FM-index per shard.

A shard is a slice of documents. Its words become symbols, numbered by the
benchmark's vocabulary; anything else separates runs of symbols, and runs too
short for any phrase are left out. Over the runs stands an FM-index: a suffix
order, its Burrows-Wheeler transform in a wavelet tree, and sampled suffix
positions. Backward search finds all benchmark phrases at once, occurrences are
located by walking to the next sample, and overlapping ones merge into spans.

Only the benchmark's phrases travel to the tasks, in blocks of bounded size;
documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import LETTERS_DIGITS, cut_words, find_words, hash_windows, hash_words, slices

SHARD_BYTES = 8 << 20
# Benchmark words whose phrases one pass over the documents looks for; a larger benchmark takes more passes.
BLOCK_WORDS = 2_000_000
SAMPLE_EVERY = 8


class Phrases(NamedTuple):
    """Phrases as symbols, phrase ``i`` at ``symbols[first[i]:first[i + 1]]``, and the items that hold them."""

    vocabulary: np.ndarray
    symbols: np.ndarray
    first: np.ndarray
    phrase: np.ndarray
    item: np.ndarray
    names: list


class FMIndex:
    """Index over ``text``: symbols from 1 up, and 0 between runs, at the start and at the end."""

    def __init__(self, text: np.ndarray, n_symbols: int):
        n = self.n = len(text)
        order = self._suffix_order(text)
        before = text[order - 1]
        self.less = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols + 1))])
        # Walks from row to row may not pass a separator, so every run's first symbol is sampled.
        sampled = (order % SAMPLE_EVERY == 0) | (before == 0)
        self.position = np.where(sampled, order, -1)
        self.before = before
        self.levels = []
        for bit in range(int(n_symbols).bit_length() - 1, -1, -1):
            ones = (before >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), n - int(ones.sum())))
            before = np.concatenate([before[~ones], before[ones]])

    @staticmethod
    def _suffix_order(text: np.ndarray) -> np.ndarray:
        """Suffixes in order; each separator is a symbol of its own, so no comparison passes one."""
        n, gaps = len(text), np.flatnonzero(text == 0)
        rank = text + len(gaps) - 1
        rank[gaps] = np.arange(len(gaps))
        step = 1
        while True:
            width = int(rank.max()).bit_length() + 1
            key = rank + 1
            for k in range(1, 63 // width):
                key = key << width
                if k * step < n:
                    key[:n - k * step] |= rank[k * step:] + 1
            order = np.argsort(key)
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.concatenate([[0], np.cumsum(ordered[1:] != ordered[:-1])])
            if rank[order[-1]] == n - 1:
                return order
            step *= max(2, 63 // width)

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How many of the first ``row`` symbols of the transform equal ``symbol``."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            low = np.where(one, zeros + ones[low], low - ones[low])
            row = np.where(one, zeros + ones[row], row - ones[row])
        return row - low

    def search(self, symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Phrases that occur, and for each its range of rows."""
        length = np.diff(first)
        found = np.arange(len(length))
        low, high = np.zeros(len(length), np.int64), np.full(len(length), self.n)
        for step in range(int(length.max(initial=0))):
            more = found[length[found] > step]
            symbol = symbols[first[more + 1] - 1 - step]
            low[more] = self.less[symbol] + self.rank(symbol, low[more])
            high[more] = self.less[symbol] + self.rank(symbol, high[more])
            found = found[high[found] > low[found]]
        return found, low[found], high[found]

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Text positions of the suffixes in the given rows."""
        position, steps = self.position[row], np.zeros(len(row), np.int64)
        open_ = np.flatnonzero(position < 0)
        while len(open_):
            symbol = self.before[row[open_]]
            row[open_] = self.less[symbol] + self.rank(symbol, row[open_])
            steps[open_] += 1
            position[open_] = self.position[row[open_]]
            open_ = open_[position[open_] < 0]
        return position + steps


def _spread(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places ``start[i], start[i] + 1, ...`` of every range."""
    return np.repeat(start - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())


def phrase_block(items: list[tuple], window: int) -> Phrases:
    """The distinct windows of the items' words; an item shorter than a window is one phrase."""
    words = find_words(pa.array([text for _, text in items], pa.string()), LETTERS_DIGITS, lower=True)
    hashes, counts = hash_words(words), np.diff(words.first)
    vocabulary, symbols = np.unique(hashes, return_inverse=True)
    start, _ = hash_windows(hashes, words.first, window)
    short = np.flatnonzero((counts > 0) & (counts < window))
    start = np.concatenate([start, words.first[short]])
    length = np.concatenate([np.full(len(start) - len(short), window), counts[short]])
    item = words.text_of()[start] if len(start) else start
    phrases: dict[bytes, int] = {}
    number = np.array([phrases.setdefault(symbols[a:a + n].tobytes(), len(phrases)) for a, n in zip(start, length)], np.int64)
    _, one = np.unique(number, return_index=True)
    order = np.argsort(number, kind="stable")
    return Phrases(vocabulary, symbols[_spread(start[one], length[one])] + 1, np.concatenate([[0], np.cumsum(length[one])]),
                   np.searchsorted(number[order], np.arange(len(phrases) + 1)), item[order], [name for name, _ in items])


def phrase_blocks(items: Iterable[tuple], window: int, words: int) -> Iterator[Phrases]:
    block, size = [], 0
    for name, text in items:
        if text:
            block.append((name, text))
            size += len(text) // 5
            if size > words:
                yield phrase_block(block, window)
                block, size = [], 0
    if block:
        yield phrase_block(block, window)


def _occurrences(hashes: np.ndarray, first: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and length, in words, of every phrase occurrence in a shard, and the phrase."""
    nothing = np.zeros(0, np.int64)
    if not len(hashes) or len(phrases.first) < 2:
        return nothing, nothing, nothing
    at = np.minimum(np.searchsorted(phrases.vocabulary, hashes), len(phrases.vocabulary) - 1)
    symbol = np.where(phrases.vocabulary[at] == hashes, at + 1, 0)
    # Runs of known words within one text, with room for the shortest phrase.
    known = symbol > 0
    begins = known.copy()
    begins[1:] &= ~known[:-1]
    texts = first[:-1][first[:-1] < len(known)]
    begins[texts] |= known[texts]
    run = np.cumsum(begins) - 1
    length = np.bincount(run[known], minlength=int(begins.sum()))
    kept = np.flatnonzero(known)
    kept = kept[length[run[kept]] >= np.diff(phrases.first).min()]
    if not len(kept):
        return nothing, nothing, nothing
    place = np.arange(len(kept)) + np.cumsum(np.concatenate([[1], np.diff(run[kept]) > 0]))
    text = np.zeros(place[-1] + 2, np.int64)
    text[place] = symbol[kept]
    index = FMIndex(text, len(phrases.vocabulary))
    found, low, high = index.search(phrases.symbols, phrases.first)
    position = index.locate(_spread(low, high - low))
    found = np.repeat(found, high - low)
    return kept[np.searchsorted(place, position)], np.diff(phrases.first)[found], found


def decontaminate(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "item_id",
                  text_col: str = "text", item_text_col: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Cut every word of ``docs`` that stands in a passage shared with the benchmark.

    A passage is ``window`` consecutive words of an item, or a shorter item as a
    whole. Words are runs of letters and digits (anything outside ASCII counts
    as a letter), lower-cased A-Z. Returns the columns of ``docs`` with the text
    cut, ``n_words`` (before), ``n_hit`` (words cut) and ``items``, the distinct
    ids, as strings, of the items found; columns of these names are replaced. A
    text without a hit is unchanged. NULL and empty texts have no words and hit
    nothing. An item without an id still has its passages cut but isn't listed.
    """
    docs = docs.drop("n_words", "n_hit", "items")
    names = docs.columns
    schema = docs.withColumns({"_hit": F.lit(b""), "items": F.array().cast("array<string>")}).schema

    def search(phrases):
        def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            p = phrases.value
            for batch in slices(batches, text_col, SHARD_BYTES):
                words = find_words(batch.column(text_col), LETTERS_DIGITS, lower=True)
                start, length, phrase = _occurrences(hash_words(words), words.first, p)
                step = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(step, start, 1)
                np.subtract.at(step, start + length, 1)
                hit = np.cumsum(step[:-1]) > 0
                text = np.searchsorted(words.first, start, side="right") - 1
                held = np.diff(p.phrase)[phrase]
                pairs = np.unique(np.stack([np.repeat(text, held), p.item[_spread(p.phrase[phrase], held)]], 1), axis=0)
                items = [set(old or ()) for old in batch.column("items").to_pylist()]
                for row, item in pairs.tolist():
                    if p.names[item] is not None:
                        items[row].add(p.names[item])
                flags = [np.packbits(hit[a:b]).tobytes() if hit[a:b].any() else b"" for a, b in zip(words.first, words.first[1:])]
                flags = [_either(old, new) for old, new in zip(batch.column("_hit").to_pylist(), flags)]
                yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(flags, pa.binary()),
                                                  pa.array([sorted(i) for i in items], pa.list_(pa.string()))],
                                                 [*names, "_hit", "items"])
        return find

    found = docs.withColumns({"_hit": F.lit(b""), "items": F.array().cast("array<string>")})
    rows = benchmark.select(F.col(id_col).cast("string"), F.col(item_text_col)).toLocalIterator()
    for block in phrase_blocks(map(tuple, rows), window, block_words):
        found = found.mapInArrow(search(docs.sparkSession.sparkContext.broadcast(block)), schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            column = batch.column(text_col)
            words = find_words(column, LETTERS_DIGITS, lower=True)
            counts, hit = np.diff(words.first), np.zeros(len(words.starts), bool)
            for a, n, flags in zip(words.first, counts, batch.column("_hit").to_pylist()):
                if flags:
                    hit[a:a + n] = np.unpackbits(np.frombuffer(flags, np.uint8), count=n)
            total = np.concatenate([[0], np.cumsum(hit)])
            text = cut_words(column, words, hit) if hit.any() else column
            yield pa.RecordBatch.from_arrays(
                [*(text if n == text_col else batch.column(n) for n in names), pa.array(counts.astype(np.int64)),
                 pa.array(np.diff(total[words.first])), batch.column("items")], [*names, "n_words", "n_hit", "items"])

    return found.mapInArrow(cut, docs.withColumns({"n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"),
                                                   "items": F.array().cast("array<string>")}).schema)


def _either(a: bytes, b: bytes) -> bytes:
    """Two packed flag strings combined; an empty one has no flags set."""
    return (np.frombuffer(a, np.uint8) | np.frombuffer(b, np.uint8)).tobytes() if a and b else a or b


def contaminated_documents(spark, data_dir: str) -> DataFrame:
    """Per document the words and items it shares with the benchmark."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return (decontaminate(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                    (F.col("n_hit") > 0).alias("contaminated")))
