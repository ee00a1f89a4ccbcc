"""Score documents for toxicity after undoing obfuscated spelling.

Words written with digits and symbols for letters, stretched letters or spaces
between letters are decoded by a noisy-channel model: every character offers a
few readings, and the sequence a character language model of the corpus finds
likeliest wins. The restored text is scored by words and word beginnings that
labelled documents show to be toxic.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import Words, find_words, hash_spans, mix, slices, text_bytes

# Labelled documents of each class that the word weights are learned from, at most.
MAX_TOXIC, MAX_CLEAN = 1_000, 2_000

# Character classes of the language model: 0 ends a word, 1-26 are letters, 27 is any letter outside ASCII.
CLASSES = 28
CLASS_OF = np.zeros(256, np.int64)
CLASS_OF[0x61:0x7B] = CLASS_OF[0x41:0x5B] = np.arange(1, 27)
CLASS_OF[0xC0:] = 27

# What a character may stand for.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
            "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "*": "aeiou"}
# Costs, in nats, of reading a character as another, skipping one that could be a letter, skipping a
# separator, reading one as the end of a word, and taking a repeated letter as stretched.
SUBSTITUTE, SKIP, SKIP_SEPARATOR, BREAK, STRETCH = 1.0, 5.0, 0.5, 3.0, 0.5
# These are often mere punctuation around a word, and cheaper to skip there.
PUNCTUATION, SKIP_PUNCTUATION = "!|+*", 1.5
# Bytes of text handled at once: several arrays hold eight bytes per character.
SLICE_BYTES = 1 << 18
# Decoded tokens a task remembers, and the length up to which it does.
REMEMBERED, REMEMBERED_LENGTH = 50_000, 200

LETTER = np.zeros(256, bool)
LETTER[0x61:0x7B] = LETTER[0x80:] = True
ALNUM = LETTER.copy()
ALNUM[0x30:0x3A] = True
READABLE = np.zeros(256, bool)
READABLE[[ord(c) for c in READINGS]] = True
# Word beginnings of so many characters are features besides whole words.
BEGINNINGS = (4, 5, 6)
# Share of its texts that must be toxic for a feature to count.
LEAST_TOXICITY = 0.9


class Model(NamedTuple):
    """Character log probabilities by four-character code, as bytes, and feature hashes with their toxicity."""

    characters: bytes
    features: np.ndarray
    toxicity: np.ndarray
    base: float


def _character_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(CLASSES ** 4, np.int64)
    for batch in slices(batches, max_bytes=SLICE_BYTES):
        data, _ = text_bytes(batch.column("text"))
        c = CLASS_OF[data[(data < 0x80) | (data >= 0xC0)]]
        c = np.concatenate([[0, 0, 0], c[(c > 0) | np.concatenate([[True], c[:-1] > 0])], [0]]) if len(c) else np.zeros(4, np.int64)
        a, b, m, d = c[:-3], c[1:-2], c[2:-1], c[3:]
        b = b * (m > 0)
        a = a * (b > 0)
        counts += np.bincount(((a * CLASSES + b) * CLASSES + m) * CLASSES + d, minlength=CLASSES ** 4)
    seen = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["code", "n"])


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probability of a character after the three before it in its word, from all texts."""
    rows = docs.mapInArrow(_character_counts, "code long, n long").groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES ** 4)
    counts[rows["code"].to_numpy(np.int64)] = rows["n"].to_numpy(float)
    grams = counts.reshape((CLASSES,) * 4)
    p = np.full(CLASSES, 1 / CLASSES)
    for order in range(4):
        c = grams.sum(axis=tuple(range(3 - order)))
        p = (c + 2 * p) / (c.sum(axis=-1, keepdims=True) + 2)
    return np.log(p).ravel()


def restore(token: str, characters: np.ndarray) -> str:
    """The likeliest plain text behind a lower-case token; it may hold several words.

    The paths' common beginning is settled on the way, so time and memory grow
    with the token's length only.
    """
    begin, stop = len(token) - len(token.lstrip(PUNCTUATION)), len(token.rstrip(PUNCTUATION))
    paths, settled = {(0, 0, 0, ""): (0.0, "")}, []
    for place, ch in enumerate(token):
        skip = SKIP if begin <= place < stop else SKIP_PUNCTUATION
        options = ([(ch, 0.0)] if ch.isalpha() else
                   [(r, SUBSTITUTE) for r in READINGS[ch]] + [("", skip)] if ch in READINGS else
                   [("", SKIP_SEPARATOR), (" ", BREAK)])
        after: dict[tuple, tuple[float, str]] = {}
        for (a, b, c, last), (cost, text) in paths.items():
            stretched = [("", STRETCH)] if ch.isalpha() and last == ch else []
            for out, extra in options + stretched:
                state, total = (a, b, c, last), cost + extra
                if out:
                    d = 0 if out == " " else ord(out) - 96 if "a" <= out <= "z" else 27
                    total -= characters[((a * CLASSES + b) * CLASSES + c) * CLASSES + d]
                    state = (b, c, d, out) if d else (0, 0, 0, "")
                if state not in after or total < after[state][0]:
                    after[state] = (total, text + out)
        paths = after
        if place % 64 == 63:
            same = commonprefix([text for _, text in paths.values()])
            settled.append(same)
            paths = {state: (cost, text[len(same):]) for state, (cost, text) in paths.items()}
    end = {t: cost - characters[((a * CLASSES + b) * CLASSES + c) * CLASSES] for (a, b, c, _), (cost, t) in paths.items()}
    return "".join(settled) + min(end, key=end.get)


def _trimmed(words: Words, inner: np.ndarray = ALNUM) -> tuple[np.ndarray, np.ndarray]:
    """Word bounds without the bytes around them that aren't ``inner``; a word of nothing else becomes empty."""
    place = np.arange(len(words.data) + 1)
    solid = np.append(inner[words.data], False)
    following = np.minimum.accumulate(np.where(solid, place, len(words.data))[::-1])[::-1]
    last = np.maximum.accumulate(np.where(solid, place, -1))
    start = np.minimum(following[words.starts], words.ends)
    return start, np.maximum(last[words.ends - 1] + 1, start)


def restored_words(column: pa.Array, characters: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Bytes, word bounds and text index: first of the plain words, then of the decoded ones.

    A symbol at a word's edge may be punctuation or a letter in disguise, so such a word is read both without and with it.
    """
    words = find_words(column, lower=True)
    text = words.text_of()
    start, end = _trimmed(words)
    data = words.data
    same = np.zeros(len(data), bool)
    same[2:] = (data[2:] == data[1:-1]) & (data[2:] == data[:-2]) & (data[2:] < 0x80)
    strange = np.concatenate([[0], np.cumsum(~LETTER[data] | same)])
    mixed = np.concatenate([[0], np.cumsum(LETTER[data])])
    odd = (strange[end] > strange[start]) & (mixed[end] > mixed[start])
    wide_start, wide_end = _trimmed(words, ALNUM | READABLE)
    readable = np.concatenate([[0], np.cumsum(READABLE[data])])
    wide = (readable[wide_end] > readable[wide_start]) & ((wide_start < start) | (wide_end > end) | (mixed[end] == mixed[start]))
    # Single characters in a row may be one word spaced out.
    single = (words.ends - words.starts == 1)
    follows = np.zeros(len(single), bool)
    follows[1:] = single[1:] & single[:-1] & (text[1:] == text[:-1])
    row = np.cumsum(~follows) - 1
    length = np.bincount(row, minlength=1)
    first = np.flatnonzero(~follows)
    spaced = np.flatnonzero(length >= 2) if len(single) else row
    yield data, start[~odd], end[~odd], text[~odd]

    read = _reader(characters)
    decoded, owner = [], []
    for a, b, t in [*zip(start[odd], end[odd], text[odd]), *zip(wide_start[wide], wide_end[wide], text[wide]),
                    *((words.starts[first[r]], words.ends[first[r] + length[r] - 1], text[first[r]]) for r in spaced)]:
        for word in read(data[a:b].tobytes().decode("utf-8", "replace")).split():
            decoded.append(word)
            owner.append(t)
    plain = find_words(pa.array(decoded, pa.string()))
    yield plain.data, plain.starts, plain.ends, np.array(owner, np.int64)[plain.text_of()]


@lru_cache(1)
def _reader(characters: bytes):
    table = np.frombuffer(characters)
    plain = lambda token: restore(re.sub(r"\s+", " ", token), table)
    known = lru_cache(REMEMBERED)(plain)
    return lambda token: (known if len(token) <= REMEMBERED_LENGTH else plain)(token)


def features(column: pa.Array, characters: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Hashes of restored words and word beginnings, their text, and a hash of the word before."""
    for data, start, end, text in restored_words(column, characters):
        long = end > start
        start, end, text = start[long], end[long], text[long]
        if not len(start):
            continue
        whole = hash_spans(data, start, end)
        before = np.concatenate([[np.uint64(0)], whole[:-1]])
        yield whole, text, before
        heads = np.flatnonzero((data < 0x80) | (data >= 0xC0))
        at = np.searchsorted(heads, start)
        for n in BEGINNINGS:
            stop = np.append(heads, len(data))[np.minimum(at + n, len(heads))]
            has = np.flatnonzero(stop < end)
            yield hash_spans(data, start[has], stop[has]) ^ np.uint64(n), text[has], before[has]


def _support(texts: list[str], characters: bytes, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, after how many different words and in how many texts each occurs.

    Copies of a text bring no new words before, and a text that repeats a word is one text.
    """
    names, others, done = [np.zeros(0, np.uint64)], [np.zeros((2, 0), np.uint32)], 0
    for batch in slices([pa.RecordBatch.from_arrays([pa.array(texts, pa.string())], ["text"])], max_bytes=SLICE_BYTES):
        for h, text, before in features(batch.column("text"), characters):
            keep = slice(None) if among is None else np.isin(h, among)
            names.append(h[keep])
            others.append(np.stack([before[keep].astype(np.uint32), (text[keep] + done).astype(np.uint32)]))
        done += batch.num_rows
    names, others, counts = np.concatenate(names), np.concatenate(others, 1), []
    for other in others:
        _, one = np.unique(names ^ mix(other.astype(np.uint64) + np.uint64(1)), return_index=True)
        found, n = np.unique(names[one], return_counts=True)
        counts.append(n)
    return found, *counts


def fit(docs: DataFrame, labels: DataFrame) -> Model:
    """Learn which words are toxic from ``labels(_id, toxic)`` for ``docs(_id, text)``.

    At most ``MAX_TOXIC`` toxic and ``MAX_CLEAN`` other documents are used,
    chosen by hash. A feature counts if toxic texts hold it too often for
    chance, given how many features there are to try.
    """
    characters = character_model(docs.select("text")).tobytes()
    order = F.xxhash64("_id")
    sample = (labels.where("toxic = 1").orderBy(order).limit(MAX_TOXIC)
              .unionByName(labels.where("toxic = 0").orderBy(order).limit(MAX_CLEAN)))
    rows = docs.where(F.col("text").isNotNull()).join(F.broadcast(sample), on="_id").select("text", "toxic").toLocalIterator()
    texts: dict[int, list[str]] = {0: [], 1: []}
    for text, toxic in rows:
        texts[toxic].append(text)
    names, after, held = _support(texts[1], characters)
    toxic = np.minimum(after, held)
    names, toxic = names[toxic >= 3], toxic[toxic >= 3]
    seen, _, clean = _support(texts[0], characters, names)
    other = np.zeros(len(names))
    other[np.searchsorted(names, seen)] = clean
    share = sum(map(len, texts[1])) / max(1, sum(map(len, texts[1] + texts[0])))
    p = toxic / (toxic + other + 0.5)
    gain = toxic * np.log(p / max(share, 1e-9)) + other * np.log((1 - p) / max(1 - share, 1e-9))
    strong = (p > LEAST_TOXICITY) & (gain > math.log(len(names) + 1) + 2)
    return Model(characters, names[strong], p[strong], 1 / (len(texts[0]) + len(texts[1]) + 10))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   learn: Column | None = None) -> DataFrame:
    """``docs`` with ``score``, from 0 to 1, and ``predicted``, 1 from 0.5 on; such columns are replaced.

    ``labels`` has the id and ``toxic``; only rows for which ``learn`` holds are
    used. Rows without an id or label teach nothing. The score is the chance
    that at least one toxic feature of the text is meant as such. NULL and
    empty texts have none and get the lowest score, and so does every text if
    the labels show no toxic words. Only the text enters the score.
    """
    docs = docs.drop("score", "predicted")
    known = labels.where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1)).where(F.lit(True) if learn is None else learn)
    known = known.groupBy(F.col(id_col).alias("_id")).agg(F.max("toxic").alias("toxic"))
    model = docs.sparkSession.sparkContext.broadcast(
        fit(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text")), known))
    names = docs.columns

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = model.value
        maybe = np.zeros(1 << 16, bool)
        maybe[(m.features & np.uint64(0xFFFF)).astype(np.int64)] = True
        for batch in slices(batches, text_col, SLICE_BYTES):
            clean = np.zeros(batch.num_rows)
            for h, text, _ in features(batch.column(text_col), m.characters):
                hit = np.flatnonzero(maybe[(h & np.uint64(0xFFFF)).astype(np.int64)])
                hit = hit[np.isin(h[hit], m.features)]
                if len(hit):
                    pairs = np.unique(np.stack([text[hit].astype(np.uint64), h[hit]], 1), axis=0)
                    np.add.at(clean, pairs[:, 0].astype(np.int64), np.log1p(-m.toxicity[np.searchsorted(m.features, pairs[:, 1])]))
            result = m.base + (1 - m.base) * -np.expm1(clean)
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(result),
                                              pa.array((result >= 0.5).astype(np.int32))], [*names, "score", "predicted"])
        # Workers are reused: tokens remembered for this task must not stay.
        _reader.cache_clear()

    return docs.mapInArrow(score, docs.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)}).schema)


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all documents, by id, that no label is learned from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of held-out documents are never used."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    return (score_toxicity(docs, labels, learn=~held_out())
            .select("doc_id", held_out().alias("held_out"), "score", "predicted"))
