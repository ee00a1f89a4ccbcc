"""Remove passages that repeat across documents.

Every window of ``window`` consecutive words gets a Rabin-Karp hash. A window
that also occurs in a document with a smaller id is a repeat, and the words
under repeats are removed, so the document with the smallest id keeps each
passage whole.

Hashes travel packed: a task sends one block per hash bucket instead of a row
per window, and of the windows that repeat within its own slice of documents
only the smallest document's. A passage that a third of all documents share
therefore reaches its bucket once per slice. A bucket holds a few million
windows at any input size, because the number of buckets follows the input.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import (binaries, covered, cut_words, find_words, hash_windows, hash_words, slices)

# Bytes of text whose windows share a bucket, and the fewest buckets: small inputs spread over a cluster
# too, and a document's repeats come back in as many parts there as in larger inputs.
BUCKET_BYTES = 12_000_000
MIN_BUCKETS = 96
LOW_56 = np.uint64((1 << 56) - 1)

# A block lists only the documents that own a window in it, so all blocks together grow with the windows alone.
BLOCK = pa.schema([("bucket", pa.int64()), ("ids", pa.binary()), ("checks", pa.binary()), ("counts", pa.binary()),
                   ("gaps", pa.binary()), ("hashes", pa.binary())])
BLOCK_DDL = "bucket long, ids binary, checks binary, counts binary, gaps binary, hashes binary"
REPEAT = pa.schema([("_id", pa.int64()), ("_check", pa.int32()), ("_places", pa.binary())])
REPEAT_DDL = "_id long, _check int, _places binary"


def _seven(h: np.ndarray) -> bytes:
    return (h & LOW_56).view(np.uint8).reshape(-1, 8)[:, :7].tobytes()


def _from_seven(data: bytes) -> np.ndarray:
    out = np.zeros((len(data) // 7, 8), np.uint8)
    out[:, :7] = np.frombuffer(data, np.uint8).reshape(-1, 7)
    return out.view(np.uint64).ravel()


def _planes(numbers: np.ndarray) -> bytes:
    """Small numbers as four runs of bytes, lowest first; the upper runs are mostly zeros and compress to nothing."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(4, -1).T).view("<u4").ravel().astype(np.int64)


def smallest_owner(hashes: np.ndarray, owners: np.ndarray) -> np.ndarray:
    """For each entry the smallest owner among all entries with its hash."""
    order = np.argsort(hashes)
    ordered = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])[:len(ordered)])
    least = np.minimum.reduceat(owners[order], heads) if len(heads) else owners[:0]
    out = np.empty_like(owners)
    out[order] = np.repeat(least, np.diff(np.append(heads, len(ordered))))
    return out


def _blocks(batches: Iterator[pa.RecordBatch], window: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Hash blocks per bucket, and blocks without hashes for repeats found within a slice."""
    for batch in slices(batches):
        words = find_words(batch.column("text"))
        ids = batch.column("_id").to_numpy(zero_copy_only=False).astype(np.int64)
        at, hashes = hash_windows(hash_words(words), words.first, window)
        if not len(at):
            continue
        text = words.text_of()[at]
        owner = ids[text]
        repeat = owner > smallest_owner(hashes, owner)
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        checks = batch.column("_check").to_numpy(zero_copy_only=False).astype(np.int32)
        bucket[repeat] = buckets
        order = np.argsort(bucket, kind="stable")
        hashes, text, place, bucket = hashes[order], text[order], (at - words.first[text])[order], bucket[order]
        # A document's windows in a bucket: the first by its place, the others by their distance from the one before.
        new = np.ones(len(text), bool)
        new[1:] = (text[1:] != text[:-1]) | (bucket[1:] != bucket[:-1])
        gaps = np.where(new, place, np.diff(place, prepend=0))
        heads = np.flatnonzero(new)
        named, counts = text[heads], np.diff(np.append(heads, len(text)))
        filled = np.flatnonzero(np.diff(bucket, prepend=-1))
        rows = []
        for i, j in zip(filled, np.append(filled[1:], len(text))):
            docs = slice(*np.searchsorted(heads, (i, j)))
            b = int(bucket[i])
            rows.append({"bucket": b if b < buckets else int(ids[0] % buckets), "ids": np.diff(ids[named[docs]], prepend=0).tobytes(),
                         "checks": checks[named[docs]].tobytes(), "counts": _planes(counts[docs]), "gaps": _planes(gaps[i:j]),
                         "hashes": _seven(hashes[i:j]) if b < buckets else None})
        yield pa.RecordBatch.from_pylist(rows, BLOCK)


def _repeats(group: pa.Table) -> pa.Table:
    """Places of repeated windows in the documents of one bucket, a row per document."""
    ids, checks, places, hashes, docs = [], [], [], [], 0
    doc_of = []
    for row in group.to_pylist():
        counts, gaps = _from_planes(row["counts"]), _from_planes(row["gaps"])
        total, heads = np.cumsum(gaps), np.cumsum(counts) - counts
        ids.append(np.cumsum(np.frombuffer(row["ids"], np.int64)))
        checks.append(np.frombuffer(row["checks"], np.int32))
        places.append((total - np.repeat(total[heads] - gaps[heads], counts)).astype(np.uint32))
        doc_of.append(np.repeat(np.arange(len(counts)), counts) + docs)
        hashes.append(_from_seven(row["hashes"]) if row["hashes"] is not None else None)
        docs += len(ids[-1])
    ids, checks = np.concatenate(ids), np.concatenate(checks)
    known = [np.full(len(p), h is None) for p, h in zip(places, hashes)]
    hashes = np.concatenate([np.zeros(len(p), np.uint64) if h is None else h for p, h in zip(places, hashes)])
    places, doc_of, repeat = np.concatenate(places), np.concatenate(doc_of), np.concatenate(known)
    sent = np.flatnonzero(~repeat)
    owner = ids[doc_of[sent]]
    repeat[sent] = owner > smallest_owner(hashes[sent], owner)
    doc_of, places = doc_of[repeat], places[repeat]
    order = np.argsort(doc_of, kind="stable")
    named, counts = np.unique(doc_of, return_counts=True)
    return pa.Table.from_arrays([pa.array(ids[named]), pa.array(checks[named]), binaries(places[order], counts)],
                                schema=REPEAT)


def remove_repeats(docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every passage of ``window`` words or more that a document with a smaller id also holds.

    Returns all columns of ``docs`` with the text cut, plus ``n_words`` (words
    before) and ``n_removed``; columns of these names are replaced. Words are
    runs of anything but ASCII white space and are compared unchanged. Windows
    are judged on the input, not on what is left. The text keeps its white
    space between kept words, and a text that loses nothing is unchanged.

    A NULL or empty text has no words and stays as it is. A row without an id
    is neither cut nor a reason to cut others. Rows that share an id count as
    one document, so they don't cut each other. Ids are integers. ``docs``
    should be read from stored tables, so that a task that runs again after
    losing its executor sees the same rows in the same order.
    """
    docs = docs.drop("n_words", "n_removed")
    size = docs.select(F.sum(F.octet_length(text_col).cast("long"))).first()[0] or 0
    buckets = max(MIN_BUCKETS, -(-size // BUCKET_BYTES))
    keyed = docs.withColumns({"_id": F.col(id_col).cast("long"), "_check": F.hash(F.col(text_col))})
    blocks = (keyed.where(F.col("_id").isNotNull() & F.col(text_col).isNotNull())
              .select("_id", "_check", F.col(text_col).alias("text"))
              .mapInArrow(lambda batches: _blocks(batches, window, buckets), BLOCK_DDL))
    repeats = (blocks.groupBy("bucket").applyInArrow(_repeats, REPEAT_DDL)
               .groupBy("_id", "_check").agg(F.collect_list("_places").alias("_places")))
    joined = keyed.join(repeats.hint("shuffle_hash"), on=["_id", "_check"], how="left").drop("_id", "_check")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_col):
            column = batch.column(text_col)
            words = find_words(column)
            counts = np.diff(words.first)
            starts = [first + np.frombuffer(part, np.uint32).astype(np.int64)
                      for first, parts in zip(words.first, batch.column("_places").to_pylist()) for part in parts or ()]
            gone = covered(len(words.starts), np.concatenate(starts), window) if starts else np.zeros(len(words.starts), bool)
            total = np.concatenate([[0], np.cumsum(gone)])
            text = cut_words(column, words, gone) if starts else column
            columns = [text if name == text_col else batch.column(name) for name in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts.astype(np.int64)),
                                              pa.array(np.diff(total[words.first]))], [*names, "n_words", "n_removed"])

    schema = docs.withColumns({"n_words": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long")}).schema
    return joined.mapInArrow(cut, schema)


def documents_without_repeats(spark, data_dir: str) -> DataFrame:
    """Per document its words, the words that repeat an earlier document, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), "[ \\t-\\r]+", " "))
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))
