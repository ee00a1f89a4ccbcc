"""Join documents whose word n-gram sets overlap enough, and group them.

Two sets of sizes a <= b with Jaccard similarity of at least t differ in no more
than ``a * (1 - t) / t`` elements. Splitting every set by element hash into one
part more than that leaves at least one part equal in both, and usually dozens.
Only parts of several n-grams are compared, so few unrelated documents share one.

1. Equal sets collapse to the document with the smallest id.
2. Part hashes, packed per hash bucket, give candidate edges to the smallest
   document with the same part; their connected components are small candidate
   groups that hold every possible link.
3. Within a group, sets are kept in a prefix tree over one order of n-grams,
   most frequent first. A traversal carries each document's overlap with the
   path, shares it among all sets below, and leaves a subtree as soon as the
   lengths that remain cannot reach the threshold.
4. Links join documents to the components that are returned.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.substring_dedup import smallest_owner
from cabflow.llm.words import NOT_SPACE, find_words, hash_words, mix, slices
from cabflow.operators.graph import connected_components
from cabflow.session import materialize

# Bytes of text per bucket of part hashes and per task of candidate groups.
BUCKET_BYTES = 24_000_000
TASK_BYTES = 8_000_000
# A candidate group with more sets is compared block by block.
BLOCK_SETS = 3_000

# Parts with fewer n-grams are left out: LEAST always, up to LARGEST_LEAST where enough larger ones remain.
LEAST, LARGEST_LEAST, SURE = 3, 5, 20

SETS_DDL = "_id long, n_shingles long, _low long, _high long"
PARTS_DDL = "bucket long, ids binary, counts binary, hashes binary"
EDGES_DDL = "src long, dst long"
STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's distinct word n-grams, sorted within the text, and ``len + 1`` bounds.

    A text with fewer than ``size`` words has its whole word sequence as its only n-gram.
    """
    words = find_words(column, NOT_SPACE, lower=True)
    h, counts = hash_words(words), np.diff(words.first)
    rolled, left = h.copy(), np.repeat(words.first[1:], counts) - np.arange(len(h))
    for k in range(1, size):
        more = np.flatnonzero(left > k)
        rolled[more] = mix(rolled[more] * STEP + h[more + k])
    keep = (left >= size) | (words.place() == 0)
    text, rolled = words.text_of()[keep], rolled[keep]
    order = np.argsort(rolled)
    order = order[np.argsort(text[order].astype(np.int32), kind="stable")]
    text, rolled = text[order], rolled[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (rolled[1:] != rolled[:-1])
    return rolled[new], np.searchsorted(text[new], np.arange(len(column) + 1))


def _set_rows(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Per document the size of its set and a 128-bit hash of its content."""
    for batch in slices(batches):
        grams, first = shingle_sets(batch.column("text"), size)
        sums = [np.concatenate([[0], np.cumsum(mix(grams ^ np.uint64(seed)))]).astype(np.uint64) for seed in (1, 2)]
        low, high = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
        yield pa.RecordBatch.from_arrays([batch.column("_id"), pa.array(np.diff(first)), pa.array(low), pa.array(high)],
                                         ["_id", "n_shingles", "_low", "_high"])


def size_bands(percent: int, largest: int) -> tuple[np.ndarray, ...]:
    """First set size of each band; for pairs whose smaller set lies in it: the number of parts, their least size, the deals.

    A set links only within its own band and the neighbouring ones. Parts of few
    n-grams are alike in many unrelated sets, and would tie ever more of them
    together as the input grows, so they are left out. Sets are dealt into parts
    by as many hashes as it takes for two sets at the threshold to have ``SURE``
    of the remaining parts in common on average. They miss all of them with a
    chance of about ``exp(-SURE)``.
    """
    first = [1]
    while first[-1] <= largest:
        first.append(first[-1] * 100 // percent + 1)
    parts, least, deals = [], [], []
    missing = (100 - percent) / (100 + percent)
    for size, after in zip(first, first[1:]):
        n = (after - 1) * (100 - percent) // percent + 1
        mean = size / n
        alike = [n * math.exp(-mean * (1 + missing) + k * math.log(mean * (1 - missing)) - math.lgamma(k + 1)) for k in range(60)]
        enough = max((k for k in range(LEAST, LARGEST_LEAST + 1) if sum(alike[k:]) >= SURE), default=LEAST)
        parts.append(n)
        # With a single part only equal sets are alike.
        least.append(enough if n > 1 else 1)
        deals.append(math.ceil(SURE / sum(alike[enough:])) if n > 1 else 1)
    return np.array(first[:-1]), np.array(parts), np.array(least), np.array(deals)


def part_hashes(grams: np.ndarray, first: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the parts of each set, once as the smaller and once as the larger of a pair, and their sets."""
    counts = np.diff(first)
    starts, parts, least, deals = size_bands(percent, int(counts.max(initial=1)))
    band = np.searchsorted(starts, counts, side="right") - 1
    owner = np.repeat(np.arange(len(counts)), counts)
    hashes, sets = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for step in (0, 1):
        pair = np.maximum(band - step, 0)
        turns = np.where((counts > 0) & (band >= step), deals[pair], 0)
        used = np.arange(len(grams))
        for deal in range(turns.max(initial=0)):
            mine = np.where(turns > deal, parts[pair], 0)
            offset = np.concatenate([[0], np.cumsum(mine)])
            used = used[mine[owner[used]] > 0]
            key = mix(grams[used] ^ np.uint64(deal)) >> np.uint64(32)
            part = (key * mine[owner[used]].astype(np.uint64) >> np.uint64(32)).astype(np.int64) + offset[owner[used]]
            total = np.zeros(offset[-1], np.uint64)
            np.add.at(total, part, mix(grams[used] ^ STEP))
            who = np.repeat(np.arange(len(counts)), mine)
            name = (deal << 56) + (pair[who] << 40) + np.arange(1, offset[-1] + 1) - offset[who]
            sent = np.bincount(part, minlength=offset[-1]) >= least[pair][who]
            hashes.append(mix(total ^ mix(name.astype(np.uint64)))[sent])
            sets.append(who[sent])
    return np.concatenate(hashes), np.concatenate(sets)


def _part_blocks(batches: Iterator[pa.RecordBatch], size: int, percent: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """Part hashes by bucket; of the documents in a slice that share a part, the smallest stands for all."""
    for batch in slices(batches):
        ids = batch.column("_id").to_numpy(zero_copy_only=False).astype(np.int64)
        hashes, sets = part_hashes(*shingle_sets(batch.column("text"), size), percent)
        if not len(hashes):
            continue
        least = smallest_owner(hashes, ids[sets])
        again = ids[sets] != least
        pairs = np.unique(np.stack([ids[sets][again], least[again]], 1), axis=0)
        bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
        order = np.lexsort((sets, bucket))
        order = order[~again[order]]
        stops = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = []
        for b in np.flatnonzero(np.diff(stops)):
            mine = order[stops[b]:stops[b + 1]]
            # Only documents with a part in this bucket are listed.
            owners, counts = np.unique(sets[mine], return_counts=True)
            rows.append({"bucket": int(b), "ids": np.diff(ids[owners], prepend=0).tobytes(),
                         "counts": counts.astype(np.uint32).tobytes(), "hashes": hashes[mine].tobytes()})
        if len(pairs):
            rows.append({"bucket": int(ids[0] % buckets), "ids": pairs.tobytes()})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([("bucket", pa.int64()), ("ids", pa.binary()),
                                                          ("counts", pa.binary()), ("hashes", pa.binary())]))


def _part_edges(group: pa.Table) -> pa.Table:
    """Edges from each document to the smallest one that shares a part of this bucket."""
    pairs, hashes, owners = [np.zeros((0, 2), np.int64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row in group.to_pylist():
        ids = np.frombuffer(row["ids"], np.int64)
        if row["hashes"] is None:
            pairs.append(ids.reshape(-1, 2))
        else:
            hashes.append(np.frombuffer(row["hashes"], np.uint64))
            owners.append(np.repeat(np.cumsum(ids), np.frombuffer(row["counts"], np.uint32)))
    hashes, owners = np.concatenate(hashes), np.concatenate(owners)
    least = smallest_owner(hashes, owners)
    pairs.append(np.stack([owners, least], 1)[owners != least])
    pairs = np.unique(np.concatenate(pairs), axis=0)
    return pa.table({"src": pairs[:, 0], "dst": pairs[:, 1]})


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Component of each set (the index of its first member) under links of at least ``percent`` similarity.

    The sorted sets are the leaves of a prefix tree; the length of the prefix
    that neighbours share says where a branch leaves its path. A link between
    two components has an end outside the largest one, so leaves that already
    belong to the largest component need no visit of their own. Which one is the
    largest can change on the way, so a second pass, which holds on to the last
    one, visits the leaves that were left out for another.
    """
    n = len(sets)
    label, sizes = np.arange(n), np.array([len(s) for s in sets])
    _, token, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(counts), np.int64)
    by_count = np.argsort(-counts, kind="stable")
    rank[by_count] = np.arange(len(counts))
    counts = counts[by_count]
    token, owner = rank[token], np.repeat(np.arange(n), sizes)
    holders = owner[np.argsort(token, kind="stable")]
    start = np.concatenate([[0], np.cumsum(counts)])
    paths = [np.sort(p) for p in np.split(token, np.cumsum(sizes)[:-1])]
    leaves = sorted(range(n), key=lambda i: paths[i].astype(">u4").tobytes())

    def shared(a: np.ndarray, b: np.ndarray) -> int:
        k = min(len(a), len(b))
        differ = np.flatnonzero(a[:k] != b[:k])
        return int(differ[0]) if len(differ) else k

    common = [0] + [shared(paths[a], paths[b]) for a, b in zip(leaves, leaves[1:])] + [0]

    def extend(overlap: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """Overlaps after the path went on through ``ranks``."""
        length = counts[ranks]
        at = np.repeat(start[ranks] - np.concatenate([[0], np.cumsum(length)[:-1]]), length) + np.arange(length.sum())
        return overlap + np.bincount(holders[at], minlength=n)

    largest, visited = -1, np.zeros(n, bool)
    for settled in (False, True):
        kept = [(0, np.zeros(n, np.int64))]
        branch = 0
        for place, leaf in enumerate(leaves):
            branch = min(branch, common[place])
            if visited[leaf] or label[leaf] == largest:
                continue
            visited[leaf] = True
            while kept[-1][0] > branch:
                kept.pop()
            depth, overlap = kept[-1]
            path, size = paths[leaf], sizes[leaf]
            need = -(-percent * (size + sizes) // (100 + percent))
            other = label != label[leaf]
            # Nothing outside its component can still reach the threshold: leave the subtree here.
            if (overlap + np.minimum(size - depth, sizes - overlap) >= need)[other].any():
                turn = common[place + 1]
                if turn > depth:
                    depth, overlap = turn, extend(overlap, path[depth:turn])
                    kept.append((depth, overlap))
                overlap = extend(overlap, path[depth:])
                found = np.flatnonzero(other & (100 * overlap >= percent * (size + sizes - overlap)))
                if len(found):
                    joined = np.unique(np.append(label[found], label[leaf]))
                    label[np.isin(label, joined)] = joined[0]
                    largest = label[largest] if settled else np.bincount(label).argmax()
            branch = len(path)
    return label


def _group_links(table: pa.Table, size: int, percent: int) -> pa.Table:
    """Edges from each linked document to the first of its component, for all groups of a task."""
    table = table.sort_by([("_job", "ascending"), ("_id", "ascending")]).combine_chunks()
    ids, jobs = table["_id"].to_numpy(), table["_job"].to_numpy()
    sets: list[np.ndarray] = []
    for batch in slices(table.to_batches()):
        grams, first = shingle_sets(batch.column("text"), size)
        sets.extend(grams[a:b] for a, b in zip(first, first[1:]))
    src, dst = [ids[:0]], [ids[:0]]
    bounds = np.flatnonzero(np.concatenate([[True], jobs[1:] != jobs[:-1], [True]])) if len(jobs) else []
    for a, b in zip(bounds, bounds[1:]):
        label = linked_sets(sets[a:b], percent)
        moved = np.flatnonzero(label != np.arange(b - a))
        src.append(ids[a:b][moved])
        dst.append(ids[a:b][label[moved]])
    return pa.table({"src": np.concatenate(src), "dst": np.concatenate(dst)})


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``(id, n_shingles, component_id)`` per row: documents linked by similar n-gram sets share a component.

    Two documents link when ``100 * intersection >= percent * union`` of their
    sets of ``size`` consecutive words, lower-cased A-Z; a document with fewer
    words has its whole sequence as one n-gram. ``component_id`` is the smallest
    id reachable by links, the document's own id included. A NULL or empty text
    has no n-grams and links with nothing. A row without an id takes part in no
    link and has no component. Rows that share an id count as one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text"))
    total = docs.select(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets, tasks = (max(24, -(-total // n)) for n in (BUCKET_BYTES, TASK_BYTES))

    sets = materialize(docs.mapInArrow(lambda b: _set_rows(b, size), SETS_DDL), "shingle_sets")
    named = sets.where(F.col("_id").isNotNull() & (F.col("n_shingles") > 0))
    first = named.groupBy("n_shingles", "_low", "_high").agg(F.min("_id").alias("_first"))

    usable = docs.where(F.col("_id").isNotNull() & F.col("text").isNotNull())
    edges = (usable.mapInArrow(lambda b: _part_blocks(b, size, percent, buckets), PARTS_DDL)
             .groupBy("bucket").applyInArrow(_part_edges, EDGES_DDL).distinct())
    # An edge may lead to any of several equal sets, so all of them count until the groups are known.
    candidates = connected_components(edges).join(first, F.col("node") == F.col("_first"), "left_semi")

    # Groups above the block size become pairs of blocks, so no task holds more than two blocks of one group.
    group = (candidates.groupBy("component").agg(F.count("*").alias("_sets")).where("_sets > 1")
             .select("component", F.ceil(F.col("_sets") / BLOCK_SETS).alias("_blocks")))
    mine = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.xxhash64("component", F.least(mine, other), F.greatest(mine, other)))
    jobs = candidates.join(group, on="component").select(F.col("node").alias("_id"), F.explode(pairs).alias("_job"))
    links = (usable.join(jobs.hint("shuffle_hash"), on="_id")
             .withColumn("_task", F.pmod("_job", F.lit(tasks)))
             .groupBy("_task").applyInArrow(lambda t: _group_links(t, size, percent), EDGES_DDL))
    joined = connected_components(links)

    return (sets.join(first, on=["n_shingles", "_low", "_high"], how="left")
            .join(joined, F.col("_first") == F.col("node"), "left")
            .select(F.col("_id").alias(id_col), "n_shingles",
                    F.when(F.col("_id").isNotNull(), F.coalesce("component", "_first", "_id")).alias("component_id")))


def similar_document_groups(spark, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), size=3, percent=90)
