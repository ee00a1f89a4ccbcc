"""Substring dedup and the n-gram join against plain Python over the same rows."""

import numpy as np
import pytest

import pyarrow as pa

from cabflow.llm import jaccard_join, substring_dedup
from cabflow.llm.jaccard_join import linked_sets, near_duplicates
from cabflow.llm.substring_dedup import remove_repeats

LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))


def words(text):
    return (text or "").encode().split()


def test_repeats_go_but_the_smallest_id_keeps_them(documents):
    rows, seen = documents.collect(), {}
    for r in rows:
        if r.doc_id is not None:
            w = words(r.text)
            for i in range(len(w) - 12):
                key = tuple(w[i:i + 13])
                seen[key] = min(seen.get(key, r.doc_id), r.doc_id)
    expected = []
    for r in rows:
        w = words(r.text)
        gone = [False] * len(w)
        if r.doc_id is not None:
            for i in range(len(w) - 12):
                if seen[tuple(w[i:i + 13])] < r.doc_id:
                    gone[i:i + 13] = [True] * 13
        expected.append((str(r.doc_id), len(w), sum(gone), [x for x, g in zip(w, gone) if not g]))
    found = remove_repeats(documents).collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_removed, words(r.text)) for r in found) == sorted(expected)
    assert sum(e[2] for e in expected) > 500
    same = {(r.doc_id, r.text) for r in rows}
    assert all((r.doc_id, r.text) in same for r in found if not r.n_removed)


def groups(rows, size, percent):
    sets, parent = [], {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for r in rows:
        w = (r.text or "").encode().translate(LOWER).split()
        sets.append({tuple(w[i:i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    for i, r in enumerate(rows):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and None not in (r.doc_id, rows[j].doc_id) and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(r.doc_id), root(rows[j].doc_id)))
                parent[b] = a
    return sorted((str(r.doc_id), len(s), str(r.doc_id if r.doc_id is None else root(r.doc_id))) for r, s in zip(rows, sets))


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_similar_documents_share_a_component(documents, size, percent):
    found = near_duplicates(documents, size, percent).collect()
    expected = groups(documents.collect(), size, percent)
    assert sorted((str(a), b, str(c)) for a, b, c in found) == expected
    assert sum(a != c for a, _, c in expected) > 10


def test_groups_above_the_block_size_are_compared_in_blocks(documents, monkeypatch):
    monkeypatch.setattr("cabflow.llm.jaccard_join.BLOCK_SETS", 1)
    found = near_duplicates(documents, 3, 90).collect()
    assert sorted((str(a), b, str(c)) for a, b, c in found) == groups(documents.collect(), 3, 90)


def test_near_copies_link_to_copies_in_other_partitions(spark):
    """Made-up words; 2 and 5 are equal, 7 is a near copy that shares a partition only with 5."""
    words = [f"w{i}" for i in range(200)]
    text, near = " ".join(words), " ".join(words[:-1])
    parts = [[(2, text)], [(5, text), (7, near)], [(9, text)]]
    rows = spark.sparkContext.parallelize(parts, len(parts)).flatMap(lambda part: part)
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 3, 90).collect()
    assert {r.doc_id: r.component_id for r in found} == {2: 2, 5: 2, 7: 2, 9: 2}


def test_clusters_of_equal_size_are_linked_in_any_order():
    """Six sets in a chain, each made from the one before by two new elements; ids are dealt anew each time."""
    for seed in range(2000):
        pick = np.random.default_rng(seed)
        names = pick.permutation(40).astype(np.uint64)
        chain = [names[:20]]
        for i in range(5):
            chain.append(np.append(pick.permutation(chain[-1])[2:], names[20 + 2 * i:22 + 2 * i]))
        assert linked_sets([np.sort(chain[i]) for i in pick.permutation(6)], 80).tolist() == [0] * 6


def test_empty_tables(no_documents):
    assert remove_repeats(no_documents).count() == near_duplicates(no_documents).count() == 0


def test_packed_hashes_grow_with_the_text_alone():
    """However many buckets a large input needs, a slice of made-up texts packs into a bounded number of bytes per word."""
    pick = np.random.default_rng(1)
    texts = [" ".join(map(str, pick.integers(0, 10**6, 300))) for _ in range(700)]
    slice_ = pa.RecordBatch.from_arrays([pa.array(range(700)), pa.array(range(700), pa.int32()), pa.array(texts)], ["_id", "_check", "text"])
    n = 300 * 700
    for buckets in (96, 2_500, 25_000):
        for blocks, bound in ((substring_dedup._blocks(iter([slice_]), 13, buckets), 32),
                              (jaccard_join._part_blocks(iter([slice_]), 5, 80, buckets), 24)):
            assert sum(batch.nbytes for batch in blocks) < bound * n


def test_packed_places_come_back():
    gaps = np.array([0, 1, 255, 256, 70_000, 3])
    assert (substring_dedup._from_planes(substring_dedup._planes(gaps)) == gaps).all()
