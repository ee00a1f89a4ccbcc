from collections import defaultdict

from pyspark.sql import functions as F

from cabflow.llm import sharding


def split(points, first, shards):
    """A plain k-d tree: cut at the weighted median along the widest axis, by recursion."""
    if shards == 1:
        return {point: first for point, *_ in points}
    extents = [max(p[2][a] for p in points) - min(p[2][a] for p in points) for a in range(3)]
    axis = extents.index(max(extents))
    lower, total, before = -(-shards // 2), sum(p[1] for p in points), 0
    sides = ([], [])
    for point in sorted(points, key=lambda p: (p[2][axis], p[0])):
        sides[(before + point[1] / 2) * shards >= total * lower].append(point)
        before += point[1]
    return {**split(sides[0], first, lower), **split(sides[1], first + lower, shards - lower)}


def test_shards_equal_a_plain_tree(spark, documents):
    for shards in (1, 5, 8):
        got = sharding.shard_documents(documents, shards=shards).collect()
        text = F.coalesce("text", F.lit(""))
        rows = documents.select("doc_id", "source", "lang", (F.octet_length(text) + 1).alias("size"),
                                F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text"))
        total = sum(r.size for r in got)
        points = defaultdict(lambda: [0, None])
        placed = sharding._points(rows, total / shards).collect()
        for r in placed:
            points[r._point][0] += r["size"]
            points[r._point][1] = tuple(r[axis] for axis in sharding.AXES)
        tree = split([(p, *v) for p, v in points.items()], 0, shards)
        assert sorted((r.doc_id or -1, r.text_crc32, r.shard) for r in got) == sorted(
            (r.doc_id or -1, r.text_crc32, tree[r._point]) for r in placed)
        slots = defaultdict(list)
        for r in got:
            slots[r.shard].append(r.slot)
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_copies_stay_together_unless_they_fill_a_shard(spark):
    rows = [(i, f"text number {i}", "ab"[i % 2], "en") for i in range(4000)]
    rows += [(5000 + i, "said twice", "ab"[i], "en") for i in range(2)]
    rows += [(6000 + i, "said very often", "ab"[i % 2], "en") for i in range(2000)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    got = sharding.shard_documents(frame, shards=8).collect()
    sizes, twice = defaultdict(int), set()
    for r in got:
        sizes[r.shard] += r["size"]
        if 5000 <= r.doc_id < 6000:
            twice.add(r.shard)
    assert len(sizes) == 8 and max(sizes.values()) - min(sizes.values()) < 100 and len(twice) == 1


def test_written_shards_hold_every_row(spark, documents, no_documents, tmp_path):
    placed = sharding.write_shards(documents, f"{tmp_path}/shards", target_bytes=40_000)
    written = spark.read.parquet(f"{tmp_path}/shards")
    assert placed.agg(F.max("shard")).first()[0] > 2 and written.count() == documents.count()
    assert set(documents.columns) < set(written.columns)
    assert sharding.shard_documents(no_documents).count() == 0
