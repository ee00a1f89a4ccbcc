"""Deal documents into shards of equal bytes that hold alike documents: a k-d tree over their metadata.

Every node of the tree is a box of documents in metadata space. It is split at the
weighted median along its widest dimension, with bytes as weights, until each leaf
is one shard. All nodes of a level are split at once: a distributed running sum of
bytes in the order of each node's dimension finds their medians, so no task holds a
node's documents. A node meant for an odd number of shards is split in proportion.

Copies of a text stay together. They count as one point, with the metadata of the
smallest ``doc_id``, unless they would outweigh a good part of a shard: then each
copy is a point of its own, and the boundary may fall between them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.joins import sized_broadcast
from cabflow.operators.numbering import exclusive_prefix_sum
from cabflow.session import materialize

TARGET_BYTES = 256 << 20
# Copies stay together if they take at most this share of a shard.
TOGETHER_SHARE = 0.02

# Dimensions, each from 0 to 1: a name's place is its hash, so the box of few names can still be wide.
AXES = ("_length", "_source", "_lang")


def _name_place(name: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(name), 44) / float(1 << 20)


def _points(rows: DataFrame, shard_bytes: float) -> DataFrame:
    """``rows`` with ``_point``, equal for copies that stay together, and the point's place on each axis."""
    copies = (rows.groupBy("_text").agg(F.count(F.lit(1)).alias("_n"), F.sum("size").alias("_bytes"),
                                        F.min(F.struct("doc_id", "source", "lang")).alias("_least"))
              .where("_n > 1").drop("_n"))
    apart = F.col("_bytes") > shard_bytes * TOGETHER_SHARE
    return (rows.join(copies, "_text", "left")
            .withColumns({name: F.when(F.col("_least").isNull(), F.col(name)).otherwise(F.col("_least")[name])
                          for name in ("source", "lang")})
            .select("doc_id", "size", "text_crc32", "_text",
                    F.when(apart, F.xxhash64("_text", "doc_id")).otherwise(F.col("_text")).alias("_point"),
                    (F.log2("size") / 40).alias("_length"), _name_place("source").alias("_source"),
                    _name_place("lang").alias("_lang")))


def _split(points: DataFrame) -> DataFrame:
    """Split every node, told by its first ``shard`` and ``_shards``, along its widest axis."""
    boxes = points.groupBy("shard", "_shards").agg(
        F.sum("_bytes").alias("_total"), *[(F.max(axis) - F.min(axis)).alias(f"{axis}_extent") for axis in AXES])
    widest = F.greatest(*[F.col(f"{axis}_extent") for axis in AXES])
    place = F.coalesce(*[F.when(F.col(f"{axis}_extent") == widest, F.col(axis)) for axis in AXES])
    ordered = (points.join(sized_broadcast(boxes), ["shard", "_shards"])
               .select("_point", "_bytes", *AXES, "shard", "_shards", "_total", place.alias("_place")))
    running = exclusive_prefix_sum(ordered, ["shard"], ["_place", "_point"], "_bytes", "_before")
    lower = F.ceil(F.col("_shards") / 2).cast("int")
    below = (F.col("_before") + F.col("_bytes") / 2) * F.col("_shards") < F.col("_total") * lower
    return running.select("_point", "_bytes", *AXES,
                          F.when(below, F.col("shard")).otherwise(F.col("shard") + lower).alias("shard"),
                          F.when(below, lower).otherwise(F.col("_shards") - lower).alias("_shards"))


def shard_documents(docs: DataFrame, target_bytes: int = TARGET_BYTES, shards: int | None = None) -> DataFrame:
    """The shard of every row of ``docs`` (``doc_id, text, source, lang``).

    Returns ``doc_id``, ``size`` (bytes of the text and one more; NULL counts as
    empty), ``text_crc32``, ``shard`` (from 0) and ``slot``, its place in the
    shard (gapless from 0, by ``doc_id``). There are as many shards as
    ``target_bytes`` calls for, or ``shards``. NULL is a source and a language
    like any other; repeated rows are placed one by one.
    """
    text = F.coalesce("text", F.lit(""))
    rows = materialize(docs.select("doc_id", "source", "lang", (F.octet_length(text) + 1).cast("long").alias("size"),
                                   F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("_text")), "shard_rows")
    total = rows.agg(F.sum("size")).first()[0] or 0
    shards = shards or max(1, -(-total // target_bytes))
    placed = materialize(_points(rows, total / shards), "shard_points")
    points = placed.groupBy("_point").agg(F.sum("size").alias("_bytes"), *[F.min(axis).alias(axis) for axis in AXES])
    points = points.withColumns({"shard": F.lit(0), "_shards": F.lit(shards)})
    for _ in range((shards - 1).bit_length()):
        points = materialize(_split(points), "shard_tree")
    dealt = placed.join(points.select("_point", "shard"), "_point").withColumn("_one", F.lit(1))
    return exclusive_prefix_sum(dealt.select("doc_id", "size", "text_crc32", "shard", "_one"), ["shard"],
                                ["doc_id", "text_crc32"], "_one", "slot").drop("_one")


def write_shards(docs: DataFrame, path: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Write ``docs`` with all its columns to ``path``, one folder ``shard=n`` for each shard; returns the placement."""
    placed = materialize(shard_documents(docs, target_bytes), "shard_placement")
    # Rows of equal id and text always share a shard.
    where = placed.select(F.col("doc_id").alias("_id"), F.col("text_crc32").alias("_crc"), F.col("size").alias("_size"),
                          F.col("shard").alias("_shard")).distinct()
    text = F.coalesce(docs["text"], F.lit(""))
    (docs.drop("shard").join(where, docs["doc_id"].eqNullSafe(F.col("_id")) & (F.crc32(text) == F.col("_crc"))
                             & (F.octet_length(text) + 1 == F.col("_size")))
     .drop("_id", "_crc", "_size").withColumnRenamed("_shard", "shard")
     .repartition("shard").write.partitionBy("shard").parquet(path))
    return placed


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return shard_documents(docs, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
