"""Mix sources to target weights by hash thresholds.

Each document has a fixed hash. Sizes are summed by source and hash bucket; the
bucket in which a source's running sum passes its budget is the only one cut
into finer buckets, and the boundary found there is the source's threshold.
Documents hashed below it are taken, so selection is a filter: no documents are
sorted, and reruns agree. The document at the boundary is left out; what its
absence leaves open is filled in the same way with smaller documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.operators.joins import sized_broadcast
from cabflow.session import materialize

# The first histogram has 2**12 buckets a source; the boundary bucket is cut into 2**24.
COARSE_BITS, FINE_BITS = 12, 24
# Thresholds per source: one for all documents, the others for those that fit into what is still open.
ROUNDS = 3

WEIGHTS = (1.0, 2.0, 3.0)


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeat: int = 3) -> DataFrame:
    """``(_source, source_size, target)``: the words of all sources shared by weight, one row per source.

    Sources in code point order, NULL last, take the weights in turn. No target
    exceeds ``repeat`` times its source's size; the excess goes to the others by
    weight. With sources ordered by limit per weight, the share per weight that
    is left after the first k are filled grows until the last one that must be
    filled and falls from there, so its maximum is the common level.
    """
    place = F.row_number().over(Window.orderBy(F.col("_source").asc_nulls_last())) - 1
    limit = F.col("source_size") * float(repeat)
    rest = (Window.orderBy(limit / F.col("_weight"), F.col("_source").asc_nulls_last())
            .rowsBetween(Window.currentRow, Window.unboundedFollowing))
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.sum(limit).over(everything) + F.sum(limit).over(rest)
    return (sizes.groupBy("_source").agg(F.sum("size").alias("source_size"))
            .withColumn("_weight", F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))))
            .withColumn("_share", left / F.sum("_weight").over(rest))
            .select("_source", "source_size",
                    F.least(limit, F.max("_share").over(everything) * F.col("_weight")).alias("target")))


def _boundary(sizes: DataFrame, budgets: DataFrame, bucket: Column) -> DataFrame:
    """Per source the first bucket whose running sum passes ``_budget``, and the budget left before it."""
    sums = sizes.groupBy("_source", bucket.alias("_bucket")).agg(F.sum("size").alias("_words"))
    running = sums.withColumn("_until", F.sum("_words").over(Window.partitionBy("_source").orderBy("_bucket")))
    fits = F.col("_until") <= F.col("_budget")
    return (running.join(sized_broadcast(budgets),
                         running["_source"].eqNullSafe(budgets["_s"]))
            .groupBy("_s").agg(F.min(F.when(~fits, F.col("_bucket"))).alias("_at"),
                               (F.first("_budget") - F.sum(F.when(fits, F.col("_words")).otherwise(0))).alias("_budget")))


def hash_thresholds(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """``(_s, _cuts)``: per source up to ``ROUNDS`` pairs of a hash threshold and the largest size it admits.

    ``sizes`` has ``_source, _hash, size``; ``budgets`` has ``_s, _budget``.
    """
    cuts = budgets.withColumn("_cuts", F.array().cast("array<struct<below:long,fits:double>>"))
    for _ in range(ROUNDS):
        cuts = materialize(cuts, "mix_cuts")
        joined = sizes.join(sized_broadcast(cuts), sizes["_source"].eqNullSafe(cuts["_s"]))
        open_ = joined.where((F.col("size") <= F.col("_budget")) | (F.size("_cuts") == 0)).where(~taken(F.col("_cuts")))
        rest = open_.select("_source", "_hash", "size")
        coarse = materialize(_boundary(rest, cuts.select("_s", "_budget"), F.shiftright("_hash", FINE_BITS)), "mix_buckets")
        at = sized_broadcast(coarse.select("_s", "_at"))
        inside = rest.join(at, rest["_source"].eqNullSafe(at["_s"]) & (F.shiftright("_hash", FINE_BITS) == F.col("_at")))
        fine = _boundary(inside.select("_source", "_hash", "size"), coarse.select("_s", "_budget"), F.col("_hash"))
        # Without a boundary everything that is open fits.
        found = (coarse.select("_s", F.col("_budget").alias("_whole"))
                 .join(fine.select(F.col("_s").alias("_f"), F.col("_at").alias("_below"), F.col("_budget").alias("_left")),
                       F.col("_s").eqNullSafe(F.col("_f")), "left")
                 .select(F.col("_s").alias("_n"), F.coalesce("_below", F.lit(1 << COARSE_BITS + FINE_BITS)).alias("_below"),
                         F.coalesce("_left", "_whole").alias("_left")))
        admits = F.when(F.size("_cuts") == 0, F.lit(float("inf"))).otherwise(F.col("_budget"))
        cut = F.struct(F.col("_below").alias("below"), admits.alias("fits"))
        cuts = (cuts.join(found, F.col("_s").eqNullSafe(F.col("_n")), "left")
                .select("_s", F.coalesce("_left", "_budget").alias("_budget"),
                        F.when(F.col("_below").isNull(), F.col("_cuts")).otherwise(F.array_append("_cuts", cut)).alias("_cuts")))
    return materialize(cuts.select("_s", "_cuts"), "mix_cuts")


def taken(cuts: Column) -> Column:
    """Whether a document with ``_hash`` and ``size`` is below one of its source's thresholds."""
    return F.exists(cuts, lambda c: (F.col("_hash") < c["below"]) & (F.col("size") <= c["fits"]))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeat: int = 3, id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source", keep_text: bool = True) -> DataFrame:
    """How often the mix takes each document.

    Returns the columns of ``docs`` (without the text unless ``keep_text``) and
    ``size`` in words, ``source_size``, ``target`` (words its source should
    give), ``copies`` (0 to ``repeat``) and ``taken`` (words times copies);
    columns of these names are replaced. A source whose target exceeds its size
    is taken whole as often as it fits, and the rest is chosen by threshold.

    NULL is a source of its own. NULL and empty texts have size 0 and are taken
    as often as their source is taken whole. Equal rows share a hash and are taken or left together.
    """
    docs = docs.drop("size", "source_size", "target", "copies", "taken")
    wide = docs.withColumns({
        "size": word_count(F.col(text_col)), "_source": F.col(source_col),
        "_hash": F.shiftrightunsigned(F.xxhash64(F.lit("mix"), F.col(id_col), F.col(text_col)), 64 - COARSE_BITS - FINE_BITS)})
    slim = materialize(wide.drop(text_col), "mix_sizes")
    targets = materialize(source_targets(slim, weights, repeat), "mix_targets")
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("long")
    cuts = hash_thresholds(slim.select("_source", "_hash", "size"), targets.select(
        F.col("_source").alias("_s"), (F.col("target") - whole * F.col("source_size")).alias("_budget")))
    plan = materialize(targets.select(F.col("_source").alias("_t"), "source_size", "target", whole.alias("_whole"))
                       .join(cuts, F.col("_t").eqNullSafe(F.col("_s"))).drop("_s"), "mix_plan")
    rows = wide if keep_text else slim
    return (rows.join(sized_broadcast(plan), rows["_source"].eqNullSafe(plan["_t"]))
            .withColumn("copies", F.col("_whole") + (taken(F.col("_cuts")) & (F.col("size") > 0)).cast("long"))
            .withColumn("taken", F.col("size") * F.col("copies"))
            .drop("_source", "_hash", "_t", "_whole", "_cuts"))


def document_mix(spark, data_dir: str) -> DataFrame:
    """The document mix: sources weigh 1, 2 and 3 in turn and together give as many words as there are."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "text")
    return mix_sources(docs, keep_text=False).select("doc_id", "size", "source_size", "target", "taken", "copies")
