"""Audit how text filters overlap, with filters as players of a removal game.

A coalition of filters is worth the documents that at least one of them removes.
Every document is reduced to the set of filters it fails, so Spark counts at most
one row per part and set, and a part's coalition worths fit into one short array.
From them come the steps of every order in which the filters can run, as
differences between coalitions, and each filter's fair share of the removals: the
Hart-Mas-Colell potential of a coalition is its worth plus the potentials of the
coalitions with one member less, divided by its size, and a filter's Shapley value
is the potential of all filters minus the potential without it.
"""

from __future__ import annotations

from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.session import materialize

WORD_GAP = "[ \\t-\\r]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

MIN_WORDS = 50
MIN_DISTINCT_PERCENT = 65
MAX_CAPITALS_PERCENT = 5
SYMBOLS = "[#$%&*|]"


def coalition_worths(docs: DataFrame, part: Column, fails: dict[str, Column], tallies: dict[str, Column]) -> DataFrame:
    """``(part, docs, worths)``: per part its documents and, for each coalition, what its filters remove together.

    ``worths[s]`` belongs to the filters whose bits are set in ``s`` (the first
    filter has bit 1) and counts the removed documents (``removed``) and those of
    them for which a tally holds. A NULL condition doesn't hold.
    """
    failed = sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails.values())), F.lit(0))
    sets = (docs.select(part.alias("part"), failed.alias("_set"),
                        *[F.when(held, 1).otherwise(0).alias(f"_{name}") for name, held in tallies.items()])
            .groupBy("part", "_set")
            .agg(F.count(F.lit(1)).alias("removed"), *[F.sum(f"_{name}").alias(name) for name in tallies]))
    cells = sets.groupBy("part").agg(F.sum("removed").alias("docs"),
                                     F.collect_list(F.struct("_set", "removed", *tallies)).alias("_cells"))

    def worth(name: str, coalition: Column) -> Column:
        hit = F.filter("_cells", lambda cell: cell["_set"].bitwiseAND(coalition) != 0)
        return F.aggregate(hit, F.lit(0).cast("long"), lambda total, cell: total + cell[name])

    return cells.select("part", "docs", F.transform(
        F.sequence(F.lit(0), F.lit((1 << len(fails)) - 1)),
        lambda s: F.struct(*[worth(name, s).alias(name) for name in ("removed", *tallies)])).alias("worths"))


def potentials(worths: Column, players: int) -> Column:
    """The potential of every coalition times ``players!``, which makes all of them whole numbers."""
    bits = F.array(*[F.lit(1 << i) for i in range(players)])

    def potential(known: Column, s: Column) -> Column:
        members = F.filter(bits, lambda bit: s.bitwiseAND(bit) != 0)
        smaller = F.aggregate(members, F.lit(0).cast("long"), lambda total, bit: total + F.get(known, s - bit))
        whole = F.get(worths, s)["removed"] * factorial(players) + smaller
        return F.array_append(known, F.call_function("div", whole, F.size(members).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit((1 << players) - 1)), F.array(F.lit(0).cast("long")), potential)


def audit_filters(docs: DataFrame, part: Column, fails: dict[str, Column], tallies: dict[str, Column]) -> DataFrame:
    """What each filter removes at each place of each order, one row per part, order and step.

    ``fails`` maps one-letter filter names to their failure conditions, ``tallies``
    names conditions whose documents are counted among the removed (``<name>_lost``).
    Columns: ``part``, ``filter_order``, ``step`` (from 1), ``kept`` after the step,
    ``removed`` by it, ``redundant`` (fail its filter but were removed before),
    ``unique_fails`` (fail only its filter), the tallies, and ``shapley``: the
    filter's removals summed over all orders.

    Repeated rows count each; an empty table has no parts and gives no rows.
    """
    names = "".join(fails)
    everyone = (1 << len(names)) - 1
    orders = F.array(*[F.lit("".join(order)) for order in permutations(names)])
    scored = coalition_worths(docs, part, fails, tallies).withColumn("_potentials", potentials(F.col("worths"), len(names)))

    def bit(letter: Column) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for i, name in enumerate(names) for x in (name, 1 << i)]), letter)

    before = F.aggregate(F.slice(F.split("filter_order", ""), 1, F.col("step") - 1), F.lit(0), lambda s, letter: s + bit(letter))
    steps = (scored.withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(names)))))
             .withColumns({"_own": bit(F.substring("filter_order", F.col("step"), 1)), "_before": before}))

    def worth(coalition: Column, name: str = "removed") -> Column:
        return F.get("worths", coalition)[name]

    own, earlier = F.col("_own"), F.col("_before")
    removed = worth(earlier + own) - worth(earlier)
    return steps.select(
        "part", "filter_order", "step",
        (F.col("docs") - worth(earlier + own)).alias("kept"), removed.alias("removed"),
        (worth(own) - removed).alias("redundant"),
        (worth(F.lit(everyone)) - worth(F.lit(everyone) - own)).alias("unique_fails"),
        *[(worth(earlier + own, name) - worth(earlier, name)).alias(f"{name}_lost") for name in tallies],
        (F.get("_potentials", F.lit(everyone)) - F.get("_potentials", F.lit(everyone) - own)).alias("shapley"))


def text_faults(docs: DataFrame) -> DataFrame:
    """``doc_id, source`` and the faults of each text: ``short``, ``repetitive``, ``shouting``, ``symbols``, ``copy``.

    NULL counts as an empty text. A copy has the text of a row with a smaller
    ``doc_id``; rows that share an id are no copies of each other, and rows
    without an id neither are copies nor have any. Only digests of texts are
    shuffled, and a text with very many copies is combined before.
    """
    text = F.coalesce("text", F.lit(""))
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    capitals = F.length(text) - F.length(F.translate(text, CAPITALS, ""))
    judged = materialize(
        docs.select("doc_id", "source", text.alias("text"), words.alias("_words")).select(
            "doc_id", "source", F.unhex(F.sha2("text", 256)).alias("_digest"),
            (F.size("_words") < MIN_WORDS).alias("short"),
            (F.size(F.array_distinct("_words")) * 100 < F.size("_words") * MIN_DISTINCT_PERCENT).alias("repetitive"),
            (capitals * 100 > F.length(text) * MAX_CAPITALS_PERCENT).alias("shouting"),
            F.col("text").rlike(SYMBOLS).alias("symbols")), "text_faults")
    firsts = (judged.groupBy("_digest").agg(F.min("doc_id").alias("_first"), F.count(F.lit(1)).alias("_copies"))
              .where("_copies > 1").drop("_copies"))
    return (judged.join(firsts, "_digest", "left")
            .withColumn("copy", F.coalesce(F.col("doc_id") > F.col("_first"), F.lit(False))).drop("_digest", "_first"))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five text filters over all documents, audited per source in all 120 orders.

    The filters are A: short, B: repetitive, C: shouting, D: symbols, E: copy.
    Lost documents of good quality and lost toxic ones are counted from ``labels``.
    """
    faults = text_faults(spark.read.parquet(f"{data_dir}/documents.parquet"))
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").groupBy("doc_id")
              .agg(F.max(F.col("quality") == 1).alias("_good"), F.max(F.col("toxic") == 1).alias("_toxic")))
    return audit_filters(
        faults.join(labels, "doc_id", "left"), F.coalesce("source", F.lit("")),
        {"A": F.col("short"), "B": F.col("repetitive"), "C": F.col("shouting"), "D": F.col("symbols"), "E": F.col("copy")},
        {"good": F.col("_good"), "toxic": F.col("_toxic")})
