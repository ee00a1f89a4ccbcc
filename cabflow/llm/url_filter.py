"""Judge web addresses by rules that are indexed by their rarest word.

A rule is a regular expression with the literal words every match must hold.
Of those words the one that is rarest among the pages indexes the rule. Each
address fetches the rules its own words index, and only these run their
expression. A rule without such a word is fetched by every address. Every
distinct address is judged once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.joins import sized_broadcast
from cabflow.session import materialize

# Host, path and verdict. The longest rule that fits decides.
SITE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]

# Words that, one after the other, mark a spam address; they decide where no site rule fits.
BLOCKED_PHRASES = ["casino", "poker", "jackpot", "viagra", "cheap pills", "porn", "xxx", "escort", "payday loan"]

WORD = "[a-z0-9]+"
# Indexes the rules without a word.
ANY = ""


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, in lower case; empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_table(spark: SparkSession, sites: list[tuple[str, str, str]] = SITE_RULES,
               phrases: list[str] = BLOCKED_PHRASES) -> DataFrame:
    """Rules as ``(rule, rank, verdict, regex, words)``; phrases have rank 0 and no ``rule``.

    A site rule fits its host and all hosts below it, and paths that start with
    its own. Its last word counts for the index only if a separator ends it.
    """
    site = spark.createDataFrame(sites, "host string, path string, verdict string")
    phrase = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    rule = F.concat("host", "path")
    return site.select(
        rule.alias("rule"), F.length(rule).alias("rank"), "verdict",
        F.concat(F.lit(r"^([^/]*\.)?\Q"), rule, F.lit(r"\E"), F.when(F.col("path") == "", r"(?=/|\z)").otherwise("")).alias("regex"),
        F.regexp_extract_all(F.lower(rule), F.lit(WORD + "(?=[^a-z0-9])"), F.lit(0)).alias("words"),
    ).unionByName(phrase.select(
        F.lit(None).cast("string").alias("rule"), F.lit(0).alias("rank"), F.lit("block").alias("verdict"),
        F.concat(F.lit("(?i)(?<![a-z0-9])"), F.replace("phrase", F.lit(" "), F.lit("[^a-z0-9]+")), F.lit("(?![a-z0-9])")).alias("regex"),
        F.split("phrase", " ").alias("words")))


def address_words(address: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(address), F.lit(WORD), F.lit(0)))


def index_rules(rules: DataFrame, addresses: DataFrame) -> DataFrame:
    """``rules`` with ``word``: of each rule's words the one that fewest rows of ``addresses`` hold, or ``ANY``."""
    words = rules.select("regex", F.explode("words").alias("word"))
    wanted = sized_broadcast(words.select("word").distinct())
    counts = addresses.select(F.explode(address_words(F.col("_address"))).alias("word")).join(wanted, on="word").groupBy("word").count()
    rarest = (words.join(counts, on="word", how="left").groupBy("regex")
              .agg(F.min_by("word", F.struct(F.coalesce("count", F.lit(0)), "word")).alias("word")))
    return rules.drop("words").join(rarest, on="regex", how="left").fillna(ANY, "word")


def filter_urls(pages: DataFrame, rules: DataFrame | None = None, url_col: str = "url") -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule`` and ``verdict`` (allow or block); such columns are replaced.

    ``rule`` is the site rule that decided, else NULL. Without one an address is
    blocked if a phrase rule matches and allowed otherwise; so is an address
    that is NULL, empty or has no ``://``. Of equally long rules a block wins.
    """
    rules = rule_table(pages.sparkSession) if rules is None else rules
    pages = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))}).drop("rule", "verdict")
    pages = pages.withColumn("_address", F.concat("host", "path"))
    index = materialize(index_rules(rules, pages.select("_address")), "url_rules")
    words = address_words(F.col("_address"))
    if not index.where(F.col("word") == ANY).isEmpty():
        words = F.array_append(words, F.lit(ANY))
    fits = (pages.select("_address").distinct().select("_address", F.explode(words).alias("word"))
            .join(sized_broadcast(index), on="word").where(F.regexp_like("_address", F.col("regex"))))
    verdicts = (fits.groupBy("_address").agg(F.max(F.struct("rank", "verdict", "rule")).alias("_best")))
    return (pages.join(verdicts, on="_address", how="left")
            .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.verdict", F.lit("allow"))})
            .drop("_address", "_best"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block for every page's address, with the site rule that decided."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url")
    return filter_urls(pages).select("page_id", "host", "path", "rule", "verdict")
