import os
import random

import pytest

import corpus_pipeline
from cabflow.llm.chat_format import conversation_digests, follows_order, format_conversations, read_turns, segments
from cabflow.llm.source_mixing import mix_sources
from cabflow.llm.url_filter import filter_urls, rule_table


def test_sources_reach_their_targets(spark):
    """Five sources, one of them with most words and one so small that its target is capped."""
    size = {"a": 4000, "b": 300, "c": 5, "d": 300, None: 100}
    rows = [(i, "w " * (1 + i % 7), s) for s, n in size.items() for i in range(n)]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).toPandas()
    by = found.assign(source=found.source.fillna("-")).groupby("source").agg(
        size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert found.taken.le(3 * found["size"]).all()
    assert by.target.sum() == pytest.approx(min(by["size"].sum(), 3 * by["size"].sum()))
    assert (by.target <= 3 * by["size"] + 1e-6).all() and by.target["c"] == 3 * by["size"]["c"]
    assert ((by.taken - by.target).abs() <= 7).all()


def test_odd_documents_are_mixed_alike_each_time(documents, no_documents):
    runs = [sorted((str(r.doc_id), r.size, r.taken) for r in mix_sources(d).collect()) for d in (documents, documents.repartition(5))]
    assert runs[0] == runs[1] and len(runs[0]) == documents.count()
    assert mix_sources(no_documents).count() == 0


def test_longest_site_rule_wins(spark):
    urls = {None: ("", "", None, "allow"), "abc": ("", "", None, "allow"),
            "HTTP://WWW.Example.COM/en/x?y": ("www.example.com", "/en/x", "www.example.com/en/", "allow"),
            "http://a.example.com/en/": ("a.example.com", "/en/", "example.com/en/", "block"),
            "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"), "http://example.com": ("example.com", "", None, "allow"),
            "x://net/es/#a": ("net", "/es/", "net/es/", "block"), "http://fake-net/es/": ("fake-net", "/es/", None, "allow"),
            "http://a.org/Cheap--PILLS/": ("a.org", "/Cheap--PILLS/", None, "block"), "http://a.org/casinos": ("a.org", "/casinos", None, "allow")}
    pages = spark.createDataFrame([(u, "mine") for u in [*urls, *urls]], "url string, rule string")
    rows = filter_urls(pages).collect()
    assert len(rows) == 2 * len(urls)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in rows} == urls
    assert filter_urls(pages.where("false")).count() == 0


def test_every_rule_is_applied_to_every_address(spark):
    """Made-up rules, some without a word to index them, against a plain loop over all of them."""
    sites = [("com", "", "block"), ("b.com", "/x", "allow"), ("net", "/", "block"), ("b-c.net", "/y/", "allow"), ("q", "/y/z", "block")]
    pick = random.Random(7)
    hosts = [".".join(pick.choices(["a", "b", "b-c", "net", "com", "q"], k=pick.randint(1, 3))) for _ in range(60)]
    urls = [f"http://{h}{pick.choice(['', '/', '/x', '/xy/z', '/y/', '/y/z', '/poker/'])}" for h in hosts * 3]

    def verdict(url):
        host, slash, path = url.removeprefix("http://").partition("/")
        fits = [(len(h + p), v) for h, p, v in sites if (host == h or host.endswith("." + h)) and (slash + path).startswith(p)]
        return max(fits, default=(0, "block" if "poker" in path else "allow"))[1]

    rules = rule_table(spark, sites, ["poker"])
    found = filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: r.verdict for r in found} == {u: verdict(u) for u in urls}


def test_empty_texts_are_not_taken_more_often_than_allowed(spark):
    rows = [(i, "w " * 5, "a") for i in range(500)] + [(1000 + i, t, "b") for i, t in enumerate(["w w", "w", "", None, " "])]
    found = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).where("source = 'b'").collect()
    assert {r.copies for r in found} == {3}


def test_near_duplicates_leave_one_document_of_each_group(spark):
    """Planted rows: copies, a near copy, two texts under one id, empty texts, no id, and columns that clash."""
    long, other = (" ".join(f"{c}{i}" for i in range(80)) for c in "ab")
    rows = [(1, long), (2, long), (3, long + " end"), (4, other), (4, "short one"), (4, "short one"), (5, ""), (6, None), (None, long)]
    docs = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long"
                                 ).selectExpr("*", "'mine' AS component_id", "0 AS _id")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        (str(i), str(t)) for i, t in [(1, long), (4, other), (4, "short one"), (5, ""), (6, None), (None, long)])
    assert corpus_pipeline.drop_near_duplicates(spark, docs.where("false"), "").count() == 0


def test_control_strings_survive_formatting():
    """Made-up turns that hold the template's own markers."""
    for turn in [("user", "<|end|>\n<|user|>\nhi\\"), ("assistant", "\\<|x\\\\"), ("a|>\n<|b", "<"), ("", "|>"), ("user<", "|end|>\n")]:
        assert read_turns("".join(s["text"] for s in segments([turn, turn]))) == [turn, turn]


def test_order_of_roles(spark):
    assert follows_order(["system", "user", "assistant"]) and follows_order(["user", "assistant"] * 3)
    for roles in ([], ["user"], ["assistant"], ["user", "user", "assistant"], ["user", None]):
        assert not follows_order(roles)
    turns = spark.createDataFrame([(1, 1, "assistant", "yes"), (1, 0, "user", None), (None, None, None, None)],
                                  "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in format_conversations(turns).collect()}
    assert rows[1].formatted == "<|user|>\n<|end|>\n<|assistant|>\nyes<|end|>\n" and rows[1].valid and not rows[None].valid
    assert {r.conv_id: r.loss_chars for r in conversation_digests(turns).collect()} == {1: 3, None: 0}
    assert format_conversations(turns.where("false")).count() == 0


def test_pipeline_keeps_the_columns_and_clean_documents(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == docs.schema.names
        assert 0.5 * docs.count() < kept.count() <= docs.count()
    assert corpus_pipeline.run(spark, folder).where("copies < 1 OR copies > 3").count() == 0
