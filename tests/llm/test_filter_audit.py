import re
from collections import defaultdict
from itertools import permutations

from cabflow.llm.filter_audit import document_filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def run_filters(rows, labels):
    """Apply the filters one after the other, in every order."""
    parts = defaultdict(list)
    for doc_id, text, source in rows:
        text = text or ""
        words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search("[#$%&*|]", text)),
                 "E": doc_id is not None and any(d is not None and d < doc_id and (t or "") == text for d, t, _ in rows)}
        parts[source or ""].append(({f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    out, totals = {}, defaultdict(int)
    for part, docs in parts.items():
        for order in permutations("ABCDE"):
            left = docs
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[0]]
                left = [d for d in left if name not in d[0]]
                totals[part, name] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(name in d[0] for d in docs) - len(gone), sum(d[0] == {name} for d in docs),
                    sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)]
    return {k: (*v, totals[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def tables(spark, folder, rows, labels):
    (spark.createDataFrame(rows, "doc_id long, text string, source string")
     .selectExpr("*", "1 AS _first", "'mine' AS part", "0 AS removed").write.parquet(f"{folder}/documents.parquet"))
    spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int").write.parquet(
        f"{folder}/labels.parquet")


def test_audit_equals_running_the_filters(spark, tmp_path):
    many = " ".join(f"word{i}" for i in range(60))
    texts = [many, many, "short", "", None, "same " * 80, many.upper(), many + " #1", many + "\x85 é", "A#" * 9, "\t\n ", many]
    rows = [(i, t, ["a", "b", None, ""][i % 4]) for i, t in enumerate(texts * 3)]
    rows += [rows[3], rows[0], (None, many, "a"), (None, "only here", "c")]
    labels = {i: (i % 2, i % 3 == 0) for i in range(0, 30, 2)} | {1: (None, 1), 99: (1, 1)}
    labels = {k: (q, int(t)) for k, (q, t) in labels.items()}
    tables(spark, tmp_path, rows, labels)
    got = {(r.part, r.filter_order, r.step): tuple(r[c] for c in COLUMNS)
           for r in document_filter_audit(spark, str(tmp_path)).collect()}
    assert got == run_filters(rows, labels)


def test_no_documents_no_parts(spark, tmp_path):
    tables(spark, tmp_path, [], {})
    assert document_filter_audit(spark, str(tmp_path)).count() == 0
