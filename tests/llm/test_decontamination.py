import random
import re

from cabflow.llm.decontamination import decontaminate

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_passages_are_found_and_cut(spark, documents):
    """Small vocabularies make many overlapping hits; tiny blocks make several passes."""
    pick = random.Random(1)
    docs = documents.select("doc_id", "text").collect() + [
        (1000 + i, " ".join(pick.choices("abcde", k=pick.choice([0, 1, 5, 30, 200])))) for i in range(40)]
    items = [(i, " ".join(pick.choices("abcde", k=pick.choice([0, 2, 3, 4, 6])))) for i in range(20)]
    items += [(None, "b, a! b - a. e"), (30, None), (31, docs[0][1]), (31, docs[1][1])]
    phrases = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 3) if w else 0):
            phrases.setdefault(tuple(w[i:i + 4]), set()).add(item)
    expected = []
    for doc, text in docs:
        w, found = words(text), set()
        hit = [False] * len(w)
        for n in (1, 2, 3, 4):
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in phrases:
                    hit[i:i + n] = [True] * n
                    found |= phrases[tuple(w[i:i + n])]
        expected.append((str(doc), len(w), sum(hit), sorted(str(i) for i in found if i is not None),
                         [x for x, h in zip(w, hit) if not h]))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 30):
        rows = decontaminate(frame, benchmark, window=4, block_words=block).collect()
        assert sorted((str(r.doc_id), r.n_words, r.n_hit, r["items"], words(r.text)) for r in rows) == sorted(expected)


def test_empty_tables(spark, documents, no_documents):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate(no_documents, nothing).count() == 0
    rows = decontaminate(documents, nothing).select("text", "n_hit").collect()
    assert not any(r.n_hit for r in rows)
    assert sorted(str(r.text) for r in rows) == sorted(str(r.text) for r in documents.collect())
