import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents with copies, near copies, shared passages and odd rows; the clashing columns must not matter."""
    pick = random.Random(5)
    words = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(400)]
    texts = [" ".join(pick.choices(words, k=pick.choice([1, 2, 12, 13, 60, 300]))) for _ in range(60)]
    passage = " ".join(pick.choices(words, k=30))
    for i in range(0, 30, 3):
        texts[i] += "\n" + passage + " " + pick.choice(words)
    texts += texts[:8] + [t.replace(" ", "\t ", 1).upper() for t in texts[8:12]]
    texts += [" ".join(w for w in t.split() if pick.random() > 0.01) for t in texts[:12]]
    texts += [None, "", "   \n", "é " * 40, "x" * 5000, " ".join(pick.choices(words, k=20_000)), "\x1ca\x85b c", "a\n" * 50]
    rows = [(i, t, pick.choice(["en", "de", None]), pick.choice(["a", "b", None]), len(t or "")) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[5], None, None, None)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, COLUMNS)
    for name in ("n_words", "size", "score", "items", "kept", "bucket", "component", "node", "verdict"):
        frame = frame.selectExpr("*", f"'mine' AS {name}")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], COLUMNS)
