"""Quality rules, token counts, toxicity and the language model on made-up rows."""

import collections
import itertools
import math
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from cabflow.llm import language_model, toxicity
from cabflow.llm.token_counts import SPACE, Vocabulary, count_tokens

WORD = re.compile("[^\x20\x09-\x0D]+")


def test_token_counts_match_a_tokenizer(documents):
    pieces = [(SPACE, -3.0), ("a", -2.0), ("b", -2.0), ("ab", -4.0), ("ba", -3.0), ("cd", -1.0), ("c", -2.0),
              (SPACE + "a", -2.5), ("abc", -6.0), ("d", -3.0), ("efg", -2.0), ("e", -2.0)]
    reference = Tokenizer(models.Unigram([("?", -6.0), *pieces], 0, False))
    rows = count_tokens(documents, Vocabulary(tuple(pieces))).collect()
    plain = [(str(r.doc_id), sum(len(reference.encode(SPACE + w).ids) for w in WORD.findall(r.text or ""))) for r in documents.collect()]
    assert sorted((str(r.doc_id), r.n_tokens) for r in rows) == sorted(plain)


def test_toxic_words_are_learned_and_found_in_disguise(spark):
    """Invented sentences; "grumpf" and "blorgo" play the insults."""
    pick = np.random.default_rng(3)
    plain = ["".join(pick.choice(list("aeioulmnrst"), 5)) for _ in range(300)]
    rows = []
    for i in range(400):
        words = list(pick.choice(plain, 40))
        if i % 4 == 0:
            words[int(pick.integers(40))], words[int(pick.integers(40))] = "grumpf", "Blorgo!"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    hidden = [(1001, "you gr.u.m.p.f", 1), (1002, "such a bl0rg0", 1), (1003, "g r u m p f", 1), (1004, "grummmpf", 1),
              (1005, plain[0], 0), (1006, None, 0), (1007, "", 0), (None, "grumpf", 1)]
    docs = spark.createDataFrame([r[:2] for r in rows + hidden], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows] + [(None, 1), (5, None)], "doc_id long, toxic int")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [i for i, _, t in rows + hidden if found[i].predicted != t] == []
    assert all(0 <= r.score <= 1 for r in found.values())
    assert not any(r.predicted for r in toxicity.score_toxicity(docs, labels.where("false")).collect())


def test_toxic_words_are_found_behind_symbols_at_their_edges_and_in_long_runs(spark):
    """Invented sentences; "slobba" plays the insult."""
    pick = np.random.default_rng(4)
    plain = ["".join(pick.choice(list("aeioulmnrst"), 5)) for _ in range(300)]
    rows = [(i, " ".join([*pick.choice(plain, 40), *["slobba"] * (i % 4 == 0)]), int(i % 4 == 0)) for i in range(400)]
    hidden = [(1001, "you $lobba", 1), (1002, "such a slobb@", 1), (1003, "510884", 1), (1004, "$1088@!!", 1),
              (1005, " ".join("slobba" * 60), 1), (1006, ".".join([*pick.choice(plain, 60), "slobba"]), 1),
              (1008, "***** 2024 + 17!", 0), (1009, plain[0] + "!!!", 0)]
    docs = spark.createDataFrame([r[:2] for r in rows + hidden], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in rows], "doc_id long, toxic int")
    found = {r.doc_id: r.predicted for r in toxicity.score_toxicity(docs, labels).collect()}
    assert [i for i, _, t in rows + hidden if found[i] != t] == []


def test_restored_text_is_the_likeliest():
    """Against all readings of made-up tokens under made-up character models."""
    def cost(text, extra, table):
        c = [0, 0, 0, *(ord(x) - 96 for x in text), 0]
        return extra - sum(table[((c[i] * 28 + c[i + 1]) * 28 + c[i + 2]) * 28 + c[i + 3]] for i in range(len(c) - 3))

    for seed in range(40):
        table = np.log(np.random.default_rng(seed).dirichlet(np.full(28, 0.1), 28 ** 3) + 1e-9).ravel()
        choices = [[(x, toxicity.SUBSTITUTE) for x in "aeiou"] + [("", toxicity.SKIP)]] * 4
        every = [("b" + "".join(x for x, _ in way) + "d", sum(y for _, y in way)) for way in itertools.product(*choices)]
        assert toxicity.restore("b****d", table) == min(every, key=lambda e: cost(*e, table))[0]


def test_gradients_match_differences():
    net = language_model.Network(np.random.default_rng(1).normal(0, 0.3, len(language_model.Network().weights)))
    words = np.random.default_rng(2).integers(0, 1024, (3, 6))
    real = np.ones((3, 5), bool)
    real[2, 3:] = False

    def loss(weights):
        n, state, states = language_model.Network(weights), np.zeros((language_model.HIDDEN, 3)), []
        for t in range(5):
            state = n.step(n.read(words[:, t]), state)[0]
            states.append(state.T)
        return -n.predict(np.stack(states, 1)[real], words[:, 1:][real]).sum() / real.sum()

    gradient = net.gradient(words, np.zeros((3, language_model.HIDDEN)), real)
    for i in np.argsort(-abs(gradient))[::60][:40]:
        more, less = net.weights.copy(), net.weights.copy()
        more[i] += 1e-5
        less[i] -= 1e-5
        assert abs((loss(more) - loss(less)) / 2e-5 - gradient[i]) < 1e-6


def test_the_network_learns_how_long_documents_end(spark):
    """Made-up texts of 60 words; only the last one is "omega"."""
    pick = np.random.default_rng(6)
    texts = [" ".join([*pick.choice(["alpha", "beta", "gamma"], 59), "omega"]) for _ in range(3000)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    tokens, _ = language_model.token_stream(pa.array(texts))
    words, n = np.unique(tokens, return_counts=True)
    named, weights = language_model.train(docs, language_model.Counts(words, n, int(n.sum()), len(words)))
    text = language_model.outcomes(language_model.token_stream(pa.array(texts[:1]))[0], named)
    scores = language_model._state_scores(language_model.Network(weights), text, np.array([0, len(text)]))
    assert np.exp(scores[-1]) > 0.5


@pytest.mark.parametrize("common", [400_000, 50])
def test_likelihood_of_documents(documents, monkeypatch, common):
    """Word statistics are exact whether or not all words travel to the tasks."""
    monkeypatch.setattr(language_model, "COMMON_WORDS", common)
    learn = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    lower = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
    texts = [(r.doc_id, [*(r.text or "").encode().translate(lower).split(), None]) for r in documents.collect()]
    counts = collections.Counter(w for i, t in texts if i is None or i % 4 != 1 for w in t)
    total, distinct = sum(counts.values()), len(counts)
    expected = sorted((str(i), len(t), sum(w in counts for w in t),
                       round(sum(math.log10((counts[w] + 1) / (total + distinct + 1)) for w in t), 3)) for i, t in texts)
    rows = language_model.score_documents(documents, learn).collect()
    found = sorted((str(r.doc_id), r.n_tokens, r.n_known, round(r.base_score, 3)) for r in rows)
    assert [f[:3] for f in found] == [e[:3] for e in expected]
    assert np.allclose([f[3] for f in found], [e[3] for e in expected], atol=0.002)
    assert all(r.train_tokens == total and r.score < 0 for r in rows)
