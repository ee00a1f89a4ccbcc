"""Score whole documents with a small gated recurrent language model.

Spark counts all training words. The most frequent ones, grouped into classes,
are what the network predicts: first the class, then the word within it. A rarer
word is one more outcome, which shares its probability by corpus counts.

Training goes over every training document in rounds. In each round every task
starts from the common weights, trains on all words of its documents by
truncated backpropagation, and the weights are averaged. Training and scoring
carry the hidden state from window to window, so a document is read as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.words import find_words, hash_words, slices
from cabflow.session import materialize

# Words the network predicts one by one, and how many share a class.
CLASSES, CLASS_SIZE = 32, 32
# Words whose counts travel to every task; the others are looked up by a join.
COMMON_WORDS = 400_000
HIDDEN = 16
WINDOW = 24
BATCH = 256
ROUNDS = 2
RATE = 0.04

END = np.uint64(0)


class Counts(NamedTuple):
    """Hashes of the common words in order, with their counts; words and distinct words of all training texts."""

    words: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int


def token_stream(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of each text with one end token behind them, and ``len + 1`` bounds."""
    words = find_words(column, lower=True)
    return np.insert(hash_words(words), words.first[1:], END), words.first + np.arange(len(words.first))


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, max_bytes=16 << 20):
        words, counts = np.unique(token_stream(batch.column("text"))[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(counts)], ["word", "n"])


class Network:
    """A GRU over word inputs with a class-factored softmax; all weights are in one vector."""

    def __init__(self, weights: np.ndarray | None = None, outputs: int = CLASSES * CLASS_SIZE, seed: int = 7):
        h = HIDDEN
        self.shapes = {"inputs": (outputs, 3 * h), "bias": (3 * h,), "gates": (h, 2 * h), "state": (h, h),
                       "classes": (h, CLASSES), "class_bias": (CLASSES,),
                       "words": (CLASSES, h, CLASS_SIZE), "word_bias": (CLASSES, CLASS_SIZE)}
        size = sum(int(np.prod(s)) for s in self.shapes.values())
        self.weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32) if weights is None else weights
        self.parts = self.split(self.weights)

    def split(self, vector: np.ndarray) -> dict[str, np.ndarray]:
        out, at = {}, 0
        for name, shape in self.shapes.items():
            n = int(np.prod(shape))
            out[name] = vector[at:at + n].reshape(shape)
            at += n
        return out

    def read(self, words: np.ndarray) -> np.ndarray:
        """What each word adds to the gates and the new state, for ``words`` of shape (..., texts)."""
        table = self.parts["inputs"] + self.parts["bias"]
        return np.ascontiguousarray(np.moveaxis(table[words], -1, -2))

    def step(self, x: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
        """The state after reading ``x`` in ``state``, and the gates on the way; each text has a column."""
        p, h = self.parts, HIDDEN
        gates = p["gates"].T @ state
        gates += x[:2 * h]
        np.negative(gates, out=gates)
        np.exp(gates, out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:h], gates[h:]
        new = p["state"].T @ (reset * state)
        new += x[2 * h:]
        np.tanh(new, out=new)
        return state + update * (new - state), update, reset, new

    def predict(self, states: np.ndarray, target: np.ndarray, learn: bool = False):
        """Log probability of each target after its row of ``states``; when learning also the gradients of the negative sum.

        Rows are sorted by target, so those of one class are a slice.
        """
        p = self.parts
        order = np.argsort(target.astype(np.int16), kind="stable")
        s, (kind, word) = states[order], np.divmod(target[order], CLASS_SIZE)
        rows = np.arange(len(target))
        bounds = np.searchsorted(kind, np.arange(CLASSES + 1))
        slices_ = [(c, slice(bounds[c], bounds[c + 1])) for c in np.flatnonzero(np.diff(bounds))]
        outer = p["classes"].T @ s.T
        outer += p["class_bias"][:, None]
        inner = np.empty((CLASS_SIZE, len(s)), outer.dtype)
        for c, mine in slices_:
            np.add(p["words"][c].T @ s[mine].T, p["word_bias"][c][:, None], out=inner[:, mine])
        for logits in (outer, inner):
            logits -= logits.max(axis=0)
            np.exp(logits, out=logits)
            logits /= logits.sum(axis=0)
        score = np.empty(len(s), outer.dtype)
        score[order] = np.log(outer[kind, rows]) + np.log(inner[word, rows])
        if not learn:
            return score
        outer[kind, rows] -= 1
        inner[word, rows] -= 1
        back = {"classes": s.T @ outer.T, "class_bias": outer.sum(axis=1), "words": np.zeros_like(p["words"]),
                "word_bias": np.zeros_like(p["word_bias"]), "states": np.empty_like(s)}
        sorted_back = outer.T @ p["classes"].T
        for c, mine in slices_:
            back["words"][c], back["word_bias"][c] = s[mine].T @ inner[:, mine].T, inner[:, mine].sum(axis=1)
            sorted_back[mine] += inner[:, mine].T @ p["words"][c].T
        back["states"][order] = sorted_back
        return score, back

    def gradient(self, words: np.ndarray, state: np.ndarray, real: np.ndarray) -> np.ndarray:
        """Gradient of the mean loss of ``words[:, 1:]`` after ``words[:, :-1]``, through one window; ``real`` marks text.

        ``state``, a row per text, is moved on to the end of the window.
        """
        p, h, steps = self.parts, HIDDEN, words.shape[1] - 1
        x = self.read(words[:, :-1].T)
        update, reset, new = np.empty((3, steps, h, len(words)), self.weights.dtype)
        states = np.empty((steps + 1, h, len(words)), self.weights.dtype)
        states[0] = state.T
        for t in range(steps):
            states[t + 1], update[t], reset[t], new[t] = self.step(x[t], states[t])
        before = states[:-1]
        _, back = self.predict(states[1:].transpose(0, 2, 1)[real.T], words[:, 1:].T[real.T], learn=True)
        total = np.zeros_like(self.weights)
        g = self.split(total)
        for name in ("classes", "class_bias", "words", "word_bias"):
            g[name][...] = back[name]
        ahead = np.zeros((steps, len(words), h), self.weights.dtype)
        ahead[real.T] = back["states"]
        ahead = np.ascontiguousarray(ahead.transpose(0, 2, 1))
        # What doesn't depend on later steps is worked out for all steps at once.
        to_new, to_update, to_reset = update * (1 - new * new), (new - before) * update * (1 - update), before * reset * (1 - reset)
        stays = 1 - update
        carried = np.zeros_like(states[0])
        d_inputs = np.empty((steps, 3 * h, len(words)), self.weights.dtype)
        d_gates, d_new = d_inputs[:, :2 * h], d_inputs[:, 2 * h:]
        for t in reversed(range(steps)):
            d = ahead[t] + carried
            np.multiply(d, to_new[t], out=d_new[t])
            d_mixed = p["state"] @ d_new[t]
            np.multiply(d, to_update[t], out=d_gates[t, :h])
            np.multiply(d_mixed, to_reset[t], out=d_gates[t, h:])
            carried = p["gates"] @ d_gates[t]
            carried += d * stays[t]
            carried += d_mixed * reset[t]
        g["state"][...] = ((reset * before) @ d_new.transpose(0, 2, 1)).sum(axis=0)
        g["gates"][...] = (before @ d_gates.transpose(0, 2, 1)).sum(axis=0)
        g["bias"][...] = d_inputs.sum(axis=(0, 2))
        # Sums by word: sorted, each word's rows follow each other.
        read = words[:, :-1].T.ravel()
        order = np.argsort(read.astype(np.int16), kind="stable")
        heads = np.flatnonzero(np.diff(read[order], prepend=-1))
        by_text = d_inputs.transpose(0, 2, 1).reshape(-1, 3 * h)
        g["inputs"][read[order[heads]]] = np.add.reduceat(by_text[order], heads)
        state[...] = states[-1].T
        total /= max(1, int(real.sum()))
        return total


def outcomes(tokens: np.ndarray, named: np.ndarray) -> np.ndarray:
    """The network's outcome for each token: its place among the named words, or the last one for all others."""
    if not len(named):
        return np.full(len(tokens), CLASSES * CLASS_SIZE - 1)
    order = np.argsort(named)
    at = np.minimum(np.searchsorted(named, tokens, sorter=order), len(named) - 1)
    return np.where(named[order[at]] == tokens, order[at], CLASSES * CLASS_SIZE - 1)


def _train(batches: Iterator[pa.RecordBatch], weights: np.ndarray, named: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One pass over all windows of every document by Adam; emits the weights and how many words they saw.

    ``BATCH`` documents are read side by side; where one ends, the next begins.
    """
    net, seen, step = Network(weights.copy()), 0, 0
    mean, square = np.zeros_like(weights), np.zeros_like(weights)

    def documents() -> Iterator[np.ndarray]:
        for batch in slices(batches):
            tokens, first = token_stream(batch.column("text"))
            words = outcomes(tokens, named)
            for a, b in zip(first, first[1:]):
                yield np.append(0, words[a:b])

    waiting = documents()
    texts = list(islice(waiting, BATCH))
    place, state = np.zeros(len(texts), np.int64), np.zeros((len(texts), HIDDEN), np.float32)
    while texts:
        rows = np.zeros((len(texts), WINDOW + 1), np.int64)
        for row, text, at in zip(rows, texts, place):
            part = text[at:at + WINDOW + 1]
            row[:len(part)] = part
        left = np.array([len(text) for text in texts]) - 1 - place
        real = np.arange(WINDOW) < left[:, None]
        g = net.gradient(rows, state, real)
        step += 1
        mean *= 0.9
        mean += 0.1 * g
        square *= 0.99
        square += 0.01 * np.square(g, out=g)
        # The last long documents are read by few at a time; their words count no more than others.
        rate = RATE * real.sum() / (BATCH * WINDOW)
        net.weights -= np.float32(rate) * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
        seen += int(real.sum())
        place += WINDOW
        for i in np.flatnonzero(left <= WINDOW):
            texts[i], place[i], state[i] = next(waiting, None), 0, 0
        going = [i for i, text in enumerate(texts) if text is not None]
        texts, place, state = [texts[i] for i in going], place[going], state[going]
    if seen:
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(net.weights.astype(float) * seen),
                                          pa.array(np.full(len(weights), seen))], ["place", "weight", "seen"])


def train(docs: DataFrame, counts: Counts, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """Outcome words, most frequent first, and network weights learned from ``docs(text)``."""
    top = np.lexsort((counts.words, -counts.counts))[:CLASSES * CLASS_SIZE - 1]
    named = counts.words[top]
    net = Network()
    share = np.append(counts.counts[top], max(1, counts.total - counts.counts[top].sum())) + 0.5
    share = np.pad(share, (0, 0) if len(share) == CLASSES * CLASS_SIZE else (0, CLASSES * CLASS_SIZE - len(share)), constant_values=0.5)
    if len(named) < CLASSES * CLASS_SIZE - 1:
        share[len(named)], share[-1] = 0.5, share[len(named)]
    share = share.reshape(CLASSES, CLASS_SIZE)
    # Start from the corpus frequencies.
    net.parts["class_bias"][...] = np.log(share.sum(axis=1) / share.sum())
    net.parts["word_bias"][...] = np.log(share / share.sum(axis=1, keepdims=True))
    weights = net.weights
    for turn in range(rounds):
        sent = docs.sparkSession.sparkContext.broadcast((weights, named))
        # Each round reads its share of the documents, so that all together read every word once.
        share_of_docs = docs.where(F.pmod(F.xxhash64("text"), F.lit(rounds)) == turn)
        rows = (share_of_docs.mapInArrow(lambda b, sent=sent: _train(b, *sent.value), "place long, weight double, seen long")
                .groupBy("place").agg((F.sum("weight") / F.sum("seen")).alias("weight")).toPandas())
        if len(rows):
            weights = rows.sort_values("place")["weight"].to_numpy(np.float32)
    return named, weights


def _state_scores(net: Network, words: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Log probability of every outcome given all before it in its text; all texts advance together.

    The fewer texts are left, the longer the stretches that are predicted at once.
    """
    length = np.diff(first)
    order = np.argsort(-length, kind="stable")
    begin, length = first[:-1][order], length[order]
    state = np.zeros((HIDDEN, len(order)), np.float32)
    scores = np.zeros(len(words))
    before = np.append(0, words)
    at = 0
    while len(length) and at < length[0]:
        n = int(np.searchsorted(-length, -at))
        steps = min(max(1, 4 * BATCH * WINDOW // n), int(length[0]) - at)
        places = begin[:n] + np.arange(at, at + steps)[:, None]
        real = np.arange(at, at + steps)[:, None] < length[:n]
        read = before[np.minimum(places, len(words))]
        if not at:
            read[0] = 0
        x, state = net.read(read), state[:, :n]
        states = np.empty((steps, HIDDEN, n), np.float32)
        for t in range(steps):
            state = states[t] = net.step(x[t], state)[0]
        places = places[real]
        scores[places] = net.predict(states.transpose(0, 2, 1)[real], words[places])
        at += steps
    return scores


def score_documents(docs: DataFrame, learn: Column, text_col: str = "text") -> DataFrame:
    """Log10 probabilities of whole texts, learned from the rows for which ``learn`` holds.

    Returns the columns of ``docs`` but the text with ``n_tokens`` (words and
    one end), ``n_known`` (tokens that the training texts hold),
    ``train_tokens``, ``base_score`` (by smoothed word frequency) and ``score``
    (by the network); columns of these names are replaced. Words are split at
    ASCII white space, lower-cased A-Z. NULL and empty texts are a single end.
    """
    docs = docs.drop("n_tokens", "n_known", "train_tokens", "base_score", "score")
    spark, names = docs.sparkSession, [c for c in docs.columns if c != text_col]
    lessons = docs.where(learn).select(F.col(text_col).alias("text"))
    vocabulary = materialize(lessons.mapInArrow(_word_counts, "word long, n long")
                             .groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    total, distinct = vocabulary.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    common = vocabulary.orderBy(F.desc("n"), "word").limit(COMMON_WORDS).toArrow()
    words, n = common["word"].to_numpy().view(np.uint64), common["n"].to_numpy()
    order = np.argsort(words)
    counts = Counts(words[order], n[order], total, distinct)
    named, weights = train(lessons, counts)
    model = spark.sparkContext.broadcast((counts, named, weights))
    least = int(n.min()) if len(n) == COMMON_WORDS else 0

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, named, weights = model.value
        net = Network(weights)
        scale = np.log10(known.total + 1.0 * (known.distinct + 1))
        common_named = np.isin(known.words, named)
        # The last outcome stands for all other words; they share it by smoothed count.
        rest = known.total + known.distinct + 1 - float((known.counts[common_named] + 1).sum())
        for batch in slices(batches, text_col, 16 << 20):
            tokens, first = token_stream(batch.column(text_col))
            text = np.repeat(np.arange(batch.num_rows), np.diff(first))
            out = outcomes(tokens, named)
            at = np.minimum(np.searchsorted(known.words, tokens), max(len(known.words) - 1, 0))
            found = known.words[at] == tokens if len(known.words) else np.zeros(len(tokens), bool)
            c = np.where(found, known.counts[at] if len(known.words) else 0, 0)
            other = out == CLASSES * CLASS_SIZE - 1
            share = np.log10(c + 1.0)
            score = _state_scores(net, out, first) / np.log(10) + np.where(other, share - np.log10(max(rest, 1.0)), 0)
            add = lambda values: np.bincount(text, weights=values, minlength=batch.num_rows)
            # Rare words are left for the join, a text's repeats together.
            open_ = np.flatnonzero(~found) if least else np.zeros(0, np.int64)
            rare = [tokens[open_[a:b]].view(np.int64) for a, b in
                    zip(*(np.searchsorted(text[open_], np.arange(batch.num_rows) + k) for k in (0, 1)))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(n) for n in names), pa.array(np.diff(first).astype(np.int64)),
                 pa.array(add(found).astype(np.int64)), pa.array(add(share - scale)), pa.array(add(score)),
                 pa.array(rare, pa.list_(pa.int64()))], [*names, "n_tokens", "n_known", "base_score", "score", "_rare"])

    schema = docs.drop(text_col).withColumns({
        "n_tokens": F.lit(0).cast("long"), "n_known": F.lit(0).cast("long"), "base_score": F.lit(0.0), "score": F.lit(0.0),
        "_rare": F.array().cast("array<long>")}).schema
    measured = docs.mapInArrow(measure, schema)
    if least:
        measured = materialize(measured.withColumn("_row", F.monotonically_increasing_id()), "text_scores")
        tail = vocabulary.where(F.col("n") <= least)
        gains = (measured.select("_row", F.explode("_rare").alias("word")).join(tail, on="word")
                 .groupBy("_row").agg(F.count("*").alias("_n"), F.sum(F.log10(F.col("n") + 1.0)).alias("_gain")))
        gain = F.coalesce("_gain", F.lit(0.0))
        measured = measured.join(gains, on="_row", how="left").withColumns({
            "n_known": F.col("n_known") + F.coalesce("_n", F.lit(0)), "base_score": F.col("base_score") + gain,
            "score": F.col("score") + gain}).drop("_row", "_n", "_gain")
    return measured.drop("_rare").withColumn("train_tokens", F.lit(total).cast("long"))


def held_out(id_col: str = "doc_id") -> Column:
    """A seventh of all documents, by id, that the model doesn't learn from."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 7 == 2


def document_likelihood(spark, data_dir: str) -> DataFrame:
    """Log10 probability of every document under the recurrent model and under word frequencies."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return score_documents(docs, learn=~F.coalesce(held_out(), F.lit(False))).select(
        "doc_id", held_out().alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
