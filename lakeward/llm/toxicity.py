"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

The network is written and trained in numpy. A word enters as the embedding of the word
itself, if training has seen it often enough, and as the sum of embeddings of its letter
trigrams, so misspelt words keep much of their meaning. It reads overlapping windows over the
whole text; the score of a text is that of its worst window. Labels are for texts, not for
windows, so training looks for the window that decides: it starts with texts that are one
window and then takes the worst window of longer ones.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import byte_view, ranges, row_slices
from lakeward.llm.rolling import RollingHash, mixed
from lakeward.llm.samples import draw_texts
from lakeward.session import read_table

WINDOW, STRIDE = 64, 48
WIDTH, HIDDEN = 8, 8
TRIGRAMS = 1 << 13
#: A word needs this many training texts to get an embedding of its own.
MIN_TEXTS = 4
#: Different training texts of each class, at most.
TEXTS_PER_CLASS = 1200
#: Training steps that even few texts get, about.
MIN_STEPS = 200
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_IN_WORD = np.zeros(256, bool)
_IN_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Marks that belong to a word between two of its letters, as in masked spellings.
_JOINER = np.zeros(256, bool)
_JOINER[[*b"@$!*'"]] = True


class Words:
    """Words of some texts: a hash of each, its trigrams, and the texts' offsets."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        text = _LOWER[data]
        begins = np.zeros(len(text) + 1, bool)
        begins[bounds] = True
        letter = _IN_WORD[text]
        between = np.concatenate(([False], letter[:-1])) & np.concatenate((letter[1:], [False])) & ~begins[:-1] & ~begins[1:]
        inside = np.concatenate((letter | (_JOINER[text] & between), [False]))
        edge = inside & (np.concatenate(([True], ~inside[:-1])) | begins)
        self.starts = np.flatnonzero(edge)
        last = inside & (np.concatenate((~inside[1:], [True])) | np.concatenate((begins[1:], [True])))
        stops = np.flatnonzero(last) + 1
        self.offsets = np.searchsorted(self.starts, bounds)
        self.hashes = RollingHash(text).of(self.starts, stops)
        # Trigrams of the letters with a mark at either end of the word.
        letters = np.where(inside[:-1], text, 0).astype(np.uint32)
        before, after = np.roll(letters, 1), np.roll(letters, -1)
        before[self.starts] = 1
        after[stops - 1] = 2
        kept = inside[:-1]
        self.trigrams = (((before << 16 | letters << 8 | after) * np.uint32(2654435761)) >> np.uint32(19))[kept]
        self.letters = stops - self.starts
        # A word that is repeated on the spot counts once.
        once = np.concatenate(([True], self.hashes[1:] != self.hashes[:-1]))[:len(self.hashes)]
        once[self.offsets[:-1][np.diff(self.offsets) > 0]] = True
        self.trigrams = self.trigrams[np.repeat(once, self.letters)]
        self.offsets = np.concatenate(([0], np.cumsum(once)))[self.offsets]
        self.starts, self.hashes, self.letters = self.starts[once], self.hashes[once], self.letters[once]

    @classmethod
    def of_many(cls, data: np.ndarray, bounds: np.ndarray) -> Words:
        """The same for many texts, read slice by slice to hold less at a time."""
        parts = [cls(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in row_slices(bounds)]
        whole = object.__new__(cls)
        for name in ("starts", "hashes", "trigrams", "letters"):
            setattr(whole, name, np.concatenate([getattr(p, name) for p in parts]))
        whole.offsets = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(p.offsets) for p in parts]))))
        return whole


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


class ToxicityNetwork:
    """Embeddings, one bidirectional GRU layer, attention pooling and a logistic output."""

    def __init__(self, vocabulary: np.ndarray, seed: int = 11):
        rng, h = np.random.default_rng(seed), HIDDEN
        draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[-2] if len(shape) > 1 else 1)).astype(np.float32)
        self.vocabulary = vocabulary  # sorted word hashes
        self.p = {
            "word": 0.1 * draw(len(vocabulary) + 1, WIDTH), "trigram": 0.1 * draw(TRIGRAMS, WIDTH),
            "into": draw(2 * WIDTH, 6 * h), "bias": np.zeros(6 * h, np.float32),
            "gates": draw(2, h, 2 * h), "state": draw(2, h, h),
            "attend": 0.1 * draw(2 * h), "out": draw(2 * h) / 4, "base": np.full(1, -1.0, np.float32)}

    def embed(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Vocabulary numbers and input vectors of all words."""
        at = np.minimum(np.searchsorted(self.vocabulary, words.hashes), len(self.vocabulary) - 1)
        number = np.where(self.vocabulary[at] == words.hashes, at + 1, 0)
        opens = np.concatenate(([0], np.cumsum(words.letters)))
        vectors = np.empty((len(number), 2 * WIDTH), np.float32)
        vectors[:, :WIDTH] = self.p["word"][number]
        for a in range(0, len(number), 50_000):
            own = opens[a:a + 50_001]
            letters = self.p["trigram"][words.trigrams[own[0]:own[-1]]]
            vectors[a:a + 50_000, WIDTH:] = np.add.reduceat(letters, own[:-1] - own[0], axis=0)
        return number, vectors

    def _run(self, x: np.ndarray, mask: np.ndarray, keep: bool = False):
        """States of both directions (2, steps, windows, hidden) for projected inputs of that shape."""
        steps, n, h = x.shape[1], x.shape[2], HIDDEN
        state, states, trace = np.zeros((2, n, h), np.float32), np.empty((2, steps, n, h), np.float32), []
        for t in range(steps):
            on = mask[:, t, :, None]
            gates = _sigmoid(x[:, t, :, :2 * h] + state @ self.p["gates"])
            update, reset = gates[..., :h], gates[..., h:]
            new = np.tanh(x[:, t, :, 2 * h:] + (reset * state) @ self.p["state"])
            if keep:
                trace.append((state, update, reset, new))
            state = states[:, t] = state + on * update * (new - state)
        return states, trace

    def forward(self, inputs: np.ndarray, mask: np.ndarray, keep: bool = False):
        """Logit of each window; ``inputs`` is (steps, windows, 2 * WIDTH), ``mask`` 1 for words."""
        h = HIDDEN
        x = inputs @ self.p["into"] + self.p["bias"]
        both = np.stack((x[..., :3 * h], x[::-1, :, 3 * h:]))
        masks = np.stack((mask, mask[::-1]))
        states, trace = self._run(both, masks, keep)
        joint = np.concatenate((states[0], states[1][::-1]), axis=2)
        weight = np.where(mask > 0, joint @ self.p["attend"], -1e9)
        weight = np.exp(weight - weight.max(axis=0))
        weight = weight * mask / np.maximum((weight * mask).sum(axis=0), 1e-9)
        pooled = (weight[..., None] * joint).sum(axis=0)
        logit = pooled @ self.p["out"] + self.p["base"][0]
        return logit, (inputs, masks, trace, joint, weight, pooled) if keep else None

    def gradients(self, kept, slope: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of all weights, and of the inputs, for the loss's ``slope`` in the logits."""
        inputs, masks, trace, joint, weight, pooled = kept
        h, g = HIDDEN, {}
        g["out"], g["base"] = slope @ pooled, slope.sum(keepdims=True)
        d_pooled = slope[:, None] * self.p["out"]
        d_weight = (d_pooled * joint).sum(axis=2)
        d_score = weight * (d_weight - (weight * d_weight).sum(axis=0))
        g["attend"] = np.einsum("tn,tnh->h", d_score, joint)
        d_joint = weight[..., None] * d_pooled + d_score[..., None] * self.p["attend"]
        d_states = np.stack((d_joint[..., :h], d_joint[::-1, :, h:]))
        d_x, carried = np.empty((2, *inputs.shape[:2], 3 * h), np.float32), 0
        g["gates"], g["state"] = np.zeros_like(self.p["gates"]), np.zeros_like(self.p["state"])
        for t in reversed(range(len(trace))):
            state, update, reset, new = trace[t]
            on, d = masks[:, t, :, None], d_states[:, t] + carried
            d_new = d * on * update * (1 - new * new)
            d_gated = d_new @ self.p["state"].transpose(0, 2, 1)
            d_gates = np.concatenate((
                d * on * (new - state) * update * (1 - update), d_gated * state * reset * (1 - reset)), axis=2)
            g["state"] += (reset * state).transpose(0, 2, 1) @ d_new
            g["gates"] += state.transpose(0, 2, 1) @ d_gates
            carried = d * (1 - on * update) + d_gated * reset + d_gates @ self.p["gates"].transpose(0, 2, 1)
            d_x[:, t, :, :2 * h], d_x[:, t, :, 2 * h:] = d_gates, d_new
        d_in = np.concatenate((d_x[0], d_x[1][::-1]), axis=2)
        g["bias"] = d_in.sum(axis=(0, 1))
        g["into"] = inputs.reshape(-1, 2 * WIDTH).T @ d_in.reshape(-1, 6 * h)
        return g, d_in @ self.p["into"].T

    def window_logits(self, words: Words, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Logits of the windows of ``sizes`` words at ``starts``."""
        vectors, out = self.embed(words)[1], np.empty(len(starts), np.float32)
        vectors = np.concatenate((vectors, np.zeros((1, 2 * WIDTH), np.float32)))
        order = np.argsort(sizes, kind="stable")  # short windows need fewer steps
        for a in range(0, len(order), 1024):
            own = order[a:a + 1024]
            steps = np.arange(int(sizes[own].max()))[:, None]
            mask = steps < sizes[own]
            out[own] = self.forward(vectors[np.where(mask, starts[own] + steps, -1)], mask.astype(np.float32))[0]
        return out

    def scores(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Probability of being toxic for each text: that of its worst window."""
        worst = np.full(len(bounds) - 1, -np.inf, np.float32)
        words = Words(data, bounds)
        if len(words.starts):
            text, starts, sizes = text_windows(words.offsets)
            np.maximum.at(worst, text, self.window_logits(words, starts, sizes))
        worst[np.diff(words.offsets) == 0] = self.p["base"][0]  # there is nothing to read
        return _sigmoid(worst.astype(np.float64))


def text_windows(offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words) of overlapping windows that cover every text's words."""
    n = np.diff(offsets)
    count = np.where(n > WINDOW, -(-(n - WINDOW) // STRIDE) + 1, np.minimum(n, 1))
    text = np.repeat(np.arange(len(n)), count)
    starts = offsets[text] + ranges(np.zeros_like(count), count) * STRIDE
    return text, starts, np.minimum(WINDOW, offsets[text + 1] - starts)


def _vocabulary(words: Words) -> np.ndarray:
    text = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    once = np.unique(mixed(words.hashes + mixed(text.astype(np.uint64))), return_index=True)[1]
    seen, count = np.unique(words.hashes[once], return_counts=True)
    return seen[count >= MIN_TEXTS] if (count >= MIN_TEXTS).any() else seen[:1]


def train_network(texts: list[str], labels: np.ndarray, epochs: int = 10, batch: int = 64, rate: float = 0.01) -> ToxicityNetwork:
    """Fit the network to texts labelled 1 (toxic) or 0 with Adam.

    Few texts are read more than ``epochs`` times, for about ``MIN_STEPS`` batches in all.
    """
    epochs = max(epochs, MIN_STEPS * batch // max(len(texts), 1)) if len(texts) >= batch else epochs
    encoded = [t.encode() for t in texts] or [b"-"]
    labels = labels if len(texts) else np.zeros(1)
    words = Words.of_many(np.frombuffer(b"".join(encoded), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in encoded]))))
    network, rng = ToxicityNetwork(_vocabulary(words)), np.random.default_rng(5)
    text, starts, sizes = text_windows(words.offsets)
    if not len(text):
        return network
    moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.p.items()}
    opens = np.concatenate((np.cumsum(words.letters) - words.letters, [words.letters.sum()]))
    single, step = np.bincount(text, minlength=len(labels))[text] <= 2, 0
    for epoch in range(epochs):
        if epoch < epochs // 3 and single.any():
            chosen = np.flatnonzero(single)
        else:  # the worst window of each text decides
            order = np.lexsort((network.window_logits(words, starts, sizes), text))
            chosen = order[np.concatenate((text[order][1:] != text[order][:-1], [True]))]
            chosen = np.concatenate((chosen, rng.permutation(np.flatnonzero(labels[text] == 0))[:len(chosen) // 2]))
        chosen = rng.permutation(chosen)
        for a in range(0, len(chosen), batch):
            own = chosen[a:a + batch]
            steps = np.arange(int(sizes[own].max()))[:, None]
            mask = steps < sizes[own]
            at = np.where(mask, starts[own] + steps, starts[own])
            used, inverse = np.unique(at, return_inverse=True)
            part = _pick(words, opens, used)
            number, vectors = network.embed(part)
            logit, kept = network.forward(vectors[inverse.reshape(at.shape)], mask.astype(np.float32), keep=True)
            g, d_inputs = network.gradients(kept, ((_sigmoid(logit) - labels[text[own]]) / len(own)).astype(np.float32))
            d_vectors = np.zeros_like(vectors)
            np.add.at(d_vectors, inverse.ravel(), (d_inputs * mask[..., None]).reshape(-1, 2 * WIDTH))
            g["word"], g["trigram"] = np.zeros_like(network.p["word"]), np.zeros_like(network.p["trigram"])
            np.add.at(g["word"], number, d_vectors[:, :WIDTH])
            np.add.at(g["trigram"], part.trigrams, np.repeat(d_vectors[:, WIDTH:], part.letters, axis=0))
            step += 1
            for k, v in g.items():
                mean, square = moments[k]
                mean += 0.1 * (v - mean)
                square += 0.01 * (v * v - square)
                network.p[k] -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return network


def _pick(words: Words, opens: np.ndarray, chosen: np.ndarray) -> Words:
    """Some of the words, without text offsets."""
    part = object.__new__(Words)
    part.hashes, part.letters = words.hashes[chosen], words.letters[chosen]
    part.trigrams = words.trigrams[ranges(opens[chosen], part.letters)]
    return part


def fit_toxicity(docs: DataFrame, labels: DataFrame, texts_per_class: int = TEXTS_PER_CLASS) -> ToxicityNetwork:
    """Train on ``texts_per_class`` different texts of each class of ``labels`` (doc_id, toxic).

    Texts are drawn by their hashes, so that only drawn ones leave the scan of ``docs``.
    """
    known = labels.where("toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    texts = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    labelled = texts.select("doc_id", "text_key").join(known, "doc_id")
    rows = draw_texts(texts, labelled, "toxic", texts_per_class).toArrow()
    return train_network(rows.column("text").to_pylist(), rows.column("toxic").to_numpy().astype(np.float32))


def score_toxicity(docs: DataFrame, network: ToxicityNetwork, threshold: float = THRESHOLD) -> DataFrame:
    """Score every text, reading all of its overlapping windows.

    Reads ``doc_id`` and ``text``. Returns a row per input row: doc_id, score (0 to 1) and
    predicted (1 from ``threshold`` on). Null and wordless texts get the network's base rate.
    """
    def score(batches):
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            found = [network.scores(data[offsets[a]:offsets[b]], offsets[a:b + 1] - offsets[a]) for a, b in row_slices(offsets, 1 << 19)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.concatenate(found) if found else np.zeros(0))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    scored = docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double")
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3)) == 1
    scored = score_toxicity(docs, fit_toxicity(docs, labels.where(~held_out())))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score", "predicted")
