"""Language identification by the nearest of several centroids per language.

Texts are vectors of letter trigrams, weighted by inverse document frequency and scaled to
length one. Each language is a few centroids, found by clustering its training texts, so
that different kinds of text in one language need not share one centre. A text takes the
language of the centroid with the highest cosine, and is rejected if it lies farther from
that centroid than nearly all of its training texts did.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeward.llm.batches import byte_view, row_slices
from lakeward.llm.samples import draw_texts
from lakeward.session import read_table

BUCKETS = 4096
CENTROIDS = 4
#: Different training texts per language, at most; more texts hardly move the centroids.
TEXTS_PER_LANGUAGE = 1500
#: Share of the training texts nearest to a centroid that set its reach.
REACH = 0.995
UNKNOWN = "und"

# Letters keep their lower-case byte, everything else reads as a space.
_LETTER = np.full(256, 32, np.uint32)
_LETTER[97:123] = _LETTER[65:91] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


def trigram_counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Counts of hashed letter trigrams, a row for each text."""
    n = len(bounds) - 1
    letters = np.concatenate(([32], _LETTER[data], [32])).astype(np.uint32)
    starts = bounds[:-1][np.diff(bounds) > 0]
    before, after = letters[:-2].copy(), letters[2:].copy()
    before[starts] = 32
    after[bounds[1:][np.diff(bounds) > 0] - 1] = 32
    code = ((before << 16 | letters[1:-1] << 8 | after) * np.uint32(2654435761)) >> np.uint32(20)
    row = np.repeat(np.arange(n), np.diff(bounds))
    used = (letters[1:-1] != 32)
    return np.bincount(row[used] * BUCKETS + code[used], minlength=n * BUCKETS).reshape(n, BUCKETS).astype(np.float32)


def _scaled(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def _clusters(vectors: np.ndarray, k: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means: centroids of length one and each vector's cosine to its own."""
    centroids = vectors[rng.choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(12):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == j].sum(axis=0) for j in range(len(centroids))])
        centroids = np.where(np.linalg.norm(sums, axis=1, keepdims=True) > 0, _scaled(sums), centroids)
    return centroids, vectors @ centroids.T


@dataclass
class LanguageModel:
    languages: np.ndarray
    weights: np.ndarray
    centroids: np.ndarray
    reach: np.ndarray
    labels: np.ndarray

    @classmethod
    def fit(cls, texts: list[str], langs: list[str], centroids: int = CENTROIDS) -> LanguageModel:
        """Cluster the training texts of each language."""
        rng, encoded = np.random.default_rng(7), [t.encode() for t in texts]
        bounds = np.concatenate(([0], np.cumsum([len(t) for t in encoded]))).astype(np.int64)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        counts = np.concatenate([
            trigram_counts(data[bounds[a]:bounds[b]], bounds[a:b + 1] - bounds[a]) for a, b in row_slices(bounds)]
            or [np.zeros((0, BUCKETS), np.float32)])
        weights = np.log((1 + len(texts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 0.1
        vectors, langs = _scaled(np.log1p(counts) * weights), np.array(langs, object)
        found = sorted(set(langs))
        parts, reach, labels = [], [], []
        for k, lang in enumerate(found):
            own, cosines = _clusters(vectors[langs == lang], centroids, rng)
            nearest = cosines.argmax(axis=1)
            parts.append(own)
            labels += [k] * len(own)
            reach += [np.quantile(c, 1 - REACH) if len(c := cosines[nearest == j, j]) else 1.0 for j in range(len(own))]
        none = np.zeros((0, BUCKETS), np.float32)
        return cls(np.array([*found, UNKNOWN], object), weights, np.concatenate(parts or [none]), np.array(reach), np.array(labels, int))

    def nearest(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Language number, cosine, and whether the text is out of reach, for each text."""
        n = len(bounds) - 1
        if not len(self.centroids):
            return np.full(n, -1), np.zeros(n), np.ones(n, bool)
        cosines = _scaled(np.log1p(trigram_counts(data, bounds)) * self.weights) @ self.centroids.T
        best = cosines.argmax(axis=1)
        cosine = np.clip(cosines[np.arange(n), best], 0, 1).astype(np.float64)
        return self.labels[best], cosine, cosine < self.reach[best]


def fit_languages(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``texts_per_language`` different texts of each ``lang`` in ``labelled`` (text, lang)."""
    known = labelled.where("lang is not null and text is not null").select("text", "lang", F.xxhash64("text").alias("text_key"))
    rows = draw_texts(known, known, "lang", texts_per_language).toArrow()
    return LanguageModel.fit(rows.column("text").to_pylist(), rows.column("lang").to_pylist())


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Nearest language of every text.

    Reads ``doc_id`` and ``text``. Returns a row per input row: doc_id, lang_pred, score (the
    cosine, 0 to 1) and rejected (farther from every centroid than training texts are). Null
    texts and texts without a letter get ``und``, score 0, and are rejected.
    """
    def identify(batches):
        for batch in batches:
            data, offsets = byte_view(batch.column(1))
            langs, scores, rejects = [], [], []
            for first, last in row_slices(offsets):
                base = offsets[first]
                part, bounds = data[base:offsets[last]], offsets[first:last + 1] - base
                label, score, far = model.nearest(part, bounds)
                plain = np.concatenate(([0], np.cumsum((_LETTER[part] != 32) & (part < 128))))[bounds]
                for i in np.flatnonzero(np.diff(plain) == 0):  # no ASCII letter; others are rare
                    if not any(map(str.isalpha, part[bounds[i]:bounds[i + 1]].tobytes().decode("utf-8", "replace"))):
                        label[i], score[i], far[i] = -1, 0.0, True
                langs.append(model.languages[label])
                scores.append(score)
                rejects.append(far)
            join = lambda x: np.concatenate(x) if x else np.zeros(0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(join(langs).tolist(), pa.string()), pa.array(join(scores), pa.float64()), pa.array(join(rejects).tolist(), pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    held_out = lambda: F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    found = identify_languages(docs, fit_languages(docs.where(~held_out())))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")
