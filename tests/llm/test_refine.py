"""Bucket refinement of suffixes against plain comparison, and how much it sorts."""

import numpy as np

from lakeward.llm import repeats


def test_suffixes_share_a_bucket_exactly_if_their_first_bytes_are_equal():
    rng = np.random.default_rng(5)
    data = np.concatenate([rng.integers(97, 99, 150, np.uint8), np.tile(rng.integers(97, 123, 70, np.uint8), 3)])
    for length in (8, 20, 50):
        bucket = repeats.refine(data, length)
        padded = data.tobytes() + bytes(length)
        texts = [padded[i:i + length] for i in range(len(data) - length + 1)]
        assert len(set(zip(texts, bucket.tolist()))) == len(set(texts)) == len(set(bucket[:len(texts)].tolist()))


def test_suffixes_alone_in_their_bucket_are_not_sorted_again(monkeypatch):
    sizes, sort = [], np.argsort
    monkeypatch.setattr(np, "argsort", lambda key: sizes.append(len(key)) or sort(key))
    data = np.random.default_rng(6).integers(1, 256, 5000, np.uint8)
    repeats.refine(np.concatenate([data, data[:300]]), 200)
    assert sizes[0] == 5300 and max(sizes[1:]) <= 600
