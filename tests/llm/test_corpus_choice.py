"""Resampling, phrases and example packing against brute force, on made-up rows with odd ones."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from lakeward.llm import example_packing, phrases, resampling
from lakeward.llm.tokens import PieceEncoder, tokenizer_text

_rng = random.Random(5)
WORDS = ["".join(_rng.choices("abcdeéü", k=_rng.randint(1, 4))) for _ in range(40)]


def _text(n):
    return "".join(_rng.choice(WORDS) + _rng.choices([" ", "\t ", ", ", "\n", "."], [20, 1, 1, 1, 1])[0] for _ in range(n))


#: Null, blank, oddly spaced, repeated and long texts, invented here.
TEXTS = [None, "", " \n\t", "One", "A b\x00c  d's x\ty 12;é", "new york new york new york", *[_text(n) for n in range(1, 70)], _text(5000), *[_text(25)] * 3]
ROWS = [*((i, t, [None, "en", "fr"][i % 3]) for i, t in enumerate(TEXTS)), (None, TEXTS[30], "en"), (8, TEXTS[8], "fr")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, "x", 1, "k") for r in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, w1 string, n int, rank string").repartition(5)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("longest", [1, 3])
def test_likeness_and_draw_match_brute_force(spark, docs, longest):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))
        runs = [" ".join(words[k:k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % 50 for r in runs]

    target = [_text(60), None, "ab cé"]
    s, t = (Counter(b for x in texts for b in features(x)[1]) for texts in ([r[1] for r in ROWS], target))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 50) / ((s[b] + 1) * (t.total() + 50))))
    want = []
    for i, text, _ in ROWS:
        n, own = features(text)
        h = int(hashlib.sha256(f"7:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, own))
        want.append((i, n, len(own), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    able = sorted((r for r in want if r[1] >= 20), key=lambda r: (-r[4], r[0] is not None, r[0]))
    place = {r: k + 1 for k, r in enumerate(able[:len(able) * 30 // 100])}
    options = dict(percent=30, seed=7, runs=resampling.Runs(longest, 50))
    targets = spark.createDataFrame([(x,) for x in target], "text string")
    found = resampling.rank_by_target(docs, targets, **options).collect()
    assert Counter(map(tuple, found)) == Counter((*r, place.get(r)) for r in want)
    drawn = resampling.draw_like_target(docs, targets, **options)
    assert drawn.columns == docs.columns and {r["doc_id"] for r in drawn.collect()} == {r[0] for r in place} - {None}
    assert resampling.rank_by_target(docs.where("false"), targets).isEmpty()


def test_phrases_match_brute_force(docs):
    least, found = 4, defaultdict(Counter)
    for _, text, lang in ROWS:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found[lang or "und"].update(tuple(words[k:k + n]) for n in range(1, 5) for k in range(len(words) - n + 1))
    want = []
    for lang, f in found.items():
        total = sum(n for p, n in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            score, _, l, r = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            inside = (n for q, n in candidates.items() if len(q) > len(p) and any(q[k:k + len(p)] == p for k in range(len(q))))
            if not any(100 * n >= 80 * a for n in inside):
                rows.append((-score, -a, " ".join(p).encode(), l, r))
        want += [(lang, k + 1, p.decode(), -a, l, r, total, -score) for k, (score, a, p, l, r) in enumerate(sorted(rows)[:25])]
    assert len(want) > 30 and set(map(tuple, phrases.mine_phrases(docs, min_count=least, top=25).collect())) == set(want)
    assert phrases.mine_phrases(docs.where("false")).isEmpty()


def test_rare_buckets_only_shorten_windows(docs, monkeypatch):
    whole = set(map(tuple, phrases.mine_phrases(docs, min_count=4).collect()))
    monkeypatch.setattr(phrases, "_frequent_buckets", lambda *_: np.full(phrases.BUCKETS // 8, 255, np.uint8))
    assert set(map(tuple, phrases.mine_phrases(docs, min_count=4).collect())) == whole


def test_phrase_counts_travel_packed(monkeypatch):
    rng = np.random.default_rng(3)
    counts = np.where(rng.random(phrases.RANGE) < 0.06, rng.integers(1, 60_000, phrases.RANGE), 0).astype(np.uint16)
    assert (phrases._unpacked(phrases._packed(counts)) == counts).all()
    assert len(phrases._packed(np.minimum(counts, 1))) < 2 * np.count_nonzero(counts)

    # Made-up windows; several of them come twice, and one is empty.
    windows = [(int(i % 3), "xy"[i % 2], f"w{i % 50} über" if i % 50 else "", int(i)) for i in range(300)]
    table = pa.table(dict(zip(("part", "lang", "words", "n"), map(list, zip(*windows)))))
    packed = pa.Table.from_batches(phrases._by_part(table))
    assert len(packed) == 6  # one row for each part and language
    want = Counter()
    for _, lang, words, n in windows:
        want[lang, words] += n
    monkeypatch.setattr(phrases, "GATHERED", 7)
    got = pa.Table.from_batches(phrases._added_up(packed.to_batches(2))).to_pylist()
    assert len(got) == len(want) and {(r["lang"], r["words"]): r["n"] for r in got} == want


def test_window_counts_take_less_than_a_byte_each():
    # Made-up windows, most of them met once, as in real texts; one part has only the empty window.
    rng = np.random.default_rng(5)
    n = np.append(rng.geometric(0.6, 5000), 1 << 40)
    words = [*(f"w{i} über" for i in range(5000)), ""]
    table = pa.table({"part": [0] * 5000 + [1], "lang": ["x"] * 5001, "words": words, "n": n})
    packed = pa.Table.from_batches(phrases._by_part(table))
    assert packed["n"].nbytes < 5000
    got = [r for k in range(2) for b in phrases._added_up(packed.slice(k, 1).to_batches()) for r in b.to_pylist()]
    assert {r["words"]: r["n"] for r in got} == dict(zip(words, n.tolist())) and len(got) == 5001


@pytest.mark.parametrize("limits", [(256, 256, 256), (256, 3, 256), (256, 256, 90)])
def test_examples_are_packed_whole_and_within_limits(docs, limits):
    definition = tokenizer_text(example_packing.TOKENIZER)
    examples = docs.withColumnRenamed("lang", "question")
    rows = example_packing.pack_examples(examples, definition, example_packing.Limits(*limits), prompt="question").collect()
    encoder = PieceEncoder(definition).tokenizer
    encode = lambda t: encoder.encode(t or "", add_special_tokens=False).ids
    want, quiet = {}, {}
    for i, text, lang in ROWS:
        want[i], quiet[i] = encode(lang) + encode(text) + [2], len(encode(lang))
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert ids == want[r["doc_id"]][r["start"]:r["start"] + r["length"]] and r["doc_tokens"] == len(want[r["doc_id"]])
        sequences[r["sequence_id"]].append((r["offset"], r["length"], max(0, r["start"] + r["length"] - max(r["start"], quiet[r["doc_id"]]))))
        pieces[r["doc_id"]].append((r["start"], r["length"]))
    for i, ids in want.items():
        copies = 2 if i == 8 else 1
        assert sum(n for _, n in pieces[i]) == copies * len(ids) and min(pieces[i])[0] == 0
    padding = 0
    for own in sequences.values():
        ends = np.cumsum([n for _, n, _ in sorted(own)])
        assert [o for o, _, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= limits[0] and len(own) <= limits[1] and sum(x for _, _, x in own) <= limits[2]
        padding += 0 if int(ends[-1]).bit_count() == 1 else 256 - ends[-1]
    assert padding == 0 or min(limits[1:]) < 256
    assert example_packing.pack_examples(docs.where("false"), definition).isEmpty()


def test_next_example_has_the_largest_dot_product():
    rng = np.random.default_rng(2)
    length = rng.integers(1, 60, 200)
    silent = rng.integers(0, 60, 200) % length
    rows, _ = example_packing.fill_sequences(length, silent, example_packing.Limits(100, 6, 40))
    waiting, full = set(range(200)), np.array([100, 6, 40])
    needs = np.stack((length, np.ones(200), length - silent), 1)
    for sequence in range(rows[-1, 0] + 1):
        room = full.astype(float)
        for _, example, at, n in rows[rows[:, 0] == sequence].tolist():
            if at == 0 and n == length[example]:
                fits = [k for k in waiting if (needs[k] <= room).all()]
                value = lambda k: (needs[k] / full) @ (room / full)
                best = max(map(value, fits))
                # Equal examples are placed together, so only the first of them must be the best.
                assert value(example) >= best - 1e-9 or (needs[example] == needs[before]).all()
            waiting.discard(example)
            room -= (n, 1, max(0, at + n - max(at, silent[example])))
            before = example
    assert not waiting
