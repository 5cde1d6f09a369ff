"""Training-data operators against brute force, on small made-up rows with odd ones."""

import hashlib
import random
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from lakeward.llm import decontaminate, language, main_text, packing, planes, quality, repeats, sharding, simhash, toxicity
from lakeward.llm.tokens import PieceEncoder, tokenizer_text

_rng = random.Random(3)
WORDS = ["".join(_rng.choices("abcdefgéü", k=_rng.randint(2, 7))) for _ in range(300)]


def _text(n):
    return " ".join(_rng.choices(WORDS, k=n))


LONG, PASSAGE = _text(3000), _text(60)
#: Null, blank, repeated, equal, long, spliced and oddly spaced texts, invented here.
TEXTS = [None, "", " \n\t", "one", LONG, LONG, LONG[:9000] + " changed " + LONG[9000:], f"{_text(30)} {PASSAGE} {_text(9)}",
         f"{PASSAGE} {_text(50)}", "Ab  c\n\nab c  d's <|endoftext|>\r\n x\ny", "aé" * 400, *[_text(n) for n in range(1, 60)]]
ROWS = [*enumerate(TEXTS), (None, "no id"), (7, TEXTS[7])]
ITEMS = [(0, PASSAGE), (1, "one"), (2, None), (3, " ")]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", f"s{(i or 0) % 2}", 1.0, "k") for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id long, text string, line string, source string, score double, key string").repartition(5)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def _by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_repeated_strings_match_brute_force(docs, empty):
    raw = [(i, (t or "").encode()) for i, t in ROWS]
    seen = Counter(b[k:k + 200] for _, b in raw for k in range(len(b) - 199))
    for hot in (20_000, 1):
        found = _by_id(repeats.remove_repeats(docs, 200, hot))
        for i, b in raw:
            gone = np.zeros(len(b) + 1, bool)
            for k in range(len(b) - 199):
                if seen[b[k:k + 200]] > 1:
                    gone[k:k + 200] = True
            kept = bytes(x for x, g in zip(b, gone) if not g)
            runs = int((np.diff(np.concatenate(([False], gone)).astype(int)) == 1).sum())
            r = found[i]
            assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) == (
                len(b), len(b) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    assert repeats.without_repeats(empty).columns == empty.columns and repeats.without_repeats(empty).isEmpty()


def test_fingerprints_and_groups_match_brute_force(docs, empty):
    prints = {}
    for i, t in ROWS:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        own = [" ".join(w[k:k + 3]) for k in range(len(w) - 2)] or ([" ".join(w)] if w else [])
        h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in own]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))
    component = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 2 and None not in (component[a], component[b]):
                    component[a] = component[b] = min(component[a], component[b])
    found = _by_id(simhash.near_duplicates(docs))
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r["component_id"] for i, r in found.items()} == component
    kept = simhash.one_of_each_group(docs)
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == sorted(map(str, set(component.values())))
    assert simhash.near_duplicates(empty).isEmpty()


def test_vantage_point_tree_finds_all_links():
    rng = np.random.default_rng(1)
    points = rng.integers(0, 1 << 62, 3000).astype(np.uint64)
    near = points[:500] ^ (np.uint64(1) << rng.integers(0, 60, 500).astype(np.uint64)) ^ np.uint64(1 << 61)
    points = np.unique(np.concatenate((points, near)))
    label = simhash.linked_within(points, 2)
    a, b = np.nonzero(np.bitwise_count(points[:, None] ^ points[None]) <= 2)
    assert (label[a] == label[b]).all() and len(np.unique(label)) == len(points) - 500
    tree = simhash.RoutingTree(points[::10], 4, 2)
    shards = defaultdict(set)
    for shard, own in tree.route(points):
        for p in own.tolist():
            shards[p].add(shard)
    assert all(shards[int(points[i])] & shards[int(points[j])] for i, j in zip(a, b))


def test_quality_counts_and_furniture_lines(spark, docs, empty):
    assert quality.judge_quality(docs).count() == len(ROWS) and quality.judge_quality(empty).isEmpty()
    # Every page of a host carries the same made-up banner; one page has little else.
    pages = [(i, f"{_text(40)}\nShare this page now {i}\n{_text(40)}", "h") for i in range(30)]
    pages.append((99, "Share this page now 5\n" * 6 + _text(10), "h"))
    copies = [(200 + i, pages[0][1].replace("\n", " ") + "\n" + _text(0) + PASSAGE, "h") for i in range(30)]
    df = spark.createDataFrame(pages + copies, "doc_id long, text string, source string")
    found = _by_id(quality.judge_quality(df, max_docs_per_host=10))
    assert [i for i, r in found.items() if not r["kept"]] == [99]
    kept = _by_id(quality.keep_good_documents(df, max_docs_per_host=10))
    assert "Share" not in kept[3]["text"] and kept[205]["text"] == copies[5][1]


def test_furniture_is_told_by_the_number_of_different_documents(spark):
    # Made-up pages with a banner between blank lines and a footer of three lines.
    page = lambda body: f"Our shop\n\n{body}\n\nAll rights reserved\nTerms of use\nWrite to us"
    pages = [(i, page(_text(40)), "h") for i in range(15)]
    # Near copies of one long text, each with another word changed, carry the banner too.
    long = [_text(12) for _ in range(20)]
    changed = lambda i: "\n".join(x + f" changed{chr(97 + i)}" * (k == i % 20) for k, x in enumerate(long))
    copies = [(100 + i, f"Our shop\n{changed(i)}", "h") for i in range(25)]
    few = [(200 + i, f"{_text(40)}\nSeldom seen", "h") for i in range(8)] + [(300 + i, f"Seldom seen\n{changed(i)}", "h") for i in range(25)]
    short = [(400, page("Sold out"), "h")]
    df = spark.createDataFrame(pages + copies + few + short, "doc_id long, text string, source string")
    found = _by_id(quality.judge_quality(df, max_docs_per_host=10))
    assert [i for i, r in found.items() if not r["kept"]] == [400]
    kept = _by_id(quality.keep_good_documents(df, max_docs_per_host=10))
    assert all(kept[i]["text"].strip() == t.split("\n")[2] for i, t, _ in pages)
    assert all(kept[i]["text"] == t.removeprefix("Our shop\n") for i, t, _ in copies)
    assert all(kept[i]["text"] == t for i, t, _ in few)


@pytest.mark.parametrize("own_words", [15, 60])
def test_pages_that_are_nearly_all_furniture_are_rejected(spark, own_words):
    shared = "\n".join(_text(20) for _ in range(10))  # made-up navigation and notices
    pages = [(i, f"{shared}\n{_text(own_words)}", "h") for i in range(120)]
    found = _by_id(quality.judge_quality(spark.createDataFrame(pages, "doc_id long, text string, source string")))
    assert not any(r["kept"] for r in found.values())


def test_quality_reads_each_text_once(spark, tmp, monkeypatch):
    # Made-up pages with a shared banner, among them rows that come twice and rows with nulls.
    pages = [(i, f"Our shop {i}\n{_text(40)}\nOUR shop 7", "h" if i % 2 else None) for i in range(40)]
    odd = [pages[3], (None, pages[3][1], "h"), (None, None, "h"), (50, None, None), (51, "", "h"), (52, "our shop 1\nOur Shop 2", "h")]
    spark.createDataFrame(pages + odd, "doc_id long, text string, source string").write.parquet(f"{tmp}/pages")
    docs, plans = spark.read.parquet(f"{tmp}/pages"), []
    checkpoint = type(docs).checkpoint
    noted = lambda df, *args: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or checkpoint(df, *args)
    monkeypatch.setattr(type(docs), "checkpoint", noted)
    judged = quality.judge_quality(docs, max_docs_per_host=10)
    found = judged.collect()
    plans.append(judged._jdf.queryExecution().optimizedPlan().toString())
    assert sum(p.count("Relation [") for p in plans) == 1  # later steps have the signed lines, not the texts
    assert len(found) == len(pages + odd)
    assert all(r["kept"] and len(r["removed_lines"]) == 1 for r in found if r["n_words"] > 40)
    assert not any(r["kept"] for r in found if r["n_words"] <= 40) and sum(r["n_words"] == 0 for r in found) == 3


def test_quality_counts_match_brute_force(docs):
    found = _by_id(quality.judge_quality(docs))
    for i, t in ROWS:
        w, t = re.findall(r"[^\x20\x09-\x0D]+", t or ""), t or ""
        windows = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        repeated = {k + j for k in range(len(w) - 7) if windows[tuple(w[k:k + 8])] > 1 for j in range(8)}
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(repeated))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want
        assert r["base_failed"] == (len(w) < 20 or 100 * len(repeated) > 30 * len(w))


def test_contamination_matches_brute_force(spark, docs, empty):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    grams = defaultdict(set)
    for item, t in ITEMS:
        w = words(t)
        for k in range(max(len(w) - 12, min(len(w), 1))):
            grams[tuple(w[k:k + 13])].add(str(item))
    benchmark = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = _by_id(decontaminate.find_contamination(docs, benchmark))
    for i, t in ROWS:
        w, hit, items = words(t), set(), set()
        for g, own in grams.items():
            for k in range(len(w) - len(g) + 1):
                if tuple(w[k:k + len(g)]) == g:
                    hit.update(range(k, k + len(g)))
                    items |= own
        r = found[i]
        assert (r["n_words"], r["n_hit"], r["item_ids"], r["contaminated"]) == (
            len(w), len(hit), sorted(items), bool(hit) and 20 * len(hit) >= len(w))
    assert decontaminate.find_contamination(docs, benchmark.where("false")).where("contaminated").isEmpty()
    assert decontaminate.remove_contaminated(empty, benchmark).isEmpty()


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shard_by_bytes(docs, 4).collect()
    assert len(rows) == len(ROWS)
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert sharding.shard_by_bytes(empty).isEmpty()


def test_shards_hold_whole_records_in_order(docs):
    sharded = sharding.shard_by_bytes(docs, 4)
    assert sharded.columns == [*docs.columns, "shard", "slot"]
    parts = [[(r["shard"], r["slot"]) for r in part] for part in sharded.rdd.glom().collect() if part]
    assert sum(sorted(parts), []) == sorted(sum(parts, []))  # each partition is one stretch of the order
    assert Counter(map(tuple, sharded.drop("shard", "slot").collect())) == Counter(map(tuple, docs.collect()))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_by_piece_equal_ids_of_whole_texts(name):
    encoder = PieceEncoder(tokenizer_text(name))
    odd = ["a  b", "x\n\ny\n z", "it's  \n≠ 3.14,x", "　　a   b", "A\tB\x0bC \x85 d", "Ünï—ço “q” 你好 吗"]
    texts = [t or "" for t in TEXTS] + odd
    raw = [t.encode() for t in texts]
    ids, at = encoder.encode(np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw]))), 7)
    for k, t in enumerate(texts):
        assert ids[at[k]:at[k + 1]].tolist() == encoder.tokenizer.encode(t, add_special_tokens=False).ids + [7], repr(t[:50])


def test_packing_places_every_id_once(docs, empty):
    definition = tokenizer_text(packing.TOKENIZER)
    places = defaultdict(list)
    for r in packing.pack_documents(docs, definition, sequence_length=512).collect():
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 512
    encoder = PieceEncoder(definition).tokenizer
    total = sum(1 + len(encoder.encode(t or "", add_special_tokens=False).ids) for _, t in ROWS)
    assert sum(n for own in places.values() for _, n in own) == total and len(places) <= total // 512 + 2
    assert packing.pack_documents(empty, definition).isEmpty()


def test_packed_pieces_hold_the_ids_of_their_documents(docs):
    definition = tokenizer_text(packing.TOKENIZER)
    rows = packing.pack_documents(docs.where("doc_id != 7"), definition, sequence_length=512).orderBy("doc_id", "start").collect()
    found = defaultdict(bytes)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        found[r["doc_id"]] += r["ids"]
    encoder = PieceEncoder(definition).tokenizer
    assert {i: np.frombuffer(b, "<u4").tolist() for i, b in found.items()} == {
        i: encoder.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for i, t in ROWS if i not in (7, None)}


@pytest.mark.parametrize("bits", [1, 8])
def test_planes_round_trip(spark, docs, tmp, bits):
    planes.write_token_ids(docs, f"{tmp}/ids", tokenizer_text(planes.TOKENIZER), block_ids=1000, plane_bits=bits)
    rows = sorted(planes.read_token_ids(spark, f"{tmp}/ids").collect(), key=lambda r: r["start"])
    encoder = PieceEncoder(tokenizer_text(planes.TOKENIZER)).tokenizer
    assert [r["doc_id"] for r in rows] == sorted((i for i, _ in ROWS), key=lambda i: (i is not None, i))
    assert all(b["start"] == a["start"] + a["n_tokens"] for a, b in zip(rows, rows[1:]))
    texts = dict(ROWS)
    for r in rows:
        want = np.array(encoder.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids + [2], "<u4")
        assert zlib.crc32(r["ids"]) == zlib.crc32(want.tobytes())


def test_language_of_unseen_texts(spark, empty):
    kinds = {"xx": "abcde", "yy": "fghij"}
    make = lambda a: " ".join("".join(_rng.choices(a, k=5)) for _ in range(20))
    model = language.LanguageModel.fit([make(a) for a in kinds.values() for _ in range(40)], [k for k in kinds for _ in range(40)])
    rows = [(0, make("abcde")), (1, make("fghij")), (2, None), (3, "12 !?"), (4, "ж")]
    found = _by_id(language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string"), model))
    assert [found[i]["lang_pred"] for i in range(4)] == ["xx", "yy", "und", "und"] and found[4]["lang_pred"] != "und"
    assert language.identify_languages(empty, model).isEmpty()


def test_models_learn_from_different_texts(spark, monkeypatch):
    texts = ["copied"] * 3000 + [f"text {k}" for k in range(40)] + ["other"] * 5
    rows = [(k, t, "yy" if t == "other" else "xx", int(t == "other")) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    monkeypatch.setattr(language.LanguageModel, "fit", lambda texts, labels: (texts, labels))
    monkeypatch.setattr(toxicity, "train_network", lambda texts, labels: (texts, labels))
    for found, labels in (language.fit_languages(df, 30), toxicity.fit_toxicity(df, df.select("doc_id", "toxic"), 30)):
        assert len(found) == len(set(found)) == 31 and sorted(Counter(list(labels)).values()) == [1, 30]


def test_toxicity_gradients_and_held_out_accuracy(spark, docs, empty):
    insults = ["zzgrub", "qqsnark"]  # invented
    make = lambda bad: " ".join(_rng.sample(_rng.choices(WORDS, k=40) + ([_rng.choice(insults)] * 2 if bad else []), 40 + 2 * bad))
    network = toxicity.train_network([make(k % 2) for k in range(600)], np.arange(600) % 2)
    test = spark.createDataFrame([(k, make(k % 2) + " " + _text(200)) for k in range(60)], "doc_id long, text string")
    assert sum(r["predicted"] == r["doc_id"] % 2 for r in toxicity.score_toxicity(test, network).collect()) >= 54
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, network).collect())
    assert toxicity.score_toxicity(empty, network).isEmpty()


def test_main_text_leaves_page_furniture_out():
    page = """<!doctype html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar"><header><h1>Site</h1></header>
    <div class="cookie-notice"><p>We use cookies</p></div><nav><a href=/>Home</a></nav><article><header><h1>Fish &amp; chips</h1></header>
    <p>First <b>bold</b>
    part.<p>Second&nbsp;part.<div class="ad">Buy now</div><p>Last.</p></article><section id="comments"><p>Nice post, I liked it a lot</p></section>
    <aside>More</aside><form><label>Mail</label></form><footer>&copy; me</footer><script>var a = "</p>";</script></body></html>"""
    assert main_text.main_text(page) == "Fish & chips\nFirst bold part.\nSecond part.\nLast."
    assert main_text.main_text(None) == main_text.main_text("<p> </p>") == ""
    assert main_text.main_text("<div><p>" + "Plain words only. " * 20 + "</div>") == ("Plain words only. " * 20).strip()


def test_inline_elements_and_layout_names_keep_paragraphs_whole(spark):
    words = "Plain words make a sentence of the article here. " * 3
    page = f"""<div class="content-sidebar-wrap"><div class="post has-comments"><p>Hello <span class="hl">big</span> world,
    see <a class="ref share" href=x>this</a> one. {words}</p><p>{words}</p></div></div>"""
    want = f"Hello big world, see this one. {words}".strip() + "\n" + words.strip()
    assert main_text.main_text(page) == want
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (None, None, None, "x"), (2, "v", "", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string")).collect()
    assert sorted((str(r["page_id"]), r["text"]) for r in found) == [("1", want), ("1", want), ("2", ""), ("None", "")]


def test_broken_markup_takes_linear_time():
    for broken in ("<a href=\"x>word ", "<b title='", "<p "):
        began = time.process_time()
        main_text.main_text("<p>First words.</p>" + broken * 30_001)
        assert time.process_time() - began < 20


def test_toxicity_gradients_match_differences():
    rng = np.random.default_rng(4)
    network = toxicity.ToxicityNetwork(np.arange(3, dtype=np.uint64))
    inputs = rng.standard_normal((6, 5, 2 * toxicity.WIDTH)).astype(np.float32)
    mask = (np.arange(6)[:, None] < np.array([6, 1, 3, 4, 6])).astype(np.float32)
    slope = rng.standard_normal(5).astype(np.float32)
    found, into = network.gradients(network.forward(inputs, mask, keep=True)[1], slope)
    value = lambda x: float(slope.astype(float) @ network.forward(x, mask)[0].astype(float))
    for name, gradient in found.items():
        old, way = network.p[name], rng.standard_normal(gradient.shape).astype(np.float32)
        ends = []
        for step in (0.01, -0.01):
            network.p[name] = old + np.float32(step) * way
            ends.append(value(inputs))
        network.p[name] = old
        assert (ends[0] - ends[1]) / 0.02 == pytest.approx(float((gradient * way).sum()), rel=0.03, abs=0.01), name
    way = rng.standard_normal(inputs.shape).astype(np.float32)
    assert (value(inputs + 0.01 * way) - value(inputs - 0.01 * way)) / 0.02 == pytest.approx(float((into * way).sum()), rel=0.03, abs=0.01)


def test_harmless_texts_are_ranked_too(spark):
    network = toxicity.train_network([_text(30) + " zzgrub" * (k % 2) for k in range(200)], np.arange(200) % 2)
    rows = [(k, _text(40)) for k in range(50)] + [(50, None), (51, " ")]
    found = _by_id(toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), network))
    assert len({found[k]["score"] for k in range(50)}) == 50 and found[50]["score"] == found[51]["score"]
