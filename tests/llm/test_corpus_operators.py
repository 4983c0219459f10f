"""The corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from strata.llm import compression_quality, line_dedup, toxicity, url_filter
from strata.llm.decontamination import contamination
from strata.llm.repetition import judge_repetition, measure
from strata.llm.sentencepiece_bpe import PieceEncoder, encode_texts, load_model, token_digests
from strata.llm.suffix_tree import grow_tree, rare_context_gains, score_documents, word_counts
from strata.llm.training_order import pack_sequences, permuted, read_training_order, write_training_order

VOCABULARY = [f"w{i}" for i in range(400)]


def words(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(VOCABULARY) for _ in range(n)]


@pytest.fixture(scope="module")
def texts(spark):
    """Made-up documents: plain ones, exact and near copies, and NULL, empty, blank and one-word texts."""
    rng = random.Random(4)
    base = [words(rng, 60) for _ in range(25)]
    rows = [" ".join(w) for w in base] + [" ".join(base[0])] * 6
    for i in range(12):
        near = base[1].copy()
        near[5 * (i % 6)] = f"changed{i}"
        rows.append(" ".join(near))
    rows += [None, "", " \n ", "alone", "ALONE", "Ünï ①\x00x"]
    return list(enumerate(rows))


def frame(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string")


def test_url_rules(spark):
    urls = [("http://a.Example.ORG/es/1?x", "a.example.org", "/es/1", "example.org/es/", "block"),
            ("http://example.org/en/12", "example.org", "/en/12", "example.org/en/1", "block"),
            ("https://org/", "org", "/", "org/", "allow"), ("https://org?q", "org", "", None, "allow"),
            ("http://x.com/de/5#t", "x.com", "/de/5", "com/de/", "block"), ("http://xcom/de/", "xcom", "/de/", None, "allow"),
            ("http://m.casino-win.net/a/b", "m.casino-win.net", "/a/b", None, "block"),
            ("http://x.net/casino/b", "x.net", "/casino/b", None, "allow"),
            (None, "", "", None, "allow"), ("", "", "", None, "allow"), ("no scheme", "", "", None, "allow")]
    rows = [(i, u[0], "kept") for i, u in enumerate(urls)]
    got = url_filter.judge_urls(spark.createDataFrame(rows, "id int, url string, host string"), "url").orderBy("id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in got] == [u[1:] for u in urls]


def test_globs_against_a_plain_matcher():
    def fits(glob, text):
        if not glob:
            return not text
        if glob.startswith("**"):
            return any(fits(glob[2:], text[i:]) for i in range(len(text) + 1))
        if glob[0] == "*":
            stop = text.find("/") if "/" in text else len(text)
            return any(fits(glob[1:], text[i:]) for i in range(stop + 1))
        return bool(text) and (glob[0] == text[0] or glob[0] == "?" and text[0] != "/") and fits(glob[1:], text[1:])

    rng = random.Random(2)
    globs = ["".join(rng.choice(["a", "b", "/", "*", "**", "?", "é"]) for _ in range(rng.randint(0, 7))) for _ in range(60)]
    urls = ["".join(rng.choice("ab/é") for _ in range(rng.randint(0, 9))) for _ in range(80)]
    found = url_filter.GlobAutomaton(globs).first_match([u.encode() for u in urls])
    assert found.tolist() == [next((i for i, g in enumerate(globs) if fits(g, u)), -1) for u in urls]


def test_encoding_equals_the_library(spark, texts):
    encoder, rng = PieceEncoder(load_model()), random.Random(5)
    odd = ["", " ", "  a  b ", "▁▁x", "a\n\nb", "<s></s>", "日本😀", "aaaaaaaaa" * 50]
    odd += ["".join(rng.choice("thein ▁\nréß019,.") for _ in range(rng.randint(1, 60))) for _ in range(2000)]
    assert [np.frombuffer(encoder.encode(t), np.int32).tolist() for t in odd] == encoder.processor.encode(odd)
    whole = encode_texts(frame(spark, texts), "text", load_model(), decode=True).collect()
    assert all(r.decoded_text == (r.text or "") and list(r.token_ids) == encoder.processor.encode(r.text or "") for r in whole if "doc_id" in r)
    empty = token_digests(frame(spark, [(1, None)]), "text", load_model()).first()
    assert (empty.n_tokens, empty.ids_sha256, empty.decoded_sha256) == (0, *[hashlib.sha256(b"").hexdigest()] * 2)


def test_repetition_figures(spark, texts):
    text = "a b c d e\nx # y\na b c d e\n\nlong0 words"
    n_words, chars, symbols, lines, repeated, line_share, shares = measure(text.encode(), [5, 6])
    assert (n_words, chars, symbols, lines, repeated) == (15, 23, 1, 1, 10)
    assert line_share == pytest.approx(5 / 23) and shares == pytest.approx([10 / 23, 0])
    rows = judge_repetition(frame(spark, [*texts, (100, "spam " * 30)]), "text").collect()
    kept = {r.doc_id: r.kept for r in rows}
    assert kept[0] and not kept[100] and not any(kept[i] for i, t in texts if len((t or "").split()) < 10)


def test_boilerplate_depends_on_the_site(spark):
    rows = [(i, "a", f"Menu\ntext {i}\n") for i in range(20)] + [(50 + i, "b", f"text {i}\nMenu" if i == 0 else f"other {i}") for i in range(20)]
    rows += [(90, "a", "Menu"), (91, "a", None), (92, None, "Menu\nx"), (93, "a", "")] + [(200 + i, "b", "copied\npage") for i in range(60)]
    pages = spark.createDataFrame(rows, "id long, site string, text string")
    got = {r.id: (r.text, r.lines_dropped) for r in line_dedup.drop_boilerplate(pages, "site", "text").collect()}
    assert got[3] == ("text 3\n", 1) and got[50] == ("text 0\nMenu", 0) and got[200] == ("copied\npage", 0)
    assert [got[i] for i in (90, 91, 92, 93)] == [("Menu", 0), (None, 0), ("Menu\nx", 0), ("", 0)] and len(got) == len(rows)


def test_long_passages_are_boilerplate_at_a_lower_share(spark):
    passage, sentence = "All of this long notice stands here again. " * 8, "See you soon."
    rows = [(i, "a", f"text {i}" + f"\n{passage}" * (i < 6) + f"\n{sentence}" * (6 <= i < 12)) for i in range(200)]
    got = line_dedup.drop_boilerplate(spark.createDataFrame(rows, "id long, site string, text string"), "site", "text").collect()
    assert {r.id: r.text for r in got} == {i: f"text {i}" + f"\n{sentence}" * (6 <= i < 12) for i in range(200)}


def test_benchmark_passages(spark):
    rng = random.Random(8)
    items = [(i, " ".join(words(rng, 30))) for i in range(4)] + [(4, "Short, phrase"), (5, ""), (6, None), (7, " ".join(["re"] * 15))]
    rows = [(i, " ".join(words(rng, 50))) for i in range(5)]
    rows += [(10, f"x {items[0][1].upper()} y {items[1][1][:60]}"), (11, "a short PHRASE here"), (12, "re " * 12), (13, None), (14, "")]
    window, expected = 10, {}
    split = {i: (t or "").lower().replace(",", "").split() for i, t in items}
    for i, t in rows:
        w, hit, found = (t or "").lower().split(), set(), set()
        for item, own in split.items():
            n = min(window, len(own))
            for at in range(len(w) - n + 1) if n else ():
                if any(w[at:at + n] == own[s:s + n] for s in range(len(own) - n + 1)):
                    hit |= set(range(at, at + n))
                    found.add(str(item))
        expected[i] = (len(w), len(hit), sorted(found))
    got = contamination(frame(spark, rows), "doc_id", "text", frame(spark, items), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == expected


def test_benchmark_items_that_share_an_id(spark):
    rng = random.Random(9)
    one, two, three = (words(rng, 30) for _ in range(3))
    items = [(1, " ".join(one)), (1, " ".join(one)), (1, " ".join(two)), (None, " ".join(three)), (None, " ".join(two))]
    rows = [(1, " ".join(one[20:])), (None, " ".join(two[18:28])), (3, " ".join(three[20:])), (3, "clean text"), (None, "clean too")]
    got = contamination(frame(spark, rows), "doc_id", "text", frame(spark, items), "doc_id", "text").collect()
    assert sorted((str(r.doc_id), r.n_words, r.n_hit, r.n_items, r["items"]) for r in got) == \
        [("1", 10, 10, 1, ["1"]), ("3", 2, 0, 0, []), ("3", 10, 10, 1, []), ("None", 2, 0, 0, []), ("None", 10, 10, 2, ["1"])]


def test_altered_benchmark_passages(spark):
    # Made-up items whose passages are deliberately altered here: words replaced, left out or put in.
    rng = random.Random(10)
    items = [(i, words(rng, n)) for i, n in enumerate((8, 12, 20, 50))]
    rows = [(100, " ".join(words(rng, 3000)))]
    for i, own in items:
        changed = [f"new{k}" if k % 5 == 2 else w for k, w in enumerate(own)]
        rows += [(i, " ".join([*words(rng, 7), *changed, *words(rng, 7)])), (10 + i, " ".join(["x", *own[:4], "more", *own[4:7], *own[8:]])),
                 (20 + i, " ".join(rng.sample(own, len(own))))]
    got = contamination(frame(spark, rows), "doc_id", "text", frame(spark, [(i, " ".join(w)) for i, w in items]), "doc_id", "text").collect()
    near = {r.doc_id: r.near_items for r in got}
    assert [near[i] for i in range(4)] == [near[10 + i] for i in range(4)] == [1] * 4
    assert near[100] == 0 and [near[20 + i] for i in range(4)] == [0] * 4 and not any(r.contaminated for r in got if r.doc_id < 10)


def test_suffix_tree_learns_what_follows(spark):
    rng, rows = random.Random(1), []
    follows = {"a": "b", "b": "c", "c": "a"}
    for i in range(200):
        text = ["a"]
        for _ in range(40):
            text.append(follows.get(text[-1], "a") if rng.random() < 0.9 else rng.choice(["a", "b", "c", f"f{rng.randint(0, 200)}"]))
        rows.append((i, i % 4 > 0, " ".join(text)))
    docs = spark.createDataFrame([*rows, (900, False, None)], "doc_id long, learn boolean, text string")
    scores = {r.doc_id: r for r in score_documents(docs).collect()}
    held = [scores[i] for i, learned, _ in rows if not learned]
    assert sum(r.score for r in held) > 0.6 * sum(r.base_score for r in held) and scores[900].n_tokens == 1
    vocabulary = word_counts(docs)
    tree = grow_tree(docs, vocabulary)
    numbers = np.arange(len(tree.number))
    unseen = 1 - (10 ** tree.base(tree.learned)).sum()
    for context in range(len(tree.levels[1].kept)):
        held_back = 10 ** tree.log_prob(1, np.array([context]), np.array([-1]))[0]
        total = (10 ** tree.log_prob(1, np.full(len(numbers), context), numbers)).sum() + held_back * unseen
        assert total == pytest.approx(1)


def test_rare_contexts_are_learned_in_corpora_of_any_size(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(vocabulary, k=n))

    passage, other = prose(60), prose(60)
    for size in (100, 1000):
        rows = [(i, True, prose(200)) for i in range(size)] + [(-1, True, passage), (-2, True, passage), (-3, False, passage), (-4, False, other)]
        docs = spark.createDataFrame(rows, "doc_id long, learn boolean, text string").withColumn("n_tokens", F.lit("clash"))
        got = {r.doc_id: r for r in score_documents(docs).collect()}
        assert len(got) == len(rows) and got[-3].n_tokens == 61
        assert got[-3].score > 0.5 * got[-3].base_score and abs(got[-4].score / got[-4].base_score - 1) < 0.15
        words = [w for _, learned, t in rows if learned for w in [*t.split(), None]]
        counts = Counter(words)
        for i, text in ((-3, passage), (-4, other)):
            want = sum(math.log10((counts[w] + 0.5) / (len(words) + 0.5 * (len(counts) + 1))) for w in [*text.split(), None])
            assert got[i].base_score == pytest.approx(want)


def test_gains_from_a_rare_context_keep_probabilities_whole():
    context, symbol = np.array([7] * 12 + [8]), np.array([1] * 8 + [2, 2, 3, 4, 1])
    learned = np.array([True] * 10 + [False, False, True])
    shorter = np.log10(np.array([0.1] * 8 + [0.2, 0.2, 0.3, 0.4, 0.1]))
    p = 10 ** (shorter + rare_context_gains(context, symbol, shorter, learned))
    assert p[0] == pytest.approx(8 / 12) and p[8] == pytest.approx(2 / 12) and p[0] + p[8] + p[10] + p[11] == pytest.approx(1)
    assert p[12] == pytest.approx(0.1)  # seen once only


def test_texts_without_a_learning_mark_are_scored(spark):
    rows = [(1, True, "a b a b"), (2, None, "a x"), (None, False, None)]
    got = {r.doc_id: r for r in score_documents(spark.createDataFrame(rows, "doc_id long, learn boolean, text string")).collect()}
    assert {i: (r.n_tokens, r.n_known, r.train_tokens) for i, r in got.items()} == {1: (5, 5, 5), 2: (3, 2, 5), None: (1, 1, 5)}


def test_classifiers_on_held_out_texts():
    rng = random.Random(6)  # the insults are made-up words
    clean = [" ".join(words(rng, 80)) for _ in range(300)]
    toxic = [" ".join([*words(rng, 40), rng.choice(["grubface", "snotling", "grubfaces"]), *words(rng, 40)]) for _ in range(300)]
    labels = np.array([0.0, 1.0] * 300)
    mixed = [t.encode() for pair in zip(clean, toxic, strict=True) for t in pair]
    model = toxicity.fit_toxicity(mixed[:400], labels[:400], np.ones(400), ["en"] * 400)
    scores = toxicity.pickle.loads(model).scores([*mixed[400:], b""])
    assert ((scores[:-1] > 0.5) == labels[400:]).mean() > 0.97 and scores[-1] < 0.5
    junk = [" ".join(w.upper() + "!!" for w in words(rng, 80)) for _ in range(300)]
    mixed = [t.encode() for pair in zip(junk, clean, strict=True) for t in pair]
    good, bad, (slope, offset) = compression_quality.pickle.loads(
        compression_quality.fit_quality(mixed[:400], labels[:400], np.ones(400), ["en"] * 400))
    difference = compression_quality.SizeDifference(good, bad)
    assert ((slope * np.array([difference(t) for t in mixed[400:]]) + offset > 0) == labels[400:]).mean() > 0.97
    for fit in (toxicity.fit_toxicity, compression_quality.fit_quality):
        assert fit([b""], np.zeros(1), np.zeros(1), [""])


def test_training_order(spark, texts, scratch):
    for size in (1, 2, 3, 17, 1000):
        assert sorted(permuted(np.arange(size), size, 9).tolist()) == list(range(size))
    encoder = PieceEncoder(load_model())
    packed = pack_sequences(frame(spark, texts), "doc_id", "text", load_model(), length=16).persist()
    write_training_order(packed, f"{scratch}/shards", shard_bytes=320)
    got = read_training_order(spark, f"{scratch}/shards").orderBy("slot").collect()
    assert [r.slot for r in got] == list(range(packed.count())) and all(r.offset == r.slot % 10 * 32 for r in got)
    assert sorted(bytes(r.tokens) for r in got) == sorted(bytes(r.tokens) for r in packed.collect())
    later = read_training_order(spark, f"{scratch}/shards", 13, 27).orderBy("slot").collect()
    assert later == got[13:27]
    stream = b"".join(bytes(r.tokens) for r in packed.orderBy("part", "place").collect())
    tokens = [t for t in np.frombuffer(stream, np.uint16).tolist() if t != encoder.processor.eos_id()]
    assert sorted(tokens) == sorted(t for _, text in texts for t in encoder.processor.encode(text or ""))
