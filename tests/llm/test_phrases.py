"""Phrase counts and collocations against plain counting."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from strata.llm.phrases import collocations, count_phrases, document_collocations, phrases_of

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def plain_counts(rows, longest=4):
    counts = defaultdict(Counter)
    for language, text in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(UPPER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            found = counts[language if language is not None else "und"]
            found[()] += len(words)
            for n in range(1, longest + 1):
                found.update(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return counts


def plain_collocations(rows, min_count, top):
    out = []
    for language, f in plain_counts(rows).items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        covered = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1)
                   if p[i:j] != p and 100 * a >= 80 * f[p[i:j]]}
        scored = []
        for p, a in frequent.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(language, i, p.decode(), -a, left, right, f[()], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def test_index_lists_every_phrase_of_a_sequence():
    rng = np.random.default_rng(3)
    for size, words, longest in [(0, 3, 4), (1, 1, 4), (300, 3, 4), (2000, 40, 5), (50, 1, 6)]:
        ids = np.concatenate([[0], rng.integers(0, words + 1, size), [0]])
        want = Counter(tuple(ids[i:i + n].tolist()) for n in range(2, longest + 1) for i in range(len(ids) - n + 1)
                       if ids[i:i + n].all())
        got = {tuple(p): c for found, counts in phrases_of(ids, longest) for p, c in zip(found.tolist(), counts.tolist(), strict=True)}
        assert got == want


@pytest.mark.parametrize("cells", [1 << 20, 16])
def test_counts_and_extensions_equal_plain_counting(spark, cells):
    rng = random.Random(1)
    # Made up: few words, so that many phrases repeat, with odd spaces, signs and letters between them.
    words = ["a", "B", "ça", "ÉT", "x\x00", "漢字", "d-e", "the", "the", "THE", " ", ".", ", ", "!\n", "\t", " ", "\r"]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, k=rng.randrange(60)))) for _ in range(300)]
    rows += [("en", None), ("en", ""), (None, "the the " * 30_000), rows[0], rows[0]]
    df = spark.createDataFrame(rows, "lang string, text string").repartition(3)
    got = {(r.language, r.phrase): r[2:] for r in
           count_phrases(df, "text", "lang", min_count=5, shard_bytes=4000, word_cells=cells, pair_cells=cells).collect()}
    want = {}
    for language, f in plain_counts(rows).items():
        kept = {p: n for p, n in f.items() if n >= 5 and p}
        for p, n in kept.items():
            left, right = (max((m for q, m in kept.items() if len(q) == len(p) + 1 and part(q) == p), default=0)
                           for part in (lambda q: q[1:], lambda q: q[:-1]))
            want[language, " ".join(p)] = (len(p), n, left, right)
        want[language, None] = (0, f[()], 0, 0)
    assert got == want


def test_an_empty_table_has_no_phrases(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    phrases = count_phrases(empty, "text", "lang")
    assert phrases.count() == 0 and collocations(phrases).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_document_collocations_equal_plain_counting(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    rows = [(r.lang, r.text) for r in spark.read.parquet(f"{source_dir}/documents.parquet").collect()]
    got = sorted(tuple(r) for r in document_collocations(spark, source_dir, top=200).collect())
    assert got == plain_collocations(rows, 30, 200)
