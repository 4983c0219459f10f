"""Merkle manifests against a plain recursive build, over made-up rows and the stored documents."""

from __future__ import annotations

import hashlib
import zlib

import duckdb
import pytest
from pyspark.sql import functions as F

from strata.llm.merkle import build_manifest, document_proofs, folded, leaf_digest

COLUMNS = ["doc_id", "source", "lang", "n_chars", "text"]


def h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    parts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row]
    return h("".join(parts))


def climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node over ``nodes`` and each node's (left, right) siblings on the way up."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a - a % 3
            paths[i].append(("".join(nodes[run:a]), "".join(nodes[a + 1:run + 3])))
            at[i] = a // 3
        nodes = [h("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    built = {s: climb([leaf_of(r) for r in groups[s]]) for s in names}
    root, above = climb([built[s][0] for s in names])
    out = {}
    for s, over in zip(names, above, strict=True):
        for row, path in zip(groups[s], built[s][1], strict=True):
            out.setdefault(row, []).append((leaf_of(row), built[s][0], root, path + over))
    return out


def alter(row: tuple) -> tuple:
    return row if zlib.crc32(str(row[0]).encode()) % 2 or row[4] is None else (*row[:4], row[4].replace("\n", ""))


@pytest.mark.parametrize("sizes", [[1], [3, 4, 1, 81, 82, 260, 1, 27, 2]])
def test_proofs_equal_a_plain_build(spark, sizes):
    rows = [(100 * i + j if i else j, None if s == 0 else f"s{s}é"[:s + 1], "en", j % 5 or None, f"line {j}\nmore" if j % 7 else "")
            for s, n in enumerate(sizes) for i in [s * 10] for j in range(n)]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    manifest = build_manifest(df.withColumn("leaf", leaf_digest(COLUMNS)), "source", "doc_id", "leaf", COLUMNS)
    got = manifest.proofs().select("*", folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    want = expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert r.again == r.root == manifest.root
        assert (r.leaf, r.subroot, r.root, [tuple(p) for p in r.proof]) in want[tuple(r.row)]


def test_repeated_rows_null_keys_and_empty_tables(spark):
    rows = [(None, None, None, None, None)] * 3 + [(7, "a", "en", 1, "x" * 200_000)] * 5 + [(7, "a", "en", 1, "y")]
    df = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    hashed = df.withColumn("leaf", leaf_digest(COLUMNS))
    want = expected(rows)
    proofs = build_manifest(hashed, "source", "doc_id", "leaf", COLUMNS).proofs().collect()
    assert sorted((r.leaf, str([tuple(p) for p in r.proof])) for r in proofs) == \
        sorted((leaf, str(path)) for same in want.values() for leaf, _, _, path in same)
    empty = build_manifest(hashed.limit(0), "source", "doc_id", "leaf", COLUMNS)
    assert empty.root is None and empty.proofs().count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_document_proofs_detect_altered_texts(spark, request, folder):
    source_dir = request.getfixturevalue(folder)
    rows = duckdb.sql(f"SELECT {', '.join(COLUMNS)} FROM read_parquet('{source_dir}/documents.parquet')").fetchall()
    want = {row[0]: (*same[0][:3], h("".join(a + b for a, b in same[0][3])), alter(row) == row)
            for row, same in expected(rows).items()}
    got = {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in document_proofs(spark, source_dir).collect()}
    assert got == want
    assert {v[-1] for v in got.values()} == {True, False}
