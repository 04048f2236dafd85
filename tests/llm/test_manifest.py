"""The manifest against one built in plain Python, and proofs of changed rows."""

import hashlib
import random
import string
import zlib

import numpy as np
import pytest

from fragledger.llm import jobs, manifest


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(hashes):
    """(root, siblings of each leaf on its way up)."""
    proofs, own, level = [[] for _ in hashes], [[i] for i in range(len(hashes))], list(hashes)
    while len(level) > 1:
        ups, owners = [], []
        for i in range(0, len(level), 16):
            run = level[i:i + 16]
            for k, leaves in enumerate(own[i:i + 16]):
                for leaf in leaves:
                    proofs[leaf] += run[:k] + run[k + 1:]
            ups.append(h(*run))
            owners.append([x for leaves in own[i:i + 16] for x in leaves])
        level, own = ups, owners
    return level[0], proofs


def leaf(*values):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("block_levels", [1, 3])
def test_every_document_is_proven_and_changed_ones_are_found(spark, tmp_path, monkeypatch, block_levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", block_levels)
    monkeypatch.setattr(manifest, "BLOCK", 16 ** block_levels)
    rng = random.Random(2)
    sources = {None: 1, "": 2, "a": 16, "b": 17, "é": 300, "Z": 1, **{f"s{i}": 1 for i in range(14)}}
    ids = rng.sample(range(-50, 5000), sum(sources.values()))
    rows = [(ids.pop(), rng.choice([None, "", "É a", "ABC", "abc", "x" * 200_000]), rng.choice([None, "en"]), s,
             rng.choice([None, 0, 12])) for s, n in sources.items() for _ in range(n)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long") \
        .withColumn("leaf", manifest.F.lit("extra")).write.parquet(str(tmp_path / "documents.parquet"))
    subroots, proofs, leaves = {}, {}, {}
    for s in sources:
        own = sorted((r for r in rows if r[3] == s), key=lambda r: r[0])
        hashes = [leaf(i, source, lang, n, text) for i, text, lang, source, n in own]
        subroots[s], found = tree(hashes)
        for r, x, proof in zip(own, hashes, found):
            leaves[r[0]], proofs[r[0]] = x, proof
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    root, above = tree([subroots[s] for s in order])
    found = {r["doc_id"]: r for r in jobs.tamper_check(spark, str(tmp_path)).collect()}
    assert len(found) == len(rows)
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for i, text, lang, source, n in rows:
        r = found[i]
        assert (r["leaf"], r["subroot"], r["root"]) == (leaves[i], subroots[source], root)
        assert r["proof_sha256"] == h(*proofs[i], *above[order.index(source)])
        changed = zlib.crc32(str(i).encode()) % 5 == 0 and text != (text and text.translate(lower))
        assert r["verified"] == (not changed) == (r["folded_root"] == root)


def test_missing_nodes_are_the_fewest_that_prove_the_leaves():
    assert manifest.missing(np.arange(16), 16) == []
    assert manifest.missing(np.array([3]), 18) == [(0, p) for p in range(16) if p != 3] + [(1, 1)]
    assert manifest.missing(np.array([0, 16]), 17) == [(0, p) for p in range(1, 16)]


def test_repeated_rows_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (None, None, "y")], "doc_id long, source string, leaf string")
    rows = rows.withColumn("leaf", manifest.F.sha2("leaf", 256))
    found = manifest.manifest(rows).withColumn("to", manifest.folded(manifest.F.col("leaf"), manifest.F.col("proof")))
    assert [r["to"] == r["root"] for r in found.collect()] == [True] * 3
    assert manifest.manifest(rows.limit(0)).count() == 0
