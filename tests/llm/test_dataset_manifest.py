"""Inclusion proofs against a plain recursive tree, on records made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import defaultdict

import pytest

from tidemark.llm import dataset_manifest, jobs


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over some nodes and each one's siblings before and after it, from the bottom up."""
    paths = [[] for _ in nodes]
    holds = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        above, held = [], []
        for start in range(0, len(nodes), 3):
            run = nodes[start : start + 3]
            for at in range(len(run)):
                for i in holds[start + at]:
                    paths[i].append(("".join(run[:at]), "".join(run[at + 1 :])))
            above.append(sha(*run))
            held.append(sum(holds[start : start + 3], []))
        nodes, holds = above, held
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for doc_id, source, lang, n_chars, text in rows:
        groups[source].append((doc_id, leaf(doc_id, source, lang, n_chars, text), (source, lang, n_chars, text)))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = [tree([digest for _, digest, _ in sorted(groups[s], key=lambda r: r[:2])]) for s in names]
    root, tops = tree([subroot for subroot, _ in subtrees])
    out = []
    for name, (subroot, paths), top in zip(names, subtrees, tops):
        for (doc_id, digest, (source, lang, n_chars, text)), path in zip(sorted(groups[name], key=lambda r: r[:2]), paths):
            way = path + top
            copy = text and text.replace("\n", "") if zlib.crc32(str(doc_id).encode()) % 2 == 0 else text
            node = leaf(doc_id, source, lang, n_chars, copy)
            for before, after in way:
                node = sha(before, node, after)
            out.append((doc_id, digest, subroot, root, sha(*(b + a for b, a in way)), node, node == root))
    return sorted(out, key=repr)


def records() -> list[tuple]:
    rng = random.Random(1)
    sources = [None, "", "é", "z", "web", "Web", *(f"s{i}" for i in range(7))]
    rows = [(i, "web" if i % 3 else rng.choice(sources), rng.choice(["en", None]), i, rng.choice(["a\nb", "é", None, ""])) for i in range(120)]
    return [*rows, rows[5], (5, "web", None, None, "another text with a repeated id"), (900, "z", "en", 9, "long\n" * 50_000)]


@pytest.mark.parametrize("levels", [2, 7])
def test_every_proof_matches_a_plain_tree(spark, tmp_path, monkeypatch, levels):
    monkeypatch.setattr(dataset_manifest, "LEVELS", levels)
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(records(), schema).selectExpr("*", "1 AS size", "'x' AS digest").write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.dataset_manifest(spark, str(tmp_path))
    assert sorted(map(tuple, found.collect()), key=repr) == expected(records())


def test_an_empty_table_has_no_proofs(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert jobs.dataset_manifest(spark, str(tmp_path)).count() == 0


def test_odd_documents_match_a_plain_tree(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source", "lang", "n_chars", "text").collect()
    found = jobs.dataset_manifest(spark, folder)
    assert sorted(map(tuple, found.collect()), key=repr) == expected([tuple(r) for r in rows])
