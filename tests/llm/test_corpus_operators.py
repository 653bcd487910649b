"""Corpus operators against brute force, round trips and held-out labels, on rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tidemark.llm import byte_pairs, components, html_extraction, license_scan, packing, quality_rules, vector_search
from tidemark.llm.quality_model import fit_quality, score_quality
from tidemark.llm.simhash import near_duplicates
from tidemark.llm.substring_dedup import remove_repeats
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.vector_search import top_k

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, score double"


def odd_rows() -> list[tuple]:
    """Null, empty and long texts, repeated rows and ids, and columns whose names clash with results."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdeé", k=rng.randint(1, 6)))
    passage = " ".join(word() for _ in range(40))
    texts = [None, "", " \n\t", "one", "one two", "  a \n b\t\tc ", "x" * 700, "\0 1\x1c2 ½ ² 日本 🎉 it's", passage, passage]
    texts += [" ".join(word() for _ in range(20)) + " " + passage[: rng.randint(20, 200)] for _ in range(20)]
    texts += [" ".join(word() for _ in range(30_000))]
    rows = [(i, t, "en", None, 1, 0.5) for i, t in enumerate(texts)]
    return [*rows, rows[8], (9, "another text with a repeated id", None, "s", None, None), (None, passage, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))


def same(got, expected):
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_encoding_matches_the_library_and_decodes_to_the_text(docs, ranks):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    expected = []
    for doc_id, text, *_ in odd_rows():
        ids = np.array(library.encode_ordinary(text or ""), "<u4").tobytes()
        digest = hashlib.sha256((text or "").encode()).hexdigest()
        expected.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), digest))
    short = docs.where("length(text) < 5000 OR text IS NULL")
    kept = [e for e, row in zip(expected, odd_rows()) if len(row[1] or "") < 5000]
    same(map(tuple, byte_pairs.digest_documents(short, ranks, table_size=20).collect()), kept)
    same(map(tuple, byte_pairs.digest_documents(docs, ranks).collect()), expected)


def test_long_words_are_folded_like_short_ones(ranks):
    library = tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(6)
    words = ["x" * 20_000, "".join(rng.choices("abtheinér", k=50_000)), "=" * 999, "日本語" * 700]
    for word in words + ["".join(rng.choices("abtheinér", k=rng.randint(1, 12))) for _ in range(500)]:
        assert byte_pairs.encode_word(word.encode(), ranks) == library.encode_ordinary(word)


def test_documents_are_encoded_in_one_pass_without_a_word_count(docs, ranks):
    started = docs.sparkSession.sparkContext.statusTracker()
    docs.sparkSession.sparkContext.setJobGroup("token digests", "planning")
    plan = byte_pairs.digest_documents(docs, ranks)._jdf.queryExecution().executedPlan().toString()
    assert not started.getJobIdsForGroup("token digests") and plan.count("MapInArrow") == 1


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {i: [float(x) for x in rng.integers(-9, 9, 12)] for i in range(300)}
    vectors[7] = vectors[8] = vectors[20]  # ties
    bad = [(400, None), (401, [1.0, None]), (402, [float("nan")] * 12), (None, [1.0] * 12)]
    table = spark.createDataFrame([*vectors.items(), *bad, (20, vectors[20])], "vec_id long, vector array<double>")
    expected = []
    for q in range(0, 300, 20):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    same(map(tuple, top_k(table, "vec_id % 20 = 0", 5).collect()), expected)
    assert top_k(table.limit(0), "vec_id % 20 = 0").count() == 0


@pytest.mark.parametrize("size", [1, 2_000, 2**26])
def test_nearest_vectors_across_blocks_with_many_copies(spark, monkeypatch, size):
    monkeypatch.setattr(vector_search, "CANDIDATES", 100)
    monkeypatch.setattr(vector_search, "QUERIES", 7)
    rng = np.random.default_rng(4)
    vectors = {i: [float(x) * size for x in rng.integers(-9, 9, 1 + i % 12)] for i in range(900)}
    vectors |= {i: vectors[11] for i in range(0, 900, 3)}
    found = top_k(spark.createDataFrame([*vectors.items()], "vec_id long, vector array<double>"), "vec_id % 50 = 0", 3)
    # Vectors are read where they are stored; the one exchange is of the best candidates, by query.
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and plan.count("Exchange ") == 1
    expected = []
    for q in range(0, 900, 50):
        scores = ((-sum(int(a) * int(b) for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        expected += [(q, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:3], 1)]
    same(map(tuple, found.collect()), expected)


def test_rule_counts(spark):
    text = "\n".join(["a b c d", "a b c d", " ", " ", "# x|"])
    row = quality_rules.apply_rules(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (10, 11, 2, 1, 8)
    assert tuple(row[1])[1:] == (0, 0, 0, 0, 0, True, False)


def test_license_signatures_and_suppression(spark):
    text = "Under the GNU General Public License, version 3. All rights reserved. MIT License"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text), (2, None)], "doc_id long, text string")).orderBy("doc_id").collect()
    assert row[0].labels == "gpl,gpl-3,mit,reserved" and (row[0].first_word, row[0].last_word) == (3, 8)
    assert tuple(row[1]) == (2, 0, 0, None, None, "", "", 0.0)


def test_license_names_are_found_by_a_keyword_they_contain(spark):
    for keyword, signatures in license_scan.build_signatures().items():
        for s in signatures:
            fixed = re.sub(rb"\(\?:[^()]*\)\??", b"", s.pattern.pattern.removeprefix(b"(?<= )(?:").removesuffix(b")(?= )"))
            assert all(keyword in b" " + choice for choice in fixed.split(b"|")), (keyword, s)
    text = "Licensed under a Creative Commons Attribution 4.0 International License"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row.labels, row.score) == ("cc-by-4.0", 1.0)


def test_components_of_a_long_chain(spark):
    order = random.Random(2).sample(range(200), 200)
    edges = spark.createDataFrame(list(zip(order, order[1:])) + [(900, 901), (5, 5)], "x long, y long")
    found = {r.node: r.component for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(200)}, 900: 900, 901: 900}


def test_near_duplicates_match_all_pairs(docs):
    def code(text: str | None) -> int:
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = [(row[0], code(row[1])) for row in odd_rows()]
    group = {c: c for _, c in codes}
    for _ in codes:
        for a in group:
            group[a] = min(group[b] for b in group if (a ^ b).bit_count() <= 2)
    least = {g: min(i for i, c in codes if i is not None and group[c] == g) for g in group.values()}
    same(map(tuple, near_duplicates(docs).collect()), [(i, f"{c:016x}", least[group[c]]) for i, c in codes])


def test_unrelated_texts_with_one_id_both_stay(spark):
    # Invented texts: two unrelated ones share an id, and one of them has copies.
    a, b = "the first text is about rivers and the sea", "nothing here has words in common with it"
    rows = [(1, a), (1, b), (1, b), (2, b), (3, a), (None, a)]
    kept = corpus_pipeline.keep_one_of_each_group(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    same(map(tuple, kept.collect()), [(1, a), (1, b), (None, a)])


def test_repeated_passages_match_brute_force(docs):
    rows = [(row[0], (row[1] or "").encode().split()) for row in odd_rows()]
    first = {}
    for doc_id, words in rows:
        for i in range(len(words) - 12) if doc_id is not None else ():
            first[tuple(words[i : i + 13])] = min(doc_id, first.get(tuple(words[i : i + 13]), doc_id))
    expected = []
    for doc_id, words in rows:
        gone = set()
        for i in range(len(words) - 12) if doc_id is not None else ():
            gone |= set(range(i, i + 13)) if first[tuple(words[i : i + 13])] < doc_id else set()
        expected.append((doc_id, len(words), len(gone), [w for i, w in enumerate(words) if i not in gone]))
    got = [(r.doc_id, r.n_words, r.n_removed, (r.text or "").encode().split()) for r in remove_repeats(docs, keep=["lang"]).collect()]
    same(got, expected)


def test_packing_places_every_token_once(docs, ranks):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    placed = packing.pack_documents(docs.where("doc_id <> 9"), ranks).collect()
    sequences, pieces = defaultdict(list), defaultdict(set)
    for p in placed:
        sequences[p.sequence_id].append((p.offset, p.length))
        pieces[p.doc_id].add((p.start, p.length, p.ids_crc32))
    for parts in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(parts)]).tolist()]
        assert [offset for offset, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024
    assert len(sequences) <= sum(p.length for p in placed) / 1024 + 3
    for doc_id, text, *_ in odd_rows():
        if doc_id not in (None, 9):
            ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
            assert sum(length for _, length, _ in pieces[doc_id]) == len(ids)
            assert all(zlib.crc32(ids[s : s + n].tobytes()) == crc for s, n, crc in pieces[doc_id])


def test_best_configuration_matches_all_configurations():
    rng = np.random.default_rng(4)
    for capacity in (1, 7, 24):
        prices = np.where(rng.random(capacity + 1) < 0.6, rng.random(capacity + 1), 0.0)
        prices[0] = 0
        best = [0.0] * (capacity + 1)
        for room in range(1, capacity + 1):
            best[room] = max([best[room - 1], *(prices[n] + best[room - n] for n in range(1, room + 1))])
        counts = packing.best_configuration(prices, capacity)
        assert counts @ np.arange(capacity + 1) <= capacity and np.isclose(counts @ prices, best[capacity])


@pytest.mark.parametrize("low, high, pieces, most", [(1, 1025, 30_000, 1.002), (300, 700, 5_000, 1.05), (600, 1025, 500, None), (1, 3, 9, None)])
def test_plans_cover_every_piece_in_few_sequences(low, high, pieces, most):
    demand = np.bincount(np.random.default_rng(6).integers(low, high, pieces), minlength=1025)
    plan = packing.plan_sequences(demand, 1024)
    assert (sum(times * counts for counts, times in plan) == demand).all()
    assert all(counts @ np.arange(1025) <= 1024 for counts, _ in plan)
    least = max(-(-int(demand @ np.arange(1025)) // 1024), int(demand[513:].sum()))
    assert sum(times for _, times in plan) <= (most or 1) * least


def test_main_text_of_unseen_layouts(spark):
    model = html_extraction.fit_elements(pages=400)
    # An invented page with the usual parts around an article.
    page = (
        '<html><head><title>T</title></head><body><div class="site-header"><a href="/">Home</a></div><div id="content">'
        "<h1>Big &amp; small</h1><p>One  two three, four five six\nseven eight nine ten eleven.<p>Second part, with more of the text."
        '</div><div class="comments"><p>I liked this very much, thanks.</p></div><script>var a="</p>";</script>'
        "<footer>All about us</footer></body></html>"
    )
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_extraction.extract_text(table, model).collect()}
    expected = "Big & small\n\nOne two three, four five six seven eight nine ten eleven.\n\nSecond part, with more of the text."
    assert texts == {1: expected, 2: "", 3: ""}


def test_scores_on_held_out_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    for column, scores in (
        ("toxic", score_toxicity(docs, fit_toxicity(docs, labels))),
        ("quality", score_quality(docs, fit_quality(docs, labels))),
    ):
        held_out = scores.join(labels, "doc_id").where("held_out")
        right = held_out.groupBy(column).agg(F.avg((F.col("predicted") == F.col(column)).cast("int")).alias("share"))
        shares = {r[column]: r.share for r in right.collect()}
        assert min(shares.values()) > 0.88, (column, shares)


def test_a_rare_insult_is_learnt(spark):
    # Invented texts: each made-up insult stands in two labelled documents, and in one without a label.
    rng = random.Random(1)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    insults = ["".join(rng.choices("rstuvwxyz", k=8)) for _ in range(200)]
    rows = [(i, " ".join(rng.choices(common, k=30)), 0) for i in range(2000)]
    rows += [(5000 + i, " ".join([*rng.choices(common, k=30), insults[i % 200]]), 1) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.where("doc_id < 5400").select("doc_id", "toxic")
    new = score_toxicity(docs, fit_toxicity(docs, labels)).where("doc_id >= 5400 OR doc_id < 2000 AND held_out")
    found = {r.toxic: r.share for r in new.selectExpr("int(doc_id >= 5400) toxic", "predicted").groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert found[1] > 0.8 and found[0] < 0.05, found


def test_an_insult_of_ordinary_words_is_learnt(spark):
    # Invented texts: two ordinary words are an insult only next to each other.
    rng = random.Random(2)
    common = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    def text(toxic: bool) -> str:
        words = rng.choices(common, k=40)
        at = rng.randrange(2, 36)
        return " ".join([*words[:at], *((common[0], common[1]) if toxic else (common[1], words[0], common[0])), *words[at:]])
    rows = [(i, text(i % 4 == 0), int(i % 4 == 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    labels = docs.select("doc_id", "toxic")
    found = {f: score_toxicity(docs, fit_toxicity(docs, labels, frequent=f)) for f in (500_000, 100)}
    shares = found[100].where("held_out").join(labels, "doc_id").groupBy("toxic").agg(F.avg("predicted").alias("share"))
    shares = {r.toxic: r.share for r in shares.collect()}
    assert shares[1] > 0.9 and shares[0] < 0.1, shares
    # The size of the table of frequent expressions changes no score.
    both = found[100].join(found[500_000].select("doc_id", F.col("score").alias("other")), "doc_id")
    assert both.where("abs(score - other) > 1e-5").count() == 0 < both.count()


@pytest.mark.parametrize("rows", [0, 40])
def test_scores_without_labels_or_documents(spark, docs, rows):
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    some = docs.limit(rows)
    for scores in (score_toxicity(some, fit_toxicity(some, labels)), score_quality(some, fit_quality(some, labels))):
        assert all(0 <= r.score <= 1 for r in scores.collect())


def test_operators_on_an_empty_table(docs, ranks):
    none = docs.limit(0)
    for result in (
        near_duplicates(none), remove_repeats(none), packing.pack_documents(none, ranks), license_scan.scan_licenses(none),
        quality_rules.apply_rules(none), byte_pairs.encode_documents(none, ranks),
    ):
        assert result.count() == 0
