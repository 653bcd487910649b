"""The corpus pipeline as a whole, on documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_carry_any_columns_and_the_whole_run_packs_what_is_left(spark, tmp_path):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(2000)]
    text = lambda n: " ".join(rng.choices(words, k=n)) + "."
    passage = text(60)
    rows = [(i, text(120) + (" " + passage if i in (5, 9) else ""), "en", "s", 0) for i in range(200)]
    rows += [(300 + i, text(60) + " zzinsult " + text(60), "en", "s", 0) for i in range(60)]
    rows += [(400, rows[7][1], "en", "s", 0), (401, None, None, None, None)]
    extra = ["doc_id * 2 AS n_words", "'kept' AS score", "doc_id AS fingerprint", "7 AS label", "1 AS held_out", "'c' AS component"]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").selectExpr("*", *extra)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(r[0], 1, int(300 <= r[0] < 400)) for r in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, kept, str(tmp_path))
        assert found.columns == docs.columns, name
        kept = corpus_pipeline.materialize(found)
    left = {r.doc_id: r for r in kept.collect()}
    assert all((r.n_words, r.score, r.fingerprint, r.label, r.held_out, r.component) == (2 * i, "kept", i, 7, 1, "c") for i, r in left.items())
    assert not any(300 <= i < 400 for i in left)
    assert 7 in left and 400 not in left
    assert passage in left[5].text and passage not in left[9].text

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(left)
