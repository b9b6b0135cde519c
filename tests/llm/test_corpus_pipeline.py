import random

import corpus_pipeline


def test_stages_on_odd_rows(spark, tmp_path):
    """Made-up documents: copies, a shared passage, a leaked question, repeated rows and nulls."""
    rng = random.Random(1)
    text = lambda n: " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))
    shared, item, copy, twice = text(40), text(30), text(90), text(80)
    rows = [(k, text(120), "en", f"s{k % 3}") for k in range(20)]
    rows += [(30, copy, "en", "s0"), (31, copy + " more", "en", None), (40, f"{text(50)} {shared}", "en", "s1"), (41, f"{shared} {text(50)}", None, "s1")]
    rows += [(50, f"{text(60)} {item} {text(60)}", "en", "s2"), (60, twice, "en", "s0"), (60, twice, "en", "s0")]
    rows += [(70, None, "en", "s0"), (71, "", None, None), (72, "123 456", "en", "s0"), (None, text(70), "en", "s1")]
    schema = "doc_id long, text string, lang string, source string, n_chars int, n_words string, size string, row int"
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "kept", "kept", 5) for r in rows], schema)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs, columns = spark.read.parquet(f"{tmp_path}/documents.parquet"), docs.columns
    left = []
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
        left.append(sorted((r.doc_id for r in docs.collect()), key=lambda x: (x is None, x)))
        assert docs.columns[: len(columns)] == columns
        assert {(r.n_words, r["size"], r.row) for r in docs.collect()} == {("kept", "kept", 5)}
    clean = [*range(20), 30, 40, 41, 50, 60]
    assert left[0] == sorted([*clean, 31, 60]) + [None]
    assert left[1] == left[2] == clean + [None]
    assert left[3] == [x for x in clean if x != 50] + [None]
    assert set(left[4]) <= set(left[3]) and None in set(left[3])
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tmp_path}/2").collect()}
    assert shared not in texts[40] and len(texts[40].split()) == 50 and texts[30] == copy


def test_empty_table(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
