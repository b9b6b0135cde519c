import base64
import os
import random

import pytest
from pyspark.sql import functions as F

from wellcast.llm.language_id import document_languages, drop_unidentified, is_held_out, label_languages, train_language_model
from wellcast.llm.quality import document_quality, score_quality, train_quality_model


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_languages_of_held_out_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).join(docs, "doc_id").where("held_out AND lang IS NOT NULL")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_switching_text_gets_a_mixed_score(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = train_language_model(docs)
    one = docs.where("lang = 'en' AND n_chars > 2000").orderBy("doc_id").first().text
    two = docs.where("lang = 'de' AND n_chars > 2000").orderBy("doc_id").first().text
    rows = [(1, one[:1000]), (2, one[:1000] + " " + two[:500]), (3, None), (4, ""), (5, "12 - 34 %")]
    found = {r.doc_id: r for r in label_languages(spark.createDataFrame(rows, "doc_id int, text string"), model).collect()}
    assert found[1].lang_pred == found[2].lang_pred == "en"
    assert found[2].score < 0.85 < found[1].score
    assert all(found[k].lang_pred == "und" and found[k].score == 0 for k in (3, 4, 5))


def test_no_training_rows(spark):
    docs = spark.createDataFrame([(1, "a b", None), (2, None, "en")], "doc_id long, text string, lang string")
    assert train_language_model(docs) is None
    assert {r.lang_pred for r in label_languages(docs, None).collect()} == {"und"}
    assert drop_unidentified(docs.limit(0), None).count() == 0
    labels = spark.createDataFrame([(1, None)], "doc_id long, label int")
    assert train_quality_model(docs, labels) is None
    assert {r.score for r in score_quality(docs, None).collect()} == {0.5}


def test_texts_with_letters_stay_without_a_model(spark):
    rows = [(1, "no label on this text", None), (2, "12 - 34 %", None), (3, "", None), (4, None, None), (5, "Grüße", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in drop_unidentified(docs, train_language_model(docs)).collect()} == {1, 5}


def test_rare_short_and_unspaced_languages_are_learned(spark):
    """Made-up words: one frequent language, one in a single text, one in short texts and one without spaces."""
    rng = random.Random(3)
    text = lambda letters, n, size=5: " ".join("".join(rng.choices(letters, k=size)) for _ in range(n))
    make = {"often": lambda: text("abcde", 40), "rare": lambda: text("klmno", 40), "short": lambda: text("pqrst", 6), "joined": lambda: text("天地人山水火木", 1, 90)}
    langs = ["often"] * 3000 + ["rare"] + ["short"] * 30 + ["joined"] * 30
    schema = "doc_id long, text string, lang string"
    model = train_language_model(spark.createDataFrame([(k, make[x](), x) for k, x in enumerate(langs)], schema), sample=40)
    fresh = spark.createDataFrame([(k, make[x](), x) for k, x in enumerate(make)], schema)
    found = {r.doc_id: r.lang_pred for r in label_languages(fresh, model).collect()}
    assert found == dict(enumerate(make))


def test_only_texts_in_learned_languages_stay(spark, folder):
    """Random letters, encoded random bytes and a language without labels go; labelled documents kept from training stay."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang")
    apart = is_held_out(F.col("doc_id"), 5, 0)
    model = train_language_model(docs.where(~apart))
    clean = docs.where(apart & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    assert drop_unidentified(clean, model).count() == clean.count() > 100
    rng = random.Random(2)
    foreign = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(40)) for _ in range(50)]
    foreign += [base64.b64encode(rng.randbytes(300)).decode() for _ in range(50)]
    foreign += ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan. Heille on annettu järki ja omatunto."]
    rows = spark.createDataFrame([(k, x, None) for k, x in enumerate(foreign)], docs.schema)
    left = [r.text for r in drop_unidentified(rows, model).collect()]
    assert left == []


def test_quality_of_held_out_documents(spark, folder):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    found = document_quality(spark, folder).join(labels, "doc_id").where("held_out")
    assert found.agg(F.avg((F.col("quality") == F.col("predicted")).cast("int"))).first()[0] > 0.9


def test_quality_tells_texts_of_equal_punctuation_apart(spark):
    """Made-up prose and advertising that differ in their words only."""
    rng = random.Random(5)
    pools = {
        1: "river stone winter letter garden mother answer window morning history village question season teacher".split(),
        0: "casino bonus jackpot cheap pills winner credit viagra discount refund lottery prize coupon clicks".split(),
    }
    write = lambda label: ". ".join(" ".join(rng.choices(pools[label], k=6)).capitalize() for _ in range(5)) + "."
    rows = [(k, write(k % 2), k % 2) for k in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = train_quality_model(docs.select("doc_id", "text"), docs.where("doc_id < 80").select("doc_id", "label"))
    score = {r.doc_id: r.score for r in score_quality(docs, model).collect()}
    assert all((score[k] > 0.8) if k % 2 else (score[k] < 0.2) for k in range(80, 120))


def test_texts_without_terms_get_the_share_of_good_labels(spark):
    texts = [(k, f"a plain sentence about rivers and hills number {k}") for k in range(8)]
    docs = spark.createDataFrame([*texts, (8, ""), (9, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, int(k < 6)) for k in range(8)], "doc_id long, label int")
    score = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, labels)).collect()}
    assert score[8] == score[9] == 0.75
    taught = labels.union(spark.createDataFrame([(8, 0), (9, 0)], labels.schema))
    score = {r.doc_id: r.score for r in score_quality(docs, train_quality_model(docs, taught)).collect()}
    assert score[8] == score[9] == pytest.approx((0 + 0 + 0.6) / 3)
