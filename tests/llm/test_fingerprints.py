import random

from pyspark.sql import functions as F

from wellcast.llm.fingerprints import edited_sections, fingerprint, fingerprint_documents, likeness


def compare(spark, pairs):
    rows = spark.createDataFrame(pairs, "a string, b string").select(fingerprint(F.col("a")).alias("a"), fingerprint(F.col("b")).alias("b"))
    return rows.select((F.col("a") == F.col("b")).alias("same"), likeness(F.col("a"), F.col("b")).alias("near"),
                       edited_sections(F.col("a"), F.col("b")).alias("where")).collect()


def test_roots_and_branches(spark):
    parts = [f"section {k}\nwith a line of its own, number {k}" for k in range(6)]
    text = "\n\n".join(parts)
    edited = "\n\n".join(parts[:3] + ["section 3\nrewritten"] + parts[4:])
    same, changed, null, blank, other = compare(spark, [(text, text), (text, edited), (None, ""), ("a\n", "a"), ("abcdefgh", "12345678")])
    assert same.same and same.near == 1.0 and same.where == []
    assert not changed.same and 0.7 < changed.near < 1 and changed.where == [3]
    assert null.same and not blank.same and not other.same and other.near == 0.0


def test_short_texts_keep_a_likeness_to_their_edits(spark):
    assert compare(spark, [("one two three four", "one two tXXXXXXXXX")])[0].near > 0.3


def test_a_word_put_in_changes_little(spark):
    # The prose is made up of random words.
    chance = random.Random(3)
    words = ["".join(chance.choices("abcdefghilmnoprstu", k=chance.randint(2, 9))) for _ in range(400)]
    edits = [" ".join(words[:k] + ["inserted"] + words[k:]) for k in range(0, 400, 40)]
    assert all(r.near > 0.9 for r in compare(spark, [(" ".join(words), e) for e in edits]))


def test_a_shared_start_is_no_likeness(spark):
    start = "copyright notice that opens every text of this one source, 2024 "
    one, two = start + "river stone " * 3 + "cold morning over hills " * 4, start + "engine " * 5 + "market prices fell again " * 4
    assert compare(spark, [(one, two)])[0].near < 0.5


def test_equal_rows_and_other_columns(spark):
    rows = spark.createDataFrame([(1, "a b", 7), (1, "a b", 8)], "doc_id long, text string, fingerprint int")
    found = fingerprint_documents(rows).collect()
    assert len(found) == 2 and found[0] == found[1]


def test_very_long_text_of_lines(spark):
    rows = spark.range(1).select("id", F.repeat(F.lit("line\n\nword "), 200_000).alias("text"))
    found = fingerprint_documents(rows, "id").select("n_chars", F.length("fingerprint").alias("n")).first()
    assert found.n_chars == 2_200_000 and found.n > 1_000_000


def test_empty_table(spark):
    assert fingerprint_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
