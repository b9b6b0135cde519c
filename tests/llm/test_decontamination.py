from wellcast.llm.decontamination import find_benchmark_items

ITEMS = [
    (1, "Anna buys 12 apples for 3 dollars each and gives 12 of them to Peter, how many are left?"),
    (2, "The quick brown fox jumps over the lazy dog near the river bank every single morning."),
    (3, "too short"), (4, None), (5, "3 5 8 13 21 34 55 89 144 233"), (6, "Which gas do green plants take up?"),
]


def found(spark, texts, schema="doc_id long, text string"):
    rows = find_benchmark_items(spark.createDataFrame(texts, schema), spark.createDataFrame(ITEMS, "item_id long, text string"))
    return {(r.doc_id, r.item_id): r.changed_slots for r in rows.collect()}


def test_finds_copies_and_questions_with_other_values(spark):
    filler = "nothing to see in this sentence about weather and roads . " * 40
    hits = found(spark, [
        (10, filler + ITEMS[0][1] + " " + filler),
        (11, "So: Maria buys 40 apples for 7 dollars each and gives 40 of them to Tom, how many are left?"),
        (12, "So: Maria buys 40 apples for 7 dollars each and gives 41 of them to Tom, how many are left?"),
        (13, "which GAS do green plants take up"), (14, "3 5 8 13 21 34 55 89 144 233"), (15, "4 6 9 14 22 35 56 90 145 234"),
        (16, filler), (17, None), (18, ""), (19, "too short"),
    ])
    assert hits == {(10, 1): 0, (11, 1): 4, (13, 6): 0, (14, 5): 0}


def test_repeated_rows_and_extra_columns(spark):
    rows = [(None, ITEMS[1][1], 1), (7, ITEMS[1][1], 1), (7, ITEMS[1][1], 1)]
    assert found(spark, rows, "doc_id long, text string, item_id int") == {(None, 2): 0, (7, 2): 0}


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert find_benchmark_items(none, items).count() == 0
    assert find_benchmark_items(spark.createDataFrame([(1, ITEMS[1][1])], "doc_id long, text string"), items.limit(0)).count() == 0


def test_finds_items_with_a_word_put_in_anywhere(spark):
    numbers = "Anna buys 12 apples for 3 dollars each and gives 4 of them to Peter, how many are left?"
    plain = " ".join(f"{a}{b}" for a in ("ka", "lo", "mi", "nu", "pe", "ra") for b in ("do", "fe", "gi", "ho", "ju", "ky"))
    items = spark.createDataFrame([(1, plain), (2, numbers), (3, plain[:90])], "item_id long, text string")
    for k, text in ((1, plain), (2, numbers), (3, plain[:90])):
        words = text.split()
        changed = [(n, " ".join([*words[:n], "extra", *words[n:]])) for n in range(len(words) + 1)]
        changed.append((99, text.replace("Peter,", "Mary Ann,")))
        hits = find_benchmark_items(spark.createDataFrame(changed, "doc_id long, text string"), items)
        assert {r.doc_id for r in hits.where(f"item_id = {k}").collect()} == {n for n, _ in changed}


def test_finds_short_sentences_about_somebody_else(spark):
    items = [(1, "Tom has 5 apples. Tom eats 2 apples. How many apples does Tom have left?"), (2, "Eva had 9 old coins. She lost 4 coins. Then Ben gave back 2 coins. What is left now?")]
    docs = [(1, "Ann has 7 apples. Ann eats 3 apples. How many apples does Ann have left?"), (2, "Ida had 8 old coins. She lost 3 coins. Then Max gave back 1 coins. What is left now?")]
    hits = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id, r.coverage) for r in hits.collect()} == {(1, 1, 1.0), (2, 2, 1.0)}


def test_compares_values_only_where_the_item_goes_on(spark):
    ask = "a farmer sells 5 sheep and 3 goats at the market, how many animals has he sold by noon?"
    long = "on the first day 12 men dig a deep well behind the old barn while the women carry stones to the road, and later 12 of them go home"
    items = spark.createDataFrame([(1, ask), (2, long)], "item_id long, text string")
    docs = [
        (1, ask.replace("5", "4").replace("3", "4")), (2, long.replace("12 of them go home", "14 of the boys sing songs")),
        (3, long.replace("12 of them go home", "14 people sing songs").replace("12", "20")),
    ]
    hits = find_benchmark_items(spark.createDataFrame(docs, "doc_id long, text string"), items)
    assert {(r.doc_id, r.item_id) for r in hits.collect()} == {(1, 1), (2, 2), (3, 2)}
