import random
import re

from wellcast.llm.components import components
from wellcast.llm.near_duplicates import link_documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[p : p + 5]) for p in range(max(1, len(words) - 4))} if words else set()


def brute(rows):
    sets = {i: shingles(t) for i, t in rows}
    top = {i: i for i in sets}

    def find(i):
        while top[i] != i:
            i = top[i]
        return i

    ids = sorted(sets)
    for k, i in enumerate(ids):
        for j in ids[k + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                top[b] = a
    return sorted((i, len(sets[i]), find(i)) for i in ids)


def made_up_rows():
    rng = random.Random(3)
    word = lambda: rng.choice("abcdefghijklmnopqrst") + str(rng.randrange(60))
    text = lambda n: [word() for _ in range(n)]
    rows, line = [], text(30)
    for _ in range(25):
        base = text(rng.randrange(8, 200))
        for _ in range(rng.randrange(1, 12)):
            copy = list(base)
            for _ in range(rng.randrange(0, 1 + len(base) // 18)):
                copy[rng.randrange(len(copy))] = word()
            rows.append(copy)
    rows += [line + text(rng.randrange(0, 60)) for _ in range(80)]
    chain = text(120)
    for k in range(40):
        chain = chain[3:] + text(3)
        rows.append(list(chain))
    rng.shuffle(rows)
    out = [(i * 3, " ".join(r)) for i, r in enumerate(rows)]
    return out + [(5000, None), (5001, ""), (5002, " \t"), (5003, "One two"), (5004, "one TWO"), (5005, "É x"), (5006, "é x")]


def test_matches_brute_force(spark):
    rows = made_up_rows()
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(6))
    assert sorted(map(tuple, found.collect())) == brute(rows)


def test_repeated_rows_and_missing_ids(spark):
    rows = [(4, "a b c d e f", 1), (4, "a b c d e f", 1), (2, "a b c d e f", 2), (None, "a b c d e f", 3)]
    found = link_documents(spark.createDataFrame(rows, "doc_id long, text string, n_shingles int")).collect()
    assert sorted(map(tuple, found)) == [(2, 2, 2), (4, 2, 2), (4, 2, 2)]


def test_empty_table(spark):
    assert link_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(0, 200)] + [(900, 800), (7, 7)], "a long, b long")
    found = {r.id: r.component for r in components(links).collect()}
    assert found == {**{i: 0 for i in range(201)}, 800: 800, 900: 800}
