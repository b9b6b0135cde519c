import random
import re
from collections import Counter

from wellcast.llm.repeats import remove_repeats


def brute(rows, window):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    seen = Counter(tuple(ws[p : p + window]) for _, ws in words for p in range(len(ws) - window + 1))
    out = []
    for i, ws in words:
        gone = set()
        for p in range(len(ws) - window + 1):
            if seen[tuple(ws[p : p + window])] > 1:
                gone.update(range(p, p + window))
        out.append((i, " ".join(x for k, x in enumerate(ws) if k not in gone), len(ws), len(gone)))
    return sorted(out)


def made_up_rows():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choice("abcdefghijklmnopqrst") + str(rng.randrange(40)) for _ in range(n))
    passage, copy = text(60), text(80)
    rows = [(i, text(rng.randrange(0, 120))) for i in range(60)]
    rows += [(100 + i, f"{text(rng.randrange(40))} {passage} {text(rng.randrange(40))}") for i in range(30)]
    rows += [(200 + i, copy) for i in range(20)]
    rows += [(300, text(34) + "\n" + text(3)), (301, "x " * 50), (302, None), (303, " \t\n"), (304, "")]
    rows += [(305, "un mot \x85  " + passage[:150]), (306, passage + " " + passage), (307, text(30000))]
    return rows


def test_matches_brute_force(spark):
    rows = made_up_rows()
    for window in (35, 6):
        found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(5), window=window)
        assert sorted(map(tuple, found.collect())) == brute(rows, window)


def test_repeated_rows_extra_columns_and_missing_ids(spark):
    long = " ".join(map(str, range(50)))
    rows = [(1, long, 7), (1, long, 7), (None, long, 1), (2, "a b", 3)]
    found = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string, n_words int")).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 0), (1, 50), (1, 50), (2, 0)]


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
