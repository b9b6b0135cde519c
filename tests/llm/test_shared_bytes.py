import random

import pytest

from wellcast.llm.shared_bytes import remove_shared_bytes


def brute(rows, length):
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - length + 1) if i is not None else ():
            first[data[p : p + length]] = min(i, first.get(data[p : p + length], i))
    out = []
    for i, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1) if i is not None else ():
            if first[data[p : p + length]] < i:
                gone[p : p + length] = b"\1" * length
        spans = sum(g and not (p and gone[p - 1]) for p, g in enumerate(gone))
        out.append((i, bytes(x for x, g in zip(data, gone) if not g), len(data), sum(gone), spans))
    return out


def made_up_rows():
    """Made-up texts with copies, edited copies, shared passages, long runs and characters of several bytes."""
    rng = random.Random(9)
    text = lambda n: "".join(rng.choice(["an", "th ", "io", "né", "語", "st", ". ", "o"]) for _ in range(n))
    passage, copy = text(60), text(200)
    rows = [(i, text(rng.randrange(0, 120))) for i in range(80)]
    rows += [(100 + i, text(rng.randrange(30)) + passage[rng.randrange(20) : rng.randrange(40, 60)] + text(rng.randrange(30))) for i in range(60)]
    rows += [(200 + i, copy) for i in range(10)]
    rows += [(300 + i, copy[: 40 * i] + "#" + copy[40 * i + i % 2 :]) for i in range(10)]
    rows += [(400, " " * 3000), (401, "x" + " " * 700 + "y"), (402, "ab" * 900), (403, "b" + "ab" * 99), (404, copy + copy)]
    return rows + [(500, None), (501, ""), (502, copy[:49]), (503, text(9000)), (-5, passage), (504, passage + passage)]


@pytest.mark.parametrize("length", [50, 18, 31])
def test_matches_brute_force(spark, length):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string").repartition(6)
    found = sorted((r.doc_id, bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_shared_bytes(docs, length=length).collect())
    assert found == sorted(brute(rows, length))


def test_repeated_rows_and_missing_ids(spark):
    long = "abcdefghij " * 9
    rows = [(2, long), (2, long), (None, long), (3, long + "!"), (9, "short")]
    found = remove_shared_bytes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, bytes(r.kept).decode()) for r in found) == [
        (0, 0, long), (2, 0, long), (2, 0, long), (3, 99, "!"), (9, 0, "short"),
    ]


def test_empty_table(spark):
    assert remove_shared_bytes(spark.createDataFrame([], "doc_id long, text string")).count() == 0
