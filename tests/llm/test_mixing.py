from collections import Counter, defaultdict

from wellcast.llm.mixing import mix_sources, write_out_mix

SCHEMA = "doc_id long, text string, source string, epoch int"


def rows():
    made = [(k, "w " * (k % 50), "abc"[k % 7 % 3], 9) for k in range(3000)]
    return made + [(None, "x y", None, 1), (5000, "x y", None, 1), (5000, "x y", None, 1), (5001, None, "a", 1), (5002, "", "d", 1)]


def water_fill(sizes, weights, share, most):
    """The targets by the rule: share out by weight, cut at the cap, share the excess anew."""
    left, targets, active = share * sum(sizes), [0.0] * len(sizes), set(range(len(sizes)))
    while active and left > 1e-9:
        total = sum(weights[k] for k in active)
        level = left / total
        over = {k for k in active if targets[k] + weights[k] * level >= most * sizes[k]}
        if not over:
            for k in active:
                targets[k] += weights[k] * level
            break
        for k in over:
            left -= most * sizes[k]
            targets[k] = most * sizes[k]
        active -= over
    return targets


def test_targets_and_budgets(spark):
    docs = spark.createDataFrame(rows(), SCHEMA)
    found = mix_sources(docs).collect()
    assert len(found) == len(rows())
    size, taken, target = Counter(), Counter(), {}
    for r in found:
        size[r.source] += r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert 0 <= r.taken <= 2 * r["size"]
    names = sorted(size, key=lambda s: (s is None, s))
    want = water_fill([size[s] for s in names], [3, 1, 2, 3, 1][: len(names)], 1.5, 2.0)
    assert all(abs(target[s] - w) < 1e-6 for s, w in zip(names, want))
    assert all(taken[s] == int(target[s] + 1e-6) for s in names)
    again = mix_sources(docs.repartition(7)).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))


def test_written_rows_hold_the_words_taken(spark):
    mixed = mix_sources(spark.createDataFrame(rows(), SCHEMA), keep_rows=True)
    words, taken = defaultdict(int), defaultdict(int)
    for r in mixed.collect():
        taken[r.row.doc_id] += r.taken
    out = write_out_mix(mixed)
    assert out.columns == ["doc_id", "text", "source", "epoch"]
    for r in out.collect():
        words[r.doc_id] += len(r.text.split())
        assert r.epoch in (0, 1)
    assert words == {k: n for k, n in taken.items() if n}


def test_empty_table(spark):
    mixed = mix_sources(spark.createDataFrame([], SCHEMA), keep_rows=True)
    assert mixed.count() == 0 and write_out_mix(mixed).count() == 0
