import random
import re
from collections import Counter, defaultdict

import pytest

from wellcast.llm import phrases


def brute(rows, longest, least, top, inside):
    seen, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            ws = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(ws)
            for k in range(1, longest + 1):
                seen.update((lang, tuple(ws[i : i + k])) for i in range(len(ws) - k + 1))
    often = {x: n for x, n in seen.items() if len(x[1]) > 1 and n >= least}
    out = defaultdict(list)
    for (lang, ws), a in often.items():
        cuts = [(10**6 * a * a // (seen[lang, ws[:k]] * seen[lang, ws[k:]]), k) for k in range(1, len(ws))]
        score, k = min(cuts)
        parts = lambda x: [x[i:j] for i in range(len(x)) for j in range(i + 1, len(x) + 1)]
        if any(o == lang and len(x) > len(ws) and ws in parts(x) and 100 * n >= inside * a for (o, x), n in often.items()):
            continue
        out[lang].append((-score, -a, " ".join(ws).encode(), seen[lang, ws[:k]], seen[lang, ws[k:]]))
    return sorted(
        (lang, rank, p.decode(), -a, l, r, total[lang], -score)
        for lang, found in out.items()
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1)
    )


def made_up_rows():
    """Made-up texts over few words, so that many phrases repeat, with marks, capitals and odd blanks."""
    rng = random.Random(11)
    words = ["sol", "Mar", "luz", "été", "río", "pan", "x\x85y", "uno", "dos", " ", "a\x00b"]
    gap = lambda: rng.choice([" "] * 12 + ["  ", "\t", ". ", ",", "\n", " \x0b", "!?"])
    text = lambda n: "".join(rng.choice(words[: rng.randrange(3, 12)]) + gap() for _ in range(n))
    rows = [(text(rng.randrange(60)), rng.choice(["es", "en", None, "und"])) for _ in range(60)]
    rows += [("big data big data big data", "en")] * 5 + [(None, "en"), ("", "fr"), (" .\n", "fr"), (text(3000), "es")]
    return rows


@pytest.mark.parametrize("longest, share", [(3, 0.25), (2, 0.25), (5, 0.02), (4, 1.0)])
def test_matches_brute_force(spark, monkeypatch, longest, share):
    """A tiny sample leaves frequent phrases outside the proposals, so further passes must find them."""
    monkeypatch.setattr(phrases, "SAMPLE", share)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 5) for r in rows], "text string, lang string, n int").repartition(4)
    found = phrases.mine_phrases(docs, longest=longest, least=4, top=300, inside=50)
    assert sorted(map(tuple, found.collect())) == brute(rows, longest, 4, 300, 50)


def test_empty_table(spark):
    assert phrases.mine_phrases(spark.createDataFrame([], "text string, lang string")).count() == 0
