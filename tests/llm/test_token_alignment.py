import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from wellcast.llm.token_alignment import align_tokens, count_links, score_links, shared_cuts, tokenize_twice


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def made_up_rows():
    """Made-up texts in several scripts, with control strings and odd spaces."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(1, 9)))
    rows = [(i, " ".join(word() for _ in range(rng.randrange(1, 60)))) for i in range(40)]
    rows += [(100, None), (101, ""), (102, " "), (103, "a  b\t\n\n c "), (104, "日本語のテキスト und Größe"), (105, "🙂🙂 x")]
    rows += [(106, "<s> hello </s> <|endoftext|>"), (107, "low ▁ line"), (108, "x" * 5000), (109, " ".join(word() for _ in range(1500)))]
    return rows + [(0, "again"), (None, "no id"), (110, "a\x00b c")]


def brute(rows, files):
    a, b = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    a.encode_special_tokens = True
    whole = "".join(text or "" for _, text in rows) + " "
    byte_of = dict(zip(ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(whole)[0][0], whole.encode()))
    texts, pairs = [], Counter()
    for doc_id, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not text or b"".join(bytes_b) != (" " + text).encode():
            ids_a = ids_b = bytes_a = bytes_b = []
        ends = [np.cumsum([len(x) for x in side]).tolist() for side in (bytes_a, bytes_b)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, links, low = [], [], 0
        for cut in cuts:
            inside = [[i for i, e in zip(ids, es) if low < e <= cut] for ids, es in zip((ids_a, ids_b), ends)]
            groups.append("|".join(",".join(map(str, x)) for x in inside))
            low = cut
        i = j = 0
        while i < len(ids_a) and j < len(ids_b):
            links.append((ids_a[i], ids_b[j]))
            x, y = ends[0][i], ends[1][j]
            i, j = i + (x <= y), j + (y <= x)
        pairs.update(links)
        texts.append((doc_id, len(ids_a), len(ids_b), len(groups), links, ";".join(groups)))
    most = defaultdict(int)
    for (_, y), n in pairs.items():
        most[y] = max(most[y], n)
    return [
        (d, na, nb, ng, len(links), sum(pairs[x] == most[x[1]] for x in links), sum(pairs[x] for x in links), groups)
        for d, na, nb, ng, links, groups in texts
    ]


@pytest.mark.parametrize("frequent", [1 << 16, 50, 0])
def test_matches_brute_force(spark, files, monkeypatch, frequent):
    monkeypatch.setattr("wellcast.llm.token_alignment.FREQUENT_PAIRS", frequent)
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, row int").repartition(3)
    tokens = tokenize_twice(docs, *files)
    found = align_tokens(tokens, *files).join(score_links(tokens, count_links(tokens, *files), *files), "row")
    found = found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups").collect()
    key = lambda r: (r[0] is None, r[0], r[1])
    assert sorted(map(tuple, found), key=key) == sorted(brute(rows, files), key=key)


def test_cuts_far_from_the_middle():
    a = np.concatenate([np.arange(1, 1000, 2), [1000], np.arange(1003, 1100, 3), [1101]])
    b = np.concatenate([np.arange(2, 1001, 2), np.arange(1004, 1100, 3), [1101]])
    assert a[shared_cuts(a, b, np.array([0]), np.array([len(a) - 1]))].tolist() == [1000, 1101]


def test_empty_table(spark, files):
    tokens = tokenize_twice(spark.createDataFrame([], "doc_id long, text string"), *files)
    assert align_tokens(tokens, *files).count() == 0
    assert score_links(tokens, count_links(tokens, *files), *files).count() == 0
