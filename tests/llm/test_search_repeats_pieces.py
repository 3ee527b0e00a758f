"""Ranked search, periodic runs and pieces against brute force and the library they follow.

All texts are made up for these tests.
"""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece

from adfunnel.llm import pieces, repeats, search
from tests.llm.test_operators import ODD, prose

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def table(spark, texts):
    """Texts with ids, beside columns whose names clash with those of results."""
    return spark.createDataFrame([(i, text, "x", "y", "z", 0) for i, text in enumerate(texts)],
                                 "doc_id long, text string, runs string, collapsed string, tokens string, rank int")


def ranked(texts, queries, k):
    def terms(text):
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), x) for x in TERM.findall(text or ""))

    held = {i: c for i, text in enumerate(texts) if (c := terms(text))}
    size, total = {i: c.total() for i, c in held.items()}, sum(c.total() for c in held.values())
    texts_with, n = Counter(t for c in held.values() for t in c), len(held)
    rows = []
    for name, query in queries:
        scores = []
        for i, c in held.items():
            m = 25 + 75 * size[i] * n // total
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * texts_with[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t, times in terms(query).items()), i))
        rows += [(name, place + 1, i, -score) for place, (score, i) in enumerate(sorted(x for x in scores if x[0])[:k])]
    return sorted(rows)


@pytest.mark.parametrize("stretch,block,size", [(256, 1 << 21, 32 << 20), (2, 300, 50)])
def test_search_matches_brute_force(spark, monkeypatch, stretch, block, size):
    monkeypatch.setattr(search, "FIRST_STRETCH", stretch)
    monkeypatch.setattr(search, "BLOCK_POSTINGS", block)
    texts = [prose(i % 70, words=5 + i % 40) for i in range(200)] + ODD + ["ka KA ka"] * 15
    queries = [("a", prose(3, words=9)), ("b", "ka ka zz"), ("c", None), ("d", ""), ("e", "nowhere"), ("f", "a É ok é")]
    asked = spark.createDataFrame(queries + queries[:1], "item_id string, text string")
    found = search.search(table(spark, texts), asked, pass_bytes=size)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == ranked(texts, queries, 10)
    assert search.search(table(spark, []), asked).count() == 0
    assert search.search(table(spark, texts), asked.limit(0)).count() == 0


def runs_by_force(words):
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period) and not any(
                    s <= start and start + length <= s + size for (s, size, p) in found if period % p == 0):
                found[start, length, period] = True
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_lyndon_lengths_match_their_definition():
    pick = random.Random(2)
    for _ in range(400):
        text = [pick.randint(0, pick.choice([1, 2, 5])) for _ in range(pick.randint(1, 40))]
        want = [next((j for j in range(i + 1, len(text)) if text[j:] < text[i:]), len(text)) - i for i in range(len(text))]
        assert repeats.lyndon_lengths(np.array(text)).tolist() == want


def test_runs_match_brute_force(spark):
    pick = random.Random(4)
    texts = ODD + ["a " * 3000, "b a b a b a b a c", "x y " * 4 + "x x x x x x", " a\ta\na a a  a"]
    for _ in range(300):
        words = [pick.choice("abc") for _ in range(pick.randint(0, 30))]
        texts.append(" ".join(words[:9] + words[9:9 + pick.randint(1, 6)] * pick.randint(1, 7) + words[9:]))
    rows = repeats.with_runs(table(spark, texts)).collect()
    assert len(rows) == len(texts) and rows[0].tokens == "z"
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        want = runs_by_force(words)
        assert [tuple(run) for run in row.runs] == want
        again = {i for start, length, period in want for i in range(start + period, start + length)}
        assert row.collapsed == " ".join(word for i, word in enumerate(words) if i not in again)
    assert repeats.with_runs(table(spark, [])).count() == 0


def test_pieces_match_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    names = [library.id_to_piece(i).replace("▁", " ") for i in range(259, library.get_piece_size())]
    pick = random.Random(6)
    texts = ODD + ["▁x ▁", "  two  spaces ", "<s> <0x0A>", "中文字符" * 40, "\r\n\t x", "ab" * 4000]
    texts += ["".join(pick.choices(names, k=pick.randint(1, 20))) for _ in range(500)]
    texts += ["".join(pick.choices("anist e", k=pick.randint(1, 60))) for _ in range(500)]
    rows = pieces.decode_tokens(pieces.encode_texts(table(spark, texts))).withColumn(
        "n", pieces.token_count("tokens")).collect()
    for row in rows:
        want = library.encode(row.text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.tokens, "<u4").tolist() == want and row.n == len(want)
        assert row.decoded == library.decode(want)
    assert pieces.encode_texts(table(spark, [])).count() == 0


def test_ids_of_broken_characters(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=pieces.default_model())
    ids = [[1, 0x20 + 3, 0xE2 + 3, 0x82 + 3, 103, 0xFF + 3, 2], [0, 500, 0], [], [500, 500]]
    rows = spark.createDataFrame([(np.array(x, "<u4").tobytes(),) for x in ids] + [(None,)], "tokens binary")
    assert [r.decoded for r in pieces.decode_tokens(rows).collect()] == [*map(library.decode, ids), ""]
