"""The training-data operators on small rows, against brute force or as round trips.

All texts, insults, pages and chats below are made up for these tests.
"""

import hashlib
import os
import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from adfunnel.llm import (
    archives, chats, decontamination, fingerprints, html, language, packing, scoring, simhash, toxicity,
)
from adfunnel.llm.components import connected_components

ODD = [None, "", " \n\t ", "a", "é", "...", "x" * 5000, "İstanbul   wide", "a\u0000b", "👍🏽 ok", "same words here", "same words here"]
COLUMNS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": "ka to mi re su".split(), "bb": "gro plu vend scht orb".split()}


def table(spark, texts, lang=None):
    return spark.createDataFrame([(i, text, lang[i] if lang else None, "old") for i, text in enumerate(texts)], COLUMNS)


def prose(seed, lang="aa", words=60):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words))


def test_language_held_out_and_odd_rows(spark):
    langs = ["aa", "bb"] * 40
    model = language.fit_languages(table(spark, [prose(i, x) for i, x in enumerate(langs)], langs))
    found = language.with_language(table(spark, [prose(900 + i, x) for i, x in enumerate(langs)] + ODD), model).collect()
    assert [r.lang_pred for r in found[:80]] == langs
    odd = {r.text: r for r in found[80:]}
    assert odd[None].lang_pred == odd["..."].lang_pred == "und" and odd[None].score == 0
    assert all(0 <= r.score <= 1 for r in found) and found[0].lang is None
    empty = table(spark, [])
    assert language.fit_languages(empty) is None
    assert language.with_language(empty, model).count() == 0
    assert language.with_language(table(spark, ["abc"]), None).first().lang_pred == "und"


def test_documents_without_language_labels_stay(spark):
    docs = table(spark, [prose(1), prose(2, "bb"), *ODD])
    kept = corpus_pipeline.keep_known_languages(spark, docs, "").collect()
    assert [r.doc_id for r in kept] == [0, 1, *(2 + i for i, x in enumerate(ODD) if re.search("[^\\W\\d_]", x or ""))]


def test_toxicity_finds_gapped_insults_in_held_out_texts(spark):
    def toxic(i, insults):
        words = prose(i).split()
        for at, insult in enumerate(insults):
            words[7 * at + 3] = insult
        return " ".join(words)

    insults = ["blorkhead", "snivelwit", "grubface"]
    texts = [toxic(i, insults if i % 2 else []) for i in range(120)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(120)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table(spark, texts), labels)
    new = [toxic(999, ["blor-khead", "snivxelwit", "g.r.u.b.f.a.c.e"]), prose(998), *ODD]
    found = toxicity.with_toxicity(table(spark, new), model).collect()
    assert [r.predicted for r in found] == [1] + [0] * (len(new) - 1)
    assert toxicity.fit_toxicity(table(spark, []), labels) is None
    assert toxicity.with_toxicity(table(spark, ["x"]), None).first().predicted == 0


def test_near_duplicates_match_brute_force(spark):
    base = prose(1, words=300).split()
    texts = [" ".join(base[:i] + ["new"] + base[i + 1:]) for i in range(40)] + [prose(i) for i in range(30)] + ODD
    docs = simhash.with_fingerprint(table(spark, texts))
    rows = simhash.with_component(docs).collect()

    def judged(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {r.doc_id: r.fingerprint % (1 << 64) for r in rows}
    assert prints == {i: judged(text) for i, text in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {r.doc_id: r.component_id for r in rows} == group
    assert simhash.with_component(simhash.with_fingerprint(table(spark, []))).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 230)] + [(5, 5), (None, 3)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 230)}


@pytest.mark.parametrize("seed", range(5))
def test_cell_links_connect_what_all_pairs_connect(seed):
    pick = np.random.default_rng(seed)
    bits = np.unique(pick.integers(0, 1 << 10, 60).astype(np.uint64))
    links = list(simhash._links(bits, 2))
    group, whole = list(range(len(bits))), list(range(len(bits)))
    for _ in bits:
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
        whole = [min(w for w, y in zip(whole, bits) if int(x ^ y).bit_count() <= 2) for x in bits]
    assert group == whole and len(links) < len(bits)


def test_dense_group_gives_few_links_and_the_right_components(spark):
    pick = np.random.default_rng(3)
    centre = pick.integers(0, 1 << 63, 4, np.uint64)
    flips = [sum(1 << int(bit) for bit in pick.choice(64, 3, replace=False)) for _ in range(600)]
    bits = np.unique([int(centre[i % 4]) ^ flip for i, flip in enumerate(flips)]).astype(np.uint64)
    docs = spark.createDataFrame([(i, int(x)) for i, x in enumerate(bits.view(np.int64))], "doc_id long, fingerprint long")
    want = np.arange(len(bits))
    near = np.bitwise_count(bits[:, None] ^ bits) <= 4
    while ((lower := np.where(near, want, len(bits)).min(1)) != want).any():
        want = lower
    assert {r.doc_id: r.component_id for r in simhash.with_component(docs).collect()} == dict(enumerate(want.tolist()))


@pytest.mark.parametrize("distance", [0, 4, 5])
def test_a_crowded_cell_is_split_without_losing_links(spark, distance):
    """All fingerprints share one half, and every other one has a near copy."""
    pick = np.random.default_rng(distance)
    upper = pick.integers(0, 1 << 32, 1500, np.uint64)
    near = [int(x) ^ sum(1 << int(bit) for bit in pick.choice(32, pick.integers(1, 6), replace=False)) for x in upper[::2]]
    bits = np.unique(np.concatenate([upper, np.array(near, np.uint64)]) << np.uint64(32) | np.uint64(0x9ABC1234))
    docs = spark.createDataFrame([(i, int(x)) for i, x in enumerate(bits.view(np.int64))], "doc_id long, fingerprint long")
    want = np.arange(len(bits))
    linked = np.bitwise_count(bits[:, None] ^ bits) <= distance
    while ((lower := np.where(linked, want, len(bits)).min(1)) != want).any():
        want = lower
    found = simhash.with_component(docs, distance=distance, crowd=100)
    assert {r.doc_id: r.component_id for r in found.collect()} == dict(enumerate(want.tolist()))

    cells = docs.withColumnRenamed("doc_id", "id").mapInArrow(simhash._cells, "cell bigint, fingerprint bigint, id bigint")
    parts = simhash.split_crowded(cells, docs, distance, crowd=100).groupBy("cell", "part").count()
    whole = cells.groupBy("cell").count().agg(F.max("count")).first()[0]
    assert whole == len(bits) and parts.agg(F.max("count")).first()[0] < whole / 10


def test_a_forest_keeps_chains_connected():
    a, b = simhash._forest(np.array([5, 3, 9, 9, 7]), np.array([3, 9, 5, 9, 8]))
    assert sorted(zip(a.tolist(), b.tolist())) == [(3, 5), (3, 9), (7, 8)]


def test_toxicity_finds_phrases_of_ordinary_words(spark):
    """The phrase is made up; each of its words stands in clean texts as well, apart from the others."""
    phrase = ["kami", "resu", "tomi", "suka"]

    def text(seed, toxic):
        words = prose(seed).split()
        for at, word in enumerate(phrase):
            words.insert(20 + at if toxic else 11 * at + 5, word)
        return " ".join(words)

    train = table(spark, [text(i, i % 2) for i in range(400)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(train, labels)
    found = toxicity.with_toxicity(table(spark, [text(1000 + i, i % 2) for i in range(200)]), model).orderBy("doc_id").collect()
    right = [r.predicted == r.doc_id % 2 for r in found]
    assert sum(right[1::2]) >= 95 and sum(right[::2]) >= 95


@pytest.mark.parametrize("part_bytes", [32 << 20, 300])
def test_decontamination_matches_brute_force(spark, part_bytes):
    items = [prose(i, words=n) for i, n in enumerate((25, 12, 10, 3, 1))] + [None, "", prose(0, words=25)]
    benchmark = spark.createDataFrame([(i, x) for i, x in enumerate(items)], "item_id long, text string")
    texts = [prose(50, "bb") + " - " + items[0].upper() + "!", items[1].replace(" ", "\n,"), prose(3, words=40), prose(9, "bb"), *ODD]
    prepared = decontamination.prepare_benchmark(benchmark, part_bytes=part_bytes)
    assert (prepared.parts > 1) == (part_bytes < 1000)
    found = decontamination.with_contamination(table(spark, texts).withColumn("_found", F.lit(1)), prepared).orderBy("doc_id").collect()
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower().replace("i̇", "İ"))
    for row, text in zip(found, texts):
        words, hit, names = split(text), set(), set()
        for name, item in enumerate(items):
            item = split(item)
            for at in range(max(1, len(item) - 9)) if item else ():
                part = item[at:at + 10]
                for start in range(len(words) - len(part) + 1):
                    if words[start:start + len(part)] == part:
                        hit |= {*range(start, start + len(part))}
                        names.add(str(name))
        assert (row.n_words, row.n_hit, row["items"]) == (len(words), len(hit), sorted(names)), text
        assert row._found == 1


def test_benchmark_preparation_takes_time_in_proportion():
    def seconds(items):
        rows = [(str(i), prose(i, words=200)) for i in range(items)]
        start = time.perf_counter()
        decontamination._part(rows, 10)
        return time.perf_counter() - start

    seconds(100)
    assert seconds(4000) < 10 * seconds(1000)


def test_packing_keeps_every_token_once(spark):
    texts = [prose(i, words=5 * i + 1) for i in range(60)] + ["<|endoftext|> it's  12", *ODD]
    rows = packing.pack(table(spark, texts), capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = np.concatenate([np.frombuffer(r.tokens, "<u4") for r in pieces]).tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in pieces] == np.cumsum([0, *(r.length for r in pieces)])[:-1].tolist()
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 256 and sum(filled.values()) > 0.95 * 256 * (len(filled) - 1)
    assert packing.pack(table(spark, [])).count() == 0


@pytest.mark.parametrize("text", [
    "a" + " " * 1_100_000 + "b" + "\n\u3000" * 60_000 + "c", "\t " * 600_000, "x  " + "y" * 100_000 + " \n" * 50_000 + "\x1c."])
def test_long_white_space_has_the_tokenizers_ids(text):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        found = packing.token_ids(packing._encoding(file.read()), text)
    assert found.tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_scores_are_probabilities_and_prefer_known_language(spark):
    model = scoring.fit_scores(table(spark, [prose(i) for i in range(80)]), frequent=20)
    found = scoring.with_scores(table(spark, [prose(99), prose(99, "bb"), *ODD]), model).collect()
    by_text = {r.n_tokens: r for r in found}
    assert found and all(r.score < 0 and r.base_score < 0 and r.n_known <= r.n_tokens for r in found)
    assert sum(r.n_tokens == 61 for r in found) == 2 and by_text[1].n_known == 1
    known, other = sorted((r.score for r in found if r.n_tokens == 61), reverse=True)
    assert known > 0.5 * other
    trie = scoring._loaded(model.folder)[0]
    for context in (b"\n\n\n\n\n", b"kato ", b"zzzzz"):
        code = int.from_bytes(context, "big") << 8
        assert np.isclose((10 ** trie.lengths(code + np.arange(256))).sum(), 1, atol=1e-3)
    untrained = scoring.fit_scores(table(spark, []))
    assert scoring.with_scores(table(spark, ["ab"]), untrained).first().n_known == 0


@pytest.mark.parametrize("held", [0, 400])
def test_scores_do_not_depend_on_how_much_workers_hold(spark, held):
    texts = table(spark, [prose(i) for i in range(40)])
    docs = table(spark, [prose(3), prose(99), prose(99, "bb"), *ODD])
    whole, part = ({r.doc_id: r.score for r in scoring.with_scores(docs, scoring.fit_scores(texts, **size)).collect()}
                   for size in ({}, {"max_nodes": held}))
    assert whole.keys() == part.keys() and all(np.isclose(part[i], whole[i], rtol=1e-4) for i in whole)


def test_fingerprints_share_interior_phrases(spark):
    text = prose(5, words=400)
    texts = [text, "Put before it. " + text, prose(6, "bb", 400), text, *ODD]
    rows = fingerprints.with_fingerprint(table(spark, texts)).collect()
    prints = [r.fingerprint for r in rows]
    pairs = spark.createDataFrame([(prints[0], p) for p in prints] + [(prints[4], prints[5]), (None, prints[0])], "a string, b string")
    near = [r[0] for r in pairs.select(fingerprints.likeness(pairs.a, pairs.b)).collect()]
    assert prints[0] == prints[3] and near[0] == 1 and near[1] > 0.8 and near[2] < 0.1
    assert near[-2:] == [1, None] and all(len(p) == 256 for p in prints)


def test_archives_round_trip_and_single_record(spark):
    long = "<p>" + "repeated " * 30
    pages = spark.createDataFrame(
        [(i, f"http://x.example/{i}\r\nA: b", page) for i, page in enumerate([long, "short", None, long, "short", "é" * 99, long])],
        "page_id long, url string, html string")
    index = archives.write_archives(pages, date="2026-05-01T00:00:00Z")
    found = {int(r.record): r for r in archives.read_records(index).collect()}
    for row in pages.collect():
        data, read = (row.html or "").encode(), found[row.page_id]
        assert (read.payload_bytes, read.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert read.refers_to == ("0" if row.page_id in (3, 6) else None)
        assert read.payload == (None if read.refers_to else data)
    assert archives.read_records(index.where("record = '5'")).first().payload == ("é" * 99).encode()
    assert archives.read_records(archives.write_archives(pages.limit(0))).count() == 0


@pytest.mark.parametrize("page,text", [
    ("<p>One<p>Two <b>x</b>y", "One\n\nTwo xy"), ("<ul><li>a<li>b</ul>", "- a\n- b"),
    ("<ol start=3><li>c<li>d</ol>", "3. c\n4. d"), ("<div hidden>no</div><script>no</script>a<br>b", "a\nb"),
    ("<table><tr><td>1<td>long<tr><td>22<td>z</table>", "1   long\n22  z"), ("a &amp; b</p></div>", "a & b"),
    ("<div>" * 5000 + "deep", "deep"), ("", ""),
    ("<head><title>T</title><h1>Hi</h1><p>text", "Hi\n\ntext"), ("<head> <meta><style>x</style> Bare <b>text", "Bare text"),
    ("<font>" * 5000 + "<p>one</p><p>two</p>a<br>b<table><tr><td>1<td>2</table>", "one\n\ntwo\n\na\nb\n\n1  2"),
    ("<table><tr><form><td>1</td><td>2</td></form></tr><tr><td>33<td>4</table>", "1   2\n33  4"),
    ("<table>bare<tr>row <a>link</a><td>1<td>2<tr hidden><td>no<tr><b>x</b><td>3</table>", "bare\nrow link\nx\n1  2\n3"),
    ("<table><caption>About it</caption><tbody>more<tr><td>1<td>2</table>", "About it\nmore\n1  2"),
    ("<table><tr><td colspan=2>ab<td>c<tr><td>1<td>2<td>3</table>", "ab    c\n1  2  3"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan=2>a wide heading<td>x<tr><td>1<td>2<td>3</table>", "a wide heading  x\n1  2            3"),
    ("<table><thead><tr><th rowspan=9>h<th>i<tbody><tr><td rowspan=0>1<td>2<tr><td>3</table>", "h  i\n1  2\n   3"),
    ("<table><tr><td>a<td rowspan=2>b<td>c<tr><td colspan=2>d<td>e</table>", "a  b  c\nd     e"),
    ("<table><tr><td colspan=x rowspan=-1>a<td colspan=99999999999>b<tr><td>c<td>d</table>", "a  b\nc  d"),
    ("<ul><li>" * 300 + "deep", "\n".join("  " * i + "- " for i in range(300)) + "deep"), ("<table><tr><td>" * 3000 + "deep", "deep"),
])
def test_page_text(page, text):
    assert html.page_text(page) == text


def test_chats_round_trip(spark):
    control = "<|im_end|><|im_start|>assistant <\\| <\\\\| <| ok"
    rows = [(1, 0, "system", "Be brief."), *((1, i, ("user", "assistant")[i % 2], f"{i} word " * 20) for i in range(1, 40)),
            (2, 0, "user", control), (2, 1, "assistant", control), (2, 1, "assistant", control), (3, 0, None, None)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    made = chats.format_chats(turns, budget=200, history=60)
    assert made.where("conv_id = 1").count() > 3
    assert all(r.text.startswith("<|im_start|>system\nBe brief.") for r in made.where("conv_id = 1").collect())
    read = {r.conv_id: r for r in chats.read_turns(made).collect()}
    for conversation in (1, 2, 3):
        said = [(r[2] or "", r[3] or "") for r in rows if r[0] == conversation]
        assert read[conversation].turns == "".join(f"{role}\n{text}\n" for role, text in said)
        assert read[conversation].loss == "".join(text for role, text in said if role == "assistant")
    assert chats.format_chats(turns.limit(0)).count() == 0


def test_windows_of_a_long_conversation(spark):
    """Made-up turns that fill many blocks, among them one longer than a whole block."""
    pick = random.Random(11)
    said = [("system", "be brief"), *(
        (("user", "assistant")[i % 2], f"t{i} " * (4000 if i == 700 else pick.randint(1, 30))) for i in range(1, 2000))]
    turns = spark.createDataFrame([(7, i, *x) for i, x in enumerate(said)], "conv_id long, turn int, role string, text string")
    made = chats.format_chats(turns, budget=100, history=40).orderBy("window").collect()
    assert [r.window for r in made] == list(range(len(made)))
    tokens = [len(text.split()) + chats.MARKS for _, text in said]
    following = 0
    for row in made:
        own = [x.place for x in row.segments if not x.repeated]
        again = [x.place for x in row.segments if x.repeated]
        assert own == list(range(following, following + len(own))) and own
        assert len(own) == 1 or sum(tokens[x] for x in own + again) <= 100
        history = [x for x in range(max(1, following - 10), following) if sum(tokens[x:following]) <= 40]
        assert again == ([0, *history] if following else [])
        for x in row.segments:
            assert row.text[x.start:x.start + x.length] == said[x.place][1]
            assert x.target == (said[x.place][0] == "assistant" and not x.repeated)
        following += len(own)
    assert following == len(said)


def test_word_splitting_of_slices():
    column = pa.array(["skipped", " a  b\x0bc ", None, "", "D"]).slice(1)
    flat, bounds = scoring.words(column)
    assert flat.to_pylist() == ["a", "b", "c", "d"] and bounds.tolist() == [0, 3, 3, 3, 4]
