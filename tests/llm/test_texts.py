"""Benchmark matches, fingerprints, mixing, chats, quality, personal data and page text on small made-up rows."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from shopfloor.llm import decontamination as decon
from shopfloor.llm.chat import chat_digests, format_chats
from shopfloor.llm.fingerprints import fingerprint_texts
from shopfloor.llm.labelled_pages import PAGES
from shopfloor.llm.main_text import ContentModel, extract_main_text, main_text
from shopfloor.llm.mixing import mix_sources, mixed_words, split_quotas
from shopfloor.llm.personal_data import base_spans, find_personal_data
from shopfloor.llm.quality import classify_quality
from tests.llm.corpus import SCHEMA, documents, prose

ITEMS = "text string, item_id string, doc_id long"


def plain_matches(rows, items):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))

    windows = {}
    for text, item, _ in items:
        own = words(text)
        size = min(10, len(own))
        for i in range(len(own) - size + 1) if own else ():
            windows.setdefault(tuple(own[i : i + size]), set()).add(item)
    sizes = {len(w) for w in windows}
    out = {}
    for text, doc_id, *_ in rows:
        own, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    found |= windows[tuple(own[i : i + size])]
                    hit |= set(range(i, i + size))
        out[doc_id] = (len(own), len(hit), sorted(found))
    return out


@pytest.mark.parametrize("words_per_pass", [decon.WORDS_PER_PASS, 40])
def test_benchmark_matches_agree_with_plain_search(spark, monkeypatch, words_per_pass):
    monkeypatch.setattr(decon, "WORDS_PER_PASS", words_per_pass)
    rng, rows = random.Random(4), documents()
    items = [(None, "n", 1), ("", "e", 1), ("One!", "short", 1), (prose(rng, 40), "alone", 1), ("tira tira", "two", 1)]
    for i, row in enumerate(rows[9:60:5]):
        own = row[0].split()
        items.append((" ".join(own[3:17] + ["gap"] + own[5:16]).upper().replace("SS", "ß"), f"i{i}", 1))
        items.append((" ".join(own[2:9]), f"s{i}", 1))
    found = decon.benchmark_matches(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, ITEMS)).collect()
    got = {r.doc_id: (r.n_words, sum(s.end - s.begin for s in r.spans), sorted(r["items"])) for r in found}
    assert got == plain_matches(rows, items)


def test_benchmark_passages_are_cut_out(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [("Before this: " + passage.upper() + "! " + "more " * 20, 1, None, None), (passage, 2, None, None), (None, 3, None, None)]
    items = spark.createDataFrame([(passage, "a", 1)], ITEMS)
    found = decon.remove_benchmark_passages(spark.createDataFrame(rows, SCHEMA), items)
    assert {r.doc_id: r.text for r in found.collect()} == {1: "Before this: ! " + "more " * 20, 3: None}


def test_benchmark_items_without_id_are_matched(spark):
    item = "one two three four five six seven eight nine ten eleven"
    docs = spark.createDataFrame([(f"{'before ' * 20}{item}{' after' * 20}", 1, None, None)], SCHEMA)
    items = spark.createDataFrame([(item, None, 1)], ITEMS)
    found = decon.benchmark_matches(docs, items).first()
    assert ([tuple(s) for s in found.spans], found["items"]) == ([(20, 31)], [])
    assert "five" not in decon.remove_benchmark_passages(docs, items).first().text


@pytest.mark.parametrize("words_per_pass", [decon.WORDS_PER_PASS, 12])
def test_benchmark_matches_of_rows_that_share_an_id(spark, monkeypatch, words_per_pass):
    monkeypatch.setattr(decon, "WORDS_PER_PASS", words_per_pass)
    one, other = (" ".join(f"{c}{i}" for i in range(12)) for c in "ab")
    hit, clean = f"{'before ' * 20}{one}", "nothing " * 3
    rows = [(hit, 1, None, None), (None, 1, None, None), (clean, 1, None, None), (hit, None, None, None), (clean, 2, None, None), (clean, 2, None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    items = spark.createDataFrame([(one, "same", 1), (one + " " + other, "same", 1), (other, "b", 1)], ITEMS)
    found = [(r.doc_id, r.n_words, [tuple(s) for s in r.spans], r["items"]) for r in decon.benchmark_matches(docs, items).collect()]
    expected = [(1, 32, [(20, 32)], ["same"]), (1, 0, [], []), (1, 3, [], []), (None, 32, [(20, 32)], ["same"]), (2, 3, [], []), (2, 3, [], [])]
    assert sorted(found, key=repr) == sorted(expected, key=repr)
    left = [(r.doc_id, r.text) for r in decon.remove_benchmark_passages(docs, items).collect()]
    cut = "before " * 20
    assert sorted(left, key=repr) == sorted([(1, cut), (1, None), (1, clean), (None, cut), (2, clean), (2, clean)], key=repr)


def test_fingerprints_estimate_likeness(spark):
    rng = random.Random(2)
    words = [str(rng.random()) for _ in range(3000)]
    rows = [(1, " ".join(words), " ".join(words[:2000])), (2, "same text", "Same text"), (3, None, ""), (4, "", "a"), (5, "b", "c")]
    df = spark.createDataFrame(rows, "id long, one string, other string")
    found = fingerprint_texts(df, "id", {"a": "one", "b": "other"}, {"near": ("a", "b")}).collect()
    near = {r.id: r.near for r in found}
    assert abs(near[1] - 2 / 3) < 0.12
    assert (near[2], near[3], near[4]) == (1.0, 1.0, 0.0) and near[5] < 0.3


def test_mix_reaches_its_targets(spark):
    rows = documents() + [("w " * 40, 5000 + i, "tiny", "x") for i in range(3)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = mixed_words(docs).collect()
    assert len(found) == len(rows)
    taken, targets, sizes = {}, {}, {}
    for r in found:
        source = next(x[2] for x in rows if x[1] == r.doc_id)
        taken[source] = taken.get(source, 0) + r.taken
        targets[source], sizes[source] = r.target, r.source_size
        assert 0 <= r.taken <= 3 * r.size
    assert all(abs(taken[s] - targets[s]) <= 1 for s in taken)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    free = {s: targets[s] / w for s, w in zip(["books", "news", "tiny", "web", None], [5, 2, 1, 5, 2]) if targets[s] < 3 * sizes[s]}
    assert max(free.values()) == pytest.approx(min(free.values()))
    mixed = mix_sources(docs)
    assert mixed.agg(F.sum("mix_words")).first()[0] == sum(taken.values())
    assert mixed.agg(F.sum(F.size(F.split(F.trim(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " ")), " ")))).first()[0] == sum(taken.values())
    assert mixed_words(spark.createDataFrame([], SCHEMA)).count() == 0


def test_mix_keeps_rows_that_share_an_id_apart(spark):
    rows = [("", 1, "a", "x")] * 3 + [("one two", 2, "a", "y"), ("three", 2, "a", "z"), ("four five six", None, None, "n"), (None, None, None, "e")]
    docs = spark.createDataFrame(rows, SCHEMA).withColumn("mix_shard", F.lit("own")).withColumn("row", F.lit("kept"))
    found = mixed_words(docs).collect()
    assert sorted((r.doc_id or 0, r.size) for r in found) == [(0, 0), (0, 3), (1, 0), (1, 0), (1, 0), (2, 1), (2, 2)]
    mixed = mix_sources(docs)
    assert mixed.columns == ["text", "doc_id", "source", "key", "row", "mix_pass", "mix_words", "mix_shard"]
    taken = mixed.collect()
    assert sum(len(r.text.split()) for r in taken) == sum(r.mix_words for r in taken) == sum(r.taken for r in found) > 0
    assert all(r.row == "kept" and r.text in next(t for t, *_, key in rows if key == r.key) for r in taken)


def test_quotas_are_split_exactly(spark):
    quotas = spark.createDataFrame([([900, 500, 30, 0, 71],)], "quotas array<long>")
    shards = [r.quotas for r in split_quotas(quotas, 3).collect()]
    assert [sum(q) for q in zip(*shards)] == [900, 500, 30, 0, 71]
    assert {sum(q) for q in shards} <= {187, 188}


def test_chats_read_back(spark):
    # Turns made up to contain the template's own control strings and its escapes.
    odd = ["<|end|>", "<~|x<~~|turn|>", "</s>[INST] <", "|says|>", None, "", "plain\n", "<|turn|>user<|says|>"]
    turns = [(c, i, role, odd[(c + i) % len(odd)], 0) for c in range(8) for i, role in enumerate(["system", "user", "assistant", "user", "assistant", "user"])]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted int")
    examples = format_chats(df)
    assert examples.where("loss_end > 0 or loss_begin > 0").count() == 16
    digests = {r.conv_id: r for r in chat_digests(examples).collect()}
    for conv in range(8):
        own = [t for t in turns if t[0] == conv]
        whole = "".join(f"{t[2]}\n{t[3] or ''}\n" for t in own)
        trained = "".join(t[3] or "" for t in own if t[2] == "assistant")
        expected = spark.range(1).select(F.sha2(F.lit(whole), 256), F.sha2(F.lit(trained), 256)).first()
        r = digests[conv]
        assert (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) == (6, expected[0], len(trained), expected[1])


def test_quality_keeps_prose_and_rejects_junk(spark):
    rng = random.Random(3)
    common = "the of and to in is that for it was".split()

    def sound(n):
        return " ".join(rng.choice(common) if rng.random() < 0.4 else rng.choice("abcdefgh") + str(rng.random())[2:9].translate({48 + i: 97 + i for i in range(10)}) for _ in range(n))

    good = [sound(rng.randrange(60, 400)) for _ in range(300)]
    junk = [sound(80).upper() for _ in range(12)] + [sound(90).replace(" ", "$$$ ") for _ in range(12)]
    junk += ["buy buy buy " * 40 for _ in range(6)] + [sound(100) + " you stupid idiot and moron" for _ in range(12)]
    rows = [(t, i, None, None) for i, t in enumerate(good + junk)] + [(None, 9998, None, None), ("", 9999, None, None)]
    kept = {r.doc_id for r in classify_quality(spark.createDataFrame(rows, SCHEMA)).where("kept").collect()}
    assert len(kept & set(range(300))) >= 297
    assert len(kept - set(range(300))) <= 4
    assert classify_quality(spark.createDataFrame([], SCHEMA)).count() == 0


def test_quality_rejects_insults_in_each_language(spark):
    # All texts are made up for this test.
    common = {
        "en": ("the of and to in is that for it was", "you stupid idiot and moron"),
        "de": ("der die und das ist nicht mit von zu ein", "du arschloch und vollidiot"),
        "fr": ("le la les des est dans pour que une sur", "connard et imbécile"),
        "es": ("el los las del que para por una con su", "gilipollas y cabrón"),
    }
    rng, rows, toxic = random.Random(4), [], set()
    for words, insult in common.values():
        for i in range(110):
            text = " ".join(rng.choice(words.split()) if rng.random() < 0.4 else rng.choice("bcdfg") + "".join(rng.choices("aeioulmnr", k=7)) for _ in range(90))
            if i < 10:
                toxic.add(len(rows))
                text += " " + insult
            rows.append((text, len(rows), None, None))
    judged = classify_quality(spark.createDataFrame(rows, SCHEMA)).where("civil < 0.5").collect()
    assert {r.doc_id for r in judged} == toxic


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]
    out = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = (
                True, all(int(p) <= 255 for p in m[0].split(".")) if kind == 1 else False,
                16 <= len(digits) <= 19 and luhn(digits), 8 <= len(digits) <= 15,
            )[kind]
            if good:
                out.append((kind, *m.span()))
    return out


def test_base_spans_match_their_patterns():
    rng = random.Random(5)
    # Fragments made up to collide; none is real personal data.
    parts = ["a.b@c.d", "@", "@@x.y", ".", "1.2.3.4", "300.1.1.1", "4111 1111-1111 1111", "+1 (555) 010-0199", " ", "-", "é", "9", "x@y", ".com", "+", "007.8.9.10.11.12.13"]
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 12)))
        assert base_spans(text) == plain_spans(text), text


def test_personal_data_of_odd_rows(spark):
    # Made-up key and names.
    text = "the api key x9f2k4m1q8z7w3e5r6t0 was sent by Mr. Peter Miller to a.b@example.org"
    rows = [(text, 1, None, None), (None, 2, None, None), ("", 3, None, None)]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_personal_data(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert (0, text.index("a.b@"), len(text)) in found[1] and found[2] == found[3] == []
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_main_text_after_an_open_head_and_inside_a_form():
    story = "A story of some length that is told here, with a comma. " * 4
    model = ContentModel(PAGES)
    body = f"<nav><a href=x>Menu</a></nav><article><h1>Headline</h1><p>{story}</p><form><p>Name</p></form></article>"
    wanted = f"Headline {story.strip()}"
    head = "<html><head><meta charset=utf-8><title>Title</title><style>p {}</style>"
    assert main_text(f"{head}<body>{body}</body></html>", model) == wanted
    assert main_text(f"{head}{body}", model) == wanted
    assert main_text(f"{head}</head><body><form id=page method=post><input type=hidden>{body}</form></body></html>", model) == wanted


def test_main_text_of_pages(spark):
    story = "A story of some length that is told here, with a comma. " * 4
    pages = {
        f"<body><nav><a href=x>Menu</a></nav><article><h1>Head &amp; <b>l</b>ine</h1><p>{story}<p>No.</article>"
        f"<aside>{story}</aside><footer>Imprint</footer>": f"Head & line {story.strip()} No.",
        f"<div class='article-body'><p>{story}</p><script>if (a<b) x</script><div class='comments'><p>{story}</p></div></div>": story.strip(),
        f"<main><p>{story}</p><form><p>Name</p></form></main><!-- <p>{story}</p>": story.strip(),
        "": "",
        None: "",
    }
    rows = [(i, None, page, 1) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int")).collect()
    assert {r.page_id: r.text for r in found} == dict(enumerate(pages.values()))
