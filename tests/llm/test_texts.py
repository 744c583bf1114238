"""Corpus operators that judge each text by itself, against plain Python. All texts are made up."""

import itertools
import os
import pickle
import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

from clinspark.llm import byte_bpe, decontamination, html_text, language_id, license_scan, quality, url_rules
from clinspark.llm.labelled_pages import labelled_pages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def docs(spark, texts, **extra):
    rows = [(i, t, "other") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string").withColumns({k: F.lit(v) for k, v in extra.items()})


def random_text(rng, letters="ab cd\nEF 12é'!"):
    return "".join(rng.choice(letters) for _ in range(rng.randint(0, 300)))


def test_token_ids_equal_rank_ordered_merging(spark):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    peer = tiktoken.Encoding("peer", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    texts = [None, "", "a" * 20_000, " " * 99 + "\n", "日本語" * 9, "\U0001f600!", *(random_text(rng) for _ in range(60))]
    found = {r.doc_id: r.token_ids for r in byte_bpe.encode_texts(docs(spark, texts), ranks).collect()}
    assert found == {i: peer.encode_ordinary(t or "") for i, t in enumerate(texts)}


def test_benchmark_windows_equal_a_plain_search(spark):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(12)]
    texts = [None, "", "...", *(" ".join(rng.choices(words, k=rng.randint(1, 80))) for _ in range(80))]
    items = [(7, "w1 w2"), (30, "W3 w4, w5 w6"), (4, None), (5, "!"), (6, "w7"), (7, "w1 w2"), (8, "absent")]
    width = 3
    windows = {}
    for item, text in items:
        own = WORD.findall((text or "").lower())
        for s in range(max(1, len(own) - width + 1) if own else 0):
            windows.setdefault(tuple(own[s : s + width]), set()).add(str(item))
    expected = {}
    for i, text in enumerate(texts):
        own = WORD.findall((text or "").lower())
        hit, found = [False] * len(own), set()
        for window, ids in windows.items():
            for s in range(len(own) - len(window) + 1):
                if tuple(own[s : s + len(window)]) == window:
                    found |= ids
                    hit[s : s + len(window)] = [True] * len(window)
        expected[i] = (len(own), sum(hit), sorted(found))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_benchmark_passages(docs(spark, texts), benchmark, width=width).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    for r in found:
        raw = (texts[r.doc_id] or "").encode()
        assert len(WORD.findall(" ".join(raw[s.start : s.end].decode() for s in r.spans).lower())) == r.n_hit
    empty = decontamination.find_benchmark_passages(docs(spark, texts), benchmark.limit(0))
    assert empty.where("contaminated or n_hit > 0").count() == 0


def test_quality_model_tells_shouting_from_prose(spark):
    rng = random.Random(5)
    prose = [" ".join("".join(rng.choices("aeiourstln", k=rng.randint(2, 8))) for _ in range(60)).capitalize() + "." for _ in range(300)]
    texts = [t if i % 4 else "!! ".join(t.upper().split()) for i, t in enumerate(prose)]
    all_docs = docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(200)], "doc_id long, quality int")
    model = quality.train(all_docs, labels)
    found = {r.doc_id: r.predicted for r in quality.score_quality(all_docs, model).collect()}
    assert len(found) == 302
    assert sum(found[i] == int(i % 4 > 0) for i in range(200, 300)) >= 97
    assert quality.train(all_docs, labels.limit(0)) is None
    assert quality.score_quality(all_docs, None).where("score = 0.5").count() == 302


def test_language_with_the_fewest_phrases_wins(spark):
    rng = random.Random(6)
    letters = {"one": "abcde", "two": "cdefg"}
    words = {k: ["".join(rng.choices(v, k=5)) for _ in range(60)] for k, v in letters.items()}
    truth = [rng.choice(list(words)) for _ in range(120)]
    rows = [(i, " ".join(rng.choices(words[k], k=30)), k) for i, k in enumerate(truth)] + [(900, None, "one"), (901, "12 !", None), (902, "abc", None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language_id.identify_languages(table, language_id.train(table.where("doc_id < 60"))).collect()}
    assert all(found[i].lang_pred == k for i, k in enumerate(truth))
    assert found[900].lang_pred == found[901].lang_pred == "und" and 0 <= found[902].score <= 1
    nothing = language_id.identify_languages(table, language_id.train(table.limit(0)))
    assert nothing.where("lang_pred != 'und'").count() == 0


def test_phrases_equal_a_plain_search():
    rng = random.Random(9)
    training = {k: "".join(rng.choices(v, k=300)) for k, v in {"one": "aab ", "two": "abbc"}.items()}
    model = pickle.loads(pickle.dumps(language_id.LanguageModel(training)))
    texts = ["".join(rng.choices("aabbcd", k=rng.randint(1, 200))) for _ in range(40)]
    known = {k: " ".join(t.split()) for k, t in training.items()}

    def plain(text, where):
        count, at = 1, 0
        for i in range(len(text)):
            if text[at : i + 1] not in where:
                count, at = count + 1, i if text[i] in where else i + 1
        return count

    assert model.phrases(*model._symbols(texts)).tolist() == [[plain(t, known[k]) for k in model.languages] for t in texts]


def test_language_model_reads_long_texts_to_their_end(spark):
    table = spark.createDataFrame([(1, "ab " * 3000 + "xyz " * 200, "one"), (2, "abc", "one"), (3, "cde", "two")], "doc_id long, text string, lang string")
    training = language_id.train(table).training
    assert "xyz" in training["one"] and "abc" in training["one"] and len(training["one"]) < 2000 and training["two"] == "cde"


def test_licence_notices_are_found_with_their_place(spark):
    notice = "Licensed under the Apache License, Version 2.0"
    texts = [f"Some words. {notice}. And more.", "Released under  the\nMIT license!", "version 3 of the public transport map", None, "", notice + " " + notice]
    found = [(r.doc_id, r.license, r.start, r.end) for r in license_scan.scan_licenses(docs(spark, texts)).orderBy("doc_id", "start").collect()]
    size = len(notice)
    assert found == [(0, "Apache-2.0", 12, 12 + size), (1, "MIT", 0, 31), (5, "Apache-2.0", 0, size), (5, "Apache-2.0", size + 1, 2 * size + 1)]


def test_standard_headers_and_full_licences(spark):
    gnu = (
        "This {} is free software; you can redistribute it and/or\nmodify it under the terms of the GNU {} Public\nLicense as published by the Free Software Foundation; either\n"
        "version {} of the License, or (at your option) any later version.\n"
    )
    kinds = {"GPL-2.0": ("program", "General", 2), "GPL-3.0": ("program", "General", 3), "LGPL-2.1": ("library", "Lesser General", 2.1), "LGPL-3.0": ("library", "Lesser General", 3), "AGPL-3.0": ("program", "Affero General", 3)}
    full = {name: texts[-1] for name, texts in license_scan.common_templates().items() if len(texts[-1]) > 900}
    expected = [*kinds, *full, "CC-BY-SA-3.0"]
    texts = [*(gnu.format(*k) for k in kinds.values()), *full.values(), "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License."]
    longest = {}
    for r in license_scan.scan_licenses(docs(spark, texts)).collect():
        longest[r.doc_id] = max(longest.get(r.doc_id, (0, "")), (r.end - r.start, r.license))
    assert [longest.get(i, (0, ""))[1] for i in range(len(texts))] == expected
    assert all(longest[i][0] > 0.95 * len(texts[i].strip()) for i in range(len(kinds), len(texts) - 1)) and len(full) > 12


def test_main_text_of_pages(spark):
    page = (
        "<body><nav><ul><li><a href=/x>Home</a></li></ul></nav><div class='cookie-notice'>We use cookies.</div><article><h1>A &amp; B</h1>"
        "<p>First   line<br>goes on.<p>Second one, long enough to be a sentence of its own.</article><section id=comments><p>Nice post!</p></section><footer>&copy; us</footer>"
    )
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "u", ""), (4, "u", "<<p")], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert found[1] == "A & B\n\nFirst line goes on.\n\nSecond one, long enough to be a sentence of its own."
    assert found[2] == found[3] == "" and len(found) == 4


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><img src=x></noscript><title>B</title><body>"])
def test_main_text_of_a_page_without_the_end_of_its_head(start):
    text = "The first line of a page, long enough to be a sentence of its own."
    page = html_text.Page(f"<!doctype html><html><head><meta charset=utf-8><title>A</title>{start}<article><p>{text}</p></article></html>")
    assert "".join(d for _, data in page.blocks for d in data) == text
    assert "".join(d for _, data in html_text.Page(f"<head><title>A</title>\n{text}").blocks for d in data).strip() == text


def test_main_text_model_on_unseen_layouts():
    model = html_text.MainTextModel(labelled_pages())
    right = wrong = 0
    for html in labelled_pages(80, seed=12):
        page = html_text.Page(html)
        page.features()
        chance = model.marginals(page)
        for node, data in page.blocks:
            size = len("".join(data).strip())
            same = (chance[node] >= 0.5) == (page.part[node] == "main")
            right, wrong = right + size * same, wrong + size * (not same)
    assert right / (right + wrong) > 0.95


@pytest.mark.parametrize(
    "url, host, path, rule, verdict",
    [
        ("https://A.net/x?y#z", "a.net", "/x", "net/", "block"),
        ("https://m.example.net/en/1", "m.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.net/en", "example.net", "/en", "net/", "block"),
        ("http://x.org?/fr/", "x.org", "", None, "allow"),
        ("http://internet/", "internet", "/", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_the_longest_fitting_url_rule_decides(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    found = url_rules.judge_urls(pages, {"net/": "block", "example.net/en/": "allow"}).first()
    assert (found.host, found.path, found.rule, found.verdict) == (host, path, rule, verdict)


def test_mined_rules_block_hosts_alike(spark):
    urls = [f"http://casino-win{i % 3}.com/a" for i in range(30)] + [f"http://news{i}.com/a" for i in range(60)] + ["http://big-win.com/b"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = {r.page_id: r.verdict for r in url_rules.judge_urls(pages, {}).collect()}
    assert all(found[i] == ("block" if i < 30 else "allow") for i in range(90))


def test_mined_rules_equal_an_enumeration_of_word_sets(spark):
    rng = random.Random(8)
    shared = [f"s{i:02}" for i in range(30)]
    urls = []
    for _ in range(300):
        words = rng.sample("abcdef", rng.randint(0, 4))
        urls.append(([*words, *(shared if "a" in words else [])], {"a", "b"} <= set(words) or "f" in words and rng.random() < 0.95))
    urls += [([], True), ([], False)]
    least, sure = 0.02 * sum(bool(w) for w, _ in urls), 0.9

    def holds(words):
        labels = [bad for own, bad in urls if own and words <= set(own)]
        return sum(labels) >= least and sum(labels) >= sure * len(labels)

    sets = [set(c) for n in range(1, 5) for c in itertools.combinations("abcdef", n)]
    ruled = [s for s in sets if holds(s)]
    rules = url_rules.mine_rules(spark.createDataFrame(urls, "tokens array<string>, bad boolean"), 0.02, sure)
    assert sorted(rules) == sorted(tuple(sorted(s)) for s in ruled if not any(r < s for r in ruled))


def test_text_outside_elements_and_without_scripts_is_kept(spark):
    story = "The river rose by two metres over night, and the old bridge was closed. " * 3
    pages = ["Only a line & no element", f"<html><body><nav><a href='/'>Home</a></nav><article><p>{story}</p><noscript><p>{story}</p></noscript></article></body></html>", "", None]
    rows = spark.createDataFrame([(i, None, p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    found = {r.page_id: r.text for r in html_text.extract_main_text(rows).collect()}
    assert found == {0: pages[0], 1: f"{story.strip()}\n\n{story.strip()}", 2: "", 3: ""}
