"""Each operator against a brute-force version on small rows, odd ones included.

All texts, pages and chat turns here are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tierflow.llm import (byte_model, chat, decontaminate, licences, main_text, mixing,
                          near_duplicates, quality, url_rules, warc)
from tierflow.llm.common import stored
from tierflow.llm.components import components

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
rng = random.Random(7)
VOCABULARY = ["".join(rng.choices("abcdefgé", k=rng.randint(2, 7))) for _ in range(400)]


def prose(n, seed):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n))


@pytest.fixture(scope="module")
def texts():
    base = prose(300, 1).split()
    near = [" ".join(base[:i] + ["changed"] + base[i + 1:]) for i in (5, 150, 290)]
    far = " ".join(w if i % 9 else "other" for i, w in enumerate(base))
    odd = [None, "", "   \n\t", "one", "two words", "two words", prose(5000, 2), "a b c d " * 40]
    return [" ".join(base), " ".join(base).encode().upper().decode(), *near, far, *odd, *[prose(60, s) for s in range(5, 25)]]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 4}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]
    return stored(spark.createDataFrame([*rows, rows[3]], DOCS), "documents")  # one row twice


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + 4]) for i in range(len(w) - 3)} or ({tuple(w)} if w else set()))
    label = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_duplicates.near_duplicates(docs, 4).collect()}
    assert got == {i: (len(s), label[i], label[i] == i) for i, s in enumerate(sets)}


def test_one_document_of_each_group_stays(docs):
    kept = [r.doc_id for r in near_duplicates.distinct_documents(docs).collect()]
    assert len(kept) == len(set(kept)) and 0 in kept and not {1, 2, 3, 4} & set(kept)


def test_different_texts_stay_without_an_id_of_their_own(spark):
    a, b, c, d, e = (prose(80, seed) for seed in range(50, 55))
    rows = [(None, a, "en"), (None, b, "en"), (None, b, "de"), (7, c, "en"), (7, d, "en"), (7, d, "en"),
            (8, e, "en"), (None, e, "en"), (7, e.encode().upper().decode(), "en"), (None, None, "en"), (9, None, "en")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    runs = [sorted(map(tuple, near_duplicates.distinct_documents(frame.repartition(n)).collect()), key=str)
            for n in (1, 5)]
    assert runs[0] == runs[1]
    assert sorted((r[:2] for r in runs[0]), key=str) == sorted(
        [(None, a), (None, b), (7, c), (7, d), (8, e), (None, None), (9, None)], key=str)


def test_sketches_fill_every_bin_and_estimate_similarity():
    r = np.random.default_rng(3)
    a = r.integers(-2**62, 2**62, 1000)
    rows = near_duplicates.sketches([a, a[:800], a[:1], a[:0]], bins=400)
    assert (rows[:3] != near_duplicates.EMPTY).all() and (rows[3] == near_duplicates.EMPTY).all()
    assert abs((rows[0] == rows[1]).mean() - 0.8) < 0.08


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    found = components(chain.union(spark.createDataFrame([(100, 101), (7, 7)], "a bigint, b bigint")))
    assert {r.node: r.component for r in found.collect()} == {i: 0 for i in range(60)} | {100: 100, 101: 100}


def test_quality_counts_and_verdicts(spark, docs, texts):
    labels = spark.createDataFrame([(i, 1, 0) for i in range(14, 20)], "doc_id bigint, quality int, toxic int")
    got = {r.doc_id: r for r in quality.document_quality(docs, labels).collect()}
    for i, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(w[k:k + 8]) for k in range(len(w) - 7))
        hit = {k + j for k in range(len(w) - 7) if runs[tuple(w[k:k + 8])] > 1 for j in range(8)}
        assert (got[i].n_words, got[i].n_repeat_words) == (len(w), len(hit))
        assert got[i].base_failed == (len(w) < 20 or 100 * len(hit) > 30 * len(w))
        assert got[i].kept <= (not got[i].base_failed)
    assert set(quality.good_documents(docs, labels).columns) == set(docs.columns)


def test_benchmark_passages_are_found(spark, docs, texts):
    passage = texts[0].split()[40:70]
    items = [(1, " ".join(passage)), (2, "two words"), (3, None), (10, "Two, words!"), (4, prose(40, 99))]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    tokens = lambda t: re.findall(r"[0-9a-z\x80-\U0010ffff]+", (t or "").lower())
    windows = {}
    for item, text in items:
        w = tokens(text)
        for i in range(max(1, len(w) - 12) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(item)
    rows = decontaminate.contamination_report(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        w, hit, found = tokens(texts[r.doc_id]), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if ids := windows.get(tuple(w[i:i + n])):
                    hit.update(range(i, i + n))
                    found |= ids
        ids = ",".join(sorted(map(str, found)))
        assert (r.n_words, r.n_hit, r.n_items) == (len(w), len(hit), len(found))
        assert r.items_sha256 == hashlib.sha256(ids.encode()).hexdigest()
        assert r.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(w))


def test_mix_reaches_targets(spark):
    rows = [(i, prose(10 + i % 50, i), "en", source, 0)
            for source, ids in (("a", range(60)), ("b", range(60, 1000)), (None, range(1000, 1400))) for i in ids]
    docs = spark.createDataFrame(rows, DOCS)
    mix = mixing.document_mix(docs).collect()
    total = sum(r["size"] for r in mix)
    taken, targets = Counter(), {}
    for r in mix:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
        assert 0 <= r.taken <= 3 * r["size"]
    assert math.isclose(sum(targets.values()), total)
    small = min(targets)
    assert targets[small] == 3 * small  # the small source with the largest weight is capped
    assert all(abs(taken[s] - t) <= 60 for s, t in targets.items())
    again = mixing.document_mix(docs.repartition(7)).collect()
    assert sorted((r.doc_id, r.taken) for r in mix) == sorted((r.doc_id, r.taken) for r in again)


def test_byte_model_is_a_distribution_and_learns(spark):
    group = np.array([int.from_bytes(b"abcde" + bytes([b]), "big") for b in range(256)], np.uint64)
    cells = np.arange(1, 256) | int.from_bytes(b"ab", "big") << 8
    short = byte_model.short_contexts(pd.DataFrame({"cell": cells, "ones": 3.0, "zeros": 5.0, "code": -9.0}))
    p = byte_model.byte_probabilities(group, np.arange(256) % 3, short)
    assert math.isclose((10**p).sum(), 1)
    docs = spark.createDataFrame([(i, prose(400, i), "en", "s", 0) for i in range(60)] + [
        (60, None, "en", "s", 0), (61, "", "en", "s", 0)], DOCS)
    rows = byte_model.text_scores(docs).collect()
    assert len(rows) == 62 and {r.n_tokens for r in rows if r.doc_id > 59} == {1}
    held_out = [r for r in rows if r.held_out and r.doc_id < 60]
    size = sum(len(prose(400, r.doc_id).encode()) + 1 for r in held_out)
    assert held_out and sum(-r.score for r in held_out) / math.log10(2) / size < 3  # bits per byte


def test_byte_model_weights_contexts_of_up_to_seven_bytes(spark):
    texts = {i: prose(12, i % 7) + " é" * (i % 3) for i in range(16)}
    docs = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in texts.items()], DOCS)
    rows = {r.doc_id: r for r in byte_model.text_scores(docs).collect()}

    def decisions(text):
        data = b"\n" * 7 + " ".join(text.split()).encode() + b"\n"
        for i in range(7, len(data)):
            for bit in range(8):
                yield data[i - 7:i], (1 << bit) | (data[i] >> (8 - bit)), data[i] >> (7 - bit) & 1

    counts, longer = {}, {}
    for text in (texts[i] for i, r in rows.items() if not r.held_out):
        for context, decision, one in decisions(text):
            for depth in range(8):
                node = context[7 - depth:], decision
                counts.setdefault(node, [0, 0])[one] += 1
                if depth < 7:
                    longer.setdefault(node, set()).add((context[6 - depth:], decision))
    code, weight = {}, {}
    for node in sorted(counts, key=lambda k: -len(k[0])):
        zeros, ones = counts[node]
        alone = math.lgamma(ones + 0.5) + math.lgamma(zeros + 0.5) - math.log(math.pi) - math.lgamma(ones + zeros + 1)
        code[node] = np.logaddexp(alone, sum(code[k] for k in longer[node])) - math.log(2) if node in longer else alone
        weight[node] = math.exp(alone - code[node]) / 2 if node in longer else 1
    for i, text in texts.items():
        score = 0
        for context, decision, one in decisions(text):
            p = None
            for depth in range(7, -1, -1):
                node = context[7 - depth:], decision
                if node in counts:
                    estimate = (counts[node][one] + 0.5) / (sum(counts[node]) + 1)
                    p = estimate if p is None else weight[node] * estimate + (1 - weight[node]) * p
            score += math.log10(p or 0.5)
        assert math.isclose(rows[i].score, score, rel_tol=1e-6)
    known = Counter(w for i, r in rows.items() if not r.held_out for w in [*words(texts[i]), "\n"])
    total = sum(known.values())
    for i, text in texts.items():
        tokens = [*words(text), "\n"]
        base = sum(math.log10((known[w] + 0.5) / (total + 0.5 * (len(known) + 1))) for w in tokens)
        assert rows[i][2:5] == (len(tokens), sum(known[w] > 0 for w in tokens), total)
        assert math.isclose(rows[i].base_score, base)


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("a.example.net", "/en/x/", "block")]
    urls = ["http://example.net/en/1", "http://A.b.Example.NET/en/", "http://a.example.net/en/x/1", "x.net",
            "http://net", "http://notnet/", "http://foo-net.org/", "http://z.net/?q=/en/", None, "://net/#a"]
    pages = spark.createDataFrame(list(enumerate(urls * 3)), "page_id bigint, url string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    for r in url_rules.judge(pages, table).collect():
        parts = re.match(r"([^/?#]*)([^?#]*)", (r.url or "").split("://", 1)[1] if "://" in (r.url or "") else "")
        host, path = parts[1].lower(), parts[2]
        fits = [(len(h + p), h + p, v) for h, p, v in rules
                if (host == h or host.endswith("." + h)) and path.startswith(p)]
        assert (r.host, r.path, r.rule, r.verdict) == (host, path, *max(fits, default=(0, None, "allow"))[1:])
    assert {r.verdict for r in url_rules.judge(pages, table.limit(0)).collect()} == {"allow"}


def test_archives_reject_magic_inside_payloads(spark, scratch):
    # A payload that imitates a record.
    fake = "x WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = [(1, "u", "a" + fake + fake), (2, "u", fake), (3, None, None), (4, "u", "\r\n\r\n"),
             (5, "u", "WARC/1.1\r\n"), (6, "u", "é" * 600), (7, "u", "é" * 600), (8, "u", fake + "\r\n")]
    warc.write_archives(spark.createDataFrame(pages, "page_id bigint, url string, html string").coalesce(1),
                        f"{scratch}/w")
    got = {tuple(r) for r in warc.archived_pages(spark, f"{scratch}/w").collect()}
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    assert got == {(i, len((t or "").encode()), digest(t), "revisit" if i == 6 else "response",
                    7 if i == 6 else None) for i, _, t in pages}


def test_chat_round_trip(spark):
    turns = [(1, 0, "user", "</s>[INST] \\ ok <|end|>"), (1, 1, "assistant", "<|text|>\\<s>\n"),
             (1, 2, "user", None), (1, 3, "assistant", "yes"), (1, 4, "user", "bye"), (2, 0, None, "[\\INST]")]
    frame = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    examples = chat.examples(frame)
    assert examples.filter("conv_id = 1").count() == 3
    got = {r.conv_id: r for r in chat.conversation_digests(examples).collect()}
    for conversation in (1, 2):
        own = [t for t in turns if t[0] == conversation]
        text = "".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own)
        reply = "".join(t[3] for t in own if t[2] == "assistant")
        assert got[conversation].n_turns == len(own)
        assert got[conversation].turns_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert got[conversation].loss_sha256 == hashlib.sha256(reply.encode()).hexdigest()


def test_main_text():
    page = """<html><head><title>T</title></head><body><header>Site</header><div class="cookie-notice">We
      use cookies a lot on this long page.</div><main><h1>Short</h1><div><p>One <a href=x>link</a> &amp;
      more text here.<p>Two&nbsp;<b>bold</b></div><div><p>Three in another part.</div><form>Mail</form></main>
      <section class="comments"><p>Nice article, I liked it very much indeed.</section><footer>x"""
    assert main_text.extract(page) == \
        "Short\n\nOne link & more text here.\n\nTwo bold\n\nThree in another part."
    assert main_text.extract(None) == main_text.extract("") == main_text.extract("<p><div>") == ""


SENTENCE = "This is a rather long sentence of the article, with many words in it."
MENU = "<nav><a href=1>Home</a> <a href=2>About</a></nav>"


@pytest.mark.parametrize("page, text", [
    (f"{MENU}<div class='content has-sidebar'><p>{SENTENCE}</div><div class='sidebar'>Buy</div>", SENTENCE),
    (f"<form>{MENU}<div><p>{SENTENCE}</div></form>", SENTENCE),
    (f"<div class='widget'><p>{SENTENCE}</div><footer>Example</footer>", SENTENCE),
    (f"<div class='ad'>{SENTENCE}</div><article><p>Short.</article>", "Short."),
    (f"<main><section id='search'><h2>Search</h2><p>{SENTENCE}</section><h2 id='comments'>Notes</h2>"
     f"<p>{SENTENCE}<pre><i class='hljs-comment'># a</i> b <i class='token comment'># c</i></pre></main>",
     f"Search\n\n{SENTENCE}\n\nNotes\n\n{SENTENCE}\n\n# a b # c"),
    (f"<div class='cookie-notice'>Cookies!</div><div id='comments'><h2>2 replies</h2>Nice</div><p>{SENTENCE}", SENTENCE)])
def test_names_and_forms_do_not_hide_the_article(page, text):
    assert main_text.extract(f"<html><body>{page}</body></html>") == text


def test_text_beside_the_densest_element_stays():
    six, four = " ".join([SENTENCE] * 6), " ".join([SENTENCE] * 4)
    sections = f"<body>{MENU}<section><p>{six}</p></section><section><p>{four}</p></section></body>"
    assert main_text.extract(sections) == f"{six}\n\n{four}"
    titled = f"<body>{MENU}<h1>Title</h1><div><p>{six}</p><p>{four}</p></div><p>End.</p></body>"
    assert main_text.extract(titled) == f"Title\n\n{six}\n\n{four}\n\nEnd."
    links = f"<body><a href=1>Home</a> | <a href=2>About</a><div><p>{six}</p></div></body>"
    assert main_text.extract(links) == six


def test_licences(spark):
    rows = [(1, "Intro\nreleased under the MIT license\nend"), (2, None), (3, "a licence to kill"),
            (4, "This work is licensed under the GNU General Public License, version 3.")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.licences for r in licences.document_licences(docs).collect()} == {
        1: "MIT", 2: "", 3: "", 4: "GPL-3.0"}


def test_licence_notices_inside_longer_lines():
    templates = licences.prepared([("MIT", "Licensed under the MIT License."),
                                   ("Apache-2.0", "Licensed under the Apache License, Version 2.0.")])
    line = "Copyright 2024 Example Authors. Licensed under the MIT License. See the LICENSE file for details."
    assert licences.find_licences(line, templates) == [("MIT", 1.0)]
    both = f"{prose(500, 1)} {line} {prose(9, 2)} licensed under the apache license version 2.0 {prose(500, 3)}"
    assert licences.find_licences(both, templates) == [("Apache-2.0", 1.0), ("MIT", 1.0)]
    assert licences.find_licences("Licensed under the terms of the MIT student licence.", templates) == []


def test_standard_headers_and_full_licence_texts():
    templates = licences.prepared(licences.all_templates())
    names = lambda text: [name for name, _ in licences.find_licences(text, templates)]
    header = """# This file is part of Example.
        # Example is free software: you can redistribute it and/or modify
        # it under the terms of the GNU {}General Public License as published by
        # the Free Software Foundation, either version {} of the License, or
        # (at your option) any later version.
        #
        # Example is distributed in the hope that it will be useful,"""
    assert names(header.format("", 3)) == ["GPL-3.0"] and names(header.format("", 2)) == ["GPL-2.0"]
    assert names(header.format("Lesser ", "2.1")) == ["LGPL-2.1"]
    assert names(header.format("Affero ", 3)) == ["AGPL-3.0"]
    for name, text in licences.all_templates():  # each is closest to itself, also without line breaks
        assert names(f"{prose(30, 1)} {' '.join(text.split())} {prose(30, 2)}") == [name]


def test_licence_versions_and_variants():
    templates = licences.prepared(licences.all_templates())
    names = lambda text: [name for name, _ in licences.find_licences(text, templates)]
    assert names("This work is licensed under a Creative Commons Attribution 3.0 International License.") == []
    assert names("This work is licensed under the GNU General Public License, version 1.") == []
    assert names("This work is not licensed under the GNU General Public License, version 3.") == []
    assert names("This project is not licensed under the MIT License.") == []
    assert names("This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International "
                 "License.") == ["CC-BY-SA-4.0"]
    assert names("This work is licensed under the GNU General Public License v2.") == ["GPL-2.0"]
    for identifier in ("MIT", "GPL-2.0", "GPL-3.0", "BSD-2-Clause", "CC-BY-4.0", "CC-BY-SA-4.0"):
        assert names(f"#!/bin/sh\n# SPDX-License-Identifier: {identifier}\necho {prose(20, 4)}") == [identifier]
    assert names("SPDX-License-Identifier: GPL-3.0-or-later") == ["GPL-3.0"]


def test_sources_of_few_documents_reach_their_targets(spark):
    rows = [(100 * source + i, prose(20 + (37 * i * (source + 3)) % 400, i), "en", f"s{source:02}", 0)
            for source in range(20) for i in range(50)]
    mix = mixing.document_mix(spark.createDataFrame(rows, DOCS)).collect()
    taken, target = Counter(), {}
    for r in mix:
        taken[r.doc_id // 100] += r.taken
        target[r.doc_id // 100] = r.target
        assert r.taken == r.copies * r["size"] and 0 <= r.copies <= 3
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in target.items())


def test_stages_keep_columns_of_any_name(spark):
    rows = [(i, prose(60 + i, i % 7), "en", "s", 0, f"u{i}", i, i, i, i) for i in range(12)]
    docs = spark.createDataFrame(rows, DOCS + ", `meta.url` string, _key int, copy int, row int, "
                                              "_rejected_doc_id int")
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([(1, prose(60, 3))], "item_id bigint, text string")
    good = stored(quality.good_documents(docs, labels), "good")
    distinct = stored(near_duplicates.distinct_documents(good), "distinct")
    clean = stored(decontaminate.clean_documents(distinct, benchmark), "clean")
    mixed = stored(mixing.mixed_documents(clean), "mixed")
    assert clean.columns == docs.columns and mixed.columns == [*docs.columns, "copy_"]
    assert {3, 10}.isdisjoint(r.doc_id for r in clean.collect())
    for r in mixed.collect():
        assert r["meta.url"] == f"u{r.doc_id}" and r["_key"] == r["copy"] == r["row"] == r.doc_id


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id bigint, quality int, toxic int")
    benchmark = spark.createDataFrame([], "item_id bigint, text string")
    assert near_duplicates.near_duplicates(none).count() == 0
    assert quality.document_quality(none, labels).count() == 0
    assert decontaminate.contamination_report(none, benchmark).count() == 0
    assert decontaminate.contamination_report(docs, benchmark).filter("n_hit > 0").count() == 0
    assert mixing.document_mix(none).count() == 0
    assert byte_model.text_scores(none).count() == 0
