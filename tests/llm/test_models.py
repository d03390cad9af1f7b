"""Language, quality, benchmark and licence operators on small made-up corpora."""

import random

from pyspark.sql import functions as F

from salesflow.llm import decontamination, language, licenses, quality
from tests.llm.corpus import documents, edited, odd_texts, sentence

SPEECH = {"xx": ["the", "thing", "with", "ation", "ought"], "yy": ["der", "schen", "keit", "und", "ein"]}


def test_languages_of_held_out_texts(spark):
    draw = random.Random(1)
    say = lambda lang: " ".join("".join(draw.choices(SPEECH[lang], k=2)) for _ in range(20))
    texts = [(i, say(lang), lang) for i, lang in enumerate(["xx", "yy"] * 60)] + [(None, None, "xx"), (900, "x", None)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    pieces = language.vocabulary_pieces()
    models = language.fit_models(docs.filter("doc_id < 80"), "text", "lang", "doc_id", pieces)
    found = language.predict_language(docs, models).filter("doc_id between 80 and 119").collect()
    assert all(r.lang_pred == r.lang and 0.9 < r.score <= 1 for r in found)
    odd = {r.doc_id: r for r in language.predict_language(documents(spark, odd_texts()), models).collect()}
    assert [odd[i].lang_pred == "und" for i in range(10)] == [True] * 3 + [False] * 5 + [True] * 2
    assert language.fit_models(docs.limit(0), "text", "lang", "doc_id", pieces) is None
    assert {r.lang_pred for r in language.predict_language(docs, None).collect()} == {"und"}


def test_forward_sums_over_all_segmentations():
    models = language.PieceModels(["xx"], ["a", "ab", "b", "c", "bc"])
    chance = 1 / 6
    expected = {"abc": chance**3 + 2 * chance**2, "ab": chance**2 + chance, "ad": chance**2}
    for word, score in zip(expected, models.log_scores(list(expected))):
        assert abs(2.718281828459045 ** score[0] - expected[word]) < 1e-9


def test_quality_of_held_out_texts(spark):
    draw = random.Random(2)
    texts = [(i, sentence(draw, 60) if i % 2 else sentence(draw, 60).replace(" ", "### "), i % 2) for i in range(300)]
    docs = spark.createDataFrame([r[:2] for r in texts] + [(None, None), (400, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in texts[:200]] + [(None, 1), (5, None)], "doc_id long, quality int")
    network = quality.fit_network(docs, labels)
    rows = quality.score_quality(docs, network).collect()
    assert all(0 <= r.score <= 1 for r in rows)
    held_out = [r for r in rows if r.doc_id is not None and 200 <= r.doc_id < 300]
    assert sum((r.score >= 0.5) == bool(r.doc_id % 2) for r in held_out) >= 97
    assert quality.score_quality(docs, quality.fit_network(docs, labels.limit(0))).count() == 302


def test_portions_do_not_change_the_score(monkeypatch):
    network, text = quality.ByteNetwork(), sentence(random.Random(3), 900) + " ### é"
    network.freeze()
    whole = network.score(text)
    monkeypatch.setattr(quality, "PORTION", quality.CHUNK)
    assert abs(network.score(text) - whole) < 1e-5
    assert [0 <= network.score(t) <= 1 for t in odd_texts()] == [True] * 10


def plain_overlaps(text, item):
    """Places of whole items whose words stand exactly in place, and all places where an item or an excerpt is."""
    words, sought = ("".join(c if c.isalnum() else " " for c in (t or "").lower()).split() for t in (text, item))
    whole, held = set(), set()
    if 0 < len(sought) < 6:
        whole = {at for at in range(len(words)) if words[at : at + len(sought)] == sought}
        return whole, whole
    for at in range(-len(sought), len(words)) if sought else ():
        stands = lambda i, off=0: 0 <= at + i + off < len(words) and words[at + i + off] == sought[i]
        same = [stands(i) for i in range(len(sought))]
        near = [stands(i) or stands(i, -1) or stands(i, 1) for i in range(len(sought))]
        seeded = any(
            all(same[i + k] for k, one in enumerate(mask) if one == "1")
            for mask in decontamination.MASKS
            for i in range(len(sought) - len(mask) + 1)
        )
        if sum(same) >= 0.8 * len(sought):
            whole.add(at)
        if seeded and (sum(near) >= 0.8 * len(sought) or any(sum(near[i : i + 13]) >= 0.8 * 13 for i in range(len(sought)))):
            held.add(at)
    return whole, held


def test_benchmark_overlaps(spark):
    draw = random.Random(4)
    items = [sentence(draw, n) for n in (6, 7, 10, 15, 20, 33)] + [None, "", "ba ke lo", sentence(draw, 12), "Lo", "ra se, ra se ra"]
    texts = odd_texts()[:5]
    for i in range(120):
        item = items[i % 6]
        planted = edited(draw, item, draw.randrange(len(item.split()) // 4 + 1))
        texts.append(f"{sentence(draw, i % 9)} {planted}, {sentence(draw, i % 7)}")
    texts.append(items[5].split(" ", 4)[4])  # the item's first words are missing
    texts += ["ba ke lo", "x ba KE lo", "ba x ke lo", "ra se ra se ra se ra"]
    docs = documents(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()}
    whole, expected = (
        {(d, i, at) for d, t in enumerate(texts) for i, item in enumerate(items) for at in plain_overlaps(t, item)[kind]}
        for kind in (0, 1)
    )
    assert found == expected and whole <= expected and len(whole) > 60
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    long = lambda i: len((items[i] or "").split()) >= 6
    assert {r.doc_id for r in clean.collect()} == set(range(len(texts))) - {d for d, i, _ in expected if long(i)}
    every = decontamination.drop_contaminated(docs, benchmark, min_words=1)
    assert {r.doc_id for r in every.collect()} == set(range(len(texts))) - {d for d, _, _ in expected}
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0


def test_excerpts_and_shifted_words_are_leaks(spark):
    draw = random.Random(6)
    new = lambda n: [f"w{draw.randrange(10**6)}" for _ in range(n)]
    long, short = new(59), new(20)
    held = [
        long[7:52],  # an excerpt
        long[:13],
        long[:30] + ["added"] + long[30:],
        short[:10] + ["added"] + short[10:],
        short[:10] + short[11:],
        short[:10] + [short[10][:3] + "-" + short[10][3:]] + short[11:],
    ]
    clean = [long[:9], short[:10], long[:5] + new(20) + long[30:36]]
    docs = documents(spark, [" ".join(new(30) + passage + new(30)) for passage in held + clean])
    benchmark = spark.createDataFrame([(0, " ".join(long)), (1, " ".join(short))], "item_id long, text string")
    found = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 1)}
    assert {r.doc_id for r in decontamination.drop_contaminated(docs, benchmark).collect()} == {6, 7, 8}


def test_a_mask_survives_any_fifth_of_substitutions():
    """Fewest substitutions that silence all masks, for every length of passage."""
    width = max(map(len, decontamination.MASKS))
    masks = [(int(m, 2), len(m)) for m in decontamination.MASKS]
    fewest = {0: 0}  # by which of the last words are still in place
    for length in range(1, 80):
        following = {}
        for last, changed in fewest.items():
            for intact in (0, 1):
                now = (last << 1 | intact) % (1 << width)
                if not any(now & mask == mask and length >= size for mask, size in masks):
                    following[now] = min(following.get(now, length), changed + 1 - intact)
        fewest = following
        if length >= decontamination.MIN_WORDS:
            assert min(fewest.values()) > length / 5


def test_licenses_anywhere_in_a_text(spark):
    draw = random.Random(5)
    texts, expected = odd_texts(), set()
    for number, (name, notice) in enumerate(licenses.TEMPLATES):
        for lead in (0, 1, 37, 400):
            expected.add((len(texts), number))
            texts.append(f"{sentence(draw, lead)}\n{notice.upper() if lead == 1 else notice}.\n{sentence(draw, lead)}")
    texts.append("Released under the terms of the MIT License")
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert {(r.doc_id, r.template) for r in found} == expected
    assert all(r.license == licenses.TEMPLATES[r.template][0] and r.containment == 1 for r in found)
    assert licenses.find_licenses(documents(spark, texts).limit(0)).count() == 0


def test_licenses_that_begin_alike_are_told_apart(spark):
    gnu = (
        "{} is free software; you can redistribute it and/or modify\n# it under the terms of the GNU {} as published by\n"
        "# the Free Software Foundation; either version {} of the License, or\n# (at your option) any later version.\n#\n"
        "# It is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY"
    )
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met:\n{} Redistributions of source code must retain the above copyright notice, this list of "
        "conditions and the following disclaimer.\n{} Redistributions in binary form must reproduce the above copyright notice, "
        "this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
        "distribution.\n{}\nTHIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR "
        "IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY ARE DISCLAIMED."
    )
    names = (
        "{} Neither the name of the {} nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission."
    )
    commons = "This work is licensed under a Creative Commons {} {} License."
    notices = [
        ("GPL-2.0", gnu.format("This program", "General Public License", "2")),
        ("GPL-3.0", gnu.format("This program", "General Public License", "3")),
        ("AGPL-3.0", gnu.format("This program", "Affero General Public License", "3")),
        ("LGPL-2.1", gnu.format("This library", "Lesser General Public License", "2.1")),
        ("LGPL-3.0", gnu.format("This library", "Lesser General Public License", "3")),
        ("BSD-2-Clause", bsd.format("1.", "2.", "")),
        ("BSD-2-Clause", bsd.format("*", "*", "")),
        ("BSD-3-Clause", bsd.format("1.", "2.", names.format("3.", "copyright holder"))),
        ("BSD-3-Clause", bsd.format("*", "*", names.format("*", "Example Widget Company"))),
        ("CC-BY-SA-4.0", commons.format("Attribution-ShareAlike", "4.0 International")),
        ("CC-BY-NC-4.0", commons.format("Attribution-NonCommercial", "4.0 International")),
        ("CC-BY-SA-3.0", commons.format("Attribution-ShareAlike", "3.0 Unported")),
    ]
    draw = random.Random(7)
    texts = [f"{sentence(draw, 40)}\n{notice}\n{sentence(draw, 40)}" for _, notice in notices]
    found = licenses.find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(i, name) for i, (name, _) in enumerate(notices)]
