"""Each operator on small rows, compared with a plain Python version, odd rows included."""

import hashlib
import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import one_of_each_group, one_of_each_text
from newsloom.llm.components import connected_components
from newsloom.llm.exact_dedup import exact_duplicates
from newsloom.llm.language_id import LanguageModel, letter_profile
from newsloom.llm.licence_notices import NOTICES
from newsloom.llm.licences import scan_licences
from newsloom.llm.mixing import mix_sources, poisson_steps
from newsloom.llm.packing import pack_documents
from newsloom.llm.personal_data import find_personal_data
from newsloom.llm.quality import score_quality
from newsloom.llm.simhash import simhash_groups
from newsloom.llm.site_style import main_texts
from newsloom.llm.tokens import Encoder, default_ranks
from newsloom.llm.vector_search import top_k_inner_products

# All texts below are made up for the tests.
LONG = "long words of a text " * 3000
TEXTS = ["one two three four", "one two three four", None, "", " \n", "été", LONG, LONG, LONG + "x", "<|endoftext|> a  b\n c"]
SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, copy int, key string"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and long texts, repeats, and columns with names that the operators use themselves."""
    rows = [(i, t, None, "a" if i % 2 else None, "mine", 7, "k") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], (None, "no id", "en", "b", None, None, None)], SCHEMA)


def test_exact_duplicates_by_text(odd_docs):
    # The second key takes three values only, so that most blocks and pairs clash.
    for key_of in (F.xxhash64, lambda value: F.pmod(F.xxhash64(value), F.lit(3))):
        found = exact_duplicates(odd_docs, key_of=key_of).collect()
        texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
        assert len(found) == odd_docs.count()
        for row in found:
            same = [i for i, t in texts.items() if t == texts[row.doc_id]]
            assert row.keep_id == max((i for i in same if i is not None), default=None)
            assert row.kept == (row.doc_id == row.keep_id)
            assert row.text_sha256 == hashlib.sha256(texts[row.doc_id].encode()).hexdigest()


@pytest.mark.parametrize("stage, c_id", [(one_of_each_text, 3), (one_of_each_group, 2)])
def test_one_row_of_each_text_stays_whatever_its_id(spark, stage, c_id):
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(300)) for x in "abcd")
    rows = [(1, a), (1, a), (None, a), (None, b), (None, b), (2, c), (2, d), (3, c)]
    found = stage(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert found.columns == ["doc_id", "text"]
    assert sorted(found.collect(), key=lambda r: r.text) == [(1, a), (None, b), (c_id, c), (2, d)]


def test_exact_duplicates_of_many_blocks_differ_in_one_byte(spark):
    texts = [LONG[:k] + c + LONG[k + 1:] for k in (0, 4095, 4096, 30000) for c in "xy"] + [LONG, LONG]
    found = exact_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.keep_id for r in found.collect()} == {**{i: i for i in range(8)}, 8: 9, 9: 9}


def test_simhash_groups_link_near_texts(spark, odd_docs):
    words = [f"w{i}" for i in range(900)]
    near = " ".join([*words[:-1], "other"])
    docs = spark.createDataFrame([(5, " ".join(words)), (3, near), (9, "far from it all"), (4, None), (8, "")],
                                 "doc_id long, text string")
    found = {r.doc_id: r for r in simhash_groups(docs).collect()}
    assert found[5].component_id == 3 and found[9].component_id == 9
    assert found[8].component_id == 4 and found[8].fingerprint == "0" * 16
    assert simhash_groups(odd_docs).count() == odd_docs.count()


def test_long_rising_chains_take_few_rounds(spark, monkeypatch):
    from newsloom.llm import components
    written, store = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df, name: written.append(name) or store(df, name))
    chain = spark.range(400).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in connected_components(chain).collect()} == {0}
    assert written.count("merged") < 20


@pytest.mark.parametrize("seed", range(4))
def test_connected_components_match_a_walk(spark, seed):
    rng = np.random.default_rng(seed)
    pairs = rng.integers(0, 60, (45, 2)).tolist() + [[100 + i, 101 + i] for i in range(30)]
    root = {x: x for p in pairs for x in p}
    for _ in root:
        for a, b in pairs:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x in found}
    assert all(a == b or (a in found and b in found) for a, b in pairs)


def test_mixture_reaches_the_target_shares(spark, odd_docs):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"),
                                    F.when(F.col("id") < 5000, "big").otherwise("small").alias("source"))
    shares = {r.source: r["count"] for r in mix_sources(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert abs(shares["big"] - 3000) < 250 and abs(shares["small"] - 3000) < 250
    again = mix_sources(odd_docs)
    assert again.columns == [c for c in odd_docs.columns if c != "copy"] + ["copy"]
    assert sorted(map(str, again.collect())) == sorted(map(str, mix_sources(odd_docs).collect()))
    assert poisson_steps(0.0)[0] == 1.0 and abs(poisson_steps(900.0)[900] - 0.5) < 0.02


def test_mixture_follows_the_poisson_distribution_and_keeps_columns(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("ab").alias("text"), F.lit("s").alias("source"),
                                    *(F.lit(i).alias(c) for i, c in enumerate(["_source", "_steps", "_order", "_copies", "row", "order"])))
    mixed = mix_sources(docs)
    assert mixed.columns == [*docs.columns, "copy"]
    assert mixed.select(*docs.columns[3:]).distinct().collect() == [(0, 1, 2, 3, 4, 5)]
    counts = dict(mixed.groupBy("doc_id").count().groupBy("count").count().collect())
    for k, share in enumerate((0.3679, 0.1839, 0.0613), 1):  # one mean copy each
        assert abs(counts[k] / 3000 - share) < 0.035


def test_a_long_run_of_spaces_is_encoded(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a" + " " * 1_500_000 + "b"
    ids = tokenizers.Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    pieces = pack_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).orderBy("piece").collect()
    whole = np.array([*ids, 0], "<u4")
    assert [zlib.crc32(whole[p.start:p.start + p.length].tobytes()) for p in pieces] == [p.ids_crc32 for p in pieces]
    assert sum(p.length for p in pieces) == len(whole)


def test_packed_pieces_give_the_token_ids_back(odd_docs):
    tokenizers = pytest.importorskip("tokenizers")
    other = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with open(default_ranks()) as lines:
        encoder = Encoder(lines.read())
    for text in filter(None, TEXTS):
        assert encoder.encode(text).tolist() == other.encode(text, add_special_tokens=False).ids
    rows = pack_documents(odd_docs, capacity=64).collect()
    lengths = {i: len(encoder.encode(t or "")) + 1 for i, t in enumerate(TEXTS)}
    for doc_id, length in lengths.items():
        assert sum(r.length for r in rows if r.doc_id == doc_id) == length * (2 if doc_id == 0 else 1)
    filled = {}
    for row in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert row.offset == filled.get(row.sequence_id, 0)
        filled[row.sequence_id] = row.offset + row.length
    assert max(filled.values()) <= 64
    assert len(filled) <= -(-sum(filled.values()) // 64) + 1


def test_top_k_matches_all_products(spark):
    rng = np.random.default_rng(1)
    vectors = np.round(rng.normal(size=(90, 4)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(100, None), (101, [1.0, None, 0.0, 0.0]), (102, [float("nan")] * 4), (103, [float("inf")] * 4), (None, [1.0] * 4)]
    table = spark.createDataFrame(rows + odd + rows[:3], "vec_id long, embedding array<double>")
    found = top_k_inner_products(table, F.col("vec_id") % 10 == 0, k=5, query_rows=4, shard_rows=7, fan_in=3)
    whole = np.floor(vectors * 64).astype(int)
    expected = []
    for q in range(0, 90, 10):
        best = sorted((-int(whole[q] @ whole[i]), i) for i in range(90) if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, found.collect())) == expected


def test_language_model_tells_unseen_words_apart():
    texts = {"en": "the thing with that was", "de": "und der nicht eine schön", "es": "que los años para está", "fr": "les été avec pour une"}
    rows = [(lang, " ".join(np.random.default_rng(i).permutation(t.split()))) for lang, t in texts.items() for i in range(8)]
    model = LanguageModel(np.array([letter_profile(t) for _, t in rows]), np.array([lang for lang, _ in rows]))
    assert [model.predict(t)[0] for t in texts.values()] == list(texts)
    assert model.predict(None) == model.predict("12 %") == model.predict("½ 5 ² ①② Ⅷ") == ("und", 0.0)


def test_quality_model_separates_classes(spark):
    good = [(i, f"A calm line of words {i} that reads well, and ends here.\nThen another line {i} follows.", 1) for i in range(60)]
    bad = [(100 + i, f"BUY!!! {i} $$$ NOW!!! ### {i} %%% BUY!!!", 0) for i in range(60)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in good + bad] + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in good + bad], "doc_id long, quality int")
    found = {r.doc_id: r for r in score_quality(docs, labels, F.col("doc_id") % 4 != 2).collect()}
    assert all(found[i].predicted == q for i, _, q in good + bad if i % 4 == 2)
    assert len(found) == 122 and 0 <= found[500].score == found[501].score <= 1


def test_main_text_without_page_furniture(spark):
    page = ("<html><body><nav><a>Menu</a></nav><div class=x7>Same on all pages</div><article><h1>Title {0}</h1>"
            "<p>First &amp; <b>bold</b>\n {0}<p>Second {0}</article><section id=comments>Nice {0}</section><footer>End {0}</footer>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(8)]
    found = {r.page_id: r for r in main_texts(spark.createDataFrame(
        [*rows, (8, None, None), (9, "https://b.example/", "")], "page_id long, url string, html string")).collect()}
    assert found[3].text == "Title 3\nFirst & bold 3\nSecond 3"
    assert found[8].text == found[9].text == "" and found[3].n_chars == len(found[3].text)


def test_main_text_under_classes_that_change_from_page_to_page(spark):
    page = ("<body class='single postid-{0}' id=p{0}><article id='post-{0}' class='post-{0}'><div class='box box-{0}'>Same on all pages</div>"
            "<p class='lead social'>Lead {0}</p><div class='related-story'>Story {0}</div><div class='related-links'>More {0}</div></article>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(5)]
    two = [(10 + i, f"https://b.example/{i}", page.format(i)) for i in range(2)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(rows + two, "page_id long, url string, html string")).collect()}
    assert [found[i] for i in range(5)] == [f"Lead {i}\nStory {i}" for i in range(5)]
    assert [found[10 + i] for i in range(2)] == [f"Same on all pages\nLead {i}\nStory {i}" for i in range(2)]


def test_main_text_on_a_host_made_mostly_of_copies(spark):
    page = "<body><div class=x7>Same on all pages</div><div class=ad>{1}</div><div class=text><p>Story {0}</p></div><i>{2}</i>"
    copies = [(i, f"https://a.example/{i}", page.format("copied", i, "")) for i in range(75)]
    again = [(100 + i, "https://a.example/again", page.format("fetched again", i, f"at {i}")) for i in range(75)]
    single = [(200 + i, f"https://a.example/single/{i}", page.format(i, i, "")) for i in range(6)]
    few = [(300 + i, f"https://b.example/{i}", "<html><body><article>All the same</article>") for i in range(4)]
    found = {r.page_id: r.text for r in main_texts(spark.createDataFrame(
        copies + again + single + few, "page_id long, url string, html string")).collect()}
    assert found[0] == found[74] == "Story copied"
    assert found[103] == "Story fetched again\nat 3"
    assert [found[200 + i] for i in range(6)] == [f"Story {i}" for i in range(6)]
    assert found[300] == "All the same"


def test_main_text_under_classes_that_name_furniture(spark):
    page = ("<html class=cookies><body class='single no-sidebar sidebar'><main id=widget><article class='post has-comments'>"
            "<div class='text with-sidebar nav-open'>Story {0}</div><div class='no-js comments'>Nice {0}</div></article>")
    rows = [(i, f"https://a.example/{i}", page.format(i)) for i in range(6)]
    found = main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(6)}


def test_personal_data_spans(spark):
    # The addresses, numbers and the card number are invented.
    texts = ["é a@b.example and x@a.b_c@d.e", "at 10.0.0.1, 300.1.1.1 or 1.2.3", "card 4111 1111 1111 1111, 4111 1111 1111 1112",
             "call +1 (555) 010-9999 now", "9" * 50000, "a" * 50000, None, ""]
    found = {r.doc_id: r for r in find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    base = {0: "email:2:13,email:18:23,email:23:27", 1: "ip:3:11", 2: "card:5:24", 3: "phone:5:22", 4: "", 5: "", 6: "", 7: ""}
    matches = [m.span() for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", texts[0])]
    base[0] = ",".join(f"email:{a}:{b}" for a, b in matches)
    assert {i: r.base_sha256 for i, r in found.items()} == {i: hashlib.sha256(b.encode()).hexdigest() for i, b in base.items()}


def planted_texts():
    """Made-up personal data in made-up sentences, and numbers that aren't any: (text, kind or None)."""
    accounts = ["DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "FR1420041010050500013M02606", "NL91ABNA0417164300"]
    for i in range(10):
        yield f"Write to reader{i} [at] mail{i} [dot] org for more", "address"
        yield f"The form gave {100 + 7 * i}-{11 + i}-{2000 + i} as the number", "ssn"
        yield f"Ring me at ({212 + 10 * i}) 555-01{10 + i} after six", "local_phone"
        yield f"Transfer it to {accounts[i % 4]} by Monday", "iban"
        yield f"We met (at) home. Then {i} of us left", None
        yield f"Parts 000-{10 + i}-0000 and AB{10 + i} 3456 7890 1234 5678 are sold out", None


def test_personal_data_beyond_the_patterns_is_found_among_many_plain_matches(spark):
    planted = list(planted_texts())
    plain = [f"mail a{i}@b.example or call +1 555 010 {1000 + i} from 10.0.0.{i % 200}" for i in range(300)]
    rows = list(enumerate([t for t, _ in planted] + plain))
    found = {r.doc_id: r.spans for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    hits = [found[i].split(":")[0] == kind for i, (_, kind) in enumerate(planted) if kind]
    wrong = [found[i] for i, (_, kind) in enumerate(planted) if kind is None and found[i]]
    assert sum(hits) / len(hits) >= 0.9 and len(wrong) <= 2
    assert found[0] == "address:9:37"
    assert found[len(planted)] == "email:5:17,phone:26:41,ip:47:55"


def test_licence_phrases_and_notices(spark):
    texts = ["Released under the MIT License. MIT-license!", "Licensed under CC BY-NC 4.0.", "a mit, no license", None, "public license"]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert (found[0].n_words, found[0].n_base, found[0].first_word, found[0].last_word) == (7, 2, 3, 5)
    assert [found[i].labels for i in range(5)] == ["mit", "cc-by-nc", "", "", ""]
    assert found[3].n_words == 0 and found[3].first_word is None


def test_licences_in_their_own_words(spark):
    texts = {
        "mit": 'Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation '
               'files (the "Software"), to deal\nin the Software without restriction, including without limitation the rights',
        "isc": "Permission to use, copy, modify, and distribute this software for any\n * purpose with or without fee is hereby granted, "
               "provided that the above\n * copyright notice and this permission notice appear in all copies.",
        "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "cc-by-sa": "Text is available under CC BY-SA 3.0",
        "cc-by-nc-sa": "See https://creativecommons.org/licenses/by-nc-sa/4.0/ for more",
        "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "apache-2.0": "// SPDX-License-Identifier: Apache-2.0",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted",
        "mpl": "Licensed under the Mozilla Public License 2.0",
        "": "please cc by friday all who deal in the software business",
    }
    found = scan_licences(spark.createDataFrame(list(enumerate(texts.values())), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts)


def test_short_mentions_and_other_spellings_of_licences(spark):
    texts = {"The project uses GPLv3": "gpl", "It is under GNU GPL v2": "gpl", "under the terms of the MIT licence": "mit",
             "perl, Artistic License 2.0": "artistic", "the painter took artistic license": "", "license mit": "",
             "Licence: Apache Licence, Version 2.0": "apache-2.0", "general public": "", "License 2.0 of the Artistic": ""}
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.labels for r in found.orderBy("doc_id").collect()] == list(texts.values())


def test_mandatory_phrases_are_found_wherever_they_stand(spark):
    rng = np.random.default_rng(5)
    vocabulary = sorted({w for _, _, phrase in NOTICES for w in phrase.split()})
    alone = {notice: label for label, notice, phrase in NOTICES if notice == phrase}
    texts = [" ".join(rng.choice(vocabulary, 30)) + " . " + notice + " . " + " ".join(rng.choice(vocabulary, 30)) for notice in alone]
    found = scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    labels = {r.doc_id: r.labels.split(",") for r in found.collect()}
    # A longer notice can begin at the same word only if the words after it complete it, which these don't.
    assert [label for i, label in enumerate(alone.values()) if label not in labels[i]] == []


def test_licences_do_not_depend_on_other_words_or_texts(spark):
    notice = "Licensed under the Mozilla Public License 2.0"
    other = "subject to terms, sublicense, merchantability, redistribution and waived neighboring rights "
    texts = [notice, other * 40 + notice + ". " + other * 40, other]
    for rows in (texts, texts[:1], texts[1:2]):
        found = scan_licences(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string"))
        assert [r.labels for r in found.orderBy("doc_id").collect()] == ["mpl" if notice in t else "" for t in rows]


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for found in (exact_duplicates(docs), simhash_groups(docs), mix_sources(docs), pack_documents(docs), find_personal_data(docs),
                  scan_licences(docs), main_texts(pages), score_quality(docs, labels, F.lit(True)),
                  top_k_inner_products(vectors, F.lit(True))):
        assert found.count() == 0
