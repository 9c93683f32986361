"""Text operators against plain versions of themselves, on small rows that include odd ones."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from carestar.llm import (chat_threads, jaccard_join, language_id, licence_scan, line_rules, piece_lattice, quality_votes,
                          repeated_passages, template_leaks, token_files)
from carestar.llm.components import components

random.seed(5)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(400)]
BASE = [random.choice(WORDS) for _ in range(160)]


def _edited(n):
    return " ".join(random.choice(WORDS) if i in set(random.sample(range(160), n)) else w for i, w in enumerate(BASE))


#: Made-up texts: odd rows, copies, edited copies, texts that share a passage, and unrelated ones.
TEXTS = [None, "", "  \n", "one", "one", "A a A", " ".join(BASE), " ".join(BASE), *(_edited(n) for n in (1, 2, 3, 4, 8, 20)),
         *(" ".join(random.choices(WORDS, k=30) + BASE[40:100] + random.choices(WORDS, k=30)) for _ in range(4)),
         *(" ".join(random.choices(WORDS, k=90)) for _ in range(6)), "same words again " * 3000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, score string").repartition(3)


def test_similar_groups_equal_all_pairs(docs):
    for words, percent in ((3, 90), (5, 80)):
        sets = [set(jaccard_join.shingles((t or "").encode(), words).tolist()) for t in TEXTS]
        group = list(range(len(TEXTS)))
        for _ in TEXTS:
            for a, x in enumerate(sets):
                for b, y in enumerate(sets):
                    if x and y and 100 * len(x & y) >= percent * len(x | y):
                        group[a] = group[b] = min(group[a], group[b])
        found = {r["doc_id"]: r["component_id"] for r in jaccard_join.similar_groups(docs, words, percent).collect()}
        assert found == dict(enumerate(group))


def test_edited_copies_are_not_all_compared(spark, monkeypatch):
    """Copies of one text, made up for the test, half of them edited too much to be linked."""
    rng, n, texts = random.Random(3), 160, []
    for i in range(n):
        words = [f"w{k}" for k in range(100)]
        for at in rng.sample(range(5, 95, 6), 1 if i % 2 else 3):
            words[at] = f"edit{i}at{at}"
        texts.append((i, " ".join(words)))
    compared, write = [], jaccard_join.stored

    def counted(table, kind):
        table = write(table, kind)
        if kind == "pairs":
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "stored", counted)
    found = jaccard_join.similar_groups(spark.createDataFrame(texts, "doc_id long, text string"), words=5, percent=80)
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: 1 if i % 2 else i for i in range(n)}
    assert max(compared) <= 4 * n


def test_components_of_a_chain_and_an_empty_table(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 80)], "a long, b long")
    found = {r["id"]: r["component_id"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {80: 80, 90: 80}
    assert components(links.limit(0)).count() == 0


def test_repeated_passages_equal_a_plain_search(docs):
    owner, expected = {}, {}
    for i, t in enumerate(TEXTS):
        words = (t or "").encode().split()
        gone = [False] * len(words)
        for at in range(len(words) - 49):
            if owner.setdefault(tuple(words[at:at + 50]), i) < i:
                gone[at:at + 50] = [True] * 50
        expected[i] = (len(words), sum(gone))
    assert {r["doc_id"]: (r["n_words"], r["n_removed"]) for r in repeated_passages.kept_digest(docs).collect()} == expected


def test_leaks_are_found_with_other_values(spark):
    item = ("In the morning a farmer took 5 baskets of apples to the old market, and before the evening came she had sold "
            "5 baskets of them to people there.")
    other = item.replace("5", "7")
    mixed = other.replace("sold 7", "sold 9")  # 5 stands for 7 and for 9: another question
    docs = spark.createDataFrame([(1, "So we asked: " + other), (2, "So we asked: " + mixed), (3, None), (4, ""), (5, item)], "doc_id long, text string")
    items = spark.createDataFrame([(9, item), (8, None)], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"], r["n_changed"] > 0) for r in template_leaks.find_leaks(docs, items).collect()) == [(1, 9, True), (5, 9, False)]


def _found_at(spark, item, text):
    """At how many of 12 places in a document the item is found."""
    docs = spark.createDataFrame([(i, "so " * i + "it went. " + text) for i in range(12)], "doc_id long, text string")
    return template_leaks.find_leaks(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).count()


def test_copies_with_one_changed_value_are_leaks(spark):
    item = ("A baker made 12 loaves in the morning and sold them all before noon, then made 12 loaves in the afternoon "
            "and sold half of them. How many were left?")
    assert _found_at(spark, item, item.replace("then made 12", "then made 15")) == 12


def test_copies_of_short_items_and_of_items_full_of_numbers_are_leaks(spark):
    for item in ("Add 12, 7, 33, 5 and 18, then take away 4, 9, 2 and 6 from 100.", "What is 7 times 8?", "1 2 3 4 5 6 7 8 9"):
        assert _found_at(spark, item, item + " And so on.") == 12
    assert _found_at(spark, "What is 7 times 8?", "What is 6 times 8?") == 0


def test_questions_about_other_people_are_leaks(spark):
    item = "Tom has 5 apples. Tom gives 2 apples to Ann. How many apples does Tom have left?"
    assert _found_at(spark, item, "Ben has 7 apples. Ben gives 3 apples to Eve. How many apples does Ben have left?") == 12


def test_threads_are_read_back_and_the_best_branch_wins(spark):
    # Made-up turns with markers and backslashes in their texts.
    rows = [(1, 1, None, "user", "<|end|>\\ a", 0.0), (1, 2, 1, "assistant", "\\<|text|>", 0.1), (1, 3, 1, "assistant", "b<", 0.9), (2, 1, 1, "user", "loop", 1.0)]
    messages = spark.createDataFrame(rows, "conv_id long, node long, parent long, role string, text string, score double")
    out = chat_threads.format_threads(messages).select("branch", chat_threads.read_turns(F.col("formatted")).alias("turns"),
                                                       chat_threads.read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert [(r["branch"], [tuple(t) for t in r["turns"]], r["learned"]) for r in out] == [(3, [("user", "<|end|>\\ a"), ("assistant", "b<")], ["b<"])]


def test_token_sections_decode_to_the_same_ids():
    ids = np.random.default_rng(1).zipf(1.3, 5000).astype(np.uint32) % 49000
    coded = token_files.encode_section(ids)
    assert (token_files.decode_section(coded, len(ids)) == ids).all()
    assert (token_files.decode_section(coded, len(ids), first=2, last=3) == ids[1024:1536]).all()
    with pytest.raises(ValueError):
        token_files.decode_section(coded | {"words": coded["words"][:-8] + b"\1" * 8}, len(ids))


def test_piece_lattice_round_trip_and_agreement(spark, docs):
    table = piece_lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    odd = spark.createDataFrame([(" é▁\U0001f600",), ("   ",), ("\n",), (" international",)], "word string")
    assert all(list(r["ids"]) == table.fold(r["word"]) for r in piece_lattice.segment_words(odd, table).collect())
    encoded = piece_lattice.encode_pieces(docs, table, vocabulary=50)
    assert encoded.where(piece_lattice.decoded(encoded, table) != F.coalesce("text", F.lit(""))).count() == 0


def test_language_quality_lines_and_licences(spark, docs):
    texts = spark.createDataFrame([("en", "the cat and the dog are in the house"), ("de", "der hund und die katze sind in dem haus"), (None, "x")], "lang string, text string")
    profiles = language_id.fit_profiles(texts)
    found = language_id.identify_languages(spark.createDataFrame([("the house and the cat",), ("das haus und der hund",), ("12 !",), (None,)], "text string"), profiles)
    assert [r["lang_pred"] for r in found.collect()] == ["en", "de", "und", "und"]
    labels = spark.createDataFrame([(i, int(i != len(TEXTS) - 1)) for i in range(6, len(TEXTS))] + [(0, None)], "doc_id long, quality int")
    scored = quality_votes.score_quality(docs, quality_votes.fit_quality(docs, labels)).collect()
    assert len(scored) == len(TEXTS) and all(0 <= r["score"] <= 1 for r in scored)
    prose = "This is a line of ordinary prose that goes on for a while and then stops.\n" + " ".join(WORDS[:30])
    assert line_rules.judge(prose)[7] and not line_rules.judge("a | b | " * 4 + " | ".join(WORDS[:40]))[7] and not line_rules.judge(None)[7]
    finder = licence_scan.NoticeFinder(licence_scan.TEMPLATES)
    assert [f[0] for f in finder.find("Words. Released under\nthe MIT License. And: Licensed under CC BY-NC 3.0.")] == ["MIT", "CC-BY-NC"]
    assert finder.find(None) == finder.find("a licence to sing") == []


def test_licences_are_told_apart():
    finder = licence_scan.NoticeFinder(licence_scan.TEMPLATES)
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License "
              "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.")
    creative = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    for text, licence in ((header.format(""), "GPL"), (header.format("Lesser "), "LGPL"), (header.format("Affero "), "AGPL"),
                          (creative.format(""), "CC-BY"), (creative.format("-ShareAlike"), "CC-BY-SA"),
                          (creative.format("-NonCommercial-ShareAlike"), "CC-BY-NC-SA"), (creative.format("-NoDerivatives"), "CC-BY-ND"),
                          ("Licensed under CC BY 4.0.", "CC-BY"), ("Licensed under CC BY-NC-ND 4.0.", "CC-BY-NC-ND"), ("Licensed under CC0 1.0.", "CC0"),
                          ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL"),
                          ("Released under the ISC License.", "ISC"), ("SPDX-License-Identifier: AGPL-3.0-only", "AGPL")):
        assert [f[0] for f in finder.find("Some words. " + text + " More words.")] == [licence], text
    assert finder.find("Released under the Village License.") == []


def test_menus_and_bare_lists_are_no_prose():
    menu = "\n".join(["Home", "Products", "About us", "Contact", "News and events", "Jobs", "Our team", "Press", "Help", "Site map"] * 2)
    keywords = ", ".join(f"{a} {b}" for a in ("cheap", "best", "new", "used") for b in ("cars", "boats", "bikes", "vans"))
    prose = "We sell cars, boats, bikes, vans, tents, ropes, lamps, maps, and more.\nCome and see us when you are in town, for we are open every day of the week."
    assert not line_rules.judge(menu)[7] and not line_rules.judge(keywords)[7]
    assert line_rules.judge(prose)[7] and line_rules.judge(prose)[5] == 0
    assert line_rules.judge(prose + "\n" + menu.replace("\n", "\n\n"))[8] == prose + "\n" * 19


def test_texts_in_other_languages_leave_the_corpus(spark):
    rows = [(1, "en", "the cat and the dog are in the house"), (2, "de", "der hund und die katze sind in dem haus"),
            (3, None, "кошка и собака живут в доме"), (4, None, "猫和狗在房子里"), (5, None, "12 !"), (6, None, "the house")]
    texts = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    assert sorted(r["doc_id"] for r in corpus_pipeline.keep_known_languages(spark, texts, "").collect()) == [1, 2, 6]


def test_repeated_rows_leave_one(spark):
    texts = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (1, "other words"), (2, "a b c d e f"), (3, "u v w"), (None, "x"), (None, "x")],
                                  "doc_id long, text string")
    left = sorted(map(str, (tuple(r) for r in jaccard_join.one_of_each_group(texts).collect())))
    assert left == ["(1, 'a b c d e f')", "(1, 'other words')", "(3, 'u v w')", "(None, 'x')", "(None, 'x')"]


def test_repeated_ids_lose_no_text(spark):
    passage, other = " ".join(BASE[:60]), " ".join(f"x{i}" for i in range(70))
    rows = [(1, passage + " one", "a"), (2, passage + " two", "b"), (2, other, "c"), (2, other, "c"), (None, passage, "d"), (3, None, "e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` string").withColumn("_kept", F.lit(1)).withColumn("row", F.lit("r"))
    left = repeated_passages.remove_repeats(docs)
    assert left.columns == docs.columns
    assert sorted(map(str, (tuple(r)[:3] for r in left.collect()))) == sorted(map(str, [(1, passage + " one", "a"), (2, "two", "b"), *rows[2:]]))


def test_token_files_hold_what_the_tokenizer_gives(spark, docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start = Tokenizer.from_file(path), 0
    odd = spark.createDataFrame([(100, "\u00c9t\u00e9, stra\u00dfe! DON'T 12.5 \u732b\u548c\u72d7 \u0430 e\u0301 x,y <|end|>", "x"), (101, "\u0130stanbul \u01c5 \u00aa n\u00ba", "x")], docs.schema)
    every = docs.union(odd)
    found = {r["doc_id"]: r for r in token_files.read_documents(token_files.token_sections(every, path)).collect()}
    for r in every.orderBy("doc_id").collect():
        ids = [*plain.encode(r["text"] or "", add_special_tokens=False).ids, 2]
        assert (found[r["doc_id"]]["start"], np.frombuffer(found[r["doc_id"]]["ids"], "<u4").tolist()) == (start, ids)
        start += len(ids)


def test_long_texts_without_spaces_are_cut_into_words(spark):
    table = piece_lattice.read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = spark.createDataFrame([("\u732b" * 100_000,), ("word" * 30_000 + ".",), (" " * 5000 + "a",)], "text string")
    encoded = piece_lattice.encode_pieces(texts, table)
    assert encoded.where(piece_lattice.decoded(encoded, table) != F.col("text")).count() == 0


def test_page_furniture_is_matched_by_whole_words():
    for prose in (b"She writes a blog in French.", b"The design in question was sold to a museum."):
        assert not line_rules.line_fails(prose, len(prose.split()))
    assert line_rules.line_fails(b"Log in or sign up", 5)
