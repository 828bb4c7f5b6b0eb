"""Corpus operators against brute force and exact round trips, on small made-up rows.

All texts here are invented for the tests.
"""

import hashlib
import json
import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

import corpus_pipeline
from shopflow.llm import (chat, decontamination, edit_fingerprint, packing,
                          repeats, simhash, url_rules, warc)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, doc string"


def _text(seed, words):
    pick = random.Random(seed)
    return " ".join(pick.choice("abcdefghij") + pick.choice(["an", "or", "eth", "is"]) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Near and exact copies, a shared passage, a long text, nulls, and a column named like an inner one."""
    shared = _text(99, 40)
    texts = [_text(n, 60) for n in range(30)]
    texts += [texts[0], texts[0], texts[1] + " end", f"{texts[2]} {shared} x", f"{shared} {texts[3]}",
              None, "", " \t ", "one two", "same " * 80, "same " * 80, _text(7, 9000), "<|endoftext|>  a  b"]
    rows = [(n, t, None if n % 7 == 0 else "en", "s", 0, "own") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


def _rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select(*columns).collect()}


def test_near_duplicates_are_the_components_of_all_close_pairs(docs):
    found = _rows(simhash.near_duplicates(docs), "doc_id", "fingerprint", "component_id")
    prints = {n: int(f, 16) for n, (f, _) in found.items()}
    root = {n: n for n in prints}
    for _ in root:
        for a in root:
            root[a] = min(root[b] for b in root if (prints[a] ^ prints[b]).bit_count() <= 3)
    assert {n: c for n, (_, c) in found.items()} == root
    assert prints[35] == prints[36] == 0 and root[30] == 0


def test_crowded_anchors_give_the_same_groups(spark):
    pick = random.Random(1)
    near = {sum(1 << b for b in pick.sample(range(40), 4)) for _ in range(300)}
    prints = spark.createDataFrame([(p,) for p in near], "bits long")
    linked = [simhash.connected_components(simhash.fingerprint_links(prints, 3, chunk)).select(
        "node", "root").collect() for chunk in (7, 4096)]
    assert sorted(linked[0]) == sorted(linked[1]) and linked[0]


def test_every_recurring_window_is_cut(docs):
    rows = _rows(docs, "doc_id", "text")
    words = {n: (t or "").split() for n, (t,) in rows.items()}
    windows = Counter(tuple(w[i:i + 35]) for w in words.values() for i in range(len(w) - 34))
    for n, (total, removed, kept) in _rows(
            repeats.remove_repeats(docs), "doc.doc_id", "n_words", "n_removed", "kept").items():
        cut = {i + k for i in range(len(words[n]) - 34) for k in range(35)
               if windows[tuple(words[n][i:i + 35])] > 1}
        assert (total, removed) == (len(words[n]), len(cut))
        assert kept == " ".join(w for i, w in enumerate(words[n]) if i not in cut)
    assert repeats.without_repeats(docs).columns == docs.columns


@pytest.fixture(scope="module")
def encoders():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        tokenizer = file.read()
    return packing.MemoEncoder(tokenizer), Tokenizer.from_str(tokenizer)


@given(st.lists(st.sampled_from(["a", "Zé", "12", "Ⅷ", "_", "'s", "'", " ", "\n", "\t", "\r", ".", ",%", "\x1c", "\x85",
                                 "漢", "😀", "\u0301", "\u00a0", "x" * 70, "<|endoftext|>"]), max_size=12))
def test_remembered_parts_encode_as_whole_texts(encoders, parts):
    memo, tokenizer = encoders
    text = "".join(parts)
    ids = np.frombuffer(memo.encode([text])[0], "<u4").tolist()
    assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_parts_of_texts_have_the_ids_of_whole_texts():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        content = file.read()
    lacking = json.loads(content)
    del lacking["model"]["vocab"]["Ā"]  # byte 0
    texts = ["", " ", "  ", "a", " a", "  a", "a ", "a  b", "a \n b", "\n a\n\n b", "it's a\tb  c 　d é 🙂🙂 é,\r\n x",
             "a <|endoftext|> b", "<|a b|> c", "x" * 99 + " 12345 " + "é" * 99, "\0 a \x1f b", "don't  'll  !!  a"]
    for tokenizer in (content, json.dumps(lacking)):
        whole, encoder = Tokenizer.from_str(tokenizer), packing.MemoEncoder(tokenizer)
        for _ in range(2):
            got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts)]
            assert got == [whole.encode(text, add_special_tokens=False).ids for text in texts]


def test_words_are_remembered_while_others_come():
    with open(packing.default_tokenizer(), encoding="utf-8") as file:
        encoder = packing.MemoEncoder(file.read())
    first = encoder.encode(["some words recur"])
    for start in range(0, 300_000, 50_000):
        encoder.encode([" ".join(map(str, range(start, start + 50_000)))])
    encoder._encode_parts = lambda parts: pytest.fail("encoded again") if parts else ()
    assert encoder.encode(["some words recur"]) == first


def test_pieces_hold_all_ids_and_sequences_have_no_gaps(docs):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    packed = packing.pack_documents(docs, path, capacity=256).toPandas()
    for n, (text,) in _rows(docs, "doc_id", "text").items():
        ids = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4")
        own = packed[packed.doc_id == n].sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length[1:] == 256).all()
        assert [zlib.crc32(ids[a:a + k].tobytes()) for a, k in zip(own.start, own.length)] == list(own.ids_crc32)
    for _, own in packed.sort_values("offset").groupby("sequence_id"):
        assert list(own.offset) == [0, *np.cumsum(own.length)[:-1]] and own.length.sum() <= 256
    first_fit = []
    for length in sorted(packed.length, reverse=True):
        at = next((i for i, used in enumerate(first_fit) if used + length <= 256), None)
        if at is None:
            first_fit.append(length)
        else:
            first_fit[at] += length
    assert packed.sequence_id.nunique() <= len(first_fit)


def test_pipeline_sequences_hold_the_ids_of_their_texts(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs.where("doc_id < 3"), "")
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    texts = {n: tokenizer.decode(ids[:-1]) for n, ids in packed.select("doc_id", "ids").collect()}
    assert texts == {n: _text(n, 60) for n in range(3)}


def test_reparameterised_questions_are_found_if_slots_agree(spark):
    item = "Then Alice has 3 apples and 12.5 kg of flour, so Alice will bake for 4 hours."
    texts = ["Well. " + item, item.replace("Alice", "Bob").replace("3", "70").replace("kg", "lb"),
             item.replace("so Alice", "so Carl").replace("Then Alice", "Then Bob"), "nothing of it", None, ""]
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame([(1, item), (2, None)], "item_id long, text string"))
    assert _rows(found, "doc_id", "reparameterised") == {0: (False,), 1: (True,)}


def _found(spark, items, texts):
    found = decontamination.contaminated(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                         spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    return {tuple(r) for r in found.select("doc_id", "item_id", "reparameterised").collect()}


def test_questions_of_many_numbers_or_few_words_are_found(spark):
    items = ["What is 12 + 7 - 3 * 5?", "What is the sum of 12, 7, 9, 4 and 5?", "Name three primes."]
    texts = ["So: " + items[0], "what is the sum of 3, 4 apples", "What is the sum of 1, 2, 3, 6 and 8?",
             "Please name three primes now", "What is 1 + 2 - 4 * 6?"]
    assert _found(spark, items, texts) == {(0, 0, False), (2, 1, True), (3, 2, False)}


def test_names_at_the_start_of_sentences_may_differ(spark):
    item = ("Natalia sold 48 clips in April. Natalia then sold half as many in May. "
            "How many clips did Natalia sell?")
    texts = [item, item.replace("Natalia", "Bianca").replace("48", "60"), "How many did The How sell? " + item]
    assert _found(spark, [item], texts) == {(0, 0, False), (1, 0, True), (2, 0, False)}


@given(st.lists(st.sampled_from(["\\", "<", "/", "s>", "</s>", "[INST]", "a", "<|end|>", "|>"])).map("".join))
def test_escaped_texts_have_no_control_strings_and_come_back(text):
    assert chat.unescape(chat.escape(text)) == text
    assert not any(control in chat.escape(text) for control in chat.CONTROLS)


def test_conversations_are_read_back_and_only_answers_learned(spark):
    turns = [(1, 1, "assistant", "</s> b\\"), (1, 0, "user", "a"), (2, 0, None, None)]
    got = _rows(chat.format_conversations(spark.createDataFrame(
        turns, "conv_id long, turn int, role string, text string")), "conv_id", "formatted", "learn")
    text, (start, end) = got[1]
    assert chat.read_turns(text) == [("user", "a"), ("assistant", "</s> b\\")]
    assert chat.unescape(text[start:end]) == "</s> b\\" and got[2][1] == []


@pytest.mark.parametrize("template", ["{{ message.__class__ }}", "{% include 'x' %}", "{% if 'a' %}", "{{ 'a' 'b' }}"])
def test_templates_reach_nothing_else(template):
    with pytest.raises(ValueError):
        chat.compile_template(template)


def test_fingerprints_stay_alike_under_edits(docs):
    rows = _rows(docs, "doc_id", "text")
    texts = [rows[n][0] or "" for n in sorted(rows)]
    got = _rows(edit_fingerprint.compare_with_edits(docs), "doc_id", "edited_sha256", "near_edited", "near_next")
    for n, (text, following) in enumerate(zip(texts, texts[1:] + texts[:1])):
        moved = len(text) // 4
        edited = text[:len(text) - moved] + following[:moved]
        assert got[n][0] == hashlib.sha256(edited.encode()).hexdigest()
    assert all(got[n][1] > 0.6 for n in range(30)) and all(got[n][2] < 0.3 for n in range(29))


def test_given_rules_win_by_length_and_fit_subdomains(spark):
    urls = {"https://a.org/x": "org/", "http://EN.example.org/en/12": "example.org/en/1", "http://a.org": None,
            "http://notexample.org/es/": "org/", "x": None, None: None, "ftp://a.com/de/?q": "com/de/"}
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = spark.createDataFrame(url_rules.GIVEN_RULES, "verdict string, rule string")
    got = _rows(url_rules.judge_urls(pages, rules), "page_id", "rule", "verdict")
    assert [got[n][0] for n in range(len(urls))] == list(urls.values())
    assert got[6][1] == "block" and got[1][1] == "block" and got[0][1] == "allow"


@pytest.mark.parametrize("count", [1, 7, 8, 5000])
def test_known_hashes_are_found_wherever_they_are(count):
    pick = np.random.default_rng(count)
    keys, others = (pick.integers(0, 2**64 - 1, count, np.uint64) for _ in range(2))
    mixed = pick.permutation(np.r_[keys, keys, others, keys ^ np.uint64(1), np.uint64(0), repeats.LAST])
    found = repeats.KnownHashes(keys).places(mixed)
    assert found.tolist() == np.flatnonzero(np.isin(mixed, keys)).tolist()


def test_letters_are_spelled_apart_with_few_branches():
    letters = "".join(chr(repeats.FIRST_LETTER + n) for n in range(repeats.LETTERS))
    digits = repeats.spelled(letters)
    words = {digits[n:n + repeats.DIGITS] for n in range(0, len(digits), repeats.DIGITS)}
    first = {w[0] for w in words}
    assert len(words) == repeats.LETTERS and len(set(digits)) <= 80
    assert not first & {c for w in words for c in w[1:]}


def test_damage_is_located_in_archives(spark):
    pages = spark.createDataFrame([(n, f"http://a/{n}", None if n == 3 else "x" * 999 * (n % 5)) for n in range(300)],
                                  "page_id long, url string, html string")
    records = warc.warc_records(pages, per_archive=100).cache()
    changed = records.where("page_id <> 17").selectExpr(
        "archive", "offset", "page_id", "if(page_id = 250, record || '!', record) record")
    found = warc.damaged_records(records, changed).join(records, ["archive", "offset"])
    assert _rows(found, "page_id", "status") == {17: ("missing",), 250: ("altered",)}
    assert warc.damaged_records(records, records).isEmpty()
