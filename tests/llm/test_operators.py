"""Operators on small tables built here, against brute force, round trips and odd rows."""

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tractwise.llm import (
    decontamination,
    licences,
    neighbours,
    pieces,
    privacy,
    quality,
    repeats,
    secrets,
    similarity,
    token_files,
)
from tractwise.session import new_run_folder

TOKENIZERS = os.environ["TOKENIZER_DIR"]
#: Clashing names and types that operators must leave alone or ignore.
SCHEMA = "doc_id bigint, text string, n_words string, entry int, shard string, component_id string"


def documents(spark, texts):
    return spark.createDataFrame([(i, t, None, i, "x", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def prose(seed, count, vocabulary=4000):
    return " ".join(f"w{k}" for k in np.random.default_rng(seed).integers(0, vocabulary, count))


ODD = [None, "", "  \n\t", "one", "Ünïcode wörds, ß and 漢字 🙂", "a" * 70_000, "same again", "same again"]


def test_benchmark_passages_equal_brute_force(spark):
    items = [prose(1, 14), prose(2, 30), "short item", None, "", prose(2, 30)]
    texts = ODD + [prose(3, 20) + " " + prose(2, 30)[:90].upper() + " " + prose(4, 20), "x Short, item! y", prose(1, 14)]
    benchmark = spark.createDataFrame([(i, t) for i, t in enumerate(items)], "item_id int, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = [word.findall((t or "").translate(lower)) for t in texts]
    for blocks in (200_000, 7):
        found = {r["doc_id"]: r for r in decontamination.contamination_report(decontamination.find_benchmark_passages(
            documents(spark, texts), benchmark, block_windows=blocks)).collect()}
        assert len(found) == len(texts)
        for i, own in enumerate(words):
            hit, held = set(), set()
            for k, item in enumerate(items):
                w = word.findall((item or "").lower())
                for a in range(max(1, len(w) - 9) if w else 0):
                    window = w[a:a + 10]
                    for at in range(len(own) - len(window) + 1):
                        if own[at:at + len(window)] == window:
                            hit.update(range(at, at + len(window)))
                            held.add(str(k))
            assert (found[i]["n_hit"], found[i]["n_items"]) == (len(hit), len(held)), i
            assert found[i]["items_sha256"] == hashlib.sha256(",".join(sorted(held)).encode()).hexdigest()


def test_similar_classes_equal_brute_force(spark):
    base = prose(5, 200).split()
    near = [" ".join(base[:k] + [f"new{k}"] + base[k + 1:]) for k in range(0, 200, 9)]
    far = [" ".join(base[:100]) + " " + prose(50 + k, 100) for k in range(5)]
    texts = ODD + near + near[:3] + far + [" ".join(base)]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or ""))
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    found = {r["doc_id"]: r for r in similarity.similar_classes(documents(spark, texts)).collect()}
    assert [found[i]["component_id"] for i in range(len(texts))] == component
    assert [found[i]["n_shingles"] for i in range(len(texts))] == [len(s) for s in sets]


def test_repeated_passages_equal_brute_force(spark):
    shared = prose(7, 45)
    texts = ODD + [prose(8, 30) + " " + shared, shared + "\n" + prose(9, 25), prose(10, 5) + "  " + shared, "go " * 60, shared]
    seen, want = set(), []
    for t in texts:
        w, gone = re.findall(r"[^\x20\x09-\x0D]+", t or ""), set()
        for k in range(len(w) - 19):
            if tuple(w[k:k + 20]) in seen:
                gone.update(range(k, k + 20))
            seen.add(tuple(w[k:k + 20]))
        want.append((" ".join(x for k, x in enumerate(w) if k not in gone), len(w), len(gone)))
    found = {r["doc_id"]: r for r in repeats.remove_repeats(documents(spark, texts)).collect()}
    assert [(found[i]["text"], found[i]["n_words"], found[i]["n_removed"]) for i in range(len(texts))] == want


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    path, model = new_run_folder(spark, "test-tokens"), f"{TOKENIZERS}/word_bpe_49k.json"
    token_files.write_token_files(documents(spark, ODD), path, model)
    tokenizer, start = Tokenizer.from_file(model), 0
    for r in token_files.read_token_files(spark, path).orderBy("doc_id").collect():
        ids = tokenizer.encode(ODD[r["doc_id"]] or "", add_special_tokens=False).ids + [1]
        assert (r["ids"], r["start"]) == (ids, start)
        start += len(ids)
    ranks = np.array([0, 255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1], np.uint32)
    assert (token_files.decode_ranks(*token_files.encode_ranks(ranks), len(ranks)) == ranks).all()


def test_pieces_equal_the_library_and_decode(spark):
    from sentencepiece import SentencePieceProcessor

    model = f"{TOKENIZERS}/piece_bpe_32k.model"
    library = SentencePieceProcessor(model_file=model)
    texts = [t for t in ODD if t is None or len(t) < 1000] + ["  two  spaces\n\n and lines ", "=" * 90, "representations of 2024!",
                                                                 "a" * 59, "ab" * 30, "漢字テスト 😀x\u0001é"]
    for r in pieces.encode(documents(spark, texts), model).collect():
        text = texts[r["doc_id"]]
        assert r["decoded"] == text
        assert r["ids"] == (None if text is None else library.encode(text)), text


def test_texts_of_a_shard_travel_compressed():
    texts = [f"The committee met on day {i} and put off its report." if i % 7 else "" for i in range(3000)]  # made up for the test
    shards = pa.array([i % 3 for i in range(3000)], pa.int32())
    rows = pa.RecordBatch.from_arrays([pa.array(range(3000), pa.int64()), pa.array(texts), shards], ["doc_id", "text", "shard"])
    packed, = pieces._packed(iter([rows]))
    assert packed["shard"].to_pylist() == [0, 1, 2] and 3 * packed.nbytes < rows.nbytes
    found = [pieces._unpacked(pa.chunked_array([packed["block"].slice(k, 1)])) for k in range(3)]
    for k, table in enumerate(found):
        assert table["doc_id"].to_pylist() == list(range(k, 3000, 3)) and table["text"].to_pylist() == texts[k::3]


def test_neighbours_find_nearly_all_and_skip_unusable_vectors(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(1500, 12)).astype(np.float32)
    vectors[700:760] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [
        (2000, None), (2010, [0.0] * 12), (2020, [float("nan")] * 12), (2030, [1.0, None] * 6), (2040, [])]
    table = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    found = {}
    for r in neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = np.round(unit @ unit[q], 9)
        near[q] = -2
        hits += len(set(found[q]) & set(np.lexsort((np.arange(1500), -near))[:5].tolist()))
    assert set(found) == set(range(0, 1500, 50)) and hits >= 0.9 * 150
    assert found[0] == [700, 701, 702, 703, 704]
    few = table.filter("vec_id < 3")
    assert neighbours.nearest_neighbours(few, F.col("vec_id") == 0).count() == 2


@pytest.mark.parametrize("noise", [0, 1e-3])
def test_neighbours_of_lone_vectors_among_many_copies(spark, noise):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(1500, 12))
    lone = np.arange(1500) % 50 < 2
    vectors[~lone] = vectors[rng.integers(0, 40, (~lone).sum())] + noise * rng.normal(size=((~lone).sum(), 12))
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id int, embedding array<float>")
    found = neighbours.nearest_neighbours(table, F.col("vec_id") % 50 == 0).groupBy("query_id").count().collect()
    assert {r["query_id"]: r["count"] for r in found} == dict.fromkeys(range(0, 1500, 50), 5)


def test_bucket_search_keeps_only_the_nearest_products():
    rng = np.random.default_rng(3)
    tables = [pa.table({"entry": np.arange(n), "vector": pa.array(list(rng.normal(size=(n, 4))), pa.list_(pa.float32()))}) for n in (4096, 2000)]
    tracemalloc.start()
    found = neighbours._nearest_in_bucket(6)(None, *tables)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows >= 6 * 4096 and peak < 4096 * 2000 * 8 / 2


def test_quality_is_learnt_and_holds_for_unseen_texts(spark):
    texts = [prose(k, 60 + k % 40) if k % 3 else prose(k, 60).replace(" ", "### ") for k in range(300)] + [None, ""]
    labels = spark.createDataFrame([(k, int(k % 3 > 0)) for k in range(200)] + [(None, 1), (1, None)], "doc_id int, quality int")
    rows = documents(spark, texts)
    scored = {r["doc_id"]: r["quality_score"] for r in quality.score(rows, quality.fit(rows, labels)).collect()}
    assert len(scored) == 302 and all(0 <= s <= 1 for s in scored.values())
    assert np.mean([(scored[k] >= 0.5) == (k % 3 > 0) for k in range(200, 300)]) > 0.95


def test_secrets_are_masked_and_plain_long_words_stay(spark):
    # keys below are made up for the test
    key = "9f86d081884c7d659a2feaa0c55ad015a3bf4f1b"
    texts = [None, "", f'set token = "{key}" now', f"see commit {key} for it", "an internationalization_of_standard_components"]
    found = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, texts), secrets.fit(spark)).collect()}
    assert found == {0: None, 1: "", 2: 'set token = "[secret]" now', 3: texts[3], 4: texts[4]}


def test_short_assigned_secrets_are_masked(spark):
    # passwords below are made up for the test
    texts = ['password="k3Xw9TzQ41" and é pwd: R7!x@q2Lm#', "password = username", "the key: value pairs", "token = get_token()"]
    found = {r["doc_id"]: r["text"] for r in secrets.redact_secrets(documents(spark, texts), secrets.fit(spark)).collect()}
    assert found == {0: 'password="[secret]" and é pwd: [secret]', 1: texts[1], 2: texts[2], 3: texts[3]}


def test_surrogates_are_consistent_distinct_and_alike(spark):
    # people, numbers and addresses below are made up for the test
    texts = [None, "", "mail eva.12@mail.example.com or +1 (212) 555-0100", "again eva.12@mail.example.com, card 4111 1111 1111 1111",
             "Mrs. Eva Stone met Mr. Paul Stone; card 4111111111111111 from 10.20.30.40", "EVA.12@MAIL.EXAMPLE.COM"]
    found = {r["doc_id"]: r for r in privacy.replace_personal_data(documents(spark, texts), "key").collect()}
    assert [found[i]["n_replaced"] for i in range(6)] == [0, 0, 2, 2, 4, 1]
    mail = found[2]["text"].split()[1]
    assert mail in found[3]["text"] and found[5]["text"] == mail.upper() and "eva" not in mail
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}$", found[2]["text"])
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", found[3]["text"])[0]
    assert card.replace(" ", "") in found[4]["text"] and card != "4111 1111 1111 1111"
    women, men = (privacy.FIRST_NAMES[g, "latin"] for g in "fm")
    assert re.search(r"Mrs\. (\w+)", found[4]["text"])[1] in women and re.search(r"Mr\. (\w+)", found[4]["text"])[1] in men


def test_all_mentions_of_a_person_agree_and_national_numbers_are_found(spark):
    # people and numbers are made up for the test
    texts = ["Mr. Paul Stone came. Paul Stone sat; Mr. Stone spoke. Then Paul left Stonewall with Mrs. Ann McStone.", "Paul Stone alone",
             "call (212) 555-0100, 212-555-0100, 030 1234567, 01 23 45 67 89 or 8 (495) 123-45-67 by 05-06-2020 10:30"]
    found = {r["doc_id"]: r for r in privacy.replace_personal_data(documents(spark, texts), "key").collect()}
    given, family = re.match(r"Mr\. (\S+) (\w+) came", found[0]["text"]).groups()
    assert (given, family) != ("Paul", "Stone")
    assert re.fullmatch(rf"Mr\. {given} {family} came\. {given} {family} sat; Mr\. {family} spoke\. Then {given} left Stonewall"
                        r" with Mrs\. \w+ (?!McStone)\w+\.", found[0]["text"])
    assert found[1]["text"] == texts[1] and found[2]["n_replaced"] == 5
    assert re.sub(r"\d", "0", found[2]["text"]) == re.sub(r"\d", "0", texts[2]) and found[2]["text"].endswith(" by 05-06-2020 10:30")
    assert not any(number in found[2]["text"] for number in ("555-0100", "030 1234567", "01 23 45 67 89", "123-45-67"))


def test_surrogates_suffice_for_many_names(spark):
    # names are made up for the test
    names = spark.range(34_000).select(F.col("id").alias("doc_id"), F.concat(
        F.lit("Mr. Q"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("text"))
    found = privacy.replace_personal_data(names, "key")
    assert found.select("text").distinct().count() == 34_000
    assert found.join(names, "text").count() == 0


def test_licence_notices_are_named_and_other_uses_ignored(spark):
    texts = [None, "", "Intro.\nReleased under the MIT License.\nMore.", "Licensed under CC BY-NC 4.0.",
             "You need a driving license for this car."] + [prose(k, 30) for k in range(20)]
    found = {(r["doc_id"], r["family"]) for r in licences.find_licences(documents(spark, texts)).collect()}
    assert found == {(2, "MIT"), (3, "CC-BY-NC")}


def test_wrapped_licence_headers_are_named(spark):
    gpl = """/*
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 */"""
    lgpl = """# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version."""
    bsd = """Copyright 2020 the authors

Redistribution and use in source and binary
forms, with or without modification, are
permitted provided that the following conditions are met:"""
    mpl = """// This Source Code Form is subject to the terms of the Mozilla
// Public License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at the address below."""
    several = prose(1, 40) + "\nLicensed under CC BY 4.0\nReleased under the MIT\nLicense\n" + prose(2, 40)
    texts = [gpl, lgpl, bsd, mpl, several, "Ask for\npermission before you\nredistribute it."] + [prose(k, 30) for k in range(20)]
    found = sorted((r["doc_id"], r["family"]) for r in licences.find_licences(documents(spark, texts)).collect())
    assert found == [(0, "GPL-3.0"), (1, "LGPL"), (2, "BSD"), (3, "MPL-2.0"), (4, "CC-BY"), (4, "MIT")]


@pytest.mark.parametrize("run", [
    lambda d, v: similarity.similar_classes(d), lambda d, v: repeats.remove_repeats(d),
    lambda d, v: pieces.encode(d, f"{TOKENIZERS}/piece_bpe_32k.model"), lambda d, v: privacy.replace_personal_data(d, "k"),
    lambda d, v: neighbours.nearest_neighbours(v, F.col("vec_id") % 50 == 0),
    lambda d, v: decontamination.find_benchmark_passages(d, d.select(F.col("doc_id").alias("item_id"), "text"))])
def test_empty_tables_stay_empty(spark, run):
    vectors = spark.createDataFrame([], "vec_id bigint, embedding array<float>")
    assert run(documents(spark, ["x"]).filter("false"), vectors).count() == 0


def test_words_cut_at_signs_give_the_same_ids():
    import pyarrow as pa
    from tokenizers import Tokenizer

    from tractwise.llm.words import between_spaces, words_of

    model = f"{TOKENIZERS}/word_bpe_49k.json"
    rng, signs = np.random.default_rng(17), ["a", "B", "'", "'s", "'ll", "!", "...", "-", "_", "7", "42", "é", "é", "漢", "“", " ", "t", "x's!", "!'t"]
    texts = ["".join(rng.choice(signs, 40)) for _ in range(2000)]
    tokenizer, library, found = token_files.WordTokenizer(model), Tokenizer.from_file(model), []
    for _, _, words in words_of(pa.array(texts), between_spaces(), kinds=token_files._letters_and_signs(), most=9000):
        ids, counts = tokenizer.encode(words, 1)
        found += [part.tolist() for part in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [library.encode(t, add_special_tokens=False).ids + [1] for t in texts]
