"""Corpus operators against brute-force versions on small invented texts, odd rows included."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

from corpus_pipeline import known_language
from spendledger.llm import language_id
from spendledger.llm.decontamination import LEAK_WORDS, MASKS, find_leaks, masks_for, remove_leaks
from spendledger.llm.language_id import learn_languages, predict_languages
from spendledger.llm.license_scan import LICENSE_NOTICES, patience_align, scan_licenses
from spendledger.llm.piece_encoding import PieceTransducer, decode_pieces, encode_pieces, read_model
from spendledger.llm.sharding import write_shards
from spendledger.llm.simhash import cells, fingerprint, keep_one_of_each, near_duplicates, segment_counts
from spendledger.llm.substring_dedup import remove_repeated_words
from spendledger.llm.suffix_dedup import remove_repeated_bytes, remove_repeated_text
from spendledger.llm.tables import BATCH_BYTES, Steps
from spendledger.llm.token_files import TextEncoder, read_token_files, write_token_files
from spendledger.llm.vector_search import build_index, search

SCHEMA = "doc_id long, text string, marks string, size int"


def _words(seed, n):
    """Invented words."""
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefghij") for _ in range(draw.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts():
    shared, other = " ".join(_words(1, 60)), " ".join(_words(2, 40))
    return [
        (1, f"{' '.join(_words(3, 30))} {shared} end"), (2, f"{shared} {other}"), (3, None), (4, ""), (5, "  \n\t "),
        (6, f"Zoë 😀 {shared} {shared}"), (7, "short"), (8, f"{other}\n\nnew  {other}"), (9, "ab" * 300), (None, shared),
        (None, other), (10, " ".join(_words(4, 3000))), (2, f"{shared} {other}"), (11, "the same"),
    ]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "kept", 1) for i, t in texts], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def _sorted(rows):
    return sorted(rows, key=repr)


def test_repeated_bytes(spark, docs, texts, nothing):
    seen = {}
    data = [(t or "").encode() for _, t in texts]
    for d in data:
        for i in range(len(d) - 49):
            seen[d[i : i + 50]] = seen.get(d[i : i + 50], 0) + 1
    want = []
    for (doc_id, _), d in zip(texts, data):
        gone = bytearray(len(d))
        for i in range(len(d) - 49):
            if seen[d[i : i + 50]] > 1:
                gone[i : i + 50] = b"\1" * 50
        want.append((doc_id, bytes(b for b, g in zip(d, gone) if not g), "kept"))
    found = remove_repeated_bytes(spark, docs, 50).collect()
    assert _sorted((r.doc_id, bytes(r.kept), r.marks) for r in found) == _sorted(want)
    assert remove_repeated_text(spark, nothing).columns == nothing.columns


def test_repeated_words(spark, docs, texts, nothing):
    words = [(i, (t or "").encode().split()) for i, t in texts]
    first = {}
    for i, w in words:
        for k in range(len(w) - 12):
            first[tuple(w[k : k + 13])] = min(first.get(tuple(w[k : k + 13]), np.inf), np.inf if i is None else i)
    want = []
    for i, w in words:
        gone = [False] * len(w)
        for k in range(len(w) - 12):
            if first[tuple(w[k : k + 13])] < (np.inf if i is None else i):
                gone[k : k + 13] = [True] * 13
        want.append((i, b" ".join(x for x, g in zip(w, gone) if not g).decode()))
    assert _sorted((r.doc_id, r.kept) for r in remove_repeated_words(spark, docs).collect()) == _sorted(want)
    assert remove_repeated_words(spark, nothing).count() == 0


def test_near_duplicates(spark, docs, texts, nothing):
    prints = [fingerprint(t or "") for _, t in texts]
    group = list(range(len(prints)))
    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(texts, group) if h == g and i is not None), default=None) for g in group}
    found = near_duplicates(spark, docs)
    assert _sorted((r.doc_id, r.component_id) for r in found.collect()) == _sorted(
        (i, least[g]) for (i, _), g in zip(texts, group))
    assert keep_one_of_each(spark, docs).count() == len(set(group))
    assert keep_one_of_each(spark, nothing).count() == 0


def test_fingerprints_are_majorities_of_shingle_hashes():
    def plain(text):
        words = "".join(c.lower() if c.isascii() else c for c in text).encode().split()
        shingles = [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))

    for text in ("", " \n", "One", "One two", "A b c d", "É É é x\x85y\u00a0z A", "a b c d e f " * 50, "x y\vz\fw q r"):
        assert fingerprint(text) == plain(text), text


def test_close_fingerprints_share_a_cell():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 5000, np.uint64)
    flipped = prints.copy()
    for _ in range(4):
        flipped ^= np.uint64(1) << rng.integers(0, 64, 5000).astype(np.uint64)
    shared = np.zeros(5000, bool)
    for mask in cells(4):
        shared |= (segment_counts(prints) ^ segment_counts(flipped)) & np.uint64(mask) == 0
    assert shared.all()


def test_masks_find_every_stretch_with_a_fifth_replaced():
    from itertools import combinations

    looked = [sum(1 << i for i, c in enumerate(m) if c == "1") << at for m in MASKS for at in range(LEAK_WORDS - len(m) + 1)]
    for replaced in combinations(range(LEAK_WORDS), LEAK_WORDS // 5):
        changed = sum(1 << i for i in replaced)
        assert any(not mask & changed for mask in looked)


def test_masks_find_reworded_items_of_every_length():
    from itertools import combinations

    for words in range(5, LEAK_WORDS + 1):
        looked = [{i + at for i, c in enumerate(m) if c == "1"} for m in masks_for(words) for at in range(words - len(m) + 1)]
        assert all(any(not mask & set(replaced) for mask in looked) for replaced in combinations(range(words), words // 5))


def test_short_items_leak(spark):
    item, tiny = _words(11, 5), _words(12, 3)
    rows = [(k, " ".join([*_words(13, 9), *item[:k], "other", *item[k + 1 :], "end"])) for k in range(5)]
    rows += [(5, " ".join(tiny).upper()), (6, " ".join([*tiny, "more"])), (7, " ".join(["other", "other", *item[2:]]))]
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(tiny))], "item_id long, text string")
    found = find_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    assert _sorted((r.doc_id, r.item_id, r.first_word) for r in found) == [*((k, 1, 9) for k in range(5)), (5, 2, 0)]


def test_leaks(spark, nothing):
    item, other = _words(5, 30), _words(6, 10)
    reworded = [w if k % 6 else "other" for k, w in enumerate(item)]
    half = [w if k % 2 else "other" for k, w in enumerate(item)]
    rows = [(1, " ".join(_words(7, 50) + item)), (2, " ".join(reworded).upper()), (3, " ".join(half)), (4, None), (5, ""),
            (6, " ".join(other)), (7, " ".join(item[:9])), (None, " ".join(item))]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in rows], SCHEMA)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(item)), (3, " ".join(other)), (4, None), (5, "")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.first_word) for r in find_leaks(spark, docs, benchmark).collect()}
    assert {(a, b) for a, b, _ in found} == {(1, 1), (2, 1), (6, 3), (None, 1)} and (1, 1, 50) in found
    kept = remove_leaks(spark, docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {3, 4, 5, 7} and kept.columns == docs.columns
    assert remove_leaks(spark, docs, benchmark.limit(0)).count() == len(rows)
    assert remove_leaks(spark, nothing, benchmark).count() == 0


def test_licenses(spark, docs):
    assert patience_align(list("axbyc"), list("abc")) == [(0, 0), (2, 1), (4, 2)]
    rows = [(k, f"some words\n{text.upper()}\nmore {text}") for k, (_, text) in enumerate(LICENSE_NOTICES)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string"), LICENSE_NOTICES).collect()
    assert all([m.license for m in r.licenses] == [LICENSE_NOTICES[r.doc_id][0]] * 2 for r in found)
    assert not any(r.licenses for r in scan_licenses(docs, LICENSE_NOTICES).collect())


def test_licenses_differ_by_name_and_version(spark):
    gnu = "This work is licensed under the GNU General Public License, version"
    want = {
        "Released under the BSD License.": [], "Licensed under CC BY-ND 4.0.": ["CC-BY-ND-4.0"], "Licensed under CC BY 1.0.": [],
        f"{gnu} 2.": ["GPL-2.0"], f"{gnu} 3.": ["GPL-3.0"], f"{gnu} 1.": [], f"{gnu} 3 or later.": ["GPL-3.0-or-later"],
        "This is licensed under the MIT License.": ["MIT"], "Licensed under the Apache License, Version 1.1.": [],
    }
    found = scan_licenses(spark.createDataFrame([(t,) for t in want], "text string"), LICENSE_NOTICES).collect()
    assert {r.text: [m.license for m in r.licenses] for r in found} == want


def test_whole_license_texts_differ_by_their_clauses(spark):
    """License files whose holders and wordings vary; the holders are invented."""
    head = ("Copyright (c) 2020, Example Labs\nRedistribution and use in source and binary forms, with or without\nmodification, are "
            "permitted provided that the following conditions are met:\n\n* Redistributions of source code must retain the above copyright "
            "notice, this\n  list of conditions and the following disclaimer.\n\n* Redistributions in binary form must reproduce the above "
            "copyright notice,\n  this list of conditions and the following disclaimer in the documentation\n  and/or other materials provided "
            "with the distribution.\n\n")
    tail = ('THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
            "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.")
    names = "* Neither the name of Example Labs nor the names of its\n  contributors may be used to endorse or promote products derived from\n  this software without specific prior written permission.\n\n"
    author = "* The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.\n\n"
    advertising = "* All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes software developed by Example Labs.\n\n"
    want = {
        head + tail: ["BSD-2-Clause"], head + names + tail: ["BSD-3-Clause"], head + author + tail: ["BSD-3-Clause"],
        head + advertising + names + tail: ["BSD-4-Clause"],
        "# SPDX-License-Identifier: Apache-2.0\nimport os": ["Apache-2.0"], "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
        "SPDX-License-Identifier: MIT-0": ["MIT-0"], "SPDX-License-Identifier: Apache-1.1": [],
        "licensed under a Creative Commons Attribution 4.0 International License": ["CC-BY-4.0"],
        "the Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported license": ["CC-BY-NC-SA-3.0"],
    }
    found = scan_licenses(spark.createDataFrame([(t,) for t in want], "text string"), LICENSE_NOTICES).collect()
    assert {r.text: [m.license for m in r.licenses] for r in found} == want


def test_shards(spark, docs, texts, nothing, tmp_path):
    many = docs.unionByName(docs).unionByName(docs.filter("doc_id = 2"))
    write_shards(spark, many, f"{tmp_path}/shards", 1000)
    found = spark.read.parquet(f"{tmp_path}/shards")
    assert found.drop("shard").exceptAll(many).isEmpty() and many.exceptAll(found.drop("shard")).isEmpty()
    shards = {}
    for r in found.collect():
        shards.setdefault(r.shard, []).append(len((r.text or "").encode()))
    assert all(sum(sizes) <= 1000 or len([s for s in sizes if s]) == 1 for sizes in shards.values())
    write_shards(spark, nothing, f"{tmp_path}/none")


def test_pieces_equal_the_public_library(spark, docs, texts):
    model = read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    found = decode_pieces(spark, encode_pieces(spark, docs, model), model).collect()
    assert _sorted((r.doc_id, r.piece_ids, r.decoded) for r in found) == _sorted(
        (i, library.encode(t or ""), t or "") for i, t in texts)


def test_unigram_paths_weigh_what_the_public_library_finds():
    """A made-up unigram model with random scores, with and without pieces for bytes."""
    draw = random.Random(7)
    for byte_fallback in (True, False):
        proto = sentencepiece_model_pb2.ModelProto()
        proto.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
        proto.trainer_spec.byte_fallback = byte_fallback
        proto.normalizer_spec.name, proto.normalizer_spec.remove_extra_whitespaces = "identity", False
        add = lambda piece, score, kind: proto.pieces.add(piece=piece, score=score, type=getattr(proto.SentencePiece, kind))
        add("<unk>", 0, "UNKNOWN")
        for value in range(256 * byte_fallback):
            add(f"<0x{value:02X}>", 0, "BYTE")
        for piece in sorted({*"▁abcd", *("".join(draw.choice("▁abcd") for _ in range(draw.randint(2, 5))) for _ in range(200))}):
            add(piece, -draw.uniform(1, 12), "NORMAL")
        model = proto.SerializeToString()
        library, ours = sentencepiece.SentencePieceProcessor(model_proto=model), PieceTransducer(model)
        for _ in range(300):
            text = "".join(draw.choice("  aabbccdd😀é") for _ in range(draw.randint(0, 40)))
            found, expected = np.frombuffer(ours.encode(text), np.int32), library.encode(text)
            # The library adds up in single precision, so paths of equal weight may differ.
            weight = lambda ids: sum(proto.pieces[i].score for i in ids)
            assert ours.decode(found) == library.decode(expected) and weight(found) == pytest.approx(weight(expected))


def test_steps_hand_long_texts_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    batches = Steps(spark, job="batches").step(texts.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(b["n"] for b in batches) == 300
    assert max(b["size"] for b in batches) < 2 * BATCH_BYTES


def test_token_files_read_back(spark, docs, texts, nothing, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    write_token_files(spark, docs, content, f"{tmp_path}/files")
    tokenizer = Tokenizer.from_str(content)
    found = sorted(read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    want = [(i, np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4").tobytes()) for i, t in texts]
    assert _sorted((r.doc_id, bytes(r.ids)) for r in found) == _sorted(want)
    assert [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found[:-1])]).tolist()
    assert [r.doc_id for r in found] == sorted((i for i, _ in texts), key=lambda i: (i is not None, i or 0))
    write_token_files(spark, nothing, content, f"{tmp_path}/none")


def test_texts_with_nul_keep_all_tokens():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        content = file.read()
    encoder, tokenizer = TextEncoder(content), Tokenizer.from_str(content)
    # Deliberately corrupted texts, made up for this test.
    for text in (" one two th\0ree", "one\0 two three", "\0", " \0 one", " one two three"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_search_is_exact(spark):
    draw = np.random.default_rng(1)
    vectors = [(i, draw.normal(size=8).round(1).tolist()) for i in range(300)] + [
        (300, None), (301, [None] * 8), (302, [float("nan")] * 8), (303, []), (304, [0.0] * 8), (305, [0.0] * 8)]
    table = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    whole = {i: np.floor(1024 * np.array(v)).astype(int) for i, v in vectors if i < 300 or i > 303}
    want = set()
    for q in (0, 100, 200, 304):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        want |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    queries = table.filter("vec_id IN (0, 100, 200, 300, 304)")
    assert {tuple(r) for r in search(spark, queries, build_index(table, block_rows=70)).collect()} == want


def test_search_shuffles_queries_to_the_index(spark):
    table = spark.createDataFrame([(i, [float(i), 1.0]) for i in range(200)], "vec_id long, embedding array<double>")
    found = search(spark, table.filter("vec_id % 2 = 0"), build_index(table, block_rows=20))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin [lane" in plan and "BroadcastHashJoin [lane" not in plan
    assert found.count() == 1000


def test_search_with_large_components(spark):
    vectors = {0: [1e6, 1.0], 1: [1e6, -2.5], 2: [-1e6, 3.0], 3: [0.5, 4.0], 4: [0.5, 1e9]}
    table = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    whole = {i: [int(x * 1024) for x in v] for i, v in vectors.items()}
    best = sorted((-sum(a * b for a, b in zip(whole[0], v)), i) for i, v in whole.items() if i)
    found = search(spark, table.filter("vec_id = 0"), build_index(table)).collect()
    assert {tuple(r) for r in found} == {(0, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}


def test_languages(spark, docs, nothing):
    rows = [(f"{a} {b}", lang) for lang, words in (("x", _words(8, 9)), ("y", [w.translate(str.maketrans("abcdefghij", "qrstuvwxyz"))
                                                                               for w in _words(9, 9)])) for a in words for b in words]
    model = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    judged = predict_languages(spark, spark.createDataFrame([("bad cafe", ""), ("tux zury", ""), ("12 !", ""), (None, ""), ("² ½ ① Ⅷ", "")],
                                                            "text string, score string"), model).collect()
    assert [r.lang_pred for r in judged] == ["x", "y", "und", "und", "und"] and all(0 <= r.score <= 1 for r in judged)
    untrained = learn_languages(nothing.selectExpr("text", "marks AS lang"))
    assert {r.lang_pred for r in predict_languages(spark, docs, untrained).collect()} == {"und"}


def test_long_texts_lose_no_ngrams(monkeypatch):
    """Cut anywhere, a text has the features that it has as a whole."""
    texts = ["abc déf ghi", "", "x" * 9, "İi ΣΑΣ ok"]
    found = []
    for block in (1 << 17, 1, 4, 5):
        monkeypatch.setattr(language_id, "_BLOCK", block)
        features = [[] for _ in texts]
        for of, starts, rows in language_id._blocks(texts):
            for i, begin, end in zip(of, starts, [*starts[1:], len(rows)]):
                features[i] += rows[begin:end].tolist()
        found.append(features)
    assert found[1:] == found[:1] * 3


def test_unlabelled_documents_stay(spark, docs, texts):
    unlabelled = docs.selectExpr("doc_id", "text", "CAST(NULL AS string) AS lang")
    found = known_language(spark, unlabelled, "")
    assert found.columns == unlabelled.columns
    assert _sorted((r.doc_id, r.text) for r in found.collect()) == _sorted((i, t) for i, t in texts if (t or "").strip())
