"""Token alignment against a plain version over the public libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from spendledger.llm.tables import Steps
from spendledger.llm.token_alignment import align_lengths, align_tokens, byte_characters, read_tokenizers, score_links

SCHEMA = "doc_id long, text string, n_a string, links string"


def test_lengths_are_aligned():
    """Random cuts of the same number of bytes, long equal stretches included."""
    draw = random.Random(2)
    lengths = lambda ends: "".join(chr(y - x) for x, y in zip([0, *ends], ends))
    for _ in range(400):
        n = draw.randint(1, 120)
        a = {x for x in range(1, n) if draw.random() < 0.7}
        b = {x for x in range(1, n) if (x in a) != (draw.random() < draw.choice([0, 0.05, 0.5]))}
        a, b = sorted(a | {n}), sorted(b | {n})
        groups, at = [], (0, 0)
        for one_to_one, i, to_i, j, to_j in align_lengths(lengths(a), lengths(b)):
            assert (i, j) == at
            groups += [a[x] for x in range(i, to_i)] if one_to_one else [a[to_i - 1]]
            assert b[to_j - 1] == groups[-1]
            at = to_i, to_j
        assert at == (len(a), len(b)) and groups == sorted(set(a) & set(b))


def _plain(texts):
    folder = os.environ["TOKENIZER_DIR"]
    one = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    one.encode_special_tokens = True
    other = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    as_byte = byte_characters()
    spelled = lambda piece: bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()
    aligned = []
    for text in texts:
        a = one.encode(" " + (text or ""), add_special_tokens=False).ids
        b = other.encode(text or "")
        a_bytes = [bytes(as_byte[c] for c in one.id_to_token(i)) for i in a]
        b_bytes = [spelled(other.id_to_piece(i)) for i in b]
        if not text or b"".join(a_bytes) != f" {text}".encode() or b"".join(b_bytes) != f" {text}".encode():
            aligned.append(([], []))
            continue
        ends = lambda parts: [sum(map(len, parts[: i + 1])) for i in range(len(parts))]
        a_ends, b_ends = ends(a_bytes), ends(b_bytes)
        groups, i, j = [], 0, 0
        for end in sorted(set(a_ends) & set(b_ends)):
            to_i, to_j = a_ends.index(end) + 1, b_ends.index(end) + 1
            groups.append((a[i:to_i], b[j:to_j]))
            i, j = to_i, to_j
        aligned.append((groups, [(x, y) for g, h in groups for x in g for y in h]))
    counts = Counter(pair for _, links in aligned for pair in set(links))
    highest = defaultdict(int)
    for (x, _), n in counts.items():
        highest[x] = max(highest[x], n)
    for groups, links in aligned:
        names = ";".join(f"{','.join(map(str, g))}|{','.join(map(str, h))}" for g, h in groups)
        yield (sum(len(g) for g, _ in groups), sum(len(h) for _, h in groups), len(groups), len(links),
               sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(names.encode()).hexdigest() if groups else "")


def test_alignment(spark):
    """Invented texts in several scripts; one makes a group of thousands of links."""
    draw = random.Random(4)
    words = ["the", "alignment", "Überraschung", "naïve", "1234567", "don't", "日本語", "Привет", "😀", "\n\n", "  ", "fi", "x" * 20, "<s>", "<|endoftext|>"]
    texts = [None, "", " ", "a", "▁ odd", "a\0b", "\U0001F9D1‍\U0001F680" * 60, "\t tab", "a \n  b\n\n  c  \u3000 d ", "\x1c x\x1f  y", "same text", "same text"]
    texts += [" ".join(draw.choice(words) for _ in range(draw.randint(1, 80))) for _ in range(40)]
    rows = [(i if i % 7 else None, text, "own", "own") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    scored = score_links(align_tokens(spark, docs, *read_tokenizers()), Steps(spark, job="alignment")).collect()
    found = [(r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups_sha256) for r in scored]
    expected = [(row[0], *values) for row, values in zip(rows, _plain(texts))]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert score_links(align_tokens(spark, docs, *read_tokenizers()), Steps(spark, job="alignment")).count() == 0
