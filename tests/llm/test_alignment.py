"""Aligned tokens against the tokenizers' own output on whole texts."""

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from podium.llm import alignment

SCHEMA = "doc_id long, text string, block long"


def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return a.read(), b.read()


def made_up_texts():
    """Words with all kinds of white space, special tokens, other scripts and rare characters between them."""
    rng = random.Random(9)
    words = ["The", "cat's", "don't", "3.14", "1234567", "naïve", "中文字", "🙂", "<|endoftext|>", "<s>", "<0x41>", "\x00", "é", "quick,", "(brown)", "--", "ﬁ", "मेरा", "'s"]
    gaps = [" "] * 12 + ["  ", "   ", "\n", " \n ", "\t", " ", "  ", "　", "  ", "\r\n", "", " ́", "\x0b", "\x85 "]
    texts = ["".join(w for _ in range(rng.randint(1, 60)) for w in (rng.choice(words), rng.choice(gaps))) for _ in range(150)]
    return list(enumerate([*texts, None, "", " ", "  ", "\n", "a", " a", "a ", "a▁b", "▁", "x y" * 20_000, "z" * 3_000, texts[0]]))


def expected(rows):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    tokenizer_json, model = files()
    a, b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=model)
    a.encode_special_tokens = True
    letters = {c: i for i, c in enumerate(sorted(c for c in a.get_vocab() if len(c) == 1))}
    visible = [ord(c) for c in letters if ord(c) < 256]
    values = visible + [v for v in range(256) if v not in visible]
    out, links_of, pair_counts = {}, {}, Counter()
    for doc_id, text in rows:
        out[doc_id], links_of[doc_id] = (0, 0, 0, 0, ""), []
        if not text:
            continue
        ids_a, ids_b = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
        bytes_a = [bytes(values[letters[c]] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            continue
        i = j = end_a = end_b = 0
        groups, group, links = [], ([], []), []
        while i < len(bytes_a) or j < len(bytes_b):
            if end_a <= end_b and i < len(bytes_a):
                end_a, i = end_a + len(bytes_a[i]), i + 1
                group[0].append(str(ids_a[i - 1]))
                new = [(i - 1, j - 1)] if end_b > end_a - len(bytes_a[i - 1]) else []
            else:
                end_b, j = end_b + len(bytes_b[j]), j + 1
                group[1].append(str(ids_b[j - 1]))
                new = [(i - 1, j - 1)]
            links += new
            if end_a == end_b:
                groups.append(",".join(group[0]) + "|" + ",".join(group[1]))
                group = ([], [])
        links_of[doc_id] = [(ids_a[x], ids_b[y]) for x, y in links]
        pair_counts.update(links_of[doc_id])
        out[doc_id] = (len(bytes_a), len(bytes_b), len(groups), len(links), hashlib.sha256(";".join(groups).encode()).hexdigest())
    highest = Counter()
    for (_, second), n in pair_counts.items():
        highest[second] = max(highest[second], n)
    return {
        i: (*out[i][:4], sum(pair_counts[p] == highest[p[1]] for p in links_of[i]), sum(pair_counts[p] for p in links_of[i]), out[i][4]) for i in out
    }


@pytest.mark.parametrize("block_bytes", [alignment.BLOCK_BYTES, 300])
def test_alignment_equals_the_tokenizers_on_whole_texts(spark, block_bytes):
    rows = made_up_texts()
    documents = spark.createDataFrame([(i, t, 1) for i, t in rows], SCHEMA).repartition(3)
    found = alignment.align_tokens(documents, *files(), block_bytes=block_bytes)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == expected(rows)


def test_no_texts(spark):
    assert alignment.align_tokens(spark.createDataFrame([], SCHEMA), *files()).count() == 0


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1000])
def test_pieces_of_the_merge_path_are_stitched(piece):
    rng = np.random.default_rng(piece)
    for _ in range(50):
        last = int(rng.integers(1, 60))
        a, b = (np.append(np.flatnonzero(rng.random(last - 1) < share) + 1, last) for share in (0.4, 0.6))
        whole = np.union1d(a, b)
        ends, of_a, of_b = alignment.merge_path(a, b, piece)
        assert ends.tolist() == whole.tolist()
        assert of_a.tolist() == np.searchsorted(a, whole).tolist() and of_b.tolist() == np.searchsorted(b, whole).tolist()
