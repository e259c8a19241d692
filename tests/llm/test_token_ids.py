"""Token ids against the tokenizer libraries, on made-up texts with odd ones among them."""

from __future__ import annotations

import hashlib
import os
import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest

from fundflow.llm.alignment import Aligner, alignment_report
from fundflow.llm.bpe_encoding import BLOCK, Encoder, encode_documents
from fundflow.llm.tokenizer import byte_alphabet

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")

TEXTS = [
    "Don't  stop\n\n now!'s!'t",
    "<|endoftext|> a<|endoftext|><|endoftext|>",
    "naïve 日本語 🎉　x \u0085y",
    "a" * 3000,
    " ",
    "\tb \tb  'x''s it's I'll",
    "<s> hi </s> <0x41> ▁ x",
    "plain words, twice. plain words, twice.",
    "",
    None,
]


def path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f:
        return Encoder(f.read())


def table(spark, texts):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string")


def test_ids_and_decoded_text_equal_the_library(spark, library):
    got = {r["doc_id"]: r for r in encode_documents(table(spark, TEXTS)).collect()}
    for i, text in enumerate(TEXTS):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i]["ids"], "<u4").tolist() == ids
        assert got[i]["decoded"] == library.decode(ids, skip_special_tokens=False) == (text or "")


def test_random_texts_are_cut_without_a_trace(encoder, library):
    r = random.Random(5)
    letters = "ab'sretvlmd !?\t\n 12é日　 .,<|>"
    for _ in range(5000):
        text = "".join(r.choice(letters) for _ in range(r.randint(1, 60)))
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_texts_longer_than_a_block(encoder, library):
    for text in ("some words and more, " * (BLOCK // 10), "日本語" * (BLOCK // 4)):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids


def test_ids_that_are_no_text(encoder, library):
    ids = [39752, 50256, 1] + [encoder.ordinary("日".encode())[0]]
    packed = np.array([*ids, 10**6], "<u4").tobytes()
    assert encoder.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_alignment_equals_a_plain_version(spark, library):
    from sentencepiece import SentencePieceProcessor

    texts = TEXTS + ["plain words once", "twice. 1234 unrelated-words", "ends with a space "]
    pieces = SentencePieceProcessor(model_file=path("piece_bpe_32k.model"))
    library.encode_special_tokens = True
    alphabet = byte_alphabet()
    links, grouped, counts = {}, {}, Counter()
    for doc, text in enumerate(texts):
        whole = f" {text}".encode()
        a = library.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        a_bytes = [bytes(alphabet[c] for c in library.id_to_token(i)) for i in a]
        b_bytes = [
            bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in b
        ]
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            a = b = a_bytes = b_bytes = []
        ends = [set(np.cumsum([len(t) for t in side]).tolist()) for side in (a_bytes, b_bytes)]
        groups = defaultdict(lambda: ([], []))
        for side, (ids, tokens) in enumerate(((a, a_bytes), (b, b_bytes))):
            at = 0
            for i, t in zip(ids, tokens, strict=True):
                at += len(t)
                groups[min(e for e in ends[0] & ends[1] if e >= at)][side].append(i)
        grouped[doc] = len(a), len(b), [groups[e] for e in sorted(groups)]
        links[doc] = [(x, y) for g in groups.values() for x in g[0] for y in g[1]]
        counts.update(set(links[doc]))
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    got = {r["doc_id"]: tuple(r)[1:] for r in alignment_report(table(spark, texts)).collect()}
    for doc, (n_a, n_b, groups) in grouped.items():
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        assert got[doc] == (
            n_a,
            n_b,
            len(groups),
            len(links[doc]),
            sum(counts[p] == best[p[0]] for p in links[doc]),
            sum(counts[p] for p in links[doc]),
            hashlib.sha256(written.encode()).hexdigest() if n_a else "",
        )
    assert sum(n_a > 0 for n_a, _, _ in grouped.values()) >= 10


def test_empty_tables(spark):
    assert encode_documents(table(spark, [])).isEmpty()
    assert alignment_report(table(spark, [])).isEmpty()


def test_texts_are_encoded_and_decoded_in_one_python_pass(spark):
    out = encode_documents(table(spark, TEXTS)).selectExpr("doc_id", "sha2(ids, 256)", "octet_length(ids)", "sha2(decoded, 256)")
    assert out._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_new_words_are_aligned_as_fast_as_known_ones():
    with open(path("byte_bpe_50k.json"), encoding="utf-8") as f, open(path("piece_bpe_32k.model"), "rb") as m:
        aligner = Aligner(f.read(), m.read())
    rng = random.Random(5)

    def seconds(texts: list[str]) -> float:
        start = time.process_time()
        for text in texts:
            aligner.align(text)
        return time.process_time() - start

    # Made-up words; the first texts come again and again, the others only once.
    texts = [" ".join("".join(rng.choices("abcdefghij", k=7)) for _ in range(400)) for _ in range(200)]
    known = min(seconds(texts[:50]) for _ in range(4))
    new = min(seconds(texts[i : i + 50]) for i in (50, 100, 150))
    assert new < 2.5 * known
