"""BPE encoding and decoding: texts to token ids and back, as a byte-level BPE tokenizer file says.

A pair of bytes that stands inside no token of the vocabulary is a certain cut: no merge can
ever reach across it. Long texts are cut at such pairs into fragments that are encoded one by one
and joined, so the merges run on few bytes at a time. Nothing is remembered from text to text:
memory does not grow with the number of different words.

Ids are kept packed, four bytes each, so that a column of them costs little more than the text.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundflow.llm.tokenizer import PIECES, byte_alphabet

ID = np.dtype("<u4")
# Bytes of a text that are encoded at once, if it can be cut there.
BLOCK = 1 << 16
# Texts whose results are held at once on their way back to Spark.
TEXTS = 200
CONTRACTIONS = [b"'s", b"'t", b"'re", b"'ve", b"'m", b"'ll", b"'d"]


class Fragments:
    """Encodes a text fragment by fragment.

    A subclass says which ids a fragment has, and a text may be cut between all pairs of
    neighbouring bytes for which ``cuts`` (at 256 times the first plus the second) is true.
    """

    cuts: np.ndarray

    def ids_of(self, fragment: str) -> np.ndarray:
        raise NotImplementedError

    def ordinary(self, data: bytes) -> bytes:
        """The packed ids of text in which no string is special."""
        out, start, size = [], 0, BLOCK
        while start < len(data):
            end = len(data)
            if start + size < end:
                at = np.flatnonzero(self.cuts[_pairs(data[start : start + size])])
                if not len(at):  # no cut yet: look at a longer block
                    size *= 2
                    continue
                end = start + int(at[-1]) + 1
            out.append(self.ids_of(data[start:end].decode()).tobytes())
            start, size = end, BLOCK
        return b"".join(out)


class Encoder(Fragments):
    """Encodes and decodes texts as the tokenizer described by ``definition`` (JSON) does.

    With ``special`` false, strings of special tokens are ordinary text.
    """

    def __init__(self, definition: str, special: bool = True):
        d = json.loads(definition)
        model, split = d["model"], d["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or d["normalizer"]:
            raise ValueError("only byte-level BPE without a normaliser or an added first space can be encoded")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in d["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings cannot be encoded")
        alphabet = byte_alphabet()

        def bytes_of(token: str) -> bytes:
            known = [alphabet.get(c) for c in token]
            return token.encode() if None in known else bytes(known)

        added = {t["content"]: t["id"] for t in d["added_tokens"]}
        vocabulary = {bytes_of(t): i for t, i in model["vocab"].items()}
        named = {i: t for t, i in vocabulary.items()} | {i: bytes_of(t) for t, i in added.items()}
        self.tokens = [named.get(i, b"") for i in range(max(named) + 1)]

        # Tokens in the order in which merges make them, single bytes first, and their ids.
        made = {bytes([b]): None for b in range(256)}
        for pair in model["merges"]:
            made.setdefault(b"".join(map(bytes_of, pair if isinstance(pair, list) else pair.split(" "))))
        self.fragments = tiktoken.Encoding(
            "fragments", pat_str=PIECES.pattern, mergeable_ranks={t: rank for rank, t in enumerate(made)}, special_tokens={}
        )
        self.id_of = np.array([vocabulary[t] for t in made], ID)

        # Only those cuts are used that leave the split of a text into words as it is: not after
        # white space or beyond ASCII, and not where a contraction could begin, go on or end.
        left, right = np.arange(1 << 16) >> 8, np.arange(1 << 16) & 255
        self.cuts = (left > 0x20) & (left < 0x7F) & (left != ord("'")) & (right != ord("'"))
        self.cuts &= certain_cuts([*vocabulary, *CONTRACTIONS])
        self.special = sorted(((t.encode(), i) for t, i in added.items()), key=lambda t: -len(t[0])) if special else []

    def ids_of(self, fragment: str) -> np.ndarray:
        return self.id_of[self.fragments.encode_ordinary(fragment)]

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a text."""
        return self._encode(text.encode(), self.special) if text else b""

    def _encode(self, data: bytes, special: list[tuple[bytes, int]]) -> bytes:
        if not special:
            return self.ordinary(data)
        (token, number), *others = special
        return np.array([number], ID).tobytes().join(self._encode(part, others) for part in data.split(token))

    def decode(self, ids: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD, and unknown ids nothing."""
        tokens = self.tokens
        known = [i for i in np.frombuffer(ids or b"", ID).tolist() if i < len(tokens)]
        return b"".join(map(tokens.__getitem__, known)).decode("utf-8", "replace")


def _pairs(data: bytes) -> np.ndarray:
    """Each two neighbouring bytes as one number."""
    x = np.frombuffer(data, np.uint8)
    return x[:-1].astype(np.uint16) << 8 | x[1:]


def certain_cuts(tokens: list[bytes]) -> np.ndarray:
    """True for each pair of bytes (256 times the first plus the second) that no token holds."""
    cuts = np.ones(1 << 16, bool)
    for token in tokens:
        cuts[_pairs(token)] = False
    return cuts


@functools.lru_cache(2)
def encoder_of(definition: str, special: bool = True) -> Encoder:
    """The encoder for a definition, built once in each process."""
    return Encoder(definition, special)


def tokenizer_path(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_number(ids: Column | str) -> Column:
    """How many ids a packed column holds."""
    return F.floor(F.octet_length(ids) / ID.itemsize)


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Return ``doc_id, ids, decoded`` for each row: the packed ids of its whole text, and the text they stand for.

    Each id is a little-endian unsigned 32-bit integer. No special tokens are added; their strings
    inside a text count as that token. A null or empty text has no ids, and no ids decode to the
    empty text. The tokenizer file (a few MB) is read here and sent to the executors.

    Rows may repeat. An empty table gives an empty result. Other columns are not read.
    """
    with open(tokenizer_file or tokenizer_path(), encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    # One function for both ways: with two, each task would keep two processes with a tokenizer of their own.
    @F.pandas_udf("ids binary, decoded string")
    def both(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoder = encoder_of(definition.value)
        for texts in batches:
            for start in range(0, len(texts), TEXTS):
                ids = [encoder.encode(t) for t in texts.iloc[start : start + TEXTS]]
                yield pd.DataFrame({"ids": ids, "decoded": [encoder.decode(i) for i in ids]})

    return docs.select("doc_id", both("text").alias("both")).select("doc_id", "both.ids", "both.decoded")
