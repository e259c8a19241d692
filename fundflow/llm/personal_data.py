"""Personal data: find addresses, accounts and numbers that identify people.

One pass of an Aho-Corasick automaton finds the anchors: at-signs, plus signs, digits, URL
schemes and words that announce an account. Around each anchor a small parser works out
where the address or number begins and ends, and checks it (ranges, digit counts, check
digits). Text without anchors is never looked at twice.
"""

from __future__ import annotations

import functools
import re

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ["email", "ip", "card", "phone", "login", "account", "secret"]
# Words that announce an account or identity number.
CUES = ["account", "acct", "iban", "passport", "ssn"]
# Words that announce what only its owner should know.
SECRET_CUES = ["token", "secret", "password", "passwd", "pwd", "api_key", "apikey", "api-key", "access_key", "private_key"]

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+@")
ACCOUNT = re.compile(r"(?: ?(?:number|no\.?|id))?\s?[:#=]\s?([A-Z0-9](?:[ -]?[A-Z0-9]){5,33})(?![A-Za-z0-9])")
# The cue may be quoted itself, as in JSON; a quoted value ends at its quote, any other at white space or a separator.
SECRET = re.compile(r"""["']?\s{0,3}[:=]\s{0,3}(?:"([^"\s]{8,})"|'([^'\s]{8,})'|([^\s"',;]{8,}))""")

Span = tuple[str, int, int]


def spellings(cues: list[str]) -> list[str]:
    return [w for cue in cues for w in (cue, cue.upper(), cue.capitalize())]


@functools.cache
def anchors() -> ahocorasick.Automaton:
    a = ahocorasick.Automaton()
    for kind, words in {
        "@": ["@"],
        "+": ["+"],
        "0": list("0123456789"),
        "://": ["://"],
        "cue": spellings(CUES),
        "secret": spellings(SECRET_CUES),
    }.items():
        for word in words:
            a.add_word(word, kind)
    a.make_automaton()
    return a


def luhn(number: str) -> bool:
    """The check of payment card numbers: double every second digit from the right, add all digits up."""
    digits = [int(c) for c in number if c.isdigit()][::-1]
    return sum(digits[::2] + [sum(divmod(2 * d, 10)) for d in digits[1::2]]) % 10 == 0


def is_account(value: str) -> bool:
    """At least four digits; what looks like an IBAN must pass its check as well."""
    value = re.sub("[ -]", "", value)
    if re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", value):
        return int("".join(str(int(c, 36)) for c in value[4:] + value[:4])) % 97 == 1
    return sum(c.isdigit() for c in value) >= 4


def is_secret(value: str) -> bool:
    """Letters and digits together, as generated keys and most passwords have; plain words and numbers are none."""
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def find_spans(text: str) -> list[Span]:
    """All ``(kind, start, end)`` in code points, end exclusive, by kind and start."""
    found: list[Span] = []
    # Where the search for a kind goes on: behind its last match, valid or not.
    free = dict.fromkeys(KINDS, 0)

    def take(kind: str, start: int, end: int, valid: bool) -> None:
        free[kind] = end
        if valid:
            found.append((kind, start, end))

    for end, anchor in anchors().iter(text):
        at = end
        if anchor == "@":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL:
                start -= 1
            if start < at and (m := DOMAIN.match(text, at + 1)):
                take("email", start, m.end(), True)
        elif anchor == "0":
            first = at == 0 or not "0" <= text[at - 1] <= "9"
            if at >= free["ip"] and first and (m := IP.match(text, at)):
                parts = (p.lstrip("0") or "0" for p in m[0].split("."))
                take("ip", at, m.end(), all(len(p) <= 3 and int(p) <= 255 for p in parts))
            if at >= free["card"] and first and (m := CARD.match(text, at)):
                digits = sum(c.isdigit() for c in m[0])
                take("card", at, m.end(), 13 <= digits <= 19 and luhn(m[0]))
        elif anchor == "+":
            if at >= free["phone"] and (m := PHONE.match(text, at)):
                take("phone", at, m.end(), 9 <= sum(c.isdigit() for c in m[0]) <= 15)
        elif anchor == "://":
            if m := USER.match(text, end + 1):
                take("login", end + 1, m.end() - 1, True)
        elif anchor == "secret":
            if at >= free["secret"] and (m := SECRET.match(text, end + 1)):
                take("secret", *m.span(m.lastindex), is_secret(m[m.lastindex]))
        elif at >= free["account"] and (m := ACCOUNT.match(text, end + 1)):
            take("account", m.start(1), m.end(1), is_account(m[1]))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


SPANS = T.StructType(
    [
        T.StructField("kind", T.ArrayType(T.StringType())),
        T.StructField("start", T.ArrayType(T.IntegerType())),
        T.StructField("end", T.ArrayType(T.IntegerType())),
    ]
)


@F.pandas_udf(SPANS)
def spans_of(texts: pd.Series) -> pd.DataFrame:
    found = [find_spans(t) if t else [] for t in texts]
    columns = [[[s[i] for s in spans] for spans in found] for i in range(3)]
    return pd.DataFrame(dict(zip(["kind", "start", "end"], columns, strict=True)))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return ``doc_id, spans``: an array of ``kind, start, end`` (code points, end exclusive) for each whole text.

    Kinds are ``email``, ``ip`` (version 4), ``card`` (payment cards), ``phone`` (international
    form), ``login`` (user and password inside a URL), ``account`` (numbers announced by a
    word such as IBAN) and ``secret`` (tokens, keys and passwords announced by such a word). Spans are ordered by kind, in this order, and start. Spans of one kind
    never overlap; a candidate that fails its check is dropped and not tried again in part.

    Null and empty texts have no spans. Rows may repeat. An empty table gives an empty result.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    found = docs.select("doc_id", spans_of("text").alias("found"))
    return found.select("doc_id", F.arrays_zip("found.kind", "found.start", "found.end").alias("spans"))
