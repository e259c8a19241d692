"""A byte-level BPE vocabulary compiled into a transducer that counts tokens.

The automaton reads a piece of text byte by byte. Each transition carries the change in the
number of tokens, so the sum over a piece is its token count; no token is ever built. It
rests on two facts of BPE. A row of tokens is the encoding of its bytes exactly when every
neighbouring pair is, and each prefix of a piece has one last token. A state therefore holds
only the places where a later token can still begin, with the token that ends there.

States and transitions are compiled when a text first needs them and forgotten when the
tables are full, so memory is bounded whatever the texts hold.
"""

from __future__ import annotations

import functools
import json

import regex

PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# After a printable ASCII character, white space always begins a new piece.
CUT = regex.compile(r"(?<=[!-~])\s")
CHUNK = 1 << 20
TABLE_SIZE = 1_000_000
NEVER = 1 << 62


def byte_alphabet() -> dict[str, int]:
    """The character that stands for each byte in a vocabulary file: itself if printable, else one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in set(own)]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceCounter(dict):
    """Maps a piece to its number of tokens, running the automaton for pieces not seen lately."""

    def __init__(self, vocabulary: dict[str, int], merges: list):
        super().__init__()
        alphabet = byte_alphabet()
        self.children: dict[int, int] = {}
        self.token: list[int] = [-1]
        for text, token in vocabulary.items():
            node = 0
            for c in text:
                edge = node << 8 | alphabet[c]
                node = self.children.get(edge) or self.children.setdefault(edge, len(self.token))
                if node == len(self.token):
                    self.token.append(-1)
            self.token[node] = token
        self.rank: dict[tuple[int, int], int] = {}
        self.made_from: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(merges):
            left, right = pair if isinstance(pair, (list, tuple)) else pair.split(" ")
            pair = vocabulary[left], vocabulary[right]
            self.rank[pair] = rank
            self.made_from.setdefault(vocabulary[left + right], pair)
        self.neighbours = functools.lru_cache(TABLE_SIZE // 4)(self._neighbours)
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.states: list[tuple] = [((0, -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, int]]:
        """What stands at one edge of ``token`` while it is merged: each part and the rank of the merge that ends it."""
        out = [(token, NEVER)]
        while token in self.made_from:
            pair = self.made_from[token]
            token = pair[side]
            out.append((token, self.rank[pair]))
        return out[::-1]

    def _neighbours(self, left: int, right: int) -> bool:
        """True when BPE leaves the two tokens as they are if their bytes meet."""
        a, b = self.edge(left, 1), self.edge(right, 0)
        i = j = 0
        while True:
            (x, x_ends), (y, y_ends) = a[i], b[j]
            across = self.rank.get((x, y), NEVER)
            # Of equal merges the leftmost comes first.
            if across < x_ends and across <= y_ends and across < NEVER:
                return False
            if x_ends == y_ends == NEVER:
                return True
            if x_ends <= y_ends:
                i += 1
            else:
                j += 1

    def step(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state and the change in the number of tokens."""
        open_tokens, last, change = [], None, 0
        for node, before, count in self.states[state]:
            child = self.children.get(node << 8 | byte)
            if child is None:
                continue
            open_tokens.append((child, before, count))
            token = self.token[child]
            if last is None and token >= 0 and (before < 0 or self.neighbours(before, token)):
                last, change = token, count + 1
        after = (*((node, before, count - change) for node, before, count in open_tokens), (0, last, 0))
        number = self.numbers.setdefault(after, len(self.states))
        if number == len(self.states):
            self.states.append(after)
        self.steps[state << 8 | byte] = number, change
        return number, change

    def __missing__(self, piece: str) -> int:
        if len(self.steps) + len(self) > TABLE_SIZE:
            self.forget()
        state = tokens = 0
        steps = self.steps
        for byte in piece.encode("utf-8", "surrogatepass"):
            state, change = steps.get(state << 8 | byte) or self.step(state, byte)
            tokens += change
            if len(steps) > 2 * TABLE_SIZE:  # one endless piece can fill the tables by itself
                after = self.states[state]
                self.forget()
                steps, state = self.steps, self.numbers.setdefault(after, len(self.states))
                if state == len(self.states):
                    self.states.append(after)
        if len(piece) < 64:
            self[piece] = tokens
        return tokens


class TokenCounter:
    """Counts the tokens of whole texts as the tokenizer described by ``definition`` (JSON) would."""

    def __init__(self, definition: str):
        d = json.loads(definition)
        model, split = d["model"], d["pre_tokenizer"] or {}
        if model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or d["normalizer"]:
            raise ValueError("only byte-level BPE without a normaliser or an added first space can be compiled")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in d["added_tokens"]):
            raise ValueError("special tokens that take in their surroundings cannot be compiled")
        self.pieces = PieceCounter(model["vocab"], model["merges"])
        special = sorted((t["content"] for t in d["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None

    def chunks(self, text: str):
        """Cut a long text where any state leads to the start, so the counts of its chunks just add up."""
        start = 0
        while len(text) - start > CHUNK and (cut := CUT.search(text, start + CHUNK)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:]

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(
            sum(map(self.pieces.__getitem__, PIECES.findall(chunk))) for part in parts for chunk in self.chunks(part)
        )


@functools.lru_cache(2)
def compiled(definition: str) -> TokenCounter:
    """The counter for a definition, built once in each process."""
    return TokenCounter(definition)
