"""Count byte-pair tokens with a finite-state transducer, without making the tokens.

The greedy merges of byte-pair encoding have a local rule: a prefix's encoding
ends in one token, and that token may follow an earlier prefix's last token only
if merging the two tokens' bytes gives the same two tokens back. So a machine
that remembers the last tokens of the few prefixes from which a longer token may
still grow can read a word byte by byte, and each transition adds to (or takes
from) the number of tokens so far. States are built when a text first needs
them.

A text's bytes are cut into chunks of equal length that the machine reads side
by side. Every word starts in the same state, so from its first word on, a
chunk's map from start to end state is constant; the words that run over a
chunk's start are read when the maps are composed from left to right.
"""

from __future__ import annotations

import json
import os
import re
import sys
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shopstar.llm.rows import map_rows, texts

CHUNK = 256
BATCH_CHARS = 1 << 20
"""Characters read side by side, unless one text is longer."""
MOST_STATES = 150_000
"""States kept from one batch to the next; each takes 1 KB."""
START, UNKNOWN = 0, 1

SPACE, LETTER, NUMBER, OTHER, END = range(5)
WHITE_SPACE = [*range(9, 14), 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
"""Code points with Unicode's White_Space property."""
ENDINGS = ("s", "t", "re", "ve", "m", "ll", "d")
"""What may follow an apostrophe to make one word with it."""

COUNTS = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """The class of every code point, and END for the number after the last."""
    kinds = {"L": LETTER, "N": NUMBER}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(sys.maxunicode + 1)), np.uint8)
    classes[WHITE_SPACE] = SPACE
    return np.append(classes, np.uint8(END))


def word_starts(points: np.ndarray) -> np.ndarray:
    """Which characters start a word, by the vocabulary's split pattern.

    `points` holds texts that each end with the code point after the last. Words
    are runs of letters, of digits or of other signs, each with one blank before
    it if there is one; other white space makes words of its own, and the last
    white space before a word never joins the white space before it.
    """
    classes = character_classes()[points]
    before, after = np.append(np.uint8(END), classes[:-1]), np.append(classes[1:], np.uint8(END))
    blank_before = np.append(False, points[:-1] == 32)
    space = classes == SPACE
    starts = np.where(space, (before != SPACE) | (after != SPACE) & (after != END), (classes != before) & ~blank_before)
    quotes = np.flatnonzero((points == ord("'")) & starts & (after == LETTER))
    for ending in ENDINGS:
        matched = quotes
        for offset, letter in enumerate(ending, 1):
            matched = matched[points[np.minimum(matched + offset, len(points) - 1)] == ord(letter)]
        starts[matched + 1] = False
        rest = matched + len(ending) + 1
        starts[rest[classes[rest] == LETTER]] = True
    return starts


class TokenTransducer:
    """Transitions of the counting machine, built on demand from a vocabulary with ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.beginnings = {token[:n] for token in ranks for n in range(1, len(token))}
        self.follows = lru_cache(maxsize=1_000_000)(self.follows)
        self.clear()

    def clear(self) -> None:
        self.table = np.full((1024, 256), -1, np.int32)
        self.table[UNKNOWN] = pack(UNKNOWN, 0)
        start = (b"", ((0, b"", 0),))
        self.states: list = [start, None]
        self.numbers = {start: START}

    def follows(self, token: bytes, after: bytes) -> bool:
        """Whether merging the bytes of two tokens gives the same two tokens back."""
        parts = [bytes([b]) for b in after + token]
        while len(parts) > 1:
            best, at = min((self.ranks.get(a + b, 1 << 30), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if best == 1 << 30:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts == [after, token]

    def build(self, state: int, byte: int) -> None:
        """Add the transition of `state` on `byte`.

        A state is the bytes since the earliest prefix from which a token may
        still grow, and for each such prefix: how many bytes ago it ended, its
        last token, and how many tokens were added since.
        """
        tail, prefixes = self.states[state]
        tail += bytes([byte])
        for length, last, added in prefixes:
            token = tail[len(tail) - length - 1 :]
            if token in self.ranks and (not last or self.follows(token, last)):
                change = 1 - added
                break
        else:
            raise ValueError(f"the vocabulary has no token for byte {byte}")
        kept = [(n + 1, last, added + change) for n, last, added in prefixes if tail[len(tail) - n - 1 :] in self.beginnings]
        longest = kept[0][0] if kept else 0
        key = (tail[len(tail) - longest :], (*kept, (0, token, 0)))
        number = self.numbers.setdefault(key, len(self.states))
        if number == len(self.states):
            self.states.append(key)
            if number == len(self.table):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
        self.table[state, byte] = pack(number, change)

    def read(self, data: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """What each byte adds to the number of tokens."""
        if len(self.states) > MOST_STATES:
            self.clear()
        rows = -(-len(data) // CHUNK)
        columns = np.zeros((2, rows * CHUNK), np.uint8)
        columns[0, : len(data)], columns[1, : len(data)] = data, starts
        read, starts = np.ascontiguousarray(columns.reshape(2, rows, CHUNK).transpose(0, 2, 1))
        starts = starts.astype(bool)
        changes = np.zeros((CHUNK, rows), np.int32)
        ends = self.run(read, starts, np.full(rows, UNKNOWN), np.arange(rows), changes, False)
        # Compose the chunks' maps: each pass hands known end states to the chunks that still wait for one.
        waiting = np.arange(1, rows)
        while len(waiting):
            ready = waiting[ends[waiting - 1] != UNKNOWN]
            found = self.run(read, starts, ends[ready - 1], ready, changes, True)
            whole = ~starts[:, ready].any(axis=0)
            ends[ready[whole]] = found[whole]
            waiting = np.setdiff1d(waiting, ready, assume_unique=True)
        return changes.T.reshape(-1)[: len(data)]

    def run(self, read: np.ndarray, starts: np.ndarray, states: np.ndarray, rows: np.ndarray, changes: np.ndarray, heads: bool) -> np.ndarray:
        """Read chunks side by side and return their end states; with `heads`, each only up to its first word start."""
        states = states.astype(np.int64)
        for column in range(CHUNK):
            fresh, given = starts[column, rows], read[column, rows]
            if heads:
                states[fresh] = UNKNOWN
                if (states == UNKNOWN).all():
                    break
            else:
                states[fresh] = START
            places = states * 256 + given
            packed = self.table.reshape(-1)[places]
            if (packed < 0).any():
                for place in np.unique(places[packed < 0]).tolist():
                    self.build(*divmod(place, 256))
                packed = self.table.reshape(-1)[places]
            if heads:
                known = states != UNKNOWN
                changes[column, rows[known]] = (packed[known] & 255) - 128
            else:
                changes[column] = (packed & 255) - 128
            states = (packed >> 8).astype(np.int64)
        return states


def pack(state: int, change: int) -> int:
    """A transition's next state and token change as one number."""
    return state << 8 | change + 128


class TokenCounter:
    """Counts tokens as a byte-level BPE vocabulary in the tokenizers library's JSON format does.

    Strings of added tokens inside a text count as one token each and split it.
    """

    def __init__(self, vocabulary: str) -> None:
        described = json.loads(vocabulary)
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]  # bytes that the file writes as the same character
        hidden = [b for b in range(256) if b not in shown]
        byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        added = {t["content"] for t in described["added_tokens"]}
        tokens = {t: i for t, i in described["model"]["vocab"].items() if t not in added}
        self.transducer = TokenTransducer({bytes(byte_of[c] for c in t): i for t, i in tokens.items()})
        self.added = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")

    def __call__(self, given: list[str]) -> list[int]:
        pieces = [self.added.split(text) for text in given]
        encoded = [np.frombuffer((p + "\0").encode("utf-32-le"), np.uint32) for parts in pieces for p in parts]
        points = np.concatenate(encoded).copy()
        ends = np.cumsum([len(e) for e in encoded])
        points[ends - 1] = sys.maxunicode + 1
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        widths[ends - 1] = 0
        places = np.cumsum(widths) - widths
        data = np.frombuffer("".join(p for parts in pieces for p in parts).encode(), np.uint8)
        starts = np.zeros(len(data) + 1, bool)
        starts[places[word_starts(points) & (widths > 0)]] = True
        total = np.append(0, np.cumsum(self.transducer.read(data, starts[:-1]))) if len(data) else np.zeros(1, np.int64)
        counts = np.diff(total[np.append(0, places[ends - 1])])
        firsts = np.cumsum([0, *(len(parts) for parts in pieces)])
        return [int(counts[a:b].sum()) + b - a - 1 for a, b in zip(firsts, firsts[1:])]


def count_tokens(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """doc_id, n_bytes (UTF-8) and n_tokens of each document's whole text.

    Null texts count as empty and have no tokens. Each row gives one row, and
    columns other than doc_id and text are ignored.
    """
    with open(os.path.expanduser(vocabulary_path), encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(rows: Iterator[tuple]) -> Iterator[tuple]:
        counter = shared_counter(vocabulary.value)
        batch: list[tuple[int, str]] = []
        size = 0
        for row in rows:
            batch.append(row)
            size += len(row[1])
            if size >= BATCH_CHARS:
                yield from counted(counter, batch)
                batch, size = [], 0
        if batch:
            yield from counted(counter, batch)

    return map_rows(texts(docs), run, COUNTS)


@lru_cache(maxsize=1)
def shared_counter(vocabulary: str) -> TokenCounter:
    """One counter per worker process, so that tasks that follow find its states built."""
    return TokenCounter(vocabulary)


def counted(counter: TokenCounter, batch: list[tuple[int, str]]) -> Iterator[tuple]:
    for (doc_id, text), n_tokens in zip(batch, counter([text for _, text in batch]), strict=True):
        yield doc_id, len(text.encode()), n_tokens
