"""Packing tokenised documents into training windows with the sum-of-squares rule.

Documents arrive one by one.  A document longer than a window fills whole
windows first; what is left goes to the window whose new fill level keeps the
sum of squared counts of partially filled windows smallest.  An array holds the
number of open windows per level, so a choice looks at levels, not at windows.
Each task packs the documents it reads, so no text or token is shuffled.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# How a text is split before byte pairs are merged: contractions, then letters,
# digits or other signs with an optional space before them, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The same split for texts in which white space before a word is one character: looking ahead is slow.
SINGLE_SPACED = SPLIT.replace(r"\s+(?!\S)|", "")

# White space of several characters.  ``\s`` would also find U+001C to U+001F, which SPLIT takes for signs.
WIDE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")

# White space of more characters goes to the slower encoder.
LONG_SPACE = 100_000

# More than any sum of squares grows by.
NEVER = 1 << 60

NUMBERS = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
PIECES = pa.schema([(name, pa.int64()) for name in NUMBERS] + [("ids", pa.binary())])


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a byte-level vocabulary, and its byte.

    Printable bytes stand for themselves; the others take the letters from
    U+0100 on, in order.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


@cache
def load_encoding(vocabulary: str, split: str = SPLIT) -> tiktoken.Encoding:
    """The byte-pair encoding of a tokenizer file, whose ids are the merge ranks.

    The tokens added to the vocabulary keep the ids that the file gives them.
    """
    letters = byte_letters()
    content = json.loads(vocabulary)
    added = {t["content"]: t["id"] for t in content.get("added_tokens", [])}
    ranks = {
        bytes(letters[c] for c in token): rank
        for token, rank in content["model"]["vocab"].items()
        if token not in added
    }
    return tiktoken.Encoding("corpus", pat_str=split, mergeable_ranks=ranks, special_tokens=added)


@cache
def load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_ids(text: str, vocabulary: str) -> np.ndarray:
    """The ids of ``text`` in the tokenizer file ``vocabulary``, without special tokens around it.

    The fast encoder cannot split very long white space, so such a text goes to the slower one.
    """
    if len(text) > LONG_SPACE and max(map(len, re.findall(r"\s+", text)), default=0) > LONG_SPACE:
        return np.array(load_tokenizer(vocabulary).encode(text, add_special_tokens=False).ids, np.uint32)
    fast = load_encoding(vocabulary, SINGLE_SPACED)
    if not re.search(r"\s\s", text):
        return fast.encode_to_numpy(text, allowed_special="all")
    if any(name in text for name in fast.special_tokens_set):
        return load_encoding(vocabulary).encode_to_numpy(text, allowed_special="all")
    # The last character of wide space belongs to the word after it, so the text is cut there.
    cuts = [0, *(space.end() - 1 for space in WIDE_SPACE.finditer(text) if space.end() < len(text)), len(text)]
    return np.concatenate([fast.encode_to_numpy(text[a:b], allowed_special="all") for a, b in pairwise(cuts)])


class Packer:
    """Places documents into windows of ``size`` tokens, one at a time.

    ``add`` and ``finish`` return closed windows: lists of (document, start,
    ids, document tokens) in the order of their offsets.
    """

    def __init__(self, size: int, open_limit: int):
        self.size, self.open_limit = size, open_limit
        self.clear()

    def clear(self) -> None:
        """Start without open windows.

        ``counts`` has their number by level, ``joined`` what one more adds to the sum of
        squares, and ``left`` what one fewer takes away.  Closing a window or opening one
        changes one count only: the levels ``size`` and 0 are not part of the sum.
        """
        self.counts = np.zeros(self.size + 1, np.int64)
        self.joined = np.ones(self.size + 1, np.int64)
        self.left = np.full(self.size + 1, -NEVER)
        self.joined[self.size] = self.left[0] = 0
        self.open = 0
        self.levels: list[list[list]] = [[] for _ in range(self.size)]

    def count(self, level: int, change: int) -> None:
        """Note that a level has got or lost a window."""
        n = self.counts[level] = self.counts[level] + change
        self.joined[level], self.left[level] = 2 * n + 1, 2 * n - 1 if n else -NEVER
        self.open += change

    def place(self, piece: tuple, length: int) -> list[list]:
        """Put a piece shorter than a window where the sum of squares grows least."""
        gain = self.joined[length:] - self.left[: self.size - length + 1]
        # Of equal choices the fullest window is taken.
        level = len(gain) - 1 - int(np.argmin(gain[::-1]))
        window = []
        if level:
            window = self.levels[level].pop()
            self.count(level, -1)
        window.append(piece)
        if level + length == self.size:
            return [window]
        self.levels[level + length].append(window)
        self.count(level + length, 1)
        return self.drain() if self.open > self.open_limit else []

    def add(self, doc_id: int | None, ids: np.ndarray) -> list[list]:
        total, closed = len(ids), []
        whole = total - total % self.size
        for at in range(0, whole, self.size):
            closed.append([(doc_id, at, ids[at : at + self.size], total)])
        if whole < total:
            closed += self.place((doc_id, whole, ids[whole:].copy(), total), total - whole)
        return closed

    def drain(self) -> list[list]:
        """Empty the open windows into full ones, cutting pieces; the rest stays open."""
        pieces = [p for level in reversed(self.levels) for window in level for p in window]
        self.clear()
        closed, window, room = [], [], self.size
        for doc_id, start, ids, total in pieces:
            while len(ids):
                part = ids[:room]
                window.append((doc_id, start, part, total))
                start, ids, room = start + len(part), ids[room:], room - len(part)
                if not room:
                    closed.append(window)
                    window, room = [], self.size
        if window:
            self.levels[self.size - room].append(window)
            self.count(self.size - room, 1)
        return closed

    def finish(self) -> list[list]:
        """The last windows.  What fills no window is cut into powers of two, which need no padding."""
        closed = self.drain()
        rest = [w for level in self.levels for w in level]
        pieces = rest[0] if rest else []
        left = sum(len(p[2]) for p in pieces)
        while left:
            room = 1 << (left.bit_length() - 1)
            window, left = [], left - room
            while room:
                doc_id, start, ids, total = pieces[0]
                part = ids[:room]
                window.append((doc_id, start, part, total))
                room -= len(part)
                pieces = ([(doc_id, start + len(part), ids[len(part) :], total)] if len(part) < len(ids) else []) + pieces[1:]
            closed.append(window)
        return closed


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    size: int = 2048,
    end_id: int = 1,
    open_limit: int = 4096,
) -> DataFrame:
    """Pack every row of ``docs`` into sequences of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset, ids``.  ``start`` counts the document's tokens before
    the piece, ``offset`` the sequence's, and ``ids`` are little-endian unsigned
    32-bit numbers with ``ids_crc32`` as their checksum.  Each document ends with
    ``end_id``, so a null or empty text is one token.  A string that names an added
    token of the file, such as ``<|endoftext|>``, is that one token.  Rows that repeat a doc_id are packed one by one.
    Sequences hold ``size`` tokens, except for the last ones of each task, whose
    lengths are powers of two.  ``tokenizer_file`` is a byte-level BPE file,
    by default ``byte_bpe_50k.json`` in the folder TOKENIZER_DIR names.  A task
    keeps at most ``open_limit`` windows open; beyond that it fills them up by
    cutting pieces.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        vocabulary = file.read()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(size, open_limit)
        number = TaskContext.get().partitionId() << 40

        def rows(closed: list[list]) -> pa.RecordBatch:
            nonlocal number
            out = []
            for window in closed:
                offset = 0
                for doc_id, start, ids, total in window:
                    content = ids.tobytes()
                    out.append((doc_id, start, len(ids), zlib.crc32(content), total, number, offset, content))
                    offset += len(ids)
                number += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind.type) for column, kind in zip(zip(*out), PIECES)] if out
                else [pa.array([], kind.type) for kind in PIECES],
                schema=PIECES,
            )

        for batch in batches:
            closed = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = token_ids(text.as_py() or "", vocabulary)
                closed += packer.add(doc_id, np.append(ids, end_id).astype("<u4"))
                if len(closed) >= 1000:
                    yield rows(closed)
                    closed = []
            yield rows(closed)
        yield rows(packer.finish())

    columns = ", ".join(f"{name} long" for name in NUMBERS) + ", ids binary"
    return docs.select("doc_id", "text").mapInArrow(pack, columns)
