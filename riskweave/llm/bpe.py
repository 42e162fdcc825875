"""Byte-level byte-pair encoding and decoding with a published rank file.

A text is cut into pieces by a split pattern and every distinct piece of a slice of
texts is encoded once.  Pieces of similar length share a padded matrix of token ids;
in each round every row merges its leftmost pair of lowest rank, the merged rows are
compacted by one column, and only the two pairs beside the merge are looked up again.
Pair ranks come from a hash table over all pairs that form a token.

Ids travel as binary values of little-endian unsigned 32-bit integers, the layout of
common token files.
"""

from __future__ import annotations

import base64
import heapq
import os
import re
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from riskweave.llm.frames import add_columns, binary_array, spread, strings

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
NO_PAIR = np.iinfo(np.int32).max
#: Longer pieces are merged with a heap, as matrix rounds cost the square of the length.
MATRIX_BYTES = 128


def read_ranks(folder: str | None = None, name: str = RANK_FILE) -> list[bytes]:
    """The tokens of a rank file by id; ``folder`` defaults to $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


#: A space with white space on both sides belongs to a longer run, which only the pattern may cut.
SPACES_IN_A_ROW = re.compile(r"\s (?:\s|\Z)")


class Numbering(dict):
    """Numbers keys in the order in which they first appear."""

    def __missing__(self, key) -> int:
        self[key] = number = len(self)
        return number


def _join(values: np.ndarray, counts: np.ndarray, codes: list[int], sizes: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Groups of ``sizes`` codes each, with every code replaced by its run of ``values``."""
    codes = np.array(codes, dtype=np.int64)
    lengths = counts[codes]
    ends = np.concatenate([[0], np.cumsum(lengths)])
    bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    return values[spread((np.cumsum(counts) - counts)[codes], lengths)], np.diff(ends[bounds])


class PairTable:
    """Open-addressing hash table from (left id, right id) to the merged token's id."""

    def __init__(self, tokens: list[bytes], ids: dict[bytes, int]):
        pairs = {}
        for merged, token in enumerate(tokens):
            for cut in range(1, len(token)):
                left, right = ids.get(token[:cut]), ids.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = merged
        self.bits = max(4, (4 * len(pairs)).bit_length())
        self.keys = np.full(1 << self.bits, -1, dtype=np.int64)
        self.values = np.full(1 << self.bits, NO_PAIR, dtype=np.int32)
        keys = np.fromiter(pairs.keys(), dtype=np.int64, count=len(pairs))
        values = np.fromiter(pairs.values(), dtype=np.int32, count=len(pairs))
        slots = self._slots(keys)
        while len(keys):
            free = self.keys[slots] == -1
            self.keys[slots[free]] = keys[free]
            placed = self.keys[slots] == keys
            self.values[slots[placed]] = values[placed]
            keys, values, slots = keys[~placed], values[~placed], (slots[~placed] + 1) & (len(self.keys) - 1)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merged ids of many pairs; NO_PAIR where a pair forms no token or is padding."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        slots = self._slots(keys)
        found = self.keys[slots]
        out = np.where((found == keys) & (left >= 0) & (right >= 0), self.values[slots], NO_PAIR)
        open_ = np.flatnonzero((found != keys) & (found != -1) & (left >= 0) & (right >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) & (len(self.keys) - 1)
            found = self.keys[slots[open_]]
            hit = found == keys[open_]
            out[open_[hit]] = self.values[slots[open_[hit]]]
            open_ = open_[~hit & (found != -1)]
        return out


class Codec:
    """Encodes and decodes texts with one vocabulary."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        ids = {token: i for i, token in enumerate(tokens) if token}
        self.split = regex.compile(pattern).findall
        self.ids = ids
        self.pairs = PairTable(tokens, ids)
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)], dtype=np.int32)
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), dtype=np.uint8)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and the number of ids of each text.

        Words between single spaces are looked up first, so that the split pattern
        runs over each distinct word once.
        """
        words, pieces = Numbering(), Numbering()
        codes, words_of = [], []
        for text in texts:
            if SPACES_IN_A_ROW.search(text):
                found = [(text,)]
            else:
                first, *found = text.split(" ")
                found.insert(0, (first,))
            codes += map(words.__getitem__, found)
            words_of.append(len(found))
        # words without inner white space are cut in one go: each starts at a piece with a space
        plain = [not isinstance(word, tuple) and len(word.split()) == 1 and word.strip() == word for word in words]
        found = self.split("".join(" " + word for word, alone in zip(words, plain) if alone))
        starts = np.flatnonzero([piece[0] == " " for piece in found])
        sizes = np.zeros(len(plain), dtype=np.int64)
        sizes[np.flatnonzero(plain)] = np.diff(starts, append=len(found))
        piece_codes, at = [], 0
        for word, alone, size in zip(words, plain, sizes.tolist()):
            if alone:
                own, at = found[at : at + size], at + size
            else:
                own = self.split(word[0] if isinstance(word, tuple) else " " + word)
            piece_codes.append(list(map(pieces.__getitem__, own)))
        encoded = self._encode_pieces([piece.encode("utf-8", "replace") for piece in pieces])
        encoded = _join(*encoded, list(chain.from_iterable(piece_codes)), list(map(len, piece_codes)))
        return _join(*encoded, codes, words_of)

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of ``ids``, one token after another."""
        return self.bytes[spread(self.starts[ids], self.sizes[ids])]

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.fromiter(map(len, pieces), dtype=np.int64, count=len(pieces))
        data = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        starts = np.cumsum(lengths) - lengths
        counts = np.ones(len(pieces), dtype=np.int64)
        # a bucket holds one length, or for longer pieces all lengths up to the next multiple of 8
        widths = np.where(lengths <= 24, lengths, -(-lengths // 8) * 8)
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for width in np.unique(widths[lengths <= MATRIX_BYTES]):
            rows = np.flatnonzero(widths == width)
            columns = np.arange(width)
            inside = columns < lengths[rows, None]
            places = np.minimum(starts[rows, None] + columns, len(data) - 1)
            found += self._merge(rows, np.where(inside, self.byte_ids[data[places]], -1).astype(np.int32))
        for row in np.flatnonzero(lengths > MATRIX_BYTES):
            found.append((np.array([row]), np.array([self._merge_long(pieces[row])], dtype=np.int32)))
        for rows, ids in found:
            counts[rows] = (ids >= 0).sum(axis=1)
        out = np.empty(int(counts.sum()), dtype=np.int32)
        offsets = np.cumsum(counts) - counts
        for rows, ids in found:
            out[spread(offsets[rows], counts[rows])] = ids[ids >= 0]
        return out, counts

    def _merge(self, rows: np.ndarray, ids: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Merge every row of a padded matrix to its end; gives (rows, ids) as rows finish."""
        done = []
        ranks = self.pairs.ranks(ids[:, :-1].ravel(), ids[:, 1:].ravel()).reshape(len(ids), -1)
        while ids.shape[1] > 1:
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(ids)), at]
            over = best == NO_PAIR
            if over.any():
                done.append((rows[over], ids[over]))
                rows, ids, ranks, at, best = rows[~over], ids[~over], ranks[~over], at[~over], best[~over]
            if not len(rows):
                return done
            every, width = np.arange(len(ids)), ids.shape[1]
            ids[every, at] = best
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(ids), width - 1)
            if width == 2:
                break
            keep = np.ones(ranks.shape, dtype=bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(ids), width - 2)
            right = np.flatnonzero(at < width - 2)
            ranks[right, at[right]] = self.pairs.ranks(ids[right, at[right]], ids[right, at[right] + 1])
            left = np.flatnonzero(at > 0)
            ranks[left, at[left] - 1] = self.pairs.ranks(ids[left, at[left] - 1], ids[left, at[left]])
        done.append((rows, ids))
        return done

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece: a linked list and a heap of (rank, place)."""
        parts: list[bytes | None] = [piece[i : i + 1] for i in range(len(piece))]
        after, before = list(range(1, len(parts) + 1)), list(range(-1, len(parts) - 1))
        rank = lambda i: self.ids.get(parts[i] + parts[after[i]]) if after[i] < len(parts) else None
        heap = [(r, i) for i in range(len(parts)) if (r := rank(i)) is not None]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if parts[i] is None or rank(i) != r:
                continue
            gone = after[i]
            parts[i] += parts[gone]
            parts[gone] = None
            after[i] = after[gone]
            if after[i] < len(parts):
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank(j)) is not None:
                    heapq.heappush(heap, (r, j))
        return [self.ids[part] for part in parts if part is not None]


def encode(docs: DataFrame, tokens: list[bytes], column: str = "text", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with binary column ``token_ids``; a null or empty text has no ids.

    ``tokens`` is the vocabulary by id (see ``read_ranks``), sent once to each executor.
    Control strings of other tokenizers inside a text are ordinary text.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokens)

    def make():
        codec = Codec(vocabulary.value, pattern)

        def compute(column: pa.Array) -> list[pa.Array]:
            ids, counts = codec.encode(strings(column))
            return [binary_array(ids.astype("<u4"), 4 * counts)]

        return compute

    return add_columns(docs, column, T.StructType([T.StructField("token_ids", T.BinaryType())]), make)


def decode(encoded: DataFrame, tokens: list[bytes], column: str = "token_ids") -> DataFrame:
    """``encoded`` with binary column ``decoded``: the UTF-8 bytes of its token ids."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(tokens)

    def make():
        codec = Codec(vocabulary.value)

        def compute(column: pa.Array) -> list[pa.Array]:
            values = [x or b"" for x in column.to_pylist()]
            ids = np.frombuffer(b"".join(values), dtype="<u4").astype(np.int64)
            ends = np.concatenate([[0], np.cumsum(codec.sizes[ids])])
            counts = np.diff(ends[np.concatenate([[0], np.cumsum([len(x) // 4 for x in values])]).astype(np.int64)])
            return [binary_array(codec.decode(ids), counts)]

        return compute

    return add_columns(encoded, column, T.StructType([T.StructField("decoded", T.BinaryType())]), make)
