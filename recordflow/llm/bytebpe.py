"""Byte-level BPE over whole texts: vectorised pre-tokenisation, cached pair merging.

A text becomes an array of code points, and a lookup table turns that into an array of
classes (letter, number, white space, other).  Each class acts on the state of the
pre-tokeniser as a transition function.  Functions of neighbouring characters compose to a
constant one, so the associative scan over them closes after a single doubling step: whether
a token starts at a character depends on that character and the ones beside it.  Only
contractions ('s, 're, ...) look two characters ahead; apostrophes are rare and handled as a
sparse index set.  No regular expression runs over the text.

The slices between boundaries go through a bounded cache of merged pieces.  A piece that
is not cached is merged pair by pair, lowest rank first.
"""

from __future__ import annotations

import base64
import functools
import hashlib
import heapq
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
#: Code points with the White_Space property.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B),
               0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
APOSTROPHE = 0x27
#: Pieces kept per worker before the cache starts afresh (about 100 MB).
CACHE_PIECES = 1 << 19
#: Longer pieces are merged one by one with a heap and are not cached.
LONG_PIECE = 32
#: Characters of text that are encoded together, so that unseen pieces merge side by side.
BLOCK_CHARS = 1 << 21
#: Tokens that are decoded together.
BLOCK_TOKENS = 1 << 18


@functools.cache
def class_table() -> np.ndarray:
    """Class of every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.fromiter((kinds.get(unicodedata.category(chr(i))[0], OTHER) for i in range(0x110000)), np.uint8, 0x110000)
    table[WHITE_SPACE] = SPACE
    return table


def piece_starts(text: str) -> np.ndarray:
    """Ascending offsets at which the pre-tokens of a non-empty text start."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    kinds = class_table()[points]
    starts = np.empty(len(points), bool)
    starts[0] = True
    np.not_equal(kinds[1:], kinds[:-1], out=starts[1:])
    # The last white space before a word: a blank joins the word, anything else stands alone.
    last = np.flatnonzero((kinds[:-1] == SPACE) & starts[1:])
    starts[last] = True
    starts[last[points[last] == 0x20] + 1] = False
    quotes = np.flatnonzero((points == APOSTROPHE) & starts)
    for i in quotes.tolist():
        after = text[i + 1:i + 3]
        n = 1 if after[:1] in ("s", "t", "m", "d") else 2 if after in ("re", "ve", "ll") else 0
        if n and after:
            starts[i + 1] = False
            if i + 1 + n < len(points):
                starts[i + 1 + n] |= kinds[i + 1 + n] == LETTER
    return np.flatnonzero(starts)


class ByteBpe:
    """Encoder and decoder for one rank file.

    Packed ids are little-endian unsigned 32-bit integers.
    """

    def __init__(self, rank_file: bytes):
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines()) if token}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        self.sizes = np.array([len(t) for t in self.tokens])
        self.firsts = np.cumsum(self.sizes) - self.sizes
        self.joined = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.none = len(self.tokens)
        self.byte_ids = np.array([self.ranks[bytes([i])] for i in range(256)], np.int64)
        # Every way to make a token of two others, as left << 32 | right, with the token's id.
        pairs = sorted((left << 32 | right, rank) for token, rank in self.ranks.items() for i in range(1, len(token))
                       if (left := self.ranks.get(token[:i])) is not None and (right := self.ranks.get(token[i:])) is not None)
        self.pair_keys, self.pair_ids = (np.array(x, np.int64) for x in zip(*pairs))
        self.cache: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Id that each two neighbours merge into, or ``none``."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ids[at], self.none)

    def merge_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Packed ids of many short pieces.

        In each step every unfinished piece merges its adjacent pair of lowest rank, the
        leftmost on ties, until none of its pairs is a token.
        """
        out: list[bytes] = [b""] * len(pieces)
        piece = np.arange(len(pieces))
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ids = self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        ends = np.cumsum(lengths)
        ranks = np.full(len(ids), self.none)
        ranks[:-1] = self.pair_ranks(ids[:-1], ids[1:])
        ranks[ends - 1] = self.none
        while len(piece):
            best = np.minimum.reduceat(ranks, ends - lengths)
            over = best == self.none
            if over.any():
                gone = np.repeat(over, lengths)
                packed, stops = ids[gone].astype("<u4").tobytes(), (4 * np.cumsum(lengths[over])).tolist()
                for k, a, b in zip(piece[over].tolist(), [0, *stops], stops):
                    out[k] = packed[a:b]
                piece, lengths, best, ids, ranks = piece[~over], lengths[~over], best[~over], ids[~gone], ranks[~gone]
                ends = np.cumsum(lengths)
                if not len(piece):
                    break
            owner = np.repeat(np.arange(len(piece)), lengths)
            hits = np.flatnonzero(ranks == best[owner])
            at = hits[np.r_[True, np.diff(owner[hits]) > 0]]
            ids[at] = best
            inner = at + 2 < ends
            ranks[at] = self.none
            ranks[at[inner]] = self.pair_ranks(ids[at[inner]], ids[at[inner] + 2])
            inner = at > ends - lengths
            ranks[at[inner] - 1] = self.pair_ranks(ids[at[inner] - 1], ids[at[inner]])
            kept = np.ones(len(ids), bool)
            kept[at + 1] = False
            ids, ranks, lengths = ids[kept], ranks[kept], lengths - 1
            ends = np.cumsum(lengths)
        return out

    def merge_long(self, raw: bytes) -> bytes:
        """Packed ids of one long piece; a heap of pairs keeps this near-linear."""
        ranks, n = self.ranks, len(raw)
        end = list(range(1, n + 1))  # end of the part that starts here; 0 once merged away
        before = list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(raw[i:i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue
            end[i], end[middle] = stop, 0
            if stop < n:
                before[stop] = i
                if (r := ranks.get(raw[i:end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if (j := before[i]) >= 0 and (r := ranks.get(raw[j:stop])) is not None:
                heapq.heappush(heap, (r, j, stop))
        out, i = [], 0
        while i < n:
            out.append(ranks[raw[i:end[i]]])
            i = end[i]
        return np.array(out, "<u4").tobytes()

    def encode_packed(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each whole text, in order; texts are worked on in blocks of bounded size."""
        block, chars = [], 0
        for text in texts:
            block.append(text)
            chars += len(text)
            if chars >= BLOCK_CHARS:
                yield from self._encode_block(block)
                block, chars = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        cut = []
        for text in texts:
            starts = piece_starts(text).tolist() if text else []
            cut.append([text[a:b] for a, b in zip(starts, [*starts[1:], len(text)])])
        if len(self.cache) >= CACHE_PIECES:
            self.cache.clear()
        new = set().union(*cut).difference(self.cache)
        short, long = [], {}
        for piece in new:
            if len(piece) > LONG_PIECE:
                long[piece] = self.merge_long(piece.encode("utf-8", "replace"))
            else:
                short.append(piece)
        if short:
            self.cache.update(zip(short, self.merge_pieces([p.encode("utf-8", "replace") for p in short])))
        known = self.cache.__getitem__ if not long else lambda p: long[p] if p in long else self.cache[p]
        for pieces in cut:
            yield b"".join(map(known, pieces))

    def encode(self, text: str) -> np.ndarray:
        return np.frombuffer(next(self.encode_packed([text])), "<u4")

    def ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte offset in the text at which each token ends."""
        return np.cumsum(self.sizes[ids])

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> bytes:
        """Bytes of a text or of any run of its tokens, copied to where their offsets place them."""
        parts = []
        for at in range(0, len(ids), BLOCK_TOKENS):
            part, stops = ids[at:at + BLOCK_TOKENS], ends[at:at + BLOCK_TOKENS].astype(np.int64)
            sizes = self.sizes[part]
            starts = stops - sizes
            parts.append(self.joined[np.arange(starts[0], stops[-1]) + np.repeat(self.firsts[part] - starts, sizes)].tobytes())
        return b"".join(parts)


_LOADED: dict[bytes, ByteBpe] = {}


def encoder(rank_file: bytes) -> ByteBpe:
    """The encoder for a rank file's content, kept for the life of a Python worker."""
    key = hashlib.sha256(rank_file).digest()
    if key not in _LOADED:
        _LOADED[key] = ByteBpe(rank_file)
    return _LOADED[key]
