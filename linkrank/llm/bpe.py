"""Byte-level BPE encoding and decoding with a pair occurrence index.

Texts are split into pieces (words with their leading space, numbers, runs of
signs or white space) by the tokenizer's pattern; no merge crosses a piece.
The distinct pieces of a partition are encoded together: an index maps every
mergeable pair to all its positions in all pieces, the pairs' ranks are applied
in ascending order, and each merge files the new pairs around it under their
own ranks.  A merge is thus one array operation over the whole partition.
"""

from __future__ import annotations

import heapq
import json
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: The split pattern of byte-level BPE vocabularies.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters of text taken up at once, and distinct pieces remembered between.
RUN_CHARS, KNOWN_PIECES = 2_000_000, 200_000


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves; the others take the characters from
    U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(others)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of a tokenizer file (its JSON text)."""

    def __init__(self, source: str) -> None:
        spec = json.loads(source)
        model, added = spec["model"], spec["added_tokens"]
        plain = {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        if model["type"] != "BPE" or spec["normalizer"] or not plain.items() <= spec["pre_tokenizer"].items():
            raise ValueError("only byte-level BPE without normalisation or an added first space is supported")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("added tokens that match by their surroundings are not supported")
        vocab, characters = model["vocab"], byte_characters()
        self.special = {t["content"]: t["id"] for t in added}
        self.byte_ids = np.array([vocab[c] for c in characters], np.int64)
        byte_of = {c: b for b, c in enumerate(characters)}
        size = max([*vocab.values(), *self.special.values()]) + 1
        self.tokens = [b""] * size
        for token, i in vocab.items():
            self.tokens[i] = bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.tokens[i] = token.encode()
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
        keys = np.array([a << 32 | b for a, b, _ in self.merges], np.int64)
        self.ranks = np.argsort(keys, kind="stable")
        self.keys = keys[self.ranks]

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 if no merge joins them."""
        keys = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where((self.keys[at] == keys) & (left >= 0) & (right >= 0), self.ranks[at], -1)


_vocabularies: dict[str, Vocabulary] = {}


def _vocabulary(source: str) -> Vocabulary:
    """The parsed vocabulary, kept by the worker process for its next tasks."""
    if source not in _vocabularies:
        _vocabularies.clear()
        _vocabularies[source] = Vocabulary(source)
    return _vocabularies[source]


def encode_pieces(vocabulary: Vocabulary, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all ``pieces`` (none empty) in one array, and each piece's number of them."""
    lengths = np.array([len(p) for p in pieces])
    n = int(lengths.sum())
    starts = np.cumsum(lengths) - lengths
    # position n stands for the border of a piece; merged-away positions hold -2
    token = np.append(vocabulary.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[starts + lengths - 1] = after[n] = n
    before[starts] = n
    index: defaultdict[int, list[int]] = defaultdict(list)
    ranks = vocabulary.rank(token[:n], token[after[:n]])
    at = np.flatnonzero(ranks >= 0)
    at = at[np.argsort(ranks[at], kind="stable")]
    found, first = np.unique(ranks[at], return_index=True)
    for rank, positions in zip(found.tolist(), np.split(at, first[1:]), strict=bool(len(found))):
        index[rank] = positions.tolist()
    active = found.tolist()
    while active:
        rank = heapq.heappop(active)
        left, right, merged = vocabulary.merges[rank]
        at = np.array(index.pop(rank))
        at = at[(token[at] == left) & (token[after[at]] == right)]
        if left == right and len(at) > 1:  # in a run like aaa, pairs overlap: the first wins
            kept, taken = [], -1
            for p in np.sort(at).tolist():
                if p != taken:
                    kept.append(p)
                    taken = int(after[p])
            at = np.array(kept)
        if not len(at):
            continue
        gone = after[at]
        token[at], token[gone] = merged, -2
        beyond = after[gone]
        after[at] = beyond
        before[beyond] = at
        firsts = np.concatenate((before[at], at[token[beyond] != merged]))
        ranks = vocabulary.rank(token[firsts], token[after[firsts]])
        new = ranks >= 0
        for r, p in zip(ranks[new].tolist(), firsts[new].tolist(), strict=True):
            if r not in index:
                heapq.heappush(active, r)
            index[r].append(p)
    alive = token[:n] >= 0
    return token[:n][alive].astype(np.int32), np.add.reduceat(alive, starts, dtype=np.int64) if len(pieces) else lengths


class _Numbers(dict):
    """Numbers keys in the order in which they first come."""

    def __missing__(self, key: object) -> int:
        self[key] = number = len(self)
        return number


def _gather(flat: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices ``flat[start : start + length]``, joined."""
    shift = starts - (np.cumsum(lengths) - lengths)
    return flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]


class Encoder:
    """Encodes runs of texts and remembers the pieces it has met."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self.vocabulary = vocabulary
        self.pattern = regex.compile(PIECES)
        longest_first = sorted(vocabulary.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, longest_first))) if longest_first else None
        self.forget()

    def forget(self) -> None:
        self.numbers = _Numbers()
        self.ids, self.lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)

    def _pieces(self, text: str) -> np.ndarray:
        """Numbers of a text's pieces in order."""
        parts, at = [], 0
        for match in self.special.finditer(text) if self.special else ():
            parts += [self._plain(text[at : match.start()]), np.array([self.numbers[self.vocabulary.special[match[0]]]])]
            at = match.end()
        parts.append(self._plain(text[at:] if at else text))
        return np.concatenate(parts) if at else parts[0]

    def _plain(self, text: str) -> np.ndarray:
        # a very long text's pieces are not all held as strings at once
        found = self.pattern.findall(text) if len(text) < RUN_CHARS else (m[0] for m in self.pattern.finditer(text))
        return np.fromiter(map(self.numbers.__getitem__, found), np.int64)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, list[int]]:
        """Ids of all texts in one array, and each text's number of them."""
        if len(self.numbers) > KNOWN_PIECES:
            self.forget()
        known = len(self.numbers)
        pieces = [self._pieces(t) for t in texts]
        new = list(self.numbers)[known:]
        plain = [p.encode() for p in new if isinstance(p, str)]
        if new:
            ids, lengths = encode_pieces(self.vocabulary, plain)
            special = [i for i, p in enumerate(new) if not isinstance(p, str)]
            spots = np.array(special, np.int64) - np.arange(len(special))
            ids = np.insert(ids, np.append(0, np.cumsum(lengths))[spots], [new[i] for i in special])
            self.ids = np.concatenate((self.ids, ids))
            self.lengths = np.concatenate((self.lengths, np.insert(lengths, spots, 1)))
        starts = np.cumsum(self.lengths) - self.lengths
        counts = [int(self.lengths[p].sum()) for p in pieces]
        every = np.concatenate(pieces) if pieces else np.zeros(0, np.int64)
        return _gather(self.ids, starts[every], self.lengths[every]), counts


def _runs(sizes: Iterator[int]) -> Iterator[tuple[int, int]]:
    """Consecutive rows of about RUN_CHARS in all."""
    first, total, row = 0, 0, -1
    for row, size in enumerate(sizes):
        total += size
        if total >= RUN_CHARS:
            yield first, row + 1
            first, total = row + 1, 0
    if first <= row:
        yield first, row + 1


def encode_bpe(tokenizer: str) -> Callable[[Column], Column]:
    """A function from a text column to its ``array<int>`` of token ids.

    ``tokenizer`` is the JSON text of a byte-level BPE tokenizer.  Strings of
    added tokens become those tokens.  Null encodes like an empty text.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(_vocabulary(tokenizer))
        for batch in batches:
            out = []
            for first, last in _runs((len(t.as_py() or "") for t in batch)):
                ids, counts = encoder.encode([t or "" for t in batch[first:last].to_pylist()])
                out.append(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *counts]), pa.int32()), pa.array(ids, pa.int32())))
            yield pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))

    return encode


def decode_bpe(tokenizer: str) -> Callable[[Column], Column]:
    """A function from a column of token ids to their text (null: empty).

    Bytes that are no UTF-8, as from cut ids, read as U+FFFD; unknown ids as nothing.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = [*_vocabulary(tokenizer).tokens, b""]
        lengths = np.array([len(t) for t in tokens])
        starts, flat = np.cumsum(lengths) - lengths, np.frombuffer(b"".join(tokens), np.uint8)
        for batch in batches:
            texts = []
            for row in batch:
                ids = row.values.to_numpy(zero_copy_only=False).astype(np.int64) if row.is_valid else np.zeros(0, np.int64)
                ids = np.where((ids >= 0) & (ids < len(tokens)), ids, len(tokens) - 1)
                texts.append(_gather(flat, starts[ids], lengths[ids]).tobytes().decode("utf-8", "replace"))
            yield pa.array(texts, pa.string())

    return decode


def encode_and_restore(tokenizer: str) -> Callable[[Column], Column]:
    """Like :func:`encode_bpe`, beside whether the ids decode to the same text: ``token_ids, restored``.

    One worker process does both, so only one vocabulary is held.
    """
    encode, decode = encode_bpe(tokenizer).func, decode_bpe(tokenizer).func

    def noted(items: Iterator[pa.Array], last: list[pa.Array]) -> Iterator[pa.Array]:
        for item in items:
            last[:] = [item]
            yield item

    @F.arrow_udf("token_ids array<int>, restored boolean")
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        texts: list[pa.Array] = []
        ids: list[pa.Array] = []
        for decoded in decode(noted(encode(noted(batches, texts)), ids)):
            yield pa.StructArray.from_arrays([ids[0], pc.equal(decoded, texts[0].cast(pa.string()).fill_null(""))], ["token_ids", "restored"])

    return run
