"""Vectorised word and shingle hashing over Arrow string columns.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return); A-Z count as a-z.  Words are
identified by 64-bit hashes computed with whole-array operations, so a task
never builds a Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer text is cut at white space into such pieces.
PIECE_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_codes() -> np.ndarray:
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    return codes


_CODES = _byte_codes()


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0xD1342543DE82EF95, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(PIECE_BYTES + 1)
_INVERSE = np.uint64(pow(0xD1342543DE82EF95, -1, 1 << 64))


def _inverse_powers(n: int) -> np.ndarray:
    out = np.full(n, _INVERSE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_INVERSES = _inverse_powers(PIECE_BYTES + 1)


def _hash_piece(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start offsets of the words in at most PIECE_BYTES bytes."""
    edge = np.diff(np.concatenate(([True], _SPACE[data], [True])).view(np.int8))
    starts, ends = np.flatnonzero(edge == -1), np.flatnonzero(edge == 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_CODES[data] * _POWERS[: len(data)], out=total[1:])
    sums = (total[ends] - total[starts]) * _INVERSES[starts]
    return mix(sums + (ends - starts).astype(np.uint64) * _STEP), starts


def _hash_long(data: np.ndarray) -> np.ndarray:
    """Hashes of the words in data of any length; a word longer than a piece is summed over several."""
    hashes = []
    for start, end in _cuts(data):
        if end - start <= PIECE_BYTES:
            hashes.append(_hash_piece(data[start:end])[0])
            continue
        total, power = np.zeros(1, np.uint64), np.ones(1, np.uint64)
        for at in range(start, end, PIECE_BYTES):
            part = data[at : min(at + PIECE_BYTES, end)]
            total += (_CODES[part] * _POWERS[: len(part)]).sum(dtype=np.uint64) * power
            power *= _POWERS[len(part)]
        hashes.append(mix(total + np.array([end - start], np.uint64) * _STEP))
    return np.concatenate(hashes)


def _cuts(data: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut long data at white space; a word longer than a piece is one cut without any."""
    at = 0
    while len(data) - at > PIECE_BYTES:
        spaces = np.flatnonzero(_SPACE[data[at : at + PIECE_BYTES]])
        if len(spaces):
            end = at + int(spaces[-1]) + 1
        else:
            end = at + PIECE_BYTES
            while end < len(data):
                spaces = np.flatnonzero(_SPACE[data[end : end + PIECE_BYTES]])
                if len(spaces):
                    end += int(spaces[0])
                    break
                end = min(end + PIECE_BYTES, len(data))
        yield at, end
        at = end
    yield at, len(data)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and the n + 1 offsets of its rows (null: empty)."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]


def hashed_words(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Word hashes of a string column, a run of rows at a time.

    Yields ``(first_row, last_row + 1, hashes, counts)``; ``counts`` has the
    number of words of each row.  Short rows are hashed together in runs of
    about ``PIECE_BYTES``; a longer row comes alone, hashed piece by piece.
    """
    data, offsets = text_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES - (rows - row), "right")) - 1)
        end = min(end, rows)
        if offsets[end] - offsets[row] + end - row > PIECE_BYTES:
            end = row + 1
            text = data[offsets[row] : offsets[end]]
            hashes = _hash_long(text)
            yield row, end, hashes, np.array([len(hashes)])
        else:
            # one space between rows keeps their words apart
            starts = offsets[row : end + 1] - offsets[row]
            joined = np.insert(data[offsets[row] : offsets[end]], starts[1:-1], 32)
            hashes, at = _hash_piece(joined)
            bounds = np.searchsorted(at, starts + np.arange(end - row + 1))
            yield row, end, hashes, np.diff(bounds)
        row = end


def shingle_sets(column: pa.Array, width: int) -> Iterator[tuple[int, np.ndarray]]:
    """The sorted distinct hashes of each row's ``width``-word shingles.

    A row with fewer words has its whole word sequence as one shingle; a row
    without words has none.  Yields ``(row, hashes)`` for every row in order.
    """
    for first, last, words, counts in hashed_words(column):
        ends = np.cumsum(counts)
        shingles = words[:0]
        if len(words) >= width:
            rolled = words[: len(words) - width + 1].copy()
            for i in range(1, width):
                rolled = mix(rolled + _STEP) + words[i : len(words) - width + 1 + i]
            shingles = mix(rolled)
        for row, (end, count) in enumerate(zip(ends.tolist(), counts.tolist(), strict=True), first):
            if count >= width:
                yield row, np.unique(shingles[end - count : end - width + 1])
            elif count:
                short = words[end - count : end - count + 1]
                for i in range(end - count + 1, end):
                    short = mix(short + _STEP) + words[i]
                yield row, mix(short + np.uint64(count))
            else:
                yield row, words[:0]
