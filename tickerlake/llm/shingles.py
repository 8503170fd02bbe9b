"""Shingle sets and MinHash signatures of many texts at once, with NumPy over their bytes."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from tickerlake.session import ship_with_tasks

ship_with_tasks(__name__)

MULTIPLIER = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1
BYTE_VALUES = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(32))


#: Tables of powers and of random factors that a worker has made.
_MADE: dict = {}


def _powers(base: int, length: int) -> np.ndarray:
    if (base, length) not in _MADE:
        powers = np.full(length, base, np.uint64)
        powers[0] = 1
        _MADE[base, length] = np.multiply.accumulate(powers)
    return _MADE[base, length]


def _power_pair(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64, for lengths up to the next power of two."""
    length = 1 << max(17, length.bit_length())
    return _powers(MULTIPLIER, length), _powers(pow(MULTIPLIER, -1, 1 << 64), length)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, with ASCII letters in lower case, and the bounds of each text."""
    column = pa.array(column.cast(pa.large_binary()).fill_null(b"")) if column.null_count else column.cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return LOWER[data], bounds - bounds[0]


def _prefix_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums from which the hash of any span is one difference, and the factors that make it independent of place."""
    powers, inverses = _power_pair(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return sums, inverses


def word_shingles(column: pa.Array, width: int = 5) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's ``width``-word shingles.

    Words are separated by ASCII white space. A text with fewer words has one shingle, its
    whole sequence of words; a text without words has none.
    """
    data, bounds = text_bytes(column)
    if not len(data):
        return [np.empty(0, np.uint64)] * len(column)
    blank = SPACE[data]
    begins, ends = ~blank, ~blank
    begins[1:] &= blank[:-1]
    ends[:-1] &= blank[1:]
    inner = bounds[:-1][bounds[:-1] < len(data)]
    begins[inner] = ~blank[inner]
    last = bounds[1:][bounds[1:] > 0] - 1
    ends[last] = ~blank[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    sums, inverses = _prefix_sums(data)
    words = mixed((sums[ends] - sums[begins]) * inverses[begins])
    first = np.searchsorted(begins, bounds)
    factors = _powers(0xD6E8FEB86659FD93, 64)[1:width + 1]
    rolled = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        rolled += words[k:len(words) - width + 1 + k] * factors[k]
    rolled = mixed(rolled)
    found = []
    for start, end in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if end - start >= width:
            found.append(np.unique(rolled[start:end - width + 1]))
        elif end > start:
            found.append(mixed((words[start:end] * factors[:end - start]).sum(keepdims=True) + np.uint64(end - start)))
        else:
            found.append(np.empty(0, np.uint64))
    return found


def _permutations(samples: int) -> tuple[np.ndarray, np.ndarray]:
    if samples not in _MADE:
        rng = np.random.default_rng(samples)
        _MADE[samples] = tuple(rng.integers(0, 1 << 63, (samples, 1), np.uint64) | np.uint64(1) for _ in range(2))
    return _MADE[samples]


def minhash(shingles: np.ndarray, samples: int, piece: int = 4096) -> np.ndarray:
    """``samples`` MinHash values of a set that isn't empty."""
    factors, offsets = _permutations(samples)
    least = None
    for at in range(0, len(shingles), piece):
        low = (((shingles[at:at + piece] ^ offsets) * factors) >> np.uint64(16)).min(axis=1)
        least = low if least is None else np.minimum(least, low)
    return least


def bands_needed(percent: int, rows: int) -> int:
    """The fewest bands of ``rows`` samples that miss a pair of that similarity at most once in 10,000 times."""
    agree = min(percent / 100, 0.9999) ** rows
    return math.ceil(math.log(1e-4) / math.log1p(-agree))


def band_keys(samples: np.ndarray, bands: int) -> np.ndarray:
    """One signed 64-bit key for each band of MinHash values."""
    rows = samples.shape[-1] // bands
    factors = _powers(0xD6E8FEB86659FD93, 64)[1:rows + 1]
    keys = (samples.reshape(*samples.shape[:-1], bands, rows) * factors).sum(axis=-1) + np.arange(bands, dtype=np.uint64)
    return mixed(keys).view(np.int64)


def odd_sketch(samples: np.ndarray, bits: int) -> bytes:
    """Parity bitmap: each MinHash sample flips one of ``bits`` bits."""
    places = mixed(samples + np.arange(len(samples), dtype=np.uint64) * np.uint64(MULTIPLIER)) % np.uint64(bits)
    return np.packbits(np.bincount(places.astype(np.int64), minlength=bits) & 1).tobytes()


def odd_similarity(left: np.ndarray, right: np.ndarray, samples: int) -> np.ndarray:
    """Estimated Jaccard similarity of all left and right odd sketches (rows of 64-bit words).

    Of ``samples`` pairs of MinHash values, those that differ each flip two bits of the
    exclusive-or, so its population count gives the share that agrees.
    """
    bits = left.shape[1] * 64
    odd = np.zeros((len(left), len(right)), np.int64)
    for word in range(left.shape[1]):
        odd += np.bitwise_count(left[:, word, None] ^ right[None, :, word])
    share = np.clip(1 - 2 * odd / bits, 1e-9, None)
    return 1 + bits * np.log(share) / (4 * samples)


def common_counts(left: list[np.ndarray], right: list[np.ndarray], piece: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all left and right sets of distinct values."""
    sizes = [len(s) for s in [*left, *right]]
    owner = np.repeat(np.arange(len(sizes)), sizes)
    values, where, times = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = np.cumsum(times > 1) - 1
    kept = times[where] > 1
    owner, column = owner[kept], shared[where[kept]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, piece):
        part = slice(*np.searchsorted(column, [at, at + piece]))
        held = np.zeros((len(sizes), piece), np.float32)
        held[owner[part], column[part] - at] = 1
        common += held[:len(left)] @ held[len(left):].T
    return common.astype(np.int64)


def bit_sketch(samples: np.ndarray) -> np.ndarray:
    """One bit of each of 64 or more MinHash samples in a row, as signed 64-bit words."""
    bits = (samples * np.uint64(MULTIPLIER)) >> np.uint64(63)
    return np.packbits(bits.astype(bool), axis=1).view(np.int64)


def agreeing_pairs(sketches: np.ndarray, left: np.ndarray, right: np.ndarray, least: int, rows: int = 128) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a left and a right position whose sketches (rows of 64-bit words) agree in ``least`` bits or more.

    Equal positions on both sides give each pair once. ``rows`` sketches are compared with all others at a time.
    """
    within = np.array_equal(left, right)
    found = []
    for at in range(0, max(1, len(left)), rows):
        part, others = left[at:at + rows], right[at if within else 0:]
        differ = sum(np.bitwise_count(word[part, None] ^ word[None, others]).astype(np.uint16) for word in sketches.T)
        close = differ <= sketches.shape[1] * 64 - least
        i, j = np.nonzero(np.triu(close, 1) if within else close)
        found.append((part[i], others[j]))
    return tuple(np.concatenate(side) for side in zip(*found, strict=True))


def least_agreement(percent: int, bits: int) -> int:
    """The most agreeing bits to ask for that lose a pair of that similarity at most once in 100,000 times.

    Each bit agrees if the samples do, and else in half of all cases.
    """
    agree = (1 + percent / 100) / 2
    lost = least = 0
    while (lost := lost + math.comb(bits, least) * agree**least * (1 - agree)**(bits - least)) <= 1e-5:
        least += 1
    return least


def _over_spans(reduce: np.ufunc, values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``reduce`` over each span of ``values``, which have one more element than the last span ends at."""
    return reduce.reduceat(values, np.column_stack([begins, ends]).ravel())[::2]


def _worded_lines(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text row, the number there and the span of each line that holds more than white space."""
    breaks = np.flatnonzero(data == 10)
    row = np.concatenate([np.arange(len(bounds) - 1), np.searchsorted(bounds, breaks, "right") - 1])
    begins = np.concatenate([bounds[:-1], breaks + 1])
    order = np.lexsort((begins, row))
    row, begins = row[order], begins[order]
    last = np.append(row[1:] != row[:-1], True)
    ends = np.where(last, bounds[row + 1], np.append(begins[1:], 0) - 1)
    number = (np.arange(len(row)) - np.searchsorted(row, row)).astype(np.int32)
    filled = ends > begins
    row, number, begins, ends = row[filled], number[filled], begins[filled], ends[filled]
    word = np.zeros(len(data) + 1, bool)
    np.logical_not(SPACE[data], out=word[:-1])
    worded = _over_spans(np.maximum, word.view(np.uint8), begins, ends).view(bool)
    return row[worded], number[worded], begins[worded], ends[worded]


def _span_keys(values: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A signed 64-bit key of each span of byte values."""
    powers, inverses = _power_pair(len(values) + 1)
    placed = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[:len(values)], out=placed[:-1])
    return mixed(_over_spans(np.add, placed, begins, ends) * inverses[begins] + (ends - begins).astype(np.uint64)).view(np.int64)


def keyed_lines(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The text row, the number there and the key of each line, as :func:`line_shingles` gives them."""
    data, bounds = text_bytes(column)
    row, number, begins, ends = _worded_lines(data, bounds)
    return row, number, _span_keys(BYTE_VALUES[data], begins, ends)


def line_shingles(column: pa.Array, width: int, piece: int = 1 << 15) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of ``width`` characters (code points) of every line that holds more than white space.

    Returns each line's text row and its number there, a signed 64-bit key of its whole
    text, the hashes of all lines' shingles (with repeats), and the bounds of each line's.
    A line shorter than ``width`` has one shingle.
    """
    data, bounds = text_bytes(column)
    row, number, begins, ends = _worded_lines(data, bounds)
    chars = BYTE_VALUES[data]
    keys = _span_keys(chars, begins, ends)

    # Further bytes of a character are added to the value of its first one.
    further = (data & 0xC0) == 0x80
    further[begins] = False
    places = np.flatnonzero(further)
    if len(places):
        nth = 1 + further[places - 1] * (1 + further[places - 2].astype(np.int64))
        added = chars[places] * _powers(0xD6E8FEB86659FD93, 64)[nth]
        chars = chars[~further]
        np.add.at(chars, places - np.arange(1, len(places) + 1), added)
        begins, ends = begins - np.searchsorted(places, begins), ends - np.searchsorted(places, ends)

    hashes = np.zeros(len(chars), np.uint64)
    windows = len(chars) - width + 1
    for at in range(0, windows, piece):
        part = hashes[at:min(at + piece, windows)]
        for k in reversed(range(width)):
            part *= np.uint64(MULTIPLIER)
            part += chars[at + k:at + k + len(part)]
    short = ends - begins < width
    hashes[begins[short]] = keys[short].view(np.uint64)
    counts = np.maximum(ends - begins - width + 1, 1)
    change = np.zeros(len(chars) + 1, np.int8)
    change[begins] += 1
    change[begins + counts] -= 1
    hashes = hashes[np.cumsum(change[:-1], dtype=np.int8).view(bool)]
    hashes ^= hashes >> np.uint64(31)
    hashes *= np.uint64(0xBF58476D1CE4E5B9)
    return row, number, keys, hashes, np.concatenate([[0], np.cumsum(counts)])


def line_minhash(shingles: np.ndarray, bounds: np.ndarray, samples: int, piece: int = 1 << 16) -> np.ndarray:
    """``samples`` MinHash values (rows of 64-bit words) of each set between ``bounds``, in pieces that fit a processor's cache."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    factors = (_permutations(samples)[0][:, 0] >> np.uint64(20)).astype(np.uint32) | np.uint32(1)
    least = np.empty((samples, len(bounds) - 1), np.uint32)
    cuts = np.unique([*np.searchsorted(bounds[:-1], np.arange(0, len(values), piece)), len(bounds) - 1])
    room = np.empty(np.diff(bounds[cuts]).max(initial=0), np.uint32)
    for first, last in zip(cuts[:-1], cuts[1:], strict=True):
        part, starts = values[bounds[first]:bounds[last]], bounds[first:last] - bounds[first]
        products = room[:len(part)]
        for k, factor in enumerate(factors):
            np.multiply(part, factor, out=products)
            np.minimum.reduceat(products, starts, out=least[k, first:last])
    return least.T.astype(np.uint64, order="C")


def similar_pairs(shingles: np.ndarray, bounds: np.ndarray, i: np.ndarray, j: np.ndarray, percent: int, piece: int = 1 << 16) -> np.ndarray:
    """Which pairs of the sets between ``bounds`` have a Jaccard similarity of ``percent`` / 100 or more.

    Shingles of several sets become columns of a bitmap, ``piece`` at a time, and a pair's intersection is a population count.
    """
    order = np.argsort(shingles)
    values, row = shingles[order], np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[order]
    code = np.cumsum(np.append(False, values[1:] != values[:-1]))
    times = np.bincount(code)
    again = times[code] > 1
    sizes = np.bincount(row[~again], minlength=len(bounds) - 1)
    row, column = row[again], (np.cumsum(times > 1) - 1)[code[again]]
    common = np.zeros(len(i), np.int64)
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, piece):
        part = slice(*np.searchsorted(column, [at, at + piece]))
        held = np.zeros((len(sizes), -(-min(piece, int(column[-1]) + 1 - at) // 64) * 64), bool)
        held[row[part], column[part] - at] = True
        bits = np.packbits(held, axis=1).view(np.uint64)
        sizes += np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
        step = max(1, (1 << 20) // bits.shape[1])
        for k in range(0, len(i), step):
            common[k:k + step] += np.bitwise_count(bits[i[k:k + step]] & bits[j[k:k + step]]).sum(axis=1, dtype=np.int64)
    return 100 * common >= percent * (sizes[i] + sizes[j] - common)
