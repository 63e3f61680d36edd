"""PartEnum signatures: sets that are similar enough share at least one."""

from __future__ import annotations

import numpy as np

from keyscout.llm.bytetext import mix


def bands(largest: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Size bands for sets up to ``largest``: each band's largest size, and how many elements two
    linked sets may differ in that meet there.

    Sets link at ``100 * intersection >= percent * union``, so the smaller of two linked sets has
    at least ``percent`` of 100 parts of the larger one's size: they lie in one band or in two
    neighbours. The difference is then at most ``(100 - percent) / (100 + percent)`` of the sum of
    their sizes.
    """
    high, low = [], 1
    while low <= max(largest, 1) or len(high) < 2:
        high.append(low * 100 // percent)
        low = high[-1] + 1
    # A set also meets those of the next band.
    high.append(low * 100 // percent)
    top = np.array(high)
    return top, 2 * top * (100 - percent) // (100 + percent)


def signatures(values: np.ndarray, owners: np.ndarray, n_sets: int, percent: int, spare: float = 0.1) -> tuple[np.ndarray, np.ndarray]:
    """64-bit signatures of sets of 64-bit hashes, with the set of each.

    ``owners`` gives the set of every value, in ascending order. If two sets differ in at most k
    elements, and the hashes' domain is cut into k + 1 parts, they agree in at least one part. Each
    subset of all parts but k is then a single part, and its content is the signature. A few more
    parts are cut than that, so that the parts in which both sets are empty need not be compared:
    only a set with more empty parts than were added signs those too. Sets sign for their own band
    and for the next one. Where k is 0 only equal sets link, and there is no signature.
    """
    sizes = np.bincount(owners, minlength=n_sets)
    top, differ = bands(int(sizes.max(initial=1)), percent)
    own = np.searchsorted(top, np.maximum(sizes, 1))
    found, sets = [], []
    for band in (own, own + 1):
        k = differ[band]
        more = np.maximum(1, (spare * (k + 1)).astype(np.int64))
        parts = np.where((k > 0) & (sizes > 0), k + 1 + more, 0)
        first = np.concatenate([[0], np.cumsum(parts)])
        used = parts[owners] > 0
        value, owner = values[used], owners[used]
        at = first[owner] + (mix(value ^ np.uint64(0x5851F42D4C957F2D)) % parts[owner].astype(np.uint64)).astype(np.int64)
        content, count = np.zeros(first[-1], np.uint64), np.bincount(at, minlength=first[-1])
        np.add.at(content, at, mix(value))
        owner = np.repeat(np.arange(n_sets), parts)
        place = np.arange(first[-1]) - first[owner]
        empties = np.bincount(owner[count == 0], minlength=n_sets)
        signed = (count > 0) | (empties > more)[owner]
        key = mix(content + mix(band[owner].astype(np.uint64) * np.uint64(1 << 32) + place.astype(np.uint64)))
        found.append(key[signed])
        sets.append(owner[signed])
    return np.concatenate(found), np.concatenate(sets)
