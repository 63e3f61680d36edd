import numpy as np
import pyarrow as pa

from keyscout.llm import shingle_join


def _row(key, number, values):
    parity, _ = shingle_join._parities(values, np.zeros(len(values), np.int64), np.array([len(values)]))
    return key, number, len(values), parity.tobytes()


def test_parities_of_different_lengths_keep_similar_sets_and_part_others():
    draw = np.random.default_rng(5)
    rows, alike = [], set()
    for key, size in enumerate((100, 128, 250, 257, 500, 513, 5000, 8200)):
        whole = draw.integers(1, 2**63, size, dtype=np.uint64)
        part = whole[: -(-size * 8 // 10)]  # 80% of the set, often with a shorter parity
        half = np.concatenate([whole[: size // 2], draw.integers(1, 2**63, size // 2, dtype=np.uint64)])
        rows += [_row(key, 10 * key + i, values) for i, values in enumerate((half, whole, part))]
        alike.add((10 * key + 1, 10 * key + 2))
    table = pa.table(dict(zip(("signature", "doc_id", "n_shingles", "parity"), map(list, zip(*rows)))))
    found = shingle_join._possible(table, 80)
    assert set(zip(found.column(0).to_pylist(), found.column(1).to_pylist())) == alike


def test_equal_groups_of_documents_meet_once():
    key = np.array([1, 1, 2, 3, 3, 4, 4, 4])
    ids = np.array([7, 8, 7, 8, 7, 7, 8, 9])
    met = shingle_join._meetings(key, ids)
    groups = {}
    for signature, number in zip(*(c.to_pylist() for c in met.columns)):
        groups.setdefault(signature, []).append(number)
    assert sorted(groups.values()) == [[7, 8], [7, 8, 9]]
    assert shingle_join._meetings(key[:0], ids[:0]).num_rows == 0
