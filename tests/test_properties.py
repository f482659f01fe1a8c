"""Properties of MinHash signing, checked on the Arrow signer directly."""
import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from twinscan.functions.hashing import hash_value
from twinscan.operators.minhash import _grid_signer, _token_signer
from twinscan.params import ScanParams

PARAMS = ScanParams(bands=4, rows=3)
tokens = st.lists(st.text(min_size=1, max_size=6), min_size=1, max_size=25)


def sign(signer, rows):
    batch = pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                        pa.array([r[1] for r in rows], pa.string())], names=["id", "token"])
    out = {}
    for b in signer(iter([batch])):
        for i, band, sig in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()):
            key = (i, band)
            out[key] = sig if key not in out else list(np.minimum(out[key], sig))
    return out


def model(toks):
    return {(1, b): [min(hash_value(t, PARAMS.salt(b, r)) for t in toks) for r in range(1, PARAMS.rows + 1)]
            for b in range(1, PARAMS.bands + 1)}


@settings(max_examples=40, deadline=None)
@given(tokens, tokens)
def test_union_is_elementwise_min(a, b):
    signer = _token_signer(PARAMS)
    sa, sb = sign(signer, [(1, t) for t in a]), sign(signer, [(1, t) for t in b])
    union = sign(signer, [(1, t) for t in a + b])
    assert union == {k: list(np.minimum(sa[k], sb[k])) for k in sa}
    assert union == model(set(a + b))


@settings(max_examples=40, deadline=None)
@given(tokens, st.randoms())
def test_order_and_repeats_do_not_matter(a, rnd):
    rows = [(1, t) for t in a] * 2
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    grid = _grid_signer(PARAMS)
    sorted_rows = sorted(shuffled, key=lambda r: r[1])
    assert sign(_token_signer(PARAMS), rows) == sign(_token_signer(PARAMS), shuffled) \
        == sign(grid, sorted_rows) == model(set(a))
