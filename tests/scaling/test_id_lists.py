import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltally.functions.id_lists import pack_ids, unpack_ids


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1) | st.integers(0, 300)), min_size=3
    )
)
def test_pack_unpack_round_trips_sliced_arrays(id_lists):
    packed = pack_ids(pa.array(id_lists, pa.list_(pa.int64()))[1:])
    assert unpack_ids(packed[1:]).to_pylist() == id_lists[2:]


def test_sorted_ids_below_ten_million_average_at_most_three_bytes():
    assert (
        len(
            pack_ids(pa.array([sorted(n * 7_654_321 % 10**7 for n in range(100))]))[
                0
            ].as_py()
        )
        <= 300
    )
