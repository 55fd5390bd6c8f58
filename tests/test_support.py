"""Tests that assert_same_rows, which most other tests rely on, detects every kind of mismatch."""

import pyarrow as pa
import pytest

from tests.support import assert_same_rows

EXPECTED = pa.table({"key": ["a", "a", None], "value": [1.0, 2.0, None]})


def test_ignores_row_order_and_float_rounding_error():
    assert_same_rows(
        pa.table({"key": [None, "a", "a"], "value": [None, 2.0 + 1e-15, 1.0]}), EXPECTED
    )


@pytest.mark.parametrize(
    "columns",
    [
        {"key": ["a", "a", ""], "value": [1.0, 2.0, None]},
        {"key": ["a", "a", None], "value": [1.0, 2.00001, None]},
        {"key": ["a", "a", None], "value": [1.0, 2.0, 0.0]},
        {"key": ["a", "a", None], "value": [1, 2, None]},
        {"key": ["a", "a"], "value": [1.0, 2.0]},
        {"name": ["a", "a", None], "value": [1.0, 2.0, None]},
    ],
)
def test_detects_data_and_schema_mismatches(columns):
    with pytest.raises(AssertionError):
        assert_same_rows(pa.table(columns), EXPECTED)
