"""Split definitions given by the caller, on hand-built feature rows."""

import datetime as dt

from hourwise.config import SplitDefinition
from hourwise.plans.features import  split_order_check

SUMMER = SplitDefinition.of({"calibration": [(dt.date(2026, 7, 1), dt.date(2026, 7, 2))]})


def test_faulty_windows_are_reported(spark):
    backwards = SplitDefinition.of({"train": [(dt.date(2026, 2, 1), dt.date(2026, 1, 1))]})
    assert [tuple(r) for r in split_order_check(spark, "unused", backwards).collect()] == [(None, "train", "bad_window")]
