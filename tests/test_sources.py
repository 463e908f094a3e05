"""Event-time slices and sample windows on made-up rows."""

import datetime as dt

import pytest

from tidemark.sources.slices import empty_inputs, event_time_slice, sample_inputs

T = [dt.datetime(2024, 1, d) for d in (1, 2, 3)]


def _events(spark):
    return spark.createDataFrame([(1, T[0]), (2, T[1]), (2, T[1]), (3, T[2]), (4, None)],
                                 "id int, event_time timestamp_ntz")


def test_half_open_and_one_sided_windows(spark):
    df = _events(spark)
    def ids(out):
        return sorted(r.id for r in out.collect())
    assert ids(event_time_slice(df, "event_time", T[1], T[2])) == [2, 2]
    assert ids(event_time_slice(df, "event_time", T[1], None)) == [2, 2, 3]
    assert ids(event_time_slice(df, "event_time", None, T[1])) == [1]
    assert ids(event_time_slice(df, "event_time")) == [1, 2, 2, 3]
    with pytest.raises(ValueError):
        event_time_slice(df, "event_time", T[2], T[1])


def test_sample_mode_cuts_only_inputs_with_an_event_time(spark):
    events = _events(spark)
    dims = spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string")
    cut = sample_inputs({"events": events, "dims": dims}, {"events": "event_time"}, T[1], T[2] + dt.timedelta(1))
    assert cut["events"].count() == 3 and cut["dims"].count() == 2
    empty = empty_inputs({"events": events, "dims": dims})
    assert empty["events"].count() == 0 and empty["dims"].columns == ["id", "name"]
