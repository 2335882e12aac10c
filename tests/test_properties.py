"""Property checks of the column functions against plain Python on generated inputs."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.functions import duration_minutes, local_date

UTC = dt.timezone.utc
_PATTERN = re.compile(r"([0-9]+):([0-5][0-9])(:[0-5][0-9])?")


def minutes_reference(text):
    if text is None:
        return None
    m = _PATTERN.fullmatch(text)
    return int(m.group(1)) * 60 + int(m.group(2)) if m else None


durations = st.one_of(
    st.none(),
    st.text(alphabet="0123456789:- ab", max_size=10),
    st.builds(lambda h, m, s: f"{h:02d}:{m:02d}" + (f":{s:02d}" if s is not None else ""),
              st.integers(0, 200), st.integers(0, 99), st.one_of(st.none(), st.integers(0, 99))),
)


@settings(max_examples=20, deadline=None)
@given(st.lists(durations, min_size=1, max_size=40))
def test_duration_minutes_matches_reference(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "d STRING")
    got = [r[0] for r in df.select(duration_minutes("d")).collect()]
    assert got == [minutes_reference(v) for v in values]


instants = st.datetimes(min_value=dt.datetime(2000, 1, 1), max_value=dt.datetime(2040, 1, 1),
                        timezones=st.just(UTC))
offsets = st.sampled_from(["+03:00", "-05:30", "Z", "+14:00", "-12:00"])


@settings(max_examples=15, deadline=None)
@given(st.lists(instants, min_size=1, max_size=30), offsets)
def test_local_date_matches_python(spark, values, offset):
    from skyledger.functions.localtime import parse_offset

    df = spark.createDataFrame([(v,) for v in values], "t TIMESTAMP")
    got = [r[0] for r in df.select(local_date("t", offset)).collect()]
    assert got == [v.astimezone(parse_offset(offset)).date() for v in values]
