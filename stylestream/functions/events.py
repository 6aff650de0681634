"""Column expressions over clickstream events."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Landing files that are real clickstream inputs (case-sensitive glob).
LANDING_GLOB = "clickstream_events*.csv"
# The same glob as an anchored regular expression over a bare file name.
LANDING_NAME_REGEX = r"(?s)^clickstream_events.*\.csv\z"

# Layout of a readable event time: date, space, time, optional fraction of up
# to six digits.  Anything else (other layouts, junk, empty text) is unreadable.
EVENT_TIME_REGEX = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

# Intent weights per event type, in sixtieths of a point so that sums of
# scores are exact integers (a view scores 60 plus its seconds on page).
DEFAULT_INTENT_WEIGHTS = {
    "add_to_cart": 5,
    "wishlist": 4,
    "search": 3,
    "click": 2,
}
DEFAULT_VIEW_BASE = 1
DEFAULT_OTHER_WEIGHT = 1


def is_landing_file(file_name: Column | str) -> Column:
    """True when a landing file name matches ``clickstream_events*.csv``."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.coalesce(col.rlike(LANDING_NAME_REGEX), F.lit(False))


def parse_event_time(text: Column | str) -> Column:
    """Read ``yyyy-MM-dd HH:mm:ss[.ffffff]`` text as a zone-less timestamp.

    Text of any other layout, impossible dates or hours, junk and NULL give
    NULL; the row itself is kept by the caller.  The result is
    ``timestamp_ntz``, so it does not depend on any session or machine zone.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(col.rlike(EVENT_TIME_REGEX), col.try_cast("timestamp_ntz"))


def timestamp_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or timestamp text."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00:00 of a zone-less timestamp."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), col)


def intent_sixtieths(
    event_type: Column | str = "event_type",
    duration_seconds: Column | str = "duration_seconds",
    weights: dict | None = None,
    view_base: int = DEFAULT_VIEW_BASE,
    other_weight: int = DEFAULT_OTHER_WEIGHT,
) -> Column:
    """Intent score of one event in integer sixtieths of a point.

    ``event_type`` is matched exactly (case and spaces count); a view scores
    ``view_base`` plus its seconds on page / 60, any other or NULL type
    ``other_weight``.  A view with NULL duration scores NULL.
    """
    et = F.col(event_type) if isinstance(event_type, str) else event_type
    dur = F.col(duration_seconds) if isinstance(duration_seconds, str) else duration_seconds
    w = DEFAULT_INTENT_WEIGHTS if weights is None else weights
    expr = None
    for name, weight in w.items():
        value = F.lit(int(round(weight * 60))).cast("long")
        expr = F.when(et == name, value) if expr is None else expr.when(et == name, value)
    view = F.lit(int(round(view_base * 60))).cast("long") + dur.cast("long")
    expr = F.when(et == "view", view) if expr is None else expr.when(et == "view", view)
    return expr.otherwise(F.lit(int(round(other_weight * 60))).cast("long"))


def sixtieths_to_score(sixtieths: Column) -> Column:
    """Convert an exact integer sum of sixtieths to a double, rounding once."""
    return sixtieths.cast("double") / F.lit(60.0)


def intent_score(
    event_type: Column | str = "event_type",
    duration_seconds: Column | str = "duration_seconds",
    weights: dict | None = None,
    view_base: int = DEFAULT_VIEW_BASE,
    other_weight: int = DEFAULT_OTHER_WEIGHT,
) -> Column:
    """Intent score of one event as a double (see :func:`intent_sixtieths`)."""
    return sixtieths_to_score(intent_sixtieths(event_type, duration_seconds, weights, view_base, other_weight))
