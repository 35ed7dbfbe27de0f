"""Default parameters of the jobs.

The models depend on a clock: ages are counted up to ``as_of`` and every row
is stamped with ``now``. Jobs take both as arguments; these defaults fix one
reporting moment so that reruns and comparisons are reproducible. A scheduled
production run passes its own clock instead.
"""

from __future__ import annotations

import datetime as dt

REPORT_DATE = dt.date(2027, 1, 1)
REPORT_TIME = dt.datetime(2027, 1, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
# Wall-clock moment of a freshness check, on the shop's local clock.
FRESHNESS_AS_OF = dt.datetime(2027, 1, 1, 0, 0, 0)
FRESHNESS_MAX_AGE_SECONDS = 86400
