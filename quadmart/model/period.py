"""The reporting period.

Job results never depend on the system clock. Jobs that need the current time take an ``as_of``
argument, so reruns are deterministic.
"""

from datetime import datetime

PERIOD_CLOSE = datetime(2026, 8, 31, 10, 0, 0)
