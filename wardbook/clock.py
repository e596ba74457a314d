"""Default reporting time and time zone conversions.

Open stays, no-shows and ages depend on the date. To keep reruns deterministic, jobs take ``today`` or ``now`` instead
of reading the system clock. Python callers that omit them get the defaults below. The CLI and the nightly run
require an explicit date or time zone.
"""

from datetime import datetime, timezone
from zoneinfo import ZoneInfo

NOW = datetime(2024, 3, 10, 12, 0)
TODAY = NOW.date()


def in_utc(instant: datetime | None = None) -> datetime:
    """Convert ``instant`` (default: the current time) to UTC. Naive datetimes are assumed to be in UTC."""
    instant = instant or datetime.now(timezone.utc)
    return (
        instant.astimezone(timezone.utc)
        if instant.tzinfo
        else instant.replace(tzinfo=timezone.utc)
    )


def to_wall_time(time_zone: str, instant: datetime | None = None) -> datetime:
    """Convert ``instant`` to naive local time in a zone such as ``Europe/Lisbon``, ignoring the system time zone."""
    return in_utc(instant).astimezone(ZoneInfo(time_zone)).replace(tzinfo=None)
