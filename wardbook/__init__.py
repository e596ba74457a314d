"""Hospital billing and operations analytics on Spark."""

from wardbook.errors import CheckFailed, TargetExists
from wardbook.session import build_session
from wardbook.sources.hospital import Hospital
from wardbook.sources.store import Store

__all__ = ["CheckFailed", "Hospital", "Store", "TargetExists", "build_session"]
