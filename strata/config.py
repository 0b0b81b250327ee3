"""Run configuration shared by every layer.

Ages, freshness rules and "future" checks are evaluated against a pinned instant (``as_of``)
rather than the wall clock, so that a rerun over the same landing data gives the same tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

UTC = dt.timezone.utc

# Run instant used when the caller does not pin one.
DEFAULT_AS_OF = dt.datetime(2024, 4, 15, 0, 0, 0, tzinfo=UTC)

# Salt appended to SSNs before hashing when the caller does not supply one.
DEFAULT_SALT = "PATIENT_SALT_2024"

# Version stamped on every bronze row.
PIPELINE_VERSION = "v1.0"

# Landing files taken per micro-batch, by deployment environment.
MAX_FILES_PER_TRIGGER = {"dev": 50, "staging": 100, "prod": 100}

# Landing text taken per micro-batch of a scheduled run. Landing files are many and small, so a limit by
# their number would make more micro-batches than their text needs.
MAX_BYTES_PER_TRIGGER = 256 << 20


def as_utc(value: dt.datetime | str | None) -> dt.datetime:
    """Normalise an instant given as a datetime or ISO text to an aware UTC datetime."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


@dataclass(frozen=True)
class RunConfig:
    """Parameters of one run of the layered jobs."""

    as_of: dt.datetime = DEFAULT_AS_OF
    env: str = "dev"
    salt: str = DEFAULT_SALT
    max_files_per_trigger: int = 100
    #: If set, limits micro-batches of landing text files instead of the number of files.
    max_bytes_per_trigger: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "as_of", as_utc(self.as_of))
        if not self.salt:
            raise ValueError("a non-empty salt is required to hash identifiers")

    @property
    def as_of_date(self) -> dt.date:
        return self.as_of.date()

    def with_(self, **changes) -> "RunConfig":
        return replace(self, **changes)

    @classmethod
    def for_env(cls, env: str, **kw) -> "RunConfig":
        """Configuration with the per-environment micro-batch size."""
        return cls(env=env, **{"max_files_per_trigger": MAX_FILES_PER_TRIGGER.get(env, 100), "max_bytes_per_trigger": MAX_BYTES_PER_TRIGGER} | kw)
