"""Parameters shared by the scoring jobs, with the defaults the rules use."""

from __future__ import annotations

from dataclasses import dataclass

# Event type codes: an FAQ read and a ticket filed.
READ = "f"
TICKET = "i"

# Text layout of the event time in the uploaded files.
TS_FORMAT = "yyyy-MM-dd HH:mm:ss"


@dataclass(frozen=True)
class ScoringParams:
    """Knobs of deflection scoring.

    threshold_minutes: a ticket at most this many whole minutes (truncated)
        after the read is a failed deflection.
    idle_seconds: a read with no next event within this many seconds is a
        success by silence.
    slice_seconds: width of the time slices that split one visitor's history
        across tasks (see ``operators.sequence``).  It bounds the work a single
        very active visitor can put on one task; it never changes results.
    slice_rows: cut slices in which a visitor has more events than this (see
        ``operators.sequence.with_neighbours``).  It costs a count of all
        events first, so it is off by default; set it where one id has
        millions of events an hour.  It never changes results either.
    """

    threshold_minutes: int = 5
    idle_seconds: int = 600
    slice_seconds: int = 3600
    slice_rows: int | None = None

    def __post_init__(self) -> None:
        if self.idle_seconds < (self.threshold_minutes + 1) * 60:
            raise ValueError("idle_seconds must cover the failure threshold plus one minute")
        if self.slice_seconds <= 0:
            raise ValueError("slice_seconds must be positive")


DEFAULT = ScoringParams()
