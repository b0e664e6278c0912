"""Parameters of the encounter job, as frozen dataclasses with the job's defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Mean Earth radius in km used by every great-circle distance in the library.
EARTH_RADIUS_KM = 6371.0088
# One nautical mile in km; knots are nautical miles per hour.
KM_PER_NAUTICAL_MILE = 1.852

UTC = dt.timezone.utc


@dataclass(frozen=True)
class AreaSettings:
    """A circular area of interest and a half-open period ``[start, end)`` in UTC."""

    center_lat: float = 55.225
    center_lon: float = 14.245
    radius_km: float = 50 * KM_PER_NAUTICAL_MILE
    start: dt.datetime = dt.datetime(2021, 12, 1, tzinfo=UTC)
    end: dt.datetime = dt.datetime(2022, 1, 1, tzinfo=UTC)


@dataclass(frozen=True)
class CleaningSettings:
    """Thresholds of the track-cleaning rules."""

    # Reports at or above this reported speed (knots) count as moving.
    min_moving_sog: float = 0.5
    # Reported speeds above this are treated as invalid.
    max_reported_sog: float = 80.0
    # Implied speeds from the previous report above this are GPS jumps.
    max_implied_speed_knots: float = 80.0
    # Displacement (km) that counts as moving when the reported speed does not.
    min_displacement_km: float = 0.05
    # The displacement only counts when the previous report is at most this old.
    max_displacement_gap_s: int = 1800
    # Lower-cased navigational-status substrings that mark a vessel as stationary.
    stationary_statuses: tuple[str, ...] = (
        "at anchor",
        "anchored",
        "moored",
        "aground",
        "not defined",
    )
    # Tracks are cut into time chunks of this many seconds for the per-vessel
    # window, so one busy transmitter id is spread over many tasks.
    track_chunk_s: int = 3600


@dataclass(frozen=True)
class EncounterSettings:
    """What counts as a close encounter between two reports."""

    max_distance_m: float = 100.0
    max_time_delta_s: int = 60
    # Candidates kept for validation; ``None`` keeps every pair.
    candidate_limit: int | None = 50
    # Blocking cells are this many times the tolerances: a report is copied to
    # (1 + 2 / factor) cells per axis on average, 4.6 copies in all at 3.
    cell_factor: float = 3.0


@dataclass(frozen=True)
class SupportSettings:
    """How much cleaned track an encounter needs around it to be trusted."""

    half_window_s: int = 600
    min_points: int = 5
    min_before: int = 2
    min_after: int = 2


@dataclass(frozen=True)
class JobSettings:
    """All parameters of the encounter job together."""

    area: AreaSettings = field(default_factory=AreaSettings)
    cleaning: CleaningSettings = field(default_factory=CleaningSettings)
    encounter: EncounterSettings = field(default_factory=EncounterSettings)
    support: SupportSettings = field(default_factory=SupportSettings)
    # Half-width of the exported trajectory window around the chosen event.
    trajectory_half_window_s: int = 600
