"""Tunable constants of the pipeline, each with the default the dashboard uses."""

from __future__ import annotations

from dataclasses import dataclass

# Radius of the sphere used for ground distance: the WGS-84 equatorial radius in metres.
EARTH_RADIUS_M = 6_378_137.0


@dataclass(frozen=True)
class IngestParams:
    """Point metrics computed while reading GPX documents."""

    max_jump_m: float = 200.0  # a step of this length or more counts as 0 (exclusive limit)
    sensor_kmh_cutoff: float = 50.0  # sensor speeds below this are m/s and get multiplied by 3.6
    radius_m: float = EARTH_RADIUS_M


@dataclass(frozen=True)
class EnrichParams:
    """Per-activity enrichment of the point table."""

    smooth_window: int | None = 7  # centred rolling median width; even grows by 1; None or < 3 is off
    gain_eps_m: float = 0.8  # smoothed rises at or below this count as 0
    max_step_m: float = 200.0  # distance steps above this count as 0 (inclusive limit)
    local_zone: str = "Europe/Paris"  # zone of the calendar date column
    chunk_rows: int = 20_000  # rows per chunk of the ordered scan
    level_chunks: int = 100_000  # chunks whose carried values one task adds up; with more there are more levels


@dataclass(frozen=True)
class ReportParams:
    """Dashboard report sizes."""

    histogram_bins: int = 50
    start_points: int = 50
    routes: int = 30
