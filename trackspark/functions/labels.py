"""Activity type labels."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Recorded track types and the short labels the dashboard shows (case-sensitive).
# Types not listed keep their own text; a missing type becomes 'Other'.
SHORT_LABELS = {
    "Ride": "Road",
    "VirtualRide": "Virtual",
    "GravelRide": "Gravel",
    "MountainBikeRide": "MTB",
    "Run": "Run",
    "TrailRun": "Trail",
    "Walk": "Walk",
    "Hike": "Hike",
    "EBikeRide": "E-Bike",
}

def short_activity(activity_type: Column) -> Column:
    """Short dashboard label of a recorded type: the lookup, else the type itself, else 'Other'."""
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(SHORT_LABELS.items())])
    return F.coalesce(F.try_element_at(lookup, activity_type), activity_type, F.lit("Other"))


def label_or(c: Column, default: str) -> Column:
    """The value, or ``default`` when it is null or empty."""
    return F.coalesce(F.nullif(c, F.lit("")), F.lit(default))
