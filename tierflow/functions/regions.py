"""Sales regions of US states.

The lookup is a fixed 44-entry map literal evaluated inside the JVM, so it
needs neither a join nor a broadcast.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sales region -> the state codes it covers (44 states; DC, PR and the rest
# map to "Unknown").
REGION_STATES = {
    "Northeast": ["NY", "NJ", "PA", "CT", "MA", "NH", "VT", "ME", "RI"],
    "Southeast": ["FL", "GA", "NC", "SC", "VA", "TN", "AL", "MS", "LA", "KY"],
    "Midwest": ["OH", "MI", "IL", "IN", "WI", "MN", "MO", "IA", "KS", "NE"],
    "Southwest": ["TX", "AZ", "NM", "OK"],
    "West": ["CA", "WA", "OR", "CO", "UT", "NV", "HI", "AK", "ID", "MT", "WY"],
}

UNKNOWN_REGION = "Unknown"

STATE_REGION = {state: region for region, states in REGION_STATES.items()
                for state in states}


def region_of_state(c: str | Column) -> Column:
    """Region whose list holds the state exactly (case-sensitive), else
    ``Unknown`` (also for NULL)."""
    state = F.col(c) if isinstance(c, str) else c
    lookup = F.create_map(*[F.lit(x) for x in chain.from_iterable(STATE_REGION.items())])
    return F.coalesce(F.try_element_at(lookup, state), F.lit(UNKNOWN_REGION))
