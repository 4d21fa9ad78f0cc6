"""Map name normalization and game mode detection."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tags that map makers put before a version number.
VERSION_TAGS = ("a", "b", "beta", "u", "r", "v", "rc", "final", "comptf", "ugc")

# Control-point maps where the teams take turns attacking, as they do on all payload maps.
ATTACK_DEFEND_MAPS = (
    "steel",
    "gravelpit",
    "dustbowl",
    "egypt",
    "degrootkeep",
    "gorge",
    "junction",
    "mossrock",
    "manor",
    "snowplow",
    "alloy",
)

VERSION_SUFFIX_PATTERN = rf"(?:_(?:{'|'.join(VERSION_TAGS)})?[0-9]*|[0-9]+)[a-z]?\z"
# Any single character may follow the mode prefix, so plr_ maps also count as payload.
STOPWATCH_PATTERN = rf"(?s)\A(?:pl.|cp.(?:{'|'.join(ATTACK_DEFEND_MAPS)}))"


def clean_map(raw_map: Column) -> Column:
    """Strip the longest version suffix from a map name: ``koth_mill_rc2`` becomes ``koth_mill``.

    Not idempotent: ``koth_mill_a_b4`` becomes ``koth_mill_a``, and a second call strips ``_a``.
    """
    return F.regexp_replace(raw_map, VERSION_SUFFIX_PATTERN, "")


def is_stopwatch_map(raw_map: Column) -> Column:
    """Check whether the teams take turns attacking on this map; false if the name is null."""
    return raw_map.rlike(STOPWATCH_PATTERN).eqNullSafe(True)
