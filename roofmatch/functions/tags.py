"""Interpret and sanitize the free-text ``tags`` of map elements."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Case-insensitive values of the 'building' tag that mean the element is not a building.
_NON_BUILDING_VALUES = ("no", "false", "0")


def has_building_tag() -> Column:
    """Return whether the row is tagged as a building. Never null."""
    non_building_pattern = "|".join(_NON_BUILDING_VALUES)
    return expr(
        rf"coalesce(tags['building'] NOT RLIKE r'(?i)\A({non_building_pattern})\z', false)"
    )


def clean_tag(key: str) -> Column:
    """Sanitize a tag value to letters, digits and spaces so that any tile generator accepts it.

    Any other UTF-16 code unit becomes a space, so a character above U+FFFF becomes two spaces.
    """
    bmp_text = rf"regexp_replace(tags['{key}'], r'[\x{{10000}}-\x{{10FFFF}}]', '  ')"
    return expr(
        rf"coalesce(trim(regexp_replace({bmp_text}, r'[^\p{{L}}\p{{Nd}}]', ' ')), '')"
    )
