"""Readers that normalize both sources to a common *outline* schema.

An outline has the columns ``source, id, name, building_type`` and ``lonlat``, the raw geometry in
degrees. ``lonlat`` is not yet validated, and is null if the line or way has no geometry.
"""

# The values of ``source`` that the map styles and downstream tools expect.
DETECTED = "bing"
MAPPED = "osm"
BOTH = "both"
