"""The Web-Mercator projection and its tile grid. Rows are numbered from north to south."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit

from roofmatch.functions import geometry

# Web-Mercator sphere radius and world width in metres, and coordinate limits in degrees.
EARTH_RADIUS = 6378137
WORLD_SIZE_METRES = 40075016.685578488
MAX_LONGITUDE = 180
MAX_LATITUDE = 85.05

# The comparison runs per cell; a cell is a tile at this zoom level.
CELL_ZOOM = 12
# Number of bins and integer coordinate units along one side of a tile.
TILE_BINS = 1024
TILE_EXTENT = 4096

CELL_COLUMNS = ["cell_col", "cell_row"]
TILE_COLUMNS = ["zoom", "tile_col", "tile_row"]
BIN_COLUMNS = ["bin_x", "bin_y"]


def mercator_sql(axis: str, degrees: str) -> str:
    """Build SQL that projects a longitude (axis 'x') or latitude (axis 'y') to metres."""
    angle = f"radians({degrees})"
    return f"{EARTH_RADIUS} * {angle if axis == 'x' else f'ln(tan(pi() / 4 + {angle} / 2))'}"


def to_metres(lonlat: str) -> Column:
    """Project a geometry from degrees to Web-Mercator metres."""
    return geometry.map_positions(
        lonlat, mercator_sql("x", "p.x"), mercator_sql("y", "p.y")
    )


def to_degrees(geom: str) -> Column:
    """Convert a projected geometry to degrees, rounding to remove round-trip error."""
    lon = f"round(degrees(p.x / {EARTH_RADIUS}), 11)"
    lat = f"round(degrees(atan(sinh(p.y / {EARTH_RADIUS}))), 11)"
    return geometry.map_positions(geom, lon, lat)


def is_projectable(lonlat: str) -> Column:
    """Return whether all latitudes are within the Web-Mercator limits; null for a null geometry."""
    latitudes = f"flatten(flatten({lonlat}.parts)).y"
    return expr(
        f"greatest(array_max({latitudes}), -array_min({latitudes})) <= {MAX_LATITUDE}D"
    )


def _tile_size_sql(zoom: int | str) -> str:
    return f"({WORLD_SIZE_METRES}D / shiftleft(1, {zoom}))"


def _tile_index(metres: str, zoom: int | str) -> Column:
    max_index = f"shiftleft(1, {zoom}) - 1"
    return expr(
        f"least(greatest(int(floor(({metres}) / {_tile_size_sql(zoom)})), 0), {max_index})"
    )


def x_to_tile_column(x: str, zoom: int | str) -> Column:
    """Return the tile column containing ``x``, clamped to the grid."""
    return _tile_index(f"({x}) + {WORLD_SIZE_METRES / 2}D", zoom)


def y_to_tile_row(y: str, zoom: int | str) -> Column:
    """Return the tile row containing ``y``, clamped to the grid."""
    return _tile_index(f"{WORLD_SIZE_METRES / 2}D - ({y})", zoom)


def point_to_tile(zoom: int) -> dict[str, Column]:
    """Return the ``TILE_COLUMNS`` of the tile containing the row's ``x, y``."""
    return dict(
        zip(
            TILE_COLUMNS,
            (lit(zoom), x_to_tile_column("x", zoom), y_to_tile_row("y", zoom)),
        )
    )


def point_to_cell() -> dict[str, Column]:
    """Return the ``CELL_COLUMNS`` of the cell containing the row's ``x, y``."""
    return dict(
        zip(
            CELL_COLUMNS,
            (x_to_tile_column("x", CELL_ZOOM), y_to_tile_row("y", CELL_ZOOM)),
        )
    )


def bbox_to_tile_range(zoom: int | str, margin: float = 0.0) -> dict[str, Column]:
    """Return the inclusive tile range covering the row's bounding box expanded by ``margin``."""
    return {
        "first_col": x_to_tile_column(f"xmin - {margin}D", zoom),
        "last_col": x_to_tile_column(f"xmax + {margin}D", zoom),
        "first_row": y_to_tile_row(f"ymax + {margin}D", zoom),
        "last_row": y_to_tile_row(f"ymin - {margin}D", zoom),
    }


def _west_edge(col: str, zoom: int | str) -> str:
    return f"(({col}) * {_tile_size_sql(zoom)} - {WORLD_SIZE_METRES / 2}D)"


def _north_edge(row: str, zoom: int | str) -> str:
    return f"({WORLD_SIZE_METRES / 2}D - ({row}) * {_tile_size_sql(zoom)})"


def cell_bounds() -> dict[str, Column]:
    """Return ``west, south, east, north`` in metres for the row's ``CELL_COLUMNS``."""
    return {
        "west": expr(_west_edge("cell_col", CELL_ZOOM)),
        "south": expr(_north_edge("cell_row + 1", CELL_ZOOM)),
        "east": expr(_west_edge("cell_col + 1", CELL_ZOOM)),
        "north": expr(_north_edge("cell_row", CELL_ZOOM)),
    }


def _tile_coordinates_sql(x: str, y: str, extent: int) -> list[str]:
    offsets = (
        f"{x} - {_west_edge('tile_col', 'zoom')}",
        f"{_north_edge('tile_row', 'zoom')} - {y}",
    )
    return [
        f"int(floor({extent} * ({offset}) / {_tile_size_sql('zoom')}))"
        for offset in offsets
    ]


def point_to_bin(num_bins: int = TILE_BINS) -> dict[str, Column]:
    """Return the ``BIN_COLUMNS`` of ``x, y`` in the row's tile; outside points are not clamped."""
    return dict(zip(BIN_COLUMNS, map(expr, _tile_coordinates_sql("x", "y", num_bins))))


def to_tile_units(geom: str) -> Column:
    """Convert a geometry to integer coordinates relative to the row's tile, without clipping."""
    return geometry.map_positions(
        geom, *_tile_coordinates_sql("p.x", "p.y", TILE_EXTENT)
    )


def hilbert_index(col: str, row: str, grid_size: int) -> Column:
    """Return the index on a Hilbert curve running from the first to the last column of row 0.

    ``grid_size`` is the width and height of the grid and must be a power of two.
    """
    transitions = ", ".join(
        str(_hilbert_step(*divmod(entry, 4))) for entry in range(16)
    )
    levels = f"sequence({grid_size.bit_length() - 2}, 0)"
    quadrant = f"getbit({col}, level) * 2 + getbit({row}, level)"
    # The accumulator ``walk`` stores the orientation in its low two bits and the index in the rest.
    return expr(
        f"""shiftright(aggregate({levels}, 0L, (walk, level) ->
        shiftright(walk, 2) * 16 + array({transitions})[int(walk % 4) * 4 + {quadrant}]), 2)"""
    )


def _hilbert_step(orientation: int, quadrant: int) -> int:
    """Return the quadrant's index along the curve times 4, plus the next orientation.

    Bit 0 of ``orientation`` swaps column and row, and bit 1 mirrors both.
    """
    col, row = divmod(quadrant ^ (3 if orientation & 2 else 0), 2)
    if orientation & 1:
        col, row = row, col
    curve_index = (3 * col) ^ row
    return curve_index * 4 + (orientation ^ {0: 1, 3: 3}.get(curve_index, 0))
