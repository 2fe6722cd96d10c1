"""Map projections, following Snyder (1987). x is always longitude or easting.

Forward projections take `fn`, the module that provides `sin`, `log` and so on: NumPy for polygon
vertices, or `pyspark.sql.functions` for point columns, which keeps the computation in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np

DEGREES = 4326
LAMBERT_93 = 2154
WEB_MERCATOR = 3857
# The hexagon grid's equal-area projection has no EPSG code, so it uses an SRID from the private range.
GRID_PLANE = 900_001

# Semi-major axis in metres, and the eccentricities of the two ellipsoids that share it.
EQUATOR_RADIUS = 6_378_137.0
GRS80_E = math.sqrt(1 - (1 - 1 / 298.257222101) ** 2)
WGS84_E = math.sqrt(1 - (1 - 1 / 298.257223563) ** 2)

# EPSG:2154: standard parallels, origin in degrees, and false easting and northing.
CONE_PARALLELS = (44.0, 49.0)
CONE_ORIGIN = (3.0, 46.5)
CONE_FALSE_ORIGIN = (700_000.0, 6_600_000.0)
# Longitude and latitude of the grid projection's centre.
PLANE_CENTRE = (2.35, 47.0)

# Fixed-point iterations for the inverse latitude; each gains more than two digits of precision.
LATITUDE_STEPS = 7


def _parallel_circle_radius(lat: float, e: float) -> float:
    phi = math.radians(lat)
    return EQUATOR_RADIUS * math.cos(phi) / math.sqrt(1 - (e * math.sin(phi)) ** 2)


def _isometric_latitude(lat, fn=math):
    sin_lat = fn.sin(fn.radians(lat))
    return fn.atanh(sin_lat) - GRS80_E * fn.atanh(GRS80_E * sin_lat)


def _zone_area(sin_lat, fn=math):
    """Return a value proportional to the ellipsoid's area between the equator and a latitude."""
    e_sin_lat = WGS84_E * sin_lat
    return sin_lat / (1 - e_sin_lat * e_sin_lat) + fn.atanh(e_sin_lat) / WGS84_E


_SOUTH, _NORTH = CONE_PARALLELS
_CONE_CONSTANT = math.log(
    _parallel_circle_radius(_SOUTH, GRS80_E) / _parallel_circle_radius(_NORTH, GRS80_E)
) / (_isometric_latitude(_NORTH) - _isometric_latitude(_SOUTH))
_APEX_TO_EQUATOR = (
    _parallel_circle_radius(_SOUTH, GRS80_E)
    / _CONE_CONSTANT
    * math.exp(_CONE_CONSTANT * _isometric_latitude(_SOUTH))
)
_APEX_X = CONE_FALSE_ORIGIN[0]
_APEX_Y = CONE_FALSE_ORIGIN[1] + _APEX_TO_EQUATOR * math.exp(
    -_CONE_CONSTANT * _isometric_latitude(CONE_ORIGIN[1])
)

_HEMISPHERE_AREA = _zone_area(1.0)
_AUTHALIC_RADIUS = EQUATOR_RADIUS * math.sqrt((1 - WGS84_E**2) * _HEMISPHERE_AREA / 2)
_CENTRE_SIN = _zone_area(math.sin(math.radians(PLANE_CENTRE[1]))) / _HEMISPHERE_AREA
_CENTRE_COS = math.sqrt(1 - _CENTRE_SIN**2)
_SCALE_FACTOR = _parallel_circle_radius(PLANE_CENTRE[1], WGS84_E) / (
    _AUTHALIC_RADIUS * _CENTRE_COS
)


def degrees_to_lambert(lon, lat, fn=np):
    """Project EPSG:4326 to Lambert-93, the conformal conic projection used by the cadastre."""
    radius = _APEX_TO_EQUATOR * fn.exp(-_CONE_CONSTANT * _isometric_latitude(lat, fn))
    angle = _CONE_CONSTANT * fn.radians(lon - CONE_ORIGIN[0])
    return _APEX_X + radius * fn.sin(angle), _APEX_Y - radius * fn.cos(angle)


def lambert_to_degrees(x, y):
    """Convert Lambert-93 to EPSG:4326; the inverse of `degrees_to_lambert`."""
    east, south = x - _APEX_X, _APEX_Y - y
    isometric_lat = np.log(np.hypot(east, south) / _APEX_TO_EQUATOR) / -_CONE_CONSTANT
    sin_lat = np.tanh(isometric_lat)
    for _ in range(LATITUDE_STEPS):
        sin_lat = np.tanh(isometric_lat + GRS80_E * np.atanh(GRS80_E * sin_lat))
    return CONE_ORIGIN[0] + np.degrees(
        np.atan2(east, south) / _CONE_CONSTANT
    ), np.degrees(np.asin(sin_lat))


def degrees_to_mercator(lon, lat, fn=np):
    """Project EPSG:4326 to spherical Web Mercator."""
    return EQUATOR_RADIUS * fn.radians(lon), EQUATOR_RADIUS * fn.asinh(
        fn.tan(fn.radians(lat))
    )


def mercator_to_degrees(x, y):
    """Convert Web Mercator to EPSG:4326; the inverse of `degrees_to_mercator`."""
    return np.degrees(x / EQUATOR_RADIUS), np.degrees(
        np.atan(np.sinh(y / EQUATOR_RADIUS))
    )


def degrees_to_plane(lon, lat, fn=np):
    """Project EPSG:4326 to the grid's azimuthal equal-area plane, which preserves ground areas."""
    sin_authalic = _zone_area(fn.sin(fn.radians(lat)), fn) / _HEMISPHERE_AREA
    cos_authalic = fn.sqrt(fn.abs(1 - sin_authalic**2))
    delta_lon = fn.radians(lon - PLANE_CENTRE[0])
    sphere_x = cos_authalic * fn.cos(delta_lon)
    scale = (
        _AUTHALIC_RADIUS
        * ((1 + _CENTRE_SIN * sin_authalic + _CENTRE_COS * sphere_x) / 2) ** -0.5
    )
    east = cos_authalic * fn.sin(delta_lon)
    north = _CENTRE_COS * sin_authalic - _CENTRE_SIN * sphere_x
    return scale * east * _SCALE_FACTOR, scale * north / _SCALE_FACTOR


def plane_to_degrees(x, y):
    """Convert grid plane coordinates to EPSG:4326; the inverse of `degrees_to_plane`."""
    east = x / (_SCALE_FACTOR * _AUTHALIC_RADIUS)
    north = y * _SCALE_FACTOR / _AUTHALIC_RADIUS
    chord_squared = east**2 + north**2
    cos_angle = 1 - chord_squared / 2
    cos_half_angle = np.sqrt(1 - chord_squared / 4)
    sphere_x = _CENTRE_COS * cos_angle - _CENTRE_SIN * north * cos_half_angle
    sin_lat = sin_authalic = (
        _CENTRE_SIN * cos_angle + _CENTRE_COS * north * cos_half_angle
    )
    for _ in range(LATITUDE_STEPS):
        sin_lat = sin_lat + sin_authalic - _zone_area(sin_lat, np) / _HEMISPHERE_AREA
    lon = PLANE_CENTRE[0] + np.degrees(np.atan2(east * cos_half_angle, sphere_x))
    return lon, np.degrees(np.asin(np.clip(sin_lat, -1, 1)))


def _identity(x, y):
    return x, y


_CRS_TRANSFORMS = {
    DEGREES: (_identity, _identity),
    LAMBERT_93: (degrees_to_lambert, lambert_to_degrees),
    WEB_MERCATOR: (degrees_to_mercator, mercator_to_degrees),
    GRID_PLANE: (degrees_to_plane, plane_to_degrees),
}


def between(source: int, target: int) -> Callable:
    """Return a function that transforms x and y arrays from the source SRID to the target SRID."""
    for srid in source, target:
        if srid not in _CRS_TRANSFORMS:
            raise ValueError(
                f"unknown SRID {srid}; known are {sorted(_CRS_TRANSFORMS)}"
            )
    if source == target:
        return _identity
    to_degrees = _CRS_TRANSFORMS[source][1]
    from_degrees = _CRS_TRANSFORMS[target][0]
    return lambda x, y: from_degrees(*to_degrees(x, y))
