"""Independent geometry checks using the JTS library bundled with PySpark."""

import struct

from tests.support import shapes


class Jts:
    def __init__(self, spark):
        self._package = spark._jvm.org.locationtech.jts
        self.read = self._package.io.WKBReader().read
        self._prepare = self._package.geom.prep.PreparedGeometryFactory.prepare

    def is_valid(self, wkb):
        return self.read(wkb).isValid()

    def all_valid(self, wkbs):
        return self.is_valid(struct.pack("<BII", 1, 7, len(wkbs)) + b"".join(wkbs))

    def geometry(self, polygons):
        return self.read(shapes.multipolygon(*polygons))

    def prepared(self, polygons):
        return self._prepare(self.geometry(polygons))

    def holds(self, rings, polygons):
        """Return whether the valid polygon `rings` covers both the boundary and the interior of `polygons`."""
        if not self.prepared([rings]).covers(self.geometry(polygons).getBoundary()):
            return False
        hole_points = (self.geometry([[hole]]).getInteriorPoint() for hole in rings[1:])
        return not any(
            shapes.strictly_contains(polygons, point.getX(), point.getY())
            for point in hole_points
        )
