"""Reference areas, cell coverings and price estimates for the input tables, computed one feature at a time."""

import json
import math
from dataclasses import dataclass
from functools import cached_property
from itertools import product

from tests.support import shapes

RESOLUTION_BY_LEVEL = {
    "country": 3,
    "region": 4,
    "department": 5,
    "commune": 6,
    "postcode": 6,
    "section": 7,
}
ZOOMS_BY_LEVEL = dict(
    zip(
        RESOLUTION_BY_LEVEL, ((1, 2, 3, 4), (5, 6), (7, 8), (9, 10), (11, 12), (13, 14))
    )
)
ESTIMATE_COLUMN_BY_TYPE = {
    "Maison": "price_estimate",
    "Appartement": "price_estimate_appartement",
}
MERCATOR_HALF_EXTENT = 20_037_508.342789244


@dataclass(eq=False)
class Feature:
    """A row's attributes and its polygons in lon/lat degrees."""

    row: dict
    polygons: list
    jts: object

    @cached_property
    def box(self):
        return shapes.envelope(self.polygons)

    @cached_property
    def valid(self):
        return [
            rings
            for rings in self.polygons
            if self.jts.is_valid(shapes.polygon(*rings))
        ]

    @cached_property
    def usable(self):
        return [
            rings
            for rings in self.valid
            if shapes.area(shapes.reproject([rings], shapes.to_plane)) > 1
        ]

    @cached_property
    def in_plane(self):
        return shapes.reproject(self.usable, shapes.to_plane)

    @cached_property
    def on_map(self):
        return shapes.reproject(self.polygons, shapes.to_mercator)

    @cached_property
    def cover(self):
        res = (
            RESOLUTION_BY_LEVEL[self.row["level"]]
            if "level" in self.row
            else self.row["res"]
        )
        return shapes.cover(self.in_plane, res) if res in range(2, 9) else {}

    @cached_property
    def border(self):
        return self.jts.geometry(self.polygons).getBoundary()

    def touches_any(self, others):
        """Test for intersection. JTS only compares boundaries, as it does not apply the even-odd rule to invalid polygons."""
        candidates = [
            other for other in others if shapes.envelopes_intersect(self.box, other.box)
        ]
        is_nested = any(
            self.starts_in(other) or other.starts_in(self) for other in candidates
        )
        return is_nested or any(
            self.border.intersects(other.border) for other in candidates
        )

    def starts_in(self, other):
        return any(
            other.contains(*ring[0]) for ring in shapes.flatten_rings(self.polygons)
        )

    def contains(self, lon, lat):
        bbox = self.box
        in_bbox = (
            self.polygons
            and bbox["xmin"] < lon < bbox["xmax"]
            and bbox["ymin"] < lat < bbox["ymax"]
        )
        return in_bbox and shapes.strictly_contains(self.polygons, lon, lat)

    def priced_cells(self, surface, property_type, fallback=False):
        if not fallback:
            return {
                cell: fraction
                for cell, fraction in self.cover.items()
                if (cell, property_type) in surface
            }
        resolved_cells = {
            next(
                (
                    ancestor
                    for ancestor in shapes.ancestors(cell)
                    if (ancestor, property_type) in surface
                ),
                None,
            )
            for cell in self.cover
        }
        return {
            cell: fraction
            for cell in resolved_cells
            if cell and (fraction := shapes.overlap(self.in_plane, cell)) > 1e-9
        }

    def estimate(self, surface, property_type, fallback=False):
        weighted_log_sum = total_weight = 0
        for cell, fraction in self.priced_cells(
            surface, property_type, fallback
        ).items():
            price, count = surface[cell, property_type]
            weighted_log_sum = weighted_log_sum + fraction * count**0.5 * math.log(
                price
            )
            total_weight = total_weight + fraction * count**0.5
        return math.exp(weighted_log_sum / total_weight) if total_weight else None

    def estimates(self, surface, fallback=False):
        return {
            column: self.estimate(surface, property_type, fallback)
            for property_type, column in ESTIMATE_COLUMN_BY_TYPE.items()
        }


def tile_bounds(z, x, y):
    tile_size = 2 * MERCATOR_HALF_EXTENT / 2**z
    return (
        x * tile_size - MERCATOR_HALF_EXTENT,
        MERCATOR_HALF_EXTENT - (y + 1) * tile_size,
        (x + 1) * tile_size - MERCATOR_HALF_EXTENT,
        MERCATOR_HALF_EXTENT - y * tile_size,
    )


def tile_intersection_areas(polygons, z):
    """Return the intersection area of valid Web Mercator polygons with each tile, excluding slivers."""
    tile_size = 2 * MERCATOR_HALF_EXTENT / 2**z
    bbox = shapes.envelope(polygons)
    if not polygons:
        return {}
    xs = range(
        int((bbox["xmin"] + MERCATOR_HALF_EXTENT) // tile_size),
        int((bbox["xmax"] + MERCATOR_HALF_EXTENT) // tile_size) + 1,
    )
    ys = range(
        int((MERCATOR_HALF_EXTENT - bbox["ymax"]) // tile_size),
        int((MERCATOR_HALF_EXTENT - bbox["ymin"]) // tile_size) + 1,
    )
    area_by_tile = {
        tile: shapes.intersection_area(polygons, shapes.box(*tile_bounds(*tile)))
        for tile in product([z], xs, ys)
    }
    return {tile: area for tile, area in area_by_tile.items() if area > 1}


class SpatialOracle:
    def __init__(self, sql, jts):
        self.sql, self.jts = sql, jts

    def _outlines(self, query, decode):
        return [
            Feature(row, decode(row.pop("geometry")), self.jts)
            for row in self.sql(query)
        ]

    def _from_register(self, columns, object_type):
        query = f"SELECT {columns}, geometry FROM cadastre WHERE type_objet = '{object_type}' AND geom_srid = 2154"
        return self._outlines(
            query, lambda wkb: shapes.reproject(shapes.decode(wkb), shapes.from_lambert)
        )

    def _from_features(self, level, layer):
        features = []
        for row in self.sql(
            f"SELECT fid, feature FROM admin_outlines WHERE layer = '{layer}'"
        ):
            geojson = json.loads(row["feature"])
            geometry = geojson["geometry"] or {
                "type": "MultiPolygon",
                "coordinates": [],
            }
            polygons = (
                [geometry["coordinates"]]
                if geometry["type"] == "Polygon"
                else geometry["coordinates"]
            )
            properties = (
                {"code": "1", "nom": "France"}
                if level == "country"
                else geojson["properties"]
            )
            columns = {
                "level": level,
                "fid": row["fid"],
                "id": properties.get("code"),
                "name": properties.get("nom"),
            }
            features.append(
                Feature(
                    columns, shapes.decode(shapes.multipolygon(*polygons)), self.jts
                )
            )
        return features

    @cached_property
    def parcels(self):
        return self._from_register(
            "fid, id AS parcel_id, contenance AS land_area_sqm", "parcelles"
        )

    @cached_property
    def shapes(self):
        return self._outlines("FROM query_shapes", shapes.decode)

    @cached_property
    def areas(self):
        country = self._from_features("country", "country")
        regions, departments = (
            [area for area in self._from_features(*source) if area.touches_any(country)]
            for source in (("region", "regions"), ("department", "departements"))
        )
        postcodes = self._outlines(
            """SELECT 'postcode' AS level, fid, code_postal AS id, nom_de_la_commune AS name, geom AS geometry
            FROM postcode_areas""",
            lambda blob: shapes.decode(blob and blob[40 if blob[3] & 14 else 8 :]),
        )
        communes, sections = (
            self._from_register(
                f"'{level}' AS level, fid, id, nom AS name", f"{level}s"
            )
            for level in ("commune", "section")
        )
        matched_postcodes = [
            area for area in postcodes if area.touches_any(departments)
        ]
        return sorted(
            country + regions + departments + communes + matched_postcodes + sections,
            key=lambda a: a.row["fid"],
        )

    def level(self, name):
        return [area for area in self.areas if area.row["level"] == name]

    def edition(self, name):
        rows = self.sql(f"FROM edition_values WHERE edition = '{name}'")
        return {
            ((r["res"], r["q"], r["r"]), r["property_type"]): (
                r["price_m2"],
                r["tx_count"],
            )
            for r in rows
        }

    @cached_property
    def surface(self):
        return self.edition("all")

    @cached_property
    def priced(self):
        """Map each area to its row, extended with the house and apartment price estimates."""
        return {area: area.row | area.estimates(self.surface) for area in self.areas}

    @cached_property
    def probes(self):
        """Return (probe, level, containing area) for each distinct probe."""
        areas_by_level = {name: self.level(name) for name in ZOOMS_BY_LEVEL}
        results = []
        for probe in self.sql("SELECT DISTINCT * FROM map_probes"):
            zoom, coords = probe["zoom"] or 0, (probe["lon"], probe["lat"])
            level = next(
                (
                    name
                    for name in reversed(ZOOMS_BY_LEVEL)
                    if zoom >= ZOOMS_BY_LEVEL[name][0]
                ),
                None,
            )
            containing_areas = (
                area
                for area in areas_by_level.get(level, ())
                if None not in coords and area.contains(*coords)
            )
            results.append((probe, level, next(containing_areas, None)))
        return results

    @cached_property
    def parcels_by_shape(self):
        """Map each shape id to its candidate parcels (by envelope intersection) and the parcels it covers."""
        matches = {}
        for shape in self.shapes:
            candidates = [
                parcel
                for parcel in self.parcels
                if shapes.envelopes_intersect(parcel.box, shape.box)
            ]
            covered = [
                p
                for p in candidates
                if any(self.jts.holds(rings, p.polygons) for rings in shape.usable)
            ]
            matches[shape.row["shape_id"]] = candidates, covered
        return matches
