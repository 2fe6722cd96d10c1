"""Column functions for WKB geometries.

Spark cannot read coordinates from a binary value, so these run in Python workers as vectorized
Arrow UDFs. Spark evaluates directly nested calls in a single round trip to the worker.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from plotworth.functions.batches import (
    count_per_group,
    nest,
    apply_arrow_udf,
    to_struct_array,
    unnest,
)
from plotworth.geometry import icosahedron, patches, projections
from plotworth.geometry.arrays import as_points, group_any
from plotworth.geometry.clipping import clip_to_grid, clip_to_triangle
from plotworth.geometry.edges import Edges
from plotworth.geometry.outlines import MULTIPOLYGON, NULL, POLYGON, Outlines
from plotworth.geometry.simplify import simplify
from plotworth.geometry.validity import make_valid, valid_polygons, valid_rows
from plotworth.geometry.wkb import read_outlines, read_points, write_outlines

BOX_FIELDS = ("xmin", "ymin", "xmax", "ymax")
COORDINATES_SCHEMA = "array<array<array<array<double>>>>"

_BOX_SCHEMA = "xmin double, ymin double, xmax double, ymax double"
_POINT_SCHEMA = "x double, y double"
_EDGE_SCHEMA = "x0 double, y0 double, x1 double, y1 double"
_PART_SCHEMA = "n_holes int, is_valid boolean, area_m2 double"
_PIECE_SCHEMA = "column bigint, line bigint, area double"


def _edge_fields(
    start: np.ndarray, end: np.ndarray, is_forward: np.ndarray
) -> dict[str, np.ndarray]:
    start, end = np.where(is_forward, start, end), np.where(is_forward, end, start)
    return {"x0": start.real, "y0": start.imag, "x1": end.real, "y1": end.imag}


def hash_geometry(geom: Column | str) -> Column:
    """Return the SHA-256 digest of the WKB, a compact key shared by byte-identical geometries."""
    return F.unhex(F.sha2(geom, 256))


def point_coordinates(point: Column | str) -> Column:
    """Decode a WKB point into an (x, y) struct."""

    def decode_points(wkb: pa.Array) -> pa.Array:
        points = read_points(wkb)
        return to_struct_array(x=points.real, y=points.imag)

    return apply_arrow_udf(decode_points, _POINT_SCHEMA, point)


def reproject_point(x: Column, y: Column, source_crs: int, target_crs: int) -> Column:
    """Reproject a point to the target CRS and return it as an (x, y) struct."""
    projection = projections.between(source_crs, target_crs)

    def reproject_points(x: pa.Array, y: pa.Array) -> pa.Array:
        x, y = projection(np.asarray(x), np.asarray(y))
        return to_struct_array(x=x, y=y)

    return apply_arrow_udf(reproject_points, _POINT_SCHEMA, x, y)


def from_coordinates(polygons: Column | str, is_multi: Column) -> Column:
    """Encode nested arrays (polygons, rings, vertices, [x, y]) as WKB."""

    def encode_outlines(coordinates: pa.Array, multi_mask: pa.Array) -> pa.Array:
        polygon_row, polygon_array = unnest(coordinates)
        ring_polygon, rings = unnest(polygon_array)
        point_ring, positions = unnest(rings)
        points = as_points(
            *(np.asarray(pc.list_element(positions, axis)) for axis in (0, 1))
        )
        geometry_types = pc.if_else(
            coordinates.is_null(), NULL, pc.if_else(multi_mask, MULTIPOLYGON, POLYGON)
        )
        return write_outlines(
            Outlines(
                np.asarray(geometry_types),
                polygon_row,
                ring_polygon,
                point_ring,
                points,
            )
        )

    return apply_arrow_udf(encode_outlines, "binary", polygons, is_multi)


def to_coordinates(geom: Column | str) -> Column:
    """Decode WKB into a struct of `polygons` and `is_multi`; the inverse of `from_coordinates`."""

    def decode_outlines(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        n_points = len(batch.points)
        positions = nest(
            np.repeat(np.arange(n_points), 2),
            pa.array(batch.points.view(np.float64)),
            n_points,
        )
        polygon_array = nest(
            batch.ring_polygon,
            nest(batch.point_ring, positions, batch.n_rings),
            batch.n_polygons,
        )
        polygons = nest(batch.polygon_row, polygon_array, batch.n_rows)
        return to_struct_array(
            wkb.is_null(), polygons=polygons, is_multi=batch.kinds == MULTIPOLYGON
        )

    return apply_arrow_udf(
        decode_outlines, f"polygons {COORDINATES_SCHEMA}, is_multi boolean", geom
    )


def from_ring(ring: Column) -> Column:
    """Build a WKB polygon from a closed ring of [x, y] coordinates."""
    return from_coordinates(F.array(F.array(ring)), F.lit(False))


def extract_vertices(geom: Column | str) -> Column:
    """Return all vertices of a geometry as an array of (x, y) structs."""

    def decode_vertices(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        return nest(
            batch.point_row,
            to_struct_array(x=batch.points.real, y=batch.points.imag),
            len(wkb),
        )

    return apply_arrow_udf(decode_vertices, f"array<struct<{_POINT_SCHEMA}>>", geom)


def describe_geometry(geom: Column | str) -> Column:
    """Return the counts of non-empty polygons, holes and stored vertices, and the bounding box."""

    def describe_outlines(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        return to_struct_array(
            wkb.is_null(),
            n_polygons=count_per_group(batch.polygon_row[batch.is_filled], len(wkb)),
            n_holes=count_per_group(batch.ring_row[batch.is_hole], len(wkb)),
            n_vertices=count_per_group(batch.point_row, len(wkb)),
            **batch.envelopes(),
        )

    return apply_arrow_udf(
        describe_outlines,
        f"n_polygons int, n_holes int, n_vertices int, {_BOX_SCHEMA}",
        geom,
    )


def reproject(geom: Column | str, source_crs: int, target_crs: int) -> Column:
    """Reproject every vertex to the target CRS."""
    projection = projections.between(source_crs, target_crs)

    def reproject_outlines(wkb: pa.Array) -> pa.Array:
        return write_outlines(read_outlines(wkb).project(projection))

    return apply_arrow_udf(reproject_outlines, "binary", geom)


def interior_point(geom: Column | str) -> Column:
    """Return an (x, y) point inside the geometry, even if it is concave or has holes; nulls if it has no area."""

    def find_interior_points(wkb: pa.Array) -> pa.Array:
        points = read_outlines(wkb).interior_points()
        return to_struct_array(x=points.real, y=points.imag)

    return apply_arrow_udf(find_interior_points, _POINT_SCHEMA, geom)


def simplify_geometry(geom: Column | str, tolerance: Column) -> Column:
    """Simplify a geometry to within `tolerance`, preserving validity and every ring."""

    def simplify_outlines(wkb: pa.Array, tolerances: pa.Array) -> pa.Array:
        return write_outlines(simplify(read_outlines(wkb), np.asarray(tolerances)))

    return apply_arrow_udf(simplify_outlines, "binary", geom, tolerance)


def check_validity(geom: Column | str) -> Column:
    """Return whether the geometry is valid, with counts of its non-empty and invalid polygons."""

    def validate_outlines(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        valid_mask = valid_polygons(batch)
        return to_struct_array(
            is_valid=valid_rows(batch, valid_mask),
            n_polygons=count_per_group(batch.polygon_row[batch.is_filled], len(wkb)),
            n_invalid_polygons=count_per_group(
                batch.polygon_row[~valid_mask], len(wkb)
            ),
        )

    return apply_arrow_udf(
        validate_outlines,
        "is_valid boolean, n_polygons int, n_invalid_polygons int",
        geom,
    )


def repair_batch(wkb: pa.Array, batch: Outlines) -> dict:
    """Compute the `repair` fields from a WKB array and its decoded batch. Valid rows keep their original bytes."""
    invalid_mask = ~valid_rows(batch)
    repaired = make_valid(read_outlines(wkb.filter(invalid_mask)))
    area = np.where(batch.kinds == NULL, np.nan, batch.row_areas())
    area[invalid_mask] = repaired.row_areas()
    take_indices = np.where(
        invalid_mask, len(wkb) + np.cumsum(invalid_mask) - 1, np.arange(len(wkb))
    )
    geom = pa.concat_arrays([wkb.cast(pa.binary()), write_outlines(repaired)]).take(
        take_indices
    )
    return {"repaired": invalid_mask, "area": area, "geom": geom}


def repair(geom: Column | str) -> Column:
    """Repair invalid geometries using the even-odd rule and return a (repaired, area, geom) struct."""

    def repair_outlines(wkb: pa.Array) -> pa.Array:
        return to_struct_array(**repair_batch(wkb, read_outlines(wkb)))

    return apply_arrow_udf(
        repair_outlines, "repaired boolean, area double, geom binary", geom
    )


def square_pieces(geom: Column | str, size: Column) -> Column:
    """Clip a valid geometry to a square grid, returning valid pieces with their grid position and area."""

    def clip_outlines(wkb: pa.Array, cell_sizes: pa.Array) -> pa.Array:
        pieces, row_ids, grid_column, grid_row = clip_to_grid(
            read_outlines(wkb), np.asarray(cell_sizes)
        )
        repaired = repair_batch(write_outlines(pieces), pieces)
        piece_structs = to_struct_array(
            column=grid_column,
            line=grid_row,
            area=repaired["area"],
            geom=repaired["geom"],
        )
        return nest(row_ids, piece_structs, len(wkb))

    return apply_arrow_udf(
        clip_outlines, f"array<struct<{_PIECE_SCHEMA}, geom binary>>", geom, size
    )


def square_areas(geom: Column | str, size: Column) -> Column:
    """Return the grid positions and areas of `square_pieces`, without the cost of validation and encoding."""

    def compute_piece_areas(wkb: pa.Array, cell_sizes: pa.Array) -> pa.Array:
        pieces, row_ids, grid_column, grid_row = clip_to_grid(
            read_outlines(wkb), np.asarray(cell_sizes)
        )
        return nest(
            row_ids,
            to_struct_array(column=grid_column, line=grid_row, area=pieces.row_areas()),
            len(wkb),
        )

    return apply_arrow_udf(
        compute_piece_areas, f"array<struct<{_PIECE_SCHEMA}>>", geom, size
    )


def _build_polygon_parts(
    batch: Outlines, projected: Outlines, **extra_fields: pa.Array
) -> pa.Array:
    valid_mask = valid_polygons(batch)
    parts = to_struct_array(
        n_holes=count_per_group(batch.ring_polygon[batch.is_hole], batch.n_polygons),
        is_valid=valid_mask,
        area_m2=np.where(valid_mask, projected.polygon_areas(), np.nan),
        **extra_fields,
    )
    return nest(
        batch.polygon_row[batch.is_filled], parts.filter(batch.is_filled), batch.n_rows
    )


def parts(geom: Column | str) -> Column:
    """Split a lon/lat geometry into its non-empty polygons, each with validity, ground area and `geom`."""

    def split_outlines(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        projected = batch.project(projections.degrees_to_plane)
        return _build_polygon_parts(
            batch, projected, geom=write_outlines(batch.polygons())
        )

    return apply_arrow_udf(
        split_outlines, f"array<struct<{_PART_SCHEMA}, geom binary>>", geom
    )


def _edges_with_interior_on_left(projected: Outlines) -> dict[str, np.ndarray]:
    is_forward = ((projected.ring_areas() > 0) == projected.is_shell)[
        projected.point_ring
    ]
    return _edge_fields(
        projected.points, projected.points[projected.successor], is_forward
    )


def parts_as_edges(geom: Column | str) -> Column:
    """Like `parts`, but return `edges` projected to the grid's plane and oriented with the interior on the left."""

    def split_into_edges(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        projected = batch.project(projections.degrees_to_plane)
        edges = to_struct_array(**_edges_with_interior_on_left(projected))
        return _build_polygon_parts(
            batch,
            projected,
            edges=nest(projected.point_polygon, edges, projected.n_polygons),
        )

    return apply_arrow_udf(
        split_into_edges,
        f"array<struct<{_PART_SCHEMA}, edges array<struct<{_EDGE_SCHEMA}>>>>",
        geom,
    )


def extract_face_edges(geom: Column | str) -> Column:
    """Clip a small, valid geometry to each `face` of the global grid and return its edges in that face's plane."""

    def clip_to_faces(wkb: pa.Array) -> pa.Array:
        batch = read_outlines(wkb)
        row_ids_by_face, edges = [], []
        for face_id, face in enumerate(icosahedron.faces()):
            projected = batch.polygons().project(face.project)
            unprojectable = group_any(
                projected.point_row, np.isnan(projected.points), projected.n_rows
            )
            pieces, polygon_ids = clip_to_triangle(
                projected.keep_points(~unprojectable[projected.point_row]),
                icosahedron.BASE_STEP,
            )
            row_ids_by_face.append(batch.polygon_row[polygon_ids[pieces.point_row]])
            face_ids = np.full(len(pieces.points), face_id, np.int32)
            edges.append(
                to_struct_array(**_edges_with_interior_on_left(pieces), face=face_ids)
            )
        row_ids = np.concatenate(row_ids_by_face)
        return nest(
            row_ids, pa.concat_arrays(edges).take(np.argsort(row_ids)), len(wkb)
        )

    return apply_arrow_udf(
        clip_to_faces, f"array<struct<{_EDGE_SCHEMA}, face int>>", geom
    )


def build_patches(geom: Column | str) -> Column:
    """Subdivide the bounding box into rectangles, each with only the edges its point-in-polygon tests need."""

    def subdivide_outlines(wkb: pa.Array) -> pa.Array:
        row_ids, bounds, edges, opens_ring = patches.subdivide(read_outlines(wkb))
        edge_structs = to_struct_array(
            **_edge_fields(edges.a, edges.b, edges.a.imag <= edges.b.imag),
            opens_ring=opens_ring,
        )
        boxes = to_struct_array(**dict(zip(BOX_FIELDS, bounds.T)))
        return nest(
            row_ids,
            to_struct_array(
                box=boxes, edges=nest(edges.group, edge_structs, len(row_ids))
            ),
            len(wkb),
        )

    patch_schema = f"box struct<{_BOX_SCHEMA}>, edges array<struct<{_EDGE_SCHEMA}, opens_ring boolean>>"
    return apply_arrow_udf(subdivide_outlines, f"array<struct<{patch_schema}>>", geom)


def extends_outside_polygon(geom: Column, box: Column, edges: Column) -> Column:
    """Check whether a geometry extends outside a valid polygon within one of its patches; false for nulls."""

    def check_extends_outside(
        wkb: pa.Array, boxes: pa.Array, edge_lists: pa.Array
    ) -> pa.Array:
        row_ids, edge_structs = unnest(edge_lists)
        x0, y0, x1, y1, _ = map(np.asarray, edge_structs.flatten())
        boundary = Edges(row_ids, as_points(x0, y0), as_points(x1, y1))
        return pa.array(
            patches.extends_outside(
                read_outlines(wkb), np.stack(boxes.flatten(), axis=1), boundary
            )
        )

    return apply_arrow_udf(check_extends_outside, "boolean", geom, box, edges)
