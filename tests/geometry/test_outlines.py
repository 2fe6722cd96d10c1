"""Tests for validity, repair, simplification, clipping and patches on fixed and randomly generated outlines."""

import math
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings

from plotworth.geometry import patches
from plotworth.geometry.clipping import clip_to_grid
from plotworth.geometry.simplify import simplify
from plotworth.geometry.validity import make_valid, valid_polygons, valid_rows
from plotworth.geometry.wkb import read_outlines, write_outlines
from tests.support import shapes
from tests.support.drawings import BOW_TIE, U_SHAPE, polygon_batches
from tests.support.shapes import box, ring

OUTER_SQUARE = box(0, 0, 6, 6)
OFF_GRID_POINTS = [(x + 0.3137, y + 0.4219) for x, y in product(range(6), repeat=2)]
hypothesis_settings = settings(max_examples=15, deadline=None, database=None)


def make_outline_batch(geometries):
    return read_outlines(
        pa.array(
            [shapes.multipolygon(*polygons) for polygons in geometries], pa.binary()
        )
    )


def to_wkb(outlines):
    return write_outlines(outlines).to_pylist()


def make_star_ring(n_vertices, inner_radius):
    polar_coords = (
        (1 if k % 2 else inner_radius, 2 * math.pi * k / n_vertices)
        for k in range(n_vertices)
    )
    return ring(
        *(
            (radius * math.cos(angle), radius * math.sin(angle))
            for radius, angle in polar_coords
        )
    )


@pytest.mark.parametrize(
    ("polygons", "each", "whole"),
    [
        pytest.param(
            [[ring((0, 0), (0, 0), (1, 0), (0, 1), (0, 1))]],
            [True],
            True,
            id="repeated vertices",
        ),
        pytest.param(
            [[OUTER_SQUARE, ring((0, 3), (2, 2), (2, 4))]],
            [True],
            True,
            id="hole touches shell",
        ),
        pytest.param(
            [[box(0, 0, 1, 1)], [box(1, 1, 2, 2)]],
            [True, True],
            True,
            id="corners touch",
        ),
        pytest.param(
            [[OUTER_SQUARE, box(1, 1, 5, 5)], [box(2, 2, 3, 3)]],
            [True, True],
            True,
            id="island in a lake",
        ),
        pytest.param([[BOW_TIE]], [False], False, id="bow tie"),
        pytest.param([[OUTER_SQUARE[:-1]]], [False], False, id="open ring"),
        pytest.param([[ring((0, 0), (1, 1), (2, 2))]], [False], False, id="no area"),
        pytest.param(
            [[ring((0, 0), (4, 0), (math.nan, 1), (0, 4))]],
            [False],
            False,
            id="not a number",
        ),
        pytest.param(
            [[OUTER_SQUARE + OUTER_SQUARE[1:]]], [False], False, id="twice around"
        ),
        pytest.param(
            [[OUTER_SQUARE, box(7, 7, 8, 8)]], [False], False, id="hole outside"
        ),
        pytest.param(
            [[OUTER_SQUARE, box(1, 1, 5, 5), box(2, 2, 3, 3)]],
            [False],
            False,
            id="hole in hole",
        ),
        pytest.param(
            [[OUTER_SQUARE, ring((0, 3), (3, 2), (6, 3))]],
            [False],
            False,
            id="interior cut in two",
        ),
        pytest.param(
            [[box(0, 0, 2, 2)], [box(1, 1, 3, 3)]], [True, True], False, id="overlap"
        ),
        pytest.param(
            [[box(0, 0, 1, 1)], [box(1, 0, 2, 1)]],
            [True, True],
            False,
            id="shared side",
        ),
    ],
)
def test_validity_rules(polygons, each, whole):
    batch = make_outline_batch([polygons])
    assert (valid_polygons(batch).tolist(), valid_rows(batch)[0]) == (each, whole)


@hypothesis_settings
@given(drawings=polygon_batches)
def test_validity_matches_jts(jts, drawings):
    batch = make_outline_batch(drawings)
    assert valid_rows(batch).tolist() == list(map(jts.is_valid, to_wkb(batch)))


def test_make_valid_splits_bow_tie_and_drops_degenerate_ring():
    triangles, degenerate = map(
        shapes.decode,
        to_wkb(make_valid(make_outline_batch([[[BOW_TIE]], [[ring((0, 0), (1, 1))]]]))),
    )
    assert (len(triangles), shapes.area(triangles), degenerate) == (2, 2, [])


@pytest.mark.parametrize(("scale", "offset"), [(1, 0), (0.1, -0.3), (0.01, 6_600_000)])
@hypothesis_settings
@given(drawings=polygon_batches)
def test_make_valid_returns_valid_geometry_and_preserves_even_odd_interior(
    jts, scale, offset, drawings
):
    def transform_point(x, y):
        return x * scale + offset, y * scale + offset

    repaired = make_valid(
        make_outline_batch(
            shapes.reproject(polygons, transform_point) for polygons in drawings
        )
    )
    assert valid_rows(repaired).all()
    assert scale == 0.1 or jts.all_valid(to_wkb(repaired))
    for before, after in zip(drawings, map(shapes.decode, to_wkb(repaired))):
        for point in OFF_GRID_POINTS:
            assert shapes.strictly_contains(
                after, *transform_point(*point)
            ) == shapes.strictly_contains(before, *point)


def test_interior_points_use_widest_interval_and_pick_first_on_tie():
    equal_squares = [[box(8, 0, 9, 1)], [box(0, 0, 1, 1)]]
    zero_area = [[box(0, 0, 5, 0)]]
    geometries = [
        [[U_SHAPE]],
        [[OUTER_SQUARE, box(2, 2, 4, 4)]],
        equal_squares,
        [],
        zero_area,
    ]
    geometries += [
        [[ring((0.1 * step, 47.3), (4.7, 0.3 * step))]] for step in range(50)
    ]
    points = make_outline_batch(geometries).interior_points()
    assert (
        points[:3].tolist() == [5 + 3.5j, 1 + 3j, 8.5 + 0.5j]
        and np.isnan(points[3:]).all()
    )


@hypothesis_settings
@given(drawings=polygon_batches)
def test_interior_points_of_valid_outlines_are_inside(drawings):
    batch = make_outline_batch(drawings)
    for polygons, point, is_valid in zip(
        drawings, batch.interior_points(), valid_rows(batch)
    ):
        assert not is_valid or shapes.strictly_contains(
            polygons, point.real, point.imag
        )


def test_simplify_keeps_hole_inside_shell_and_three_vertices_of_tiny_ring():
    shell = ring((0, 0), (5, -0.9), (10, 0), (10, 10), (5, 10.5), (0, 10))
    geometries = [
        [[shell]],
        [[shell, box(4.9, -0.5, 5.1, -0.3)]],
        [[box(0, 0, 0.1, 0.1)]],
    ]
    without_hole, with_hole, tiny = map(
        shapes.decode, to_wkb(simplify(make_outline_batch(geometries), np.ones(3)))
    )
    assert without_hole == [[box(0, 0, 10, 10)]]
    assert (5, -0.9) in with_hole[0][0] and len(with_hole[0]) == 2
    assert len(set(tiny[0][0])) == 3


@hypothesis_settings
@given(drawings=polygon_batches)
def test_simplify_stays_within_tolerance_and_preserves_rings_and_validity(drawings):
    for batch in make_outline_batch(drawings), make_valid(make_outline_batch(drawings)):
        simplified = simplify(batch, np.full(batch.n_rows, 1.5))
        assert (valid_rows(simplified) | ~valid_rows(batch)).all()
        rings = (
            [
                coords
                for wkb in to_wkb(b)
                for coords in shapes.flatten_rings(shapes.decode(wkb))
            ]
            for b in (batch, simplified)
        )
        for before, after in zip(*rings, strict=True):
            assert set(after) <= set(before) and len(set(after)) >= min(
                3, len(set(before))
            )
            assert (
                max(shapes.distance_to_ring(vertex, after) for vertex in before)
                <= 1.5 + 1e-12
            )


@hypothesis_settings
@given(drawings=polygon_batches)
def test_clip_to_grid_areas_match_reference_intersection(drawings):
    batch = make_valid(make_outline_batch(drawings))
    pieces, *piece_keys = clip_to_grid(batch, np.full(batch.n_rows, 2.0))
    actual_areas = dict(zip(zip(*piece_keys), make_valid(pieces).row_areas()))
    for (row, wkb), x, y in product(enumerate(to_wkb(batch)), range(3), range(3)):
        square = box(2 * x, 2 * y, 2 * x + 2, 2 * y + 2)
        assert actual_areas.get((row, x, y), 0) == pytest.approx(
            shapes.intersection_area(shapes.decode(wkb), square), abs=1e-9
        )


@pytest.mark.parametrize("inner", [0.99, 0.05])
def test_patches_tile_envelope_and_preserve_point_containment(inner):
    polygons = [[make_star_ring(600, inner), box(-0.01, -0.01, 0.01, 0.01)]]
    _, boxes, edges, _ = patches.subdivide(make_outline_batch([polygons]))
    sizes = boxes[:, 2:] - boxes[:, :2]
    assert len(boxes) > 8 and len(edges.a) < 2 * patches.MAX_GROWTH * 606
    assert sizes.prod(axis=1).sum() == pytest.approx(
        np.ptp(polygons[0][0], axis=0).prod()
    )
    for fraction in np.random.default_rng(0).random((10, 2)):
        points = boxes[:, :2] + fraction * sizes
        is_inside = edges.encloses(np.arange(len(boxes)), points @ [1, 1j])
        assert is_inside.tolist() == [
            shapes.strictly_contains(polygons, *point) for point in points
        ]


CONTAINER_POLYGONS = [
    [OUTER_SQUARE],
    [U_SHAPE],
    [OUTER_SQUARE, box(2, 2, 4, 4)],
    [OUTER_SQUARE, ring((0, 3), (2, 2), (2, 4)), box(3, 1, 5, 2)],
]


@pytest.mark.parametrize("edges_per_patch", [32, 3])
@pytest.mark.parametrize("host", CONTAINER_POLYGONS)
@hypothesis_settings
@given(drawings=polygon_batches)
def test_extends_outside_matches_jts(jts, host, edges_per_patch, drawings):
    candidates = (
        [[[coords]] for coords in shapes.flatten_rings([*sum(drawings, []), host])]
        + drawings
        + [[host]]
    )
    candidates = [
        candidate
        for candidate, is_valid in zip(
            candidates, valid_rows(make_outline_batch(candidates))
        )
        if is_valid
    ]
    candidate_indices, boxes, edges, _ = patches.subdivide(
        make_outline_batch([[host]] * len(candidates)), edges_per_patch
    )
    outside_mask = patches.extends_outside(
        make_outline_batch(candidates[i] for i in candidate_indices), boxes, edges
    )
    covers = jts.geometry([host]).covers
    assert set(candidate_indices[outside_mask]) == {
        i
        for i, candidate in enumerate(candidates)
        if not covers(jts.geometry(candidate))
    }
