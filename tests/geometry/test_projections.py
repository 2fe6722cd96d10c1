import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from plotworth.geometry.projections import (
    DEGREES,
    GRID_PLANE,
    LAMBERT_93,
    WEB_MERCATOR,
    between,
)
from tests.support import shapes


@pytest.mark.parametrize(
    ("srid", "degrees", "projected"),
    [
        (LAMBERT_93, (3, 46.5), (700_000, 6_600_000)),
        (GRID_PLANE, (2.35, 47), (0, 0)),
        (WEB_MERCATOR, (180, 85.0511287798066), (20_037_508.342789244,) * 2),
    ],
)
def test_projects_reference_points(srid, degrees, projected):
    assert between(DEGREES, srid)(*degrees) == pytest.approx(projected, abs=1e-6)


@given(st.floats(-30, 40), st.floats(10, 80))
def test_projections_round_trip_and_match_reference_formulas(lon, lat):
    for srid in LAMBERT_93, WEB_MERCATOR, GRID_PLANE:
        assert between(srid, DEGREES)(
            *between(DEGREES, srid)(lon, lat)
        ) == pytest.approx((lon, lat), abs=1e-11)
    assert shapes.from_lambert(
        *between(DEGREES, LAMBERT_93)(lon, lat)
    ) == pytest.approx((lon, lat), abs=1e-10)
    assert np.allclose(
        between(DEGREES, GRID_PLANE)(lon, lat),
        shapes.to_plane(lon, lat),
        rtol=0,
        atol=1e-6,
    )


def test_unknown_srid_is_reported_in_error():
    with pytest.raises(ValueError, match="5490"):
        between(5490, DEGREES)
