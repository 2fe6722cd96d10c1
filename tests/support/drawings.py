"""Test polygons on a small integer grid, where touching, overlapping and crossing edges are common."""

from hypothesis import strategies as st

from tests.support.shapes import box, ring

BOW_TIE = ring((0, 0), (2, 2), (2, 0), (0, 2))
U_SHAPE = ring((0, 0), (6, 0), (6, 6), (4, 6), (4, 1), (1, 1), (1, 6), (0, 6))


def random_polygons(rng, size=6, corners=5):
    """Generate one to three random polygons, which may be invalid."""

    def random_ring():
        if rng.random() < 0.4:
            (xmin, xmax), (ymin, ymax) = (
                sorted(rng.sample(range(size + 1), 2)) for _ in "xy"
            )
            return box(xmin, ymin, xmax, ymax)
        return ring(
            *(
                (rng.randint(0, size), rng.randint(0, size))
                for _ in range(rng.randint(3, corners))
            )
        )

    if rng.random() < 0.3:
        return [
            [box(0, 0, size, size), *(random_ring() for _ in range(rng.randint(1, 3)))]
        ]
    return [
        [random_ring() for _ in range(rng.choice([1, 1, 2]))]
        for _ in range(rng.choice([1, 1, 2, 3]))
    ]


polygon_batches = st.randoms(use_true_random=True).map(
    lambda rng: [random_polygons(rng) for _ in range(40)]
)
