-- Each step of the recursion holds all cells priced so far.
WITH RECURSIVE spread AS (
    SELECT 0 AS step, q, r, property_type, 0 AS fill_round, price_m2 FROM surface_values WHERE res = 7
    UNION ALL (
        SELECT * REPLACE (step + 1 AS step) FROM spread WHERE step < 5
        UNION ALL
        SELECT step + 1, q, r, property_type, step + 1, exp(avg(ln(price_m2)))
        FROM (
            SELECT * REPLACE (q + unnest([1, -1, 0, 0, 1, -1]) AS q, r + unnest([0, 0, 1, -1, -1, 1]) AS r)
            FROM spread
            WHERE step < 5
        ) ANTI JOIN spread USING (q, r, property_type)
        GROUP BY step, q, r, property_type
    )
)
SELECT * EXCLUDE (step) FROM spread WHERE step = 5
