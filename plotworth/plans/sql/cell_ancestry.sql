WITH RECURSIVE chain (res, q, r, ancestor_res, ancestor_q, ancestor_r) AS (
    SELECT DISTINCT res, q, r, res, q, r FROM parcel_cells
    UNION ALL
    SELECT c.res, q, r, up.res, round((x * up.ry - y * up.rx) / up.area), round((y * up.qx - x * up.qy) / up.area)
    FROM (
        SELECT chain.*, ancestor_q * qx + ancestor_r * rx AS x, ancestor_q * qy + ancestor_r * ry AS y
        FROM chain JOIN grid_axes ON grid_axes.res = ancestor_res
    ) c JOIN grid_axes up ON up.res = ancestor_res - 1
)
SELECT * FROM chain
