-- The 0.1 degree grid of every request.
WITH shape AS (
    SELECT request_id, lat_min, lon_min,
        CAST(ceil(10 * (lat_max - lat_min) - 1e-9) AS INTEGER) AS ny,
        CAST(ceil(10 * (lon_max - lon_min) - 1e-9) AS INTEGER) AS nx
    FROM map_requests
),
grid AS (
    SELECT s.request_id, CAST(g.cell_id AS INTEGER) AS cell_id,
        s.lat_min + 0.1 * CAST(g.cell_id // s.nx AS DOUBLE) AS cell_lat,
        s.lon_min + 0.1 * CAST(g.cell_id % s.nx AS DOUBLE) AS cell_lon
    FROM shape s, range(0, CASE WHEN s.ny > 0 AND s.nx > 0 THEN s.ny * s.nx ELSE 0 END) AS g(cell_id)
)
SELECT * FROM grid
