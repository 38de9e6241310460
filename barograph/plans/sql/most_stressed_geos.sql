-- The ten highest indices of each month.
-- Uses: overall_index
WITH ranked AS (
    SELECT
        *,
        (row_number() OVER (PARTITION BY date ORDER BY round(overall_stress_index, 9) DESC, geo))::INT AS stress_rank,
        count(*) OVER (PARTITION BY date) AS n_geos,
        [
            round(0.15 * z_cpi_stress, 9), round(0.15 * z_unemp_stress, 9), round(0.15 * z_gdp_stress, 9),
            round(0.15 * z_cci_stress, 9), round(z_policy_stress * 0.4 / 3, 9), round(z_slope_stress * 0.4 / 3, 9),
            round(z_vix_stress * 0.4 / 3, 9)
        ] AS parts
    FROM overall_index
)
SELECT
    date, geo, stress_rank, overall_stress_index,
    ['cpi_stress', 'unemp_stress', 'gdp_stress', 'cci_stress', 'policy_stress', 'slope_stress', 'vix_stress'][
        list_position(parts, list_max(parts))
    ] AS top_component,
    n_geos
FROM ranked
WHERE stress_rank <= 10
