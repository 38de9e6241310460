-- The macro z-scores, stacked.
-- Uses: index_series
SELECT
    geo, date, component, stack_order, value AS z,
    sum(value) OVER (PARTITION BY geo, date ORDER BY stack_order) AS stack_top, value / 4 AS contribution
FROM index_series
JOIN (
    VALUES
        (1, 'Inflation', 'z_cpi_stress'),
        (2, 'Unemployment', 'z_unemp_stress'),
        (3, 'GDP growth', 'z_gdp_stress'),
        (4, 'Confidence', 'z_cci_stress')
) layers (stack_order, component, series) USING (series)
