-- The macroeconomic sub-index.
-- Uses: scored_panel
SELECT geo, date, z_cpi_stress, z_unemp_stress, z_gdp_stress, z_cci_stress, macro_stress_index
FROM scored_panel
WHERE macro_stress_index IS NOT NULL
