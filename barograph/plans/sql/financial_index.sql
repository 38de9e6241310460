-- The financial sub-index.
-- Uses: scored_panel
SELECT geo, date, z_policy_stress, z_slope_stress, z_vix_stress, financial_stress_index
FROM scored_panel
WHERE financial_stress_index IS NOT NULL
