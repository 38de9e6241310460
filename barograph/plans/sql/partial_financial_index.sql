-- The mean of the financial z-scores that exist.
-- Uses: scored_panel
SELECT geo, date, list_avg([z_policy_stress, z_slope_stress, z_vix_stress]) AS value FROM scored_panel
