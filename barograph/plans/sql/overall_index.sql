-- The months that have all seven z-scores.
-- Uses: scored_panel
SELECT * FROM scored_panel WHERE overall_stress_index IS NOT NULL
