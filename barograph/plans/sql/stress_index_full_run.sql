-- The panel with the indices beside it.
-- Uses: indicator_panel, overall_index
SELECT indicator_panel.*, macro_stress_index, financial_stress_index, overall_stress_index
FROM indicator_panel LEFT JOIN overall_index USING (geo, date)
