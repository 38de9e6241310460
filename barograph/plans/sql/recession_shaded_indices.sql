-- Each index over its own months, with the three fixed recessions marked.
-- Uses: scored_panel
SELECT geo, date, series, value, recession_start IS NOT NULL AS in_recession, recession_start
FROM (
    SELECT * FROM scored_panel
    UNPIVOT (value FOR series IN (macro_stress_index, financial_stress_index, overall_stress_index))
)
LEFT JOIN (
    VALUES
        (DATE '2001-03-01', DATE '2002-01-01'),
        (DATE '2008-10-01', DATE '2009-06-01'),
        (DATE '2020-03-01', DATE '2020-04-01')
) shaded (recession_start, recession_end) ON date BETWEEN recession_start AND recession_end
