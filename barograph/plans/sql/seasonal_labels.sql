-- Rows per geo and label of the seasonal column.
SELECT geo, seasonal_column, if(seasonal_column = 'statistic', statistic, data_type) AS label, count(*) AS n_rows
FROM (
    SELECT
        *,
        if(bool_or(contains(statistic, 'Seasonally adjusted')) OVER (), 'statistic', 'data_type') AS seasonal_column
    FROM labour_cube
)
GROUP BY ALL
