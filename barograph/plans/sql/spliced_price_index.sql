-- The price index after each base in turn has been linked to it.
-- Uses: cpi_rows
WITH RECURSIVE levels AS (
    SELECT geo, uom, date, max(value) AS value, bool_or(terminated_flag IS NULL) AS is_current
    FROM cpi_rows
    WHERE product = 'All-items' AND contains(uom, '=100') AND date IS NOT NULL AND value > 0
    GROUP BY ALL
),
turns AS (
    SELECT geo, uom, row_number() OVER (PARTITION BY geo ORDER BY bool_or(is_current) DESC, max(date) DESC, uom) AS turn
    FROM levels
    GROUP BY geo, uom
),
bases AS (SELECT geo, turn, date, value, uom FROM levels JOIN turns USING (geo, uom)),
spliced (geo, turn, date, value, uom) AS (
    SELECT * FROM bases WHERE turn = 1
    UNION ALL (
        SELECT
            s.geo, t.turn, s.date, s.value,
            s.uom
        FROM spliced s JOIN turns t ON t.geo = s.geo AND t.turn = s.turn + 1
        UNION ALL
        SELECT geo, turn, date, value * factor, uom
        FROM bases
        JOIN (
            SELECT s.geo, s.turn + 1 AS turn, min(s.date) AS first_date, arg_min(s.value / b.value, b.date) AS factor
            FROM spliced s LEFT JOIN bases b ON b.geo = s.geo AND b.turn = s.turn + 1 AND b.date = s.date
            GROUP BY s.geo, s.turn
        ) USING (geo, turn)
        WHERE date < first_date AND factor IS NOT NULL
    )
)
SELECT geo, date, value AS price_index, uom AS source_uom FROM spliced QUALIFY turn = max(turn) OVER (PARTITION BY geo)
