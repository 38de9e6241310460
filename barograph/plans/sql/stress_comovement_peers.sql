-- Each geo's three most correlated bloc members.
-- Uses: bloc_correlations
SELECT
    geo, peer_geo, (row_number() OVER (PARTITION BY geo ORDER BY correlation DESC, peer_geo))::INT AS peer_rank,
    n_months, correlation
FROM bloc_correlations
QUALIFY peer_rank <= 3
