-- The span of each current price base.
-- Uses: freshest_price_base
SELECT * EXCLUDE (freshness_rank) FROM freshest_price_base
