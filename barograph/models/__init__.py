"""Statistical models of stress: pooled models across all geos, and small models fitted per geo."""
