"""Transform raw source tables into the seven monthly indicators, their panel and the stress index."""
