"""Coverage planning: how areas are connected by trips, and where pickups cluster."""
