"""Geospatial analysis of traffic and blocks. Invalid coordinates are excluded; longitude wraps at the antimeridian."""
