"""Geospatial analysis of compensation. Positions use the business register's planar coordinates, in metres."""
