"""Reports on the loaded flights.

Each report takes a location. Reports that need only the star schema read the stored warehouse, falling
back to the staging tables if the location has no warehouse. Reports that use columns outside the star
schema, such as tail numbers or clock times, require the staging tables.
"""
