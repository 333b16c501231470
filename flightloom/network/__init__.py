"""Flight network analysis: routes, connections and aircraft rotations."""
