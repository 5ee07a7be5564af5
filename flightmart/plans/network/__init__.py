"""Graph analysis of the route network. Flights are aggregated to one edge per airport pair before iterating."""
