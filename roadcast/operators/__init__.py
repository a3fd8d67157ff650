"""DataFrame-to-DataFrame operators of the road-congestion jobs."""
