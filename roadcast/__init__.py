"""roadcast: road-congestion analytics on Spark.

Roadside monitors report one JSON message per passing vehicle. roadcast turns
those messages (as a batch or a stream) into per-monitor minute statistics,
keeps them in a hash-store layout, builds lagged neighbour features, trains and
gates one speed-class model per target monitor and forecasts whether a road
will be clear or congested. Everything is DataFrame-to-DataFrame on Spark.
"""

from roadcast.config import RoadConfig

__all__ = ["RoadConfig"]
