"""aerolake: an air-quality and weather lake on Spark.

Lands raw service responses, flattens and normalises the two feeds, joins
them, fits per-date models of particulate levels, publishes geo-tagged search
documents and computes pollution, weather and feed-health reports, all as
DataFrame operators that Spark plans and distributes.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
