"""Road-sensor analytics on Spark: net traffic flow, sensor graphs, forecasts and map layers."""

__version__ = "0.1.0"
