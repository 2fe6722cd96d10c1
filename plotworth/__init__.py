"""Property prices per square metre from deeds of sale and the land register, on Apache Spark."""

__version__ = "0.1.0"
