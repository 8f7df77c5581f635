"""Highway position-report analytics on Apache Spark.

Turns raw report feeds into typed tables, sets malformed lines aside and runs
three detectors -- speed radar, average-speed control and accident reporter --
in batch over stored reports or continuously over arriving feed files.
"""

__version__ = "0.1.0"
