"""Column names, schemas and fixed constants shared by every job."""

from pyspark.sql import types as T

# Key of a trajectory: one vehicle id on one highway in one direction, ids verbatim.
TRAJECTORY = ("vid", "xway", "dir")

# Field order of a raw feed line.
LINE_FIELDS = ("time_s", "vid", "spd", "xway", "lane", "dir", "seg", "pos")

REPORT_SCHEMA = T.StructType(
    [
        T.StructField("time_s", T.LongType()),
        T.StructField("vid", T.StringType()),
        T.StructField("spd", T.IntegerType()),
        T.StructField("xway", T.StringType()),
        T.StructField("lane", T.ShortType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
    ]
)

# Conversion factors from metres per second.
MPS_TO_KMH = 3.6
MPS_TO_MPH = 2.23694

# Detector defaults: radar limit, corridor bounds and limit, reporting gap,
# stopped-report frame length.
SPEED_LIMIT_MPH = 90
CORRIDOR_START_SEG = 52
CORRIDOR_END_SEG = 56
CORRIDOR_LIMIT_MPH = 60
SESSION_GAP_S = 30
STOP_FRAME_REPORTS = 4
LOWEST_SEG = 0
HIGHEST_SEG = 99

# Output file names of the three detectors.
SPEED_FINES_FILE = "speedfines.csv"
AVERAGE_SPEED_FINES_FILE = "avgspeedfines.csv"
ACCIDENTS_FILE = "accidents.csv"

SPEED_FINE_COLUMNS = ("time_s", "vid", "xway", "seg", "dir", "spd")
AVERAGE_SPEED_FINE_COLUMNS = ("entry_time", "exit_time", "vid", "xway", "dir", "avg_mph")
ACCIDENT_COLUMNS = ("start_time", "end_time", "vid", "xway", "seg", "dir", "pos")

# One layout for the alerts of all three detectors.
ALERT_LAYOUT = T.StructType(
    [
        T.StructField("output", T.StringType()),
        T.StructField("t1", T.LongType()),
        T.StructField("t2", T.LongType()),
        T.StructField("vid", T.StringType()),
        T.StructField("xway", T.StringType()),
        T.StructField("seg", T.IntegerType()),
        T.StructField("dir", T.IntegerType()),
        T.StructField("spd", T.IntegerType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("avg_mph", T.DoubleType()),
    ]
)
