"""Constants and defaults shared by the student reports."""

from cohortstats.operators.rates import Target
from cohortstats.operators.thresholds import ValidRange, at_least, at_most

PERFECT_GPA = Target("gpa", 4.0, "perfect_gpa")

# Students who go out often and have low attendance.
STANDARD_THRESHOLDS = (at_least("GoOut", 3), at_most("AttendanceRate", 0.8))
STANDARD_GROUPS = ("romantic", "race")

MEASURES = (
    "age",
    "romantic",
    "goout",
    "attendancerate",
    "gpa",
    "study_hours",
    "free_time",
    "test_score",
)

# Monotonically increasing columns, whose historical range cannot be used to validate new rows.
MONOTONIC_COLUMNS = ("record_id", "response_id", "student_id", "school_id", "term")

# Record columns that a correction overwrites.
CORRECTED_COLUMNS = (
    "student_id",
    "school_id",
    "term",
    "age",
    "race",
    "romantic",
    "goout",
    "attendancerate",
    "gpa",
)

VALID_RANGES = (
    ValidRange("age", 10, 25),
    ValidRange("romantic", 0, 1),
    ValidRange("goout", 1, 5),
    ValidRange("attendancerate", 0, 1),
    ValidRange("gpa", 0, 4, required=True),
)
VALID_GPA = "gpa BETWEEN 0 AND 4"
VALID_GOOUT = "goout BETWEEN 1 AND 5"
VALID_ATTENDANCE = "attendancerate BETWEEN 0 AND 1"

# Values within this tolerance of a computed mean are treated as equal to it.
MEAN_TOLERANCE = 1e-9
