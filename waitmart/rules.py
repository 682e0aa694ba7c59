"""Business rules for waiting-list submissions and thresholds for the standard reports."""

# A patient who has waited this many weeks breaches the referral-to-treatment standard.
BREACH_WEEKS = 18
# Waits of a year or more are reported as a separate metric.
LONG_WAIT_WEEKS = 52
# Smaller waiting lists are excluded from rankings and models: a few cases would skew the rate.
MIN_PATIENTS = 100
# Number of entries on a leaderboard.
LEADERBOARD_SIZE = 20
# A national breach rate outside this percentage range suggests a load error.
PLAUSIBLE_RATE_PCT = (10, 60)

# File name suffix of a full monthly extract.
FULL_EXTRACT_SUFFIX = "-full-extract.csv"
# Specialty code of total rows, which sum the other specialties.
TOTAL_ROW_CODE = "C_999"
# Default name for a commissioner that was first delivered without one.
UNKNOWN_COMMISSIONER = "UNKNOWN OR UNSPECIFIED COMMISSIONER"
# Strings that represent missing values in source files.
MISSING_MARKERS = ("NA", "N/A", "NULL", "null", "NaN")
