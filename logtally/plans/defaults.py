"""Standard parameters of the analyses when they run over a whole data set.

Every analysis takes its parameters as arguments; these are the values used
when a caller gives none (the daily report run).
"""

# Working-day interval of the time filter, both bounds excluded.
START = "06:00:00.000"
END = "18:00:00.000"

# Pattern searched in messages by the filtered counts and the error ranking.
PATTERN = "[a-c]"

# The whole day but its first and last millisecond, and the pattern for reports on text folders and for lines in context.
DAY_START = "00:00:00.000"
DAY_END = "23:59:59.999"
LINE_PATTERN = ".*[a-c].*"

# Lines shown before and after each hit.
CONTEXT_LINES = 5

# Pattern of the longest-matching-message report.
LENGTH_PATTERN = "i"

# Pattern whose longest instance is measured.
INSTANCE_PATTERN = "[a-c]+"

# Level of the error analyses.
LEVEL = "ERROR"

# Bucket width, in seconds, of the bucketed breakdowns.
BUCKET_SECONDS = 60

# Number of rows kept by the top-k reports.
TOP_K = 10
TOP_K_PER_HOST = 3
TOP_WORDS = 20

# Gap and burst settings of the run sequence analyses.
GAP_MS = 1000
MIN_BURST = 20

# Error incidents: how long a host stays in trouble after a burst, and how many hosts make an incident.
LINGER_SECONDS = 60
INCIDENT_HOSTS = 2

# Lateness threshold of the delivery reports.
LATE_SECONDS = 600

# Busy-bucket threshold and alert threshold.
BUSY_THRESHOLD = 100
ALERT_THRESHOLD = 100

# Sampling fraction and seed.
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42

# Lines per shard when rewriting a log.
SHARD_LINES = 1000

# Root folder of the shard files named in the delivered lines' paths.
LOG_ROOT = "/data/logs/"
