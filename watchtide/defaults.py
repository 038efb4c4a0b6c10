"""Business rules shared across jobs. Operators use them as default arguments."""

from datetime import timedelta

# Watermark delay: how far an event may lag the latest one and still be counted by the streams.
ALLOWED_LATENESS = timedelta(minutes=10)

# Z-score thresholds: a window is anomalous above the first and escalated at or above the second.
ANOMALY_THRESHOLD = 3.0
ESCALATION_THRESHOLD = 3.5

# A table is stale if its latest row is older than this.
FRESHNESS_THRESHOLD = timedelta(minutes=15)

# A request is slow at or above this latency.
SLOW_LATENCY_MS = 2000

# Minimum sample size for a baseline to be used for scoring.
MIN_BASELINE_ROWS = 15

# Maximum gap between anomalous minutes in the same episode.
EPISODE_GAP = timedelta(minutes=10)

# A checkout converts if a payment follows in the same session within this time.
PAYMENT_DEADLINE = timedelta(minutes=30)
