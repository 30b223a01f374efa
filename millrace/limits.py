"""Service limits and operating targets used by jobs and reports."""

# Batch trigger interval. A job is considered lagging when it is more than two intervals behind its stream.
BATCH_INTERVAL_MS = 10_000
LAG_LIMIT_MS = 2 * BATCH_INTERVAL_MS

# Per-second throughput limits for one shard, keyed by metric name.
SHARD_LIMITS_PER_S = {
    "read_bytes": 2_097_152,
    "incoming_bytes": 1_048_576,
    "incoming_records": 1_000,
}

# Streams retain records for 24 hours.
RETENTION_MS = 86_400_000

# Maximum records per shard per batch while a job is processing a backlog.
CATCH_UP_RECORDS_PER_SHARD = 200_000

# Heap and CPU utilization above this fraction is flagged.
RESOURCE_LINE = 0.5

# How long producers pause between load test steps.
STEP_PAUSE_S = 600

# Aggregation period for each data point on a health chart.
PERIOD_S = 60
