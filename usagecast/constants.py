"""Names and settings shared by the whole library."""

# The three metrics the forecasters model, as they appear in the `query` column.
MEMORY = "NAMESPACE_MEMORY_USAGE"
CPU = "NAMESPACE_CPU_USAGE"
DISK = "NAMESPACE_DISK_PERCENT"
MODELLED_METRICS = (MEMORY, CPU, DISK)

# Wide column name of each modelled metric, in the order the multivariate
# forecaster stacks them (memory, cpu, disk).
WIDE_COLUMNS = {MEMORY: "memory_usage", CPU: "cpu_usage", DISK: "disk_percent"}

# Label used on summary rows of score tables.
ALL = "ALL"

# Label the namespace vocabulary reserves for namespaces never seen in training.
UNKNOWN_LABEL = "<UNK>"

# Series keys of the long telemetry layout.
SERIES_KEYS = ("namespace", "query")

# Grid and windowing defaults of the forecasters: a 5-minute grid, 12 inputs,
# 6 targets, a 70/20/10 chronological split.
BUCKET_MINUTES = 5
INPUT_WIDTH = 12
HORIZON = 6
TRAIN_FRACTION = 0.7
VAL_FRACTION = 0.9

# Smallest denominators of the percentage errors: the symmetric error uses
# 1e-6 and the plain one the float64 machine epsilon.
SMAPE_EPS = 1e-6
MAPE_EPS = 2.220446049250313e-16

# Names of the score files the training jobs write.
SCORE_MODELS = ("series_lstm", "multivariate_lstm", "global_lstm", "zero_shot", "gbt")
