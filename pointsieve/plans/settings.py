"""Parameters for the predefined queries."""

from datetime import timedelta

from pointsieve.parameters import FrequentItemParams

# An outlier has fewer than M other points within distance D. Top-N queries return TOP rows.
D = 0.5
M = 20
TOP = 10
PARTITIONS = 4

JOIN_DISTANCE = 0.125
HOT_CELL_SHARE = 0.001
OUTLIER_SHARE = 0.05
TOTAL_DISTANCE_TOLERANCE = 0.01
RECENT = timedelta(hours=24)

GRID_SWEEP_DS = (0.25, 0.5, 1.0, 2.0)
EXACT_SWEEP_DS = (0.25, 0.5, 1.0)
SWEEP_MS = (5, 10, 20, 40)

# Events map to points with x = hours since EVENT_ORIGIN and y = value.
EVENT_ORIGIN = "2024-01-01 00:00:00"
EVENT_D = 10.0
EVENT_M = 5

# Clustering selects K centres from a coreset built over SHARDS shards.
K = 10
SHARDS = 4
FINE_K = 100
MANY_K = 200
SWEEP_KS = (10, 32, 100)
SWEEP_SHARDS = (1, 4, 16, 64, 256)
RADIUS_SHRINK = 20
EXCLUDED_OUTLIERS = 100
KMEANS_ITERATIONS = 10
SILHOUETTE_TOLERANCE = 0.02

# Selects the labelled points held out from training as the classifier's test set.
HOLDOUT_FILTER = "point_id % 5 = 0"

GOAL = FrequentItemParams(phi=0.01, eps=0.001, delta=0.01)
PER_BATCH_GOAL = FrequentItemParams(phi=0.07, eps=0.03, delta=0.1)
UNKNOWN_LENGTH_GOAL = FrequentItemParams(phi=0.04, eps=0.03, delta=0.1)
SWEEP_PHIS = (0.0001, 0.001, 0.005, 0.01, 0.02, 0.07, 0.2)
SWEEP_EPSILONS = (0.0005, 0.001, 0.002, 0.005, 0.009)
PORT_SAMPLE_SIZE = 1000
TRIALS = 20
SEED = 42

# Watermark delay: how long a row is buffered to wait for rows with earlier event times.
EVENT_TIME_LAG = timedelta(hours=1)

# Approximate number of batches used to replay a stored log to streaming and incremental jobs.
DELIVERIES = 3
