"""Default thresholds and model settings. Each can be overridden through an operator argument."""

SEASON = 2025
SEED = 42

# Track status codes under which a lap is not run at racing speed. Red flag (5) is not included.
CAUTION_CODES = {"safety_car": "4", "virtual_safety_car": "6", "yellow_flag": "2"}

# A car counts as attacking when its gap to the car ahead is below this threshold.
ATTACK_GAP_M = 1.0
# Turn-in is detected where the turn angle increases by more than this between consecutive samples.
TURN_IN_DEGREES = 2.0
# Deceleration over this distance or more does not count as braking for the corner.
MAX_BRAKING_M = 150.0

# Style model: PCA explained variance, density clustering and driver classifiers.
STYLE_VARIANCE = 0.95
STYLE_MIN_CLUSTER_SIZE = 8
STYLE_MIN_SAMPLES = 2
STYLE_TREES = 200
ENSEMBLE_SIZE = 3
MAX_FOLDS = 5

# Season study: PCA components, density clustering, k-means and hold-out driver identification.
STUDY_COMPONENTS = 2
STUDY_MIN_CLUSTER_SIZE = 60
STUDY_MIN_SAMPLES = 30
STUDY_KMEANS_CLUSTERS = 7
STUDY_KMEANS_N_INIT = 20
STUDY_TREES = 300
STUDY_TEST_FRACTION = 0.25

# Number of drivers coloured individually in plots; the rest are grouped together.
PLOTTED_DRIVERS = 8
