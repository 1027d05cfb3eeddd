"""Constants that define the forecasting method."""

WINDOW_SIZE = 24  # number of readings per model input
DEFAULT_VERSION = "v1"  # model version served when none is specified
PER_SERIES_VERSION = "own"  # version label for per-series models
NEXT_HOUR_HORIZON = 1  # horizon of the live forecast, and the default for writes
MAX_VERSION_LENGTH = 50  # maximum length of a model version, in code points

MARKET_UTC_OFFSET_HOURS = 3  # fixed offset of market time (no daylight saving)
RUN_MINUTE = 15  # minute of each hour at which the live forecast runs
SCORING_WAIT_MINUTES = 30  # minimum age of an actual before it is used for scoring

TRAIN_END_FRACTION = (
    0.7  # train/validation split point, as a fraction of a series' samples
)
VALIDATION_END_FRACTION = 0.85  # validation/test split point
BATCH_SIZE = 32  # samples per training or validation batch
SEED = 42  # random seed for weight initialisation, shuffling and dropout

LEARNING_RATE = 0.0001  # initial learning rate for Adam
PLATEAU_PATIENCE = (
    10  # epochs without improvement allowed before the learning rate is halved
)
PLATEAU_THRESHOLD = (
    0.0001  # relative decrease in validation loss that counts as an improvement
)
MIN_LEARNING_RATE_DELTA = (
    0.00000001  # the rate is halved only if the decrease exceeds this
)

NEAR_ZERO = 0.000001  # percentage error is undefined for actuals up to this magnitude
EXPECTED_RANGE_FRACTION = (
    0.0114  # half-width of the expected range, as a fraction of the forecast
)
RANGE_COVERAGE_PCT = 90  # target percentage of actuals within a calibrated range
SPIKE_APE_THRESHOLD = (
    0.2  # percentage error, as a fraction, above which a forecast is a spike
)
