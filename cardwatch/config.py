"""Constants of the event contract, the feature definitions and the scoring rules."""

# Merchant categories the event contract accepts, exactly as written.
MERCHANT_CATEGORIES = (
    "retail",
    "grocery",
    "entertainment",
    "travel",
    "dining",
    "gas_station",
    "online_shopping",
    "other",
)

# Top-level keys every event must carry, and the optional one.
REQUIRED_FIELDS = (
    "transaction_id",
    "timestamp",
    "card_id",
    "amount",
    "merchant_id",
    "merchant_category",
    "location",
)
OPTIONAL_FIELDS = ("device_id",)
LOCATION_FIELDS = ("latitude", "longitude")

STRING_FIELDS = ("transaction_id", "timestamp", "card_id", "merchant_id", "merchant_category", "device_id")
NUMBER_FIELDS = ("amount",)

# Card ids are 8-4-4-4-12 hexadecimal digits in either case; \z rejects a trailing newline.
CARD_ID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"

MIN_AMOUNT = 0.01
MAX_AMOUNT = 1e12  # exclusive upper bound; larger amounts are rejected as implausible
LATITUDE_RANGE = (-90.0, 90.0)
LONGITUDE_RANGE = (-180.0, 180.0)

# Rolling-window length of the per-card features.
WINDOW_SECONDS = 600
# Earth radius used by the great-circle distance, in km.
EARTH_RADIUS_KM = 6371.0
# Impossible travel: a sub-second hop farther than this many km ...
SUBSECOND_MAX_KM = 0.5
# ... or a speed above this many km/h.
MAX_SPEED_KMH = 800.0

# Fallback rule scores: (name, score).  The baseline applies to every row.
BASELINE_SCORE = 0.01
HIGH_AMOUNT_SCORE = 0.85
IMPOSSIBLE_TRAVEL_SCORE = 0.95
BURST_SCORE = 0.92
MEDIUM_SPEND_SCORE = 0.82
# Rule thresholds.
HIGH_AMOUNT_LIMIT = 1000.0
BURST_MIN_COUNT = 6
BURST_MIN_SUM = 500.0
MEDIUM_MIN_COUNT = 3
MEDIUM_MIN_AMOUNT = 300.0

FRAUD_THRESHOLD = 0.80
RULES_MODEL_VERSION = "local-heuristic-fallback"
DEFAULT_MODEL_LABEL = "endpoint-model"

# Feature order of the model input vector; the model is trained on this order.
FEATURE_COLUMNS = ("amount", "tx_count_10m", "tx_sum_10m", "impossible_travel")

# Event-time features are computed per (card, time bucket) so that a hot card is
# spread over many tasks; each bucket also sees the last window of its predecessor.
DEFAULT_BUCKET_SECONDS = 3600

# Rows of one card in one hour from which the hour is cut into seconds.
BUSY_ROWS = 1_000_000
