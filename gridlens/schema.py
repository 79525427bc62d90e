"""The observation schema that every feed conforms to, and the metric names that jobs read."""

OBSERVATION_TYPES = {
    "timestamp": "timestamp",
    "country_code": "string",
    "country_name": "string",
    "region": "string",
    "metric": "string",
    "value": "double",
    "unit": "string",
    "source": "string",
    "quality_flag": "string",
}
OBSERVATION_COLUMNS = tuple(OBSERVATION_TYPES)
OBSERVATION_SCHEMA = ", ".join(
    f"{name} {dtype}" for name, dtype in OBSERVATION_TYPES.items()
)

# A stored observation also has a unique id and its load time.
STORED_COLUMNS = ("id", *OBSERVATION_COLUMNS, "created_at")
STORED_SCHEMA = f"id bigint, {OBSERVATION_SCHEMA}, created_at timestamp"

REQUIRED_COLUMNS = ("timestamp", "country_code", "metric")
# The natural key. ``source`` is compared with null-safe equality.
KEY = (*REQUIRED_COLUMNS, "source")

# Provenance of incoming observations. ``lot`` is the feed or batch that a record is attributed to;
# the two arrival columns give the arrival order of records with the same key.
ARRIVAL_COLUMNS = ("arrival_id", "arrival_position")
PROVENANCE_SCHEMA = "lot string, arrival_id bigint, arrival_position bigint"
# Feeds assign arrival ids independently. Within one load, this column ranks the feeds.
PRECEDENCE = "precedence"

ACCESS = "access_pct"
RENEWABLES = "renewables_pct"
PER_CAPITA = "per_capita_kwh"
GENERATION = "generation_mw"
DEMAND = "demand_mw"
OIL_PRODUCTION = "oil_production_kbd"
BRENT = "oil_price_epcbrent"

# The area code under which world prices are stored.
WORLD = "GLOBAL"
