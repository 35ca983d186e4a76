"""Column names and explicit schemas for the library's inputs and outputs."""

TEMPERATURE = "s194_temperature_celsius"
HOURS = "s9_power_on_hours"
REALLOCATED = "s5_reallocated_sectors"
PENDING = "s197_pending_sectors"

# S.M.A.R.T. error counter columns, keyed by short name. They are 0 on a healthy disk.
ERROR_COUNTERS = {
    "s5": REALLOCATED,
    "s187": "s187_uncorrectable_errors",
    "s188": "s188_command_timeouts",
    "s197": PENDING,
    "s198": "s198_offline_sectors",
}

# The six required (non-null) fields of a clean reading.
READING_FIELDS = (
    "event_time",
    "serial_number",
    "model",
    "failure",
    "vault_id",
    TEMPERATURE,
)

# A disk is considered hot at or above this temperature.
HOT_CELSIUS = 45

# Valid temperature range for a running disk. Values outside it indicate a faulty sensor.
PLAUSIBLE_CELSIUS = (1, 90)

# Typed, unvalidated readings: every column after received_at may be null.
ARCHIVE_SCHEMA = ", ".join(
    [
        "reading_id bigint, received_at timestamp, event_time timestamp",
        "serial_number string, model string, failure boolean, vault_id bigint",
        f"{HOURS} int, {TEMPERATURE} int",
        *(f"{counter} bigint" for counter in ERROR_COUNTERS.values()),
    ]
)

MESSAGE_SCHEMA = (
    "message_id bigint, received_at timestamp, topic string, payload string"
)

CSV_LINE_SCHEMA = "line_id bigint, file_name string, line_no bigint, line_text string"

# Zero-based position of each named field in a CSV line or raw message.
FIELD_POSITIONS = {
    "date_text": 0,
    "serial_number": 1,
    "model": 2,
    "failure": 3,
    "vault_id": 4,
    HOURS: 12,
    TEMPERATURE: 25,
}
RECORD_WIDTH = max(FIELD_POSITIONS.values()) + 1

# Fields of the published temperature statistics, in the order used by messages and reports.
STATISTICS_FIELDS = {
    "ts": "bigint",
    "vault_id": "int",
    "count": "bigint",
    "mean_s194": "double",
    "stddev_s194": "double",
}

# Number of entries in a published failure ranking.
RANKING_SIZE = 10
