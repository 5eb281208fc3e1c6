"""Fixed schemas shared by every job."""

from pyspark.sql import types as T

# The message log as a queue hands it out: one row per delivered message.
LOG_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("queue_id", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("born_ts", T.TimestampType()),
    ]
)
LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]

# A queue position names one message; replayed deliveries repeat it exactly.
POSITION = ["topic", "queue_id", "offset"]

# Field types of the JSON change envelope carried in a message body.
# `mysqlType` is kept as raw JSON text because producers send it both as an
# object and as an array. `sqlType` values are read as text and cast later so
# that an odd code never costs the whole message.
ENVELOPE_TYPES = {
    "data": "array<map<string,string>>",
    "database": "string",
    "es": "bigint",
    "id": "bigint",
    "isDdl": "boolean",
    "table": "string",
    "ts": "bigint",
    "type": "string",
    "mysqlType": "string",
    "old": "array<map<string,string>>",
    "sqlType": "map<string,string>",
    "sql": "string",
}
ENVELOPE_FIELDS = list(ENVELOPE_TYPES)

# Fields whose JSON type a well-formed envelope must respect: numbers (or
# null) for es/id/ts, a boolean (or null) for isDdl, arrays of objects (or
# null) for data/old.
CHECKED_FIELDS = ["es", "id", "ts", "isDdl", "data", "old"]

# Summary table of hourly order counts, keyed by calendar hour.
HOUR_KEY = ["year", "month", "day", "hour"]
