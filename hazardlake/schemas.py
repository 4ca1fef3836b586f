"""Declared schemas of the messages, feeds and processed tables."""

from pyspark.sql import types as T

S, D, TS = T.StringType(), T.DoubleType(), T.TimestampType()

# Quake topic payload as decoded by the lenient (streaming collection) job:
# everything but the magnitude is text, and the position is read when sent.
QUAKE_MESSAGE = T.StructType([
    T.StructField("id", S),
    T.StructField("time", S),
    T.StructField("magnitude", D),
    T.StructField("place", S),
    T.StructField("url", S),
    T.StructField("type", S),
    T.StructField("status", S),
    T.StructField("magType", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])

# Quake payload as read by the strict job (time parsed separately).
QUAKE_STRICT = T.StructType([
    T.StructField("id", S),
    T.StructField("time", S),
    T.StructField("magnitude", D),
    T.StructField("place", S),
    T.StructField("url", S),
    T.StructField("status", S),
    T.StructField("magType", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])

# Fire payload as read by the strict job. Coordinates are declared numeric,
# so the producer's quoted coordinates decode to null and are recovered
# from the detection id.
FIRE_STRICT = T.StructType([
    T.StructField("id", S),
    T.StructField("time", S),
    T.StructField("frp", D),
    T.StructField("city", S),
    T.StructField("country", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
])

# One processed hazard event, quakes and fires in one column order.
PROCESSED_EVENT = T.StructType([
    T.StructField("id", S),
    T.StructField("time", TS),
    T.StructField("magnitude", D),
    T.StructField("place", S),
    T.StructField("url", S),
    T.StructField("status", S),
    T.StructField("magType", S),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("kafka_timestamp", TS),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("type", S),
    T.StructField("processed_time", TS),
    T.StructField("city", S),
    T.StructField("country", S),
    T.StructField("severity", S),
    T.StructField("frp", D),
])

PROCESSED_COLUMNS = [f.name for f in PROCESSED_EVENT.fields]

# Processed quake of the lenient job (the "processed" collection).
LENIENT_COLUMNS = ["id", "time", "magnitude", "place", "url", "type", "status",
                   "magType", "event_time", "latitude", "longitude",
                   "processed_time", "city", "country", "severity"]

LENIENT_EVENT = T.StructType([
    T.StructField("id", S),
    T.StructField("time", S),
    T.StructField("magnitude", D),
    T.StructField("place", S),
    T.StructField("url", S),
    T.StructField("type", S),
    T.StructField("status", S),
    T.StructField("magType", S),
    T.StructField("event_time", TS),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("processed_time", TS),
    T.StructField("city", S),
    T.StructField("country", S),
    T.StructField("severity", S),
])

# Message envelope of a topic record (the Kafka source layout).
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", S),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", TS),
    T.StructField("timestampType", T.IntegerType()),
])

# A poll of the past-hour earthquake GeoJSON feed, one landed file.
QUAKE_FEED_FEATURE = T.StructType([
    T.StructField("type", S),
    T.StructField("id", S),
    T.StructField("properties", T.StructType([
        T.StructField("mag", D),
        T.StructField("place", S),
        T.StructField("time", T.LongType()),
        T.StructField("updated", T.LongType()),
        T.StructField("url", S),
        T.StructField("type", S),
        T.StructField("status", S),
        T.StructField("magType", S),
    ])),
    T.StructField("geometry", T.StructType([
        T.StructField("type", S),
        T.StructField("coordinates", T.ArrayType(D)),
    ])),
])

QUAKE_FEED_FILE = T.StructType([
    T.StructField("type", S),
    T.StructField("metadata", T.StructType([
        T.StructField("generated", T.LongType()),
        T.StructField("title", S),
        T.StructField("status", T.IntegerType()),
        T.StructField("count", T.IntegerType()),
    ])),
    T.StructField("features", T.ArrayType(QUAKE_FEED_FEATURE)),
])

# Fields of a fire detection CSV line that the jobs use, all text.
FIRE_CSV_FIELDS = ["latitude", "longitude", "acq_date", "acq_time", "frp"]

# Fire message as the feed producer publishes it.
FIRE_MESSAGE_COLUMNS = ["id", "time", "latitude", "longitude", "country",
                        "city", "frp", "type"]

# Quake message as the feed producer publishes it.
QUAKE_FEED_MESSAGE_COLUMNS = ["id", "time", "magnitude", "place", "url", "type",
                              "status", "magType", "latitude", "longitude"]

GAZETTEER = T.StructType([
    T.StructField("place_id", T.LongType()),
    T.StructField("latitude", D),
    T.StructField("longitude", D),
    T.StructField("city", S),
    T.StructField("town", S),
    T.StructField("village", S),
    T.StructField("country", S),
])

ALERT_RULES = T.StructType([
    T.StructField("event_type", S),
    T.StructField("severity", S),
    T.StructField("threshold", D),
])
