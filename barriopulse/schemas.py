"""Declared schemas and column orders of every layer table."""

from __future__ import annotations

from pyspark.sql import types as T

# The seven fields of a ping payload, in payload order.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("app_version", T.StringType()),
    ]
)
PAYLOAD_COLUMNS = tuple(f.name for f in PAYLOAD_SCHEMA.fields)

# Message envelope as a topic consumer sees it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

PARTITION_COLUMNS = ("year", "month", "day", "hour")

BRONZE_SCHEMA = T.StructType(
    list(PAYLOAD_SCHEMA.fields)
    + [
        T.StructField("kafka_timestamp", T.TimestampType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("hour", T.IntegerType()),
    ]
)
BRONZE_COLUMNS = tuple(f.name for f in BRONZE_SCHEMA.fields)

USERS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("edad", T.IntegerType()),
        T.StructField("rango_etario", T.StringType()),
        T.StructField("genero", T.StringType()),
        T.StructField("segmento", T.StringType()),
        T.StructField("fecha_alta", T.DateType()),
        T.StructField("provincia", T.StringType()),
    ]
)
USER_COLUMNS = tuple(f.name for f in USERS_SCHEMA.fields)
USER_ATTRIBUTES = USER_COLUMNS[1:]

CALENDAR_SCHEMA = [
    T.StructField("fecha", T.DateType()),
    T.StructField("hora_del_dia", T.IntegerType()),
    T.StructField("dia_semana", T.StringType()),
]

SILVER_SCHEMA = T.StructType(
    [BRONZE_SCHEMA["user_id"]]
    + [f for f in BRONZE_SCHEMA.fields if f.name != "user_id"]
    + CALENDAR_SCHEMA
    + list(USERS_SCHEMA.fields[1:])
    + [T.StructField("barrio", T.StringType()), T.StructField("comuna", T.StringType())]
)
SILVER_COLUMNS = tuple(f.name for f in SILVER_SCHEMA.fields)
SILVER_PARTITION_COLUMNS = ("fecha", "barrio")

GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(T.ArrayType(T.DoubleType()))))

ZONES_SCHEMA = T.StructType(
    [
        T.StructField("zone_order", T.LongType()),
        T.StructField("nombre", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("geometry_type", T.StringType()),
        T.StructField("geometry", GEOMETRY_TYPE),
    ]
)

METRICS_BY_BARRIO_SCHEMA = T.StructType(
    [
        T.StructField("fecha", T.DateType()),
        T.StructField("barrio", T.StringType()),
        T.StructField("comuna", T.StringType()),
        T.StructField("total_eventos", T.LongType()),
        T.StructField("usuarios_unicos", T.LongType()),
    ]
)
METRICS_BY_SEGMENT_HOUR_SCHEMA = T.StructType(
    [
        T.StructField("segmento", T.StringType()),
        T.StructField("hora_del_dia", T.IntegerType()),
        T.StructField("barrio", T.StringType()),
        T.StructField("total_eventos", T.LongType()),
    ]
)
METRICS_BY_AGE_WEEKDAY_SCHEMA = T.StructType(
    [
        T.StructField("rango_etario", T.StringType()),
        T.StructField("dia_semana", T.StringType()),
        T.StructField("barrio", T.StringType()),
        T.StructField("total_eventos", T.LongType()),
    ]
)
RECOMMENDATION_SCHEMA = T.StructType(
    [
        T.StructField("barrio", T.StringType()),
        T.StructField("segmento_objetivo", T.StringType()),
        T.StructField("franja_horaria", T.StringType()),
        T.StructField("campana_recomendada", T.StringType()),
        T.StructField("justificacion", T.StringType()),
    ]
)


def column_list(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
