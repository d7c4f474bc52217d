"""Provider records with whatever fields they hold.

A wearable response is a list of JSON records whose fields differ by kind and change
without notice. Nothing here lists them: one aggregate over all values finds each
kind's fields and decides how each is stored, and the records are then typed by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stridelab.operators.merge import latest_per_key

LONG_DIGITS = r"^\d{20,}$"
_DATE = r"^\d{4}-\d{2}-\d{2}"
_CLOCK = r"T([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"
TEXT, NUMBER, TIMESTAMP = "text", "number", "timestamp"


def is_date_text(text: Column) -> Column:
    """Whether text is a valid day ``YYYY-MM-DD``, alone or with a time and an optional zone; NULL for NULL."""
    valid = text.rlike(f"{_DATE}({_CLOCK}{_ZONE}?)?$") & F.substring(text, 1, 10).try_cast("date").isNotNull()
    return F.when(text.isNotNull(), valid)


def date_text_to_local(text: Column) -> Column:
    """The wall-clock time that such a text names; its zone is left aside."""
    return F.regexp_extract(text, f"{_DATE}({_CLOCK})?", 0).try_cast("timestamp_ntz")


def latest_records(responses: DataFrame) -> DataFrame:
    """One row per record: athlete_id, kind, and ``values``, the text of every field.

    ``responses`` has each response's records in ``data``, as JSON text or structs. Only the
    latest response with records counts for each athlete and kind. A field that is null is left
    out; ``numbers`` names the fields that hold a number. A record that isn't a JSON object has no fields.
    """
    if responses.schema["data"].dataType.elementType.typeName() == "struct":
        responses = responses.withColumn("data", F.transform("data", lambda record: F.to_json(record)))
    latest = latest_per_key(responses.filter(F.size("data") > 0), ["athlete_id", "kind"], [F.col("fetched_at").desc()])
    records = latest.select("athlete_id", "kind", F.explode("data").alias("record"))
    parsed = records.select("athlete_id", "kind", F.from_json("record", "map<string,string>").alias("values"), F.from_json("record", "map<string,variant>").alias("parsed"))
    kind_of = F.expr("map_filter(parsed, (k, v) -> schema_of_variant(v) rlike '^(BIGINT|DECIMAL|DOUBLE|FLOAT)')")
    return parsed.select("athlete_id", "kind", F.map_filter("values", lambda _, v: v.isNotNull()).alias("values"), F.map_keys(kind_of).alias("numbers"))


def field_types(records: DataFrame) -> DataFrame:
    """How each kind's fields are stored: text, number or timestamp, and how many records fill them.

    Numbers of 20 digits or more are text, so that ids keep every digit. A field is a
    timestamp if all its values are dates. ``sql_type`` is the column type that holds all values.
    """
    whole = F.col("value").rlike(r"^-?\d+$")
    found = records.select("kind", F.explode("values").alias("field", "value"), "numbers")
    found = found.groupBy("kind", "field").agg(
        F.count("*").alias("n_filled"),
        F.bool_or(F.col("value").rlike(LONG_DIGITS)).alias("is_long"),
        F.bool_and(F.array_contains("numbers", F.col("field"))).alias("is_number"),
        F.bool_and(is_date_text(F.col("value"))).alias("is_date"),
        F.bool_and(whole).alias("is_whole"),
        F.bool_and(whole & F.col("value").try_cast("bigint").isNotNull()).alias("is_bigint"),
    )
    kept = F.when(F.col("is_long"), TEXT).when(F.col("is_number"), NUMBER).when(F.col("is_date"), TIMESTAMP).otherwise(TEXT)
    number = F.when(F.col("is_bigint"), "bigint").when(F.col("is_whole"), "decimal(20,0)").otherwise("double")
    sql_type = F.when(F.col("stored_type") == NUMBER, number).when(F.col("stored_type") == TIMESTAMP, "timestamp_ntz").otherwise("string")
    return (
        found.withColumn("stored_type", kept)
        .join(records.groupBy("kind").agg(F.count("*").alias("n_records")), "kind")
        .select("kind", "field", "stored_type", "n_records", "n_filled", sql_type.alias("sql_type"))
    )


def column_names(fields: list[str], taken: tuple[str, ...] = ("athlete_id",)) -> dict[str, str]:
    """A column name for every field: its own, with a number behind it where letter case alone
    tells it from another one or from a column that is taken."""
    used, names = {x.lower() for x in taken}, {}
    for field in sorted(fields):
        name, n = field, 2
        while name.lower() in used:
            name, n = f"{field}_{n}", n + 1
        used.add(name.lower())
        names[field] = name
    return names


def typed_records(records: DataFrame, types: dict[str, str]) -> DataFrame:
    """Records of one kind as a table: athlete_id and a column for every field, by its ``sql_type``."""
    names = column_names(list(types))
    columns = []
    for field, name in names.items():
        value = F.element_at("values", F.lit(field))
        columns.append((date_text_to_local(value) if types[field] == "timestamp_ntz" else value.cast(types[field])).alias(name))
    return records.select("athlete_id", *columns)
