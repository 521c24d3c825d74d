"""Infer the schema of JSON Lines data and read it into typed columns.

Field names are case-sensitive, and the last value is used when an object has duplicate keys. Each field gets the
narrowest type that fits all its values, falling back to `string` for incompatible types and all-null fields.
"""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from clickweir.functions.click_json import (
    READ_OPTIONS,
    STRING_CONTENT,
    decode_utf8,
    with_click_fields,
)
from clickweir.functions.columns import evaluated_once
from clickweir.sources.history import drop_blank_lines, read_history_lines
from clickweir.storage import stored

# The schema must fit in driver memory. Records that use IDs as keys would make it grow without bound.
MAX_FIELDS = 10_000
PRIMITIVE_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
}


def infer_history_schema(lines_df: DataFrame) -> DataFrame:
    """Return each top-level JSON `field` in `line_text` with its `inferred_type` and non-null count (`filled_lines`).

    Unlike Spark's built-in schema inference, the result stays distributed, so it scales to any number of fields.
    """
    types_df = _infer_types(_explode_children(_extract_json_objects(lines_df)))
    return types_df.select(
        F.col("path")[0].alias("field"), "inferred_type", "filled_lines"
    )


def infer_schema(lines_df: DataFrame, max_fields: int = MAX_FIELDS) -> StructType:
    """Infer the schema of the JSON objects in `line_text`, one nesting level per pass. Fields are sorted by name."""
    parents_df = _extract_json_objects(lines_df)
    child_types = defaultdict(dict)
    n_fields = 0
    while not parents_df.isEmpty():
        values_df = _explode_children(parents_df)
        types_df = stored(_infer_types(values_df))
        if (n_fields := n_fields + types_df.count()) > max_fields:
            raise ValueError(f"The lines hold more than {max_fields} different fields.")
        for path, type_name, _ in types_df.collect():
            child_types[tuple(path[:-1])][path[-1]] = type_name
        nested_df = types_df.where(F.col("inferred_type").isin("struct", "array"))
        if nested_df.isEmpty():
            break
        parents_df = stored(
            values_df.where(F.col("value").isNotNull()).join(
                nested_df, "path", "left_semi"
            )
        )

    def build_type(path: tuple, type_name: str) -> DataType:
        fields = {
            name: build_type((*path, name), child_type)
            for name, child_type in sorted(child_types[path].items())
        }
        if type_name == "struct":
            return StructType([StructField(*field) for field in fields.items()])
        return (
            ArrayType(fields.get("", StringType()))
            if type_name == "array"
            else PRIMITIVE_TYPES[type_name]
        )

    return build_type((), "struct")


def read_history_inferred(
    spark: SparkSession, folder: str, max_fields: int = MAX_FIELDS
) -> DataFrame:
    """Read each non-blank line under `folder` into a row, with a typed column for every inferred field.

    The last column, `corrupt_line`, holds the raw text of lines that aren't JSON objects. Underscores are appended
    to its name if it collides with an inferred field.
    """
    lines_df = drop_blank_lines(read_history_lines(spark, folder))
    schema = infer_schema(lines_df, max_fields)
    corrupt_col_name = "corrupt_line"
    while corrupt_col_name in map(str.lower, schema.names):
        corrupt_col_name += "_"
    line = F.col("line_text")
    is_object = F.col("is_object")
    record = evaluated_once(F.from_json(F.when(is_object, line), schema, READ_OPTIONS))
    records_df = with_click_fields(lines_df, line, []).withColumn("record", record)
    return records_df.select(
        "record.*", F.when(~is_object, decode_utf8(line)).alias(corrupt_col_name)
    )


def _extract_json_objects(lines_df: DataFrame) -> DataFrame:
    """Return each JSON object as a `value` with an empty `path`.

    Strings, including keys, are prefixed with `s` to distinguish them from other types after parsing.
    """
    objects_df = with_click_fields(
        lines_df.select("line_text"), F.col("line_text"), []
    ).where("is_object")
    value = evaluated_once(
        F.regexp_replace(
            F.btrim("line_text", F.lit(" \t\r\n")), f'"({STRING_CONTENT})"', '"s$1"'
        )
    )
    return objects_df.select(
        F.array().cast("array<string>").alias("path"), value.alias("value")
    )


def _explode_children(parents_df: DataFrame) -> DataFrame:
    """Explode object members and array elements into (`path`, `value`) rows. Array elements have an empty name."""
    is_object = F.col("value").startswith("{")
    members = F.map_entries(
        F.from_json(
            F.when(is_object, F.col("value")), "map<string, string>", READ_OPTIONS
        )
    )
    parsed_df = parents_df.withColumn("members", evaluated_once(members)).withColumn(
        "names", F.col("members.key")
    )

    def is_last_occurrence(member: Column, index: Column) -> Column:
        return ~F.array_contains(
            F.slice("names", index + 2, F.size("names")), member["key"]
        )

    has_unique_keys = F.size(F.array_distinct("names")) == F.size("names")
    elements = F.from_json(
        F.when(~is_object, F.col("value")), "array<string>", READ_OPTIONS
    )
    entries = (
        F.when(
            ~is_object,
            F.transform(
                elements,
                lambda value: F.struct(F.lit("s").alias("key"), value.alias("value")),
            ),
        )
        .when(has_unique_keys, F.col("members"))
        .otherwise(F.filter("members", is_last_occurrence))
    )
    path = F.array_append("path", F.substr("key", F.lit(2))).alias("path")
    return parsed_df.select("path", F.inline(entries)).select(path, "value")


def _infer_types(values_df: DataFrame) -> DataFrame:
    value = F.col("value")
    first_char = F.left("value", F.lit(1))
    value_type = (
        F.when(first_char == "s", "string")
        .when(first_char == "{", "struct")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .when(~value.contains(".") & value.try_cast("bigint").isNotNull(), "bigint")
        .when(value.isNotNull(), "double")
    )
    types = F.sort_array(F.collect_set("kind"))
    common_type = F.when(F.size(types) == 1, types[0]).when(
        types == F.lit(["bigint", "double"]), "double"
    )
    return (
        values_df.groupBy("path", value_type.alias("kind"))
        .agg(F.count("value").alias("values"))
        .groupBy("path")
        .agg(
            common_type.otherwise("string").alias("inferred_type"),
            F.sum("values").alias("filled_lines"),
        )
    )
