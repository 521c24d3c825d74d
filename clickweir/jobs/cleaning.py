"""Write a cleaned copy of the stored clicks with normalized URLs, referrers, device types and locations."""

import string
import unicodedata

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweir.functions.times import EVENT_TIME, SECOND, parse_time
from clickweir.schema import CLICK_FIELDS
from clickweir.storage import cached

EPOCH_SECONDS_PATTERN = r"\A\d{10}(?:\.\d{1,6})?\z"


def write_clean_clicks(clicks: DataFrame, output_folder: str) -> DataFrame:
    """Deduplicate and normalize the clicks, overwrite `<output_folder>/clean_clicks` and read it back.

    The table has `event_timestamp` instead of `timestamp` and can be passed directly to the reports. Clicks whose
    timestamp parses as neither ISO format nor epoch seconds are written unchanged to `<output_folder>/untimed_clicks`.
    """
    deduped = clicks.select(*CLICK_FIELDS).distinct()
    path = f"{output_folder}/clean_clicks"
    with cached(
        deduped.withColumn(
            EVENT_TIME, F.coalesce(parse_time("timestamp"), _parse_epoch_timestamp())
        )
    ) as parsed:
        has_event_time = F.col(EVENT_TIME).isNotNull()
        parsed.where(~has_event_time).drop(EVENT_TIME).write.parquet(
            f"{output_folder}/untimed_clicks", "overwrite"
        )
        clean = (
            parsed.where(has_event_time)
            .withColumns(_normalize_text_columns())
            .select(EVENT_TIME, *CLICK_FIELDS[1:])
        )
        clean.write.parquet(path, "overwrite")
    return clicks.sparkSession.read.schema(clean.schema).parquet(path)


def _parse_epoch_timestamp() -> Column:
    micros = (F.col("timestamp").try_cast("decimal(16, 6)") * SECOND).cast("bigint")
    return F.when(
        F.col("timestamp").rlike(EPOCH_SECONDS_PATTERN), F.timestamp_micros(micros)
    )


def _normalize_text_columns() -> dict[str, Column]:
    """Build normalization expressions. Case conversion is ASCII-only, as other letters have locale-specific rules."""

    def trim_and_lower(text: Column | str) -> Column:
        return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)

    def normalize_nfc(values: pa.Array) -> pa.Array:
        encoded = values.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", value)
            for value in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, values.type).take(encoded.indices)

    expressions = {
        "page_url": F.regexp_replace(
            trim_and_lower(F.regexp_extract("page_url", r"\A[^?#]*", 0)),
            r"(\A/|[^/])/++\z",
            "$1",
        ),
        "referrer": trim_and_lower("referrer"),
        "device_type": trim_and_lower("device_type"),
        "country": F.translate(
            F.trim("country"), string.ascii_lowercase, string.ascii_uppercase
        ),
        "city": F.arrow_udf(normalize_nfc, "string")(F.trim("city")),
    }
    return {
        name: F.nullif(expression, F.lit(""))
        for name, expression in expressions.items()
    }
