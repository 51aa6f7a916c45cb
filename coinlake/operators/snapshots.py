"""Price quotes out of the raw responses of the price feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinlake.functions.dates import instant_as_ntz
from coinlake.operators.common import latest_by

QUOTE_KEYS = ["exchange", "coin_id", "quoted_at"]
QUOTE_VALUES = ["symbol", "price_usd", "volume_usd", "snapshot_id", "fetched_at", "nth"]

_JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
_ISO_TIME = r"^([0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:[.,][0-9]+)?)?)(?:(Z)|([+-][0-9]{2}):?([0-9]{2})?)$"


def _field(name: str, kind: str) -> Column:
    return F.try_variant_get("quote", f"$.{name}", kind)


def _is_number(name: str) -> Column:
    return F.schema_of_variant(_field(name, "variant")).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")


def _number(name: str) -> Column:
    """A JSON number, or text that holds one; null for anything else."""
    text = _field(name, "string")
    return F.when(_is_number(name), _field(name, "double")).when(text.rlike(_JSON_NUMBER), text.try_cast("double"))


def _time(text: Column) -> Column:
    """An ISO 8601 time with its zone, in UTC; null without a zone."""
    part = lambda nth: F.regexp_extract(text, _ISO_TIME, nth)
    zone = F.when(part(2) == "Z", "Z").otherwise(F.concat(part(3), F.lit(":"), F.when(part(4) == "", "00").otherwise(part(4))))
    return F.when(text.rlike(_ISO_TIME), instant_as_ntz(F.concat(F.replace(part(1), F.lit(","), F.lit(".")), zone).try_cast("timestamp")))


def snapshot_quotes(snapshots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All quotes of the responses, repeats included, and what can't be read.

    A response is one JSON object with a list ``quotes``; a quote has a whole number
    as id and a time with its zone. Of the rest, quarantined rows hold the text and
    the reason. Other fields, their order and the layout of the text don't matter.
    """
    # The parser stops after one value. Inside a list with a mark behind it, text that follows the object shows.
    parsed = snapshots.withColumn("list", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"end"]'))))
    one = F.try_variant_get("list", "$[1]", "string") == "end"
    parsed = parsed.withColumn("quotes", F.when(one, F.try_variant_get("list", "$[0].quotes", "array<variant>")))
    whole = _field("id", "bigint")
    items = parsed.where("quotes IS NOT NULL").select(
        "exchange", "snapshot_id", "fetched_at", F.posexplode("quotes").alias("nth", "quote")).select(
        "*", F.when(_is_number("id") & (_field("id", "decimal(38,10)") == whole), whole).alias("coin_id"),
        _time(_field("at", "string")).alias("quoted_at"))
    keyed = F.col("coin_id").isNotNull() & F.col("quoted_at").isNotNull()
    quotes = items.where(keyed).select(*QUOTE_KEYS, _field("symbol", "string").alias("symbol"), _number("price").alias("price_usd"),
                                       _number("volume").alias("volume_usd"), "snapshot_id", "fetched_at", "nth")
    bad = parsed.where("quotes IS NULL").select("snapshot_id", F.col("body").alias("content"), F.lit("unreadable_response").alias("reason"))
    return quotes, bad.unionByName(items.where(~keyed).select(
        "snapshot_id", F.to_json("quote").alias("content"), F.lit("no_id_or_time").alias("reason")))


def latest_quotes(quotes: DataFrame) -> DataFrame:
    """Of quotes of one exchange, coin and instant, that fetched last; then the highest snapshot, then the last in its list."""
    return latest_by(quotes, QUOTE_KEYS, ["fetched_at", "snapshot_id", "nth"], QUOTE_VALUES)
