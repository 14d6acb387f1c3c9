"""Parse scoring requests: JSON objects describing the start of a visit. Members are optional."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, VariantType

from clickyield.functions.json_text import (
    STRICT_JSON_OPTIONS,
    rewrite_tokens,
    valid_json_or_null,
)
from clickyield.functions.typed_text import parse_integer
from clickyield.operators.frames import evaluate_once
from clickyield.schemas import CATEGORY_FIELDS, build_schema

BAD_BODY = "bad_body"

# Default values of the numeric members, in validation order.
NUMBER_DEFAULTS = {"visit_number": 1, "visit_hour": 12, "visit_dayofweek": 0}
REQUEST_FIELDS = (*NUMBER_DEFAULTS, *CATEGORY_FIELDS)

# VariantType preserves the JSON type of the numeric members.
_MEMBERS_SCHEMA = build_schema(
    **dict.fromkeys(NUMBER_DEFAULTS, VariantType()),
    **dict.fromkeys(CATEGORY_FIELDS, StringType()),
)

# Matches the start of a value that the JSON parser would not preserve verbatim: an array, an
# object or any number other than a plain integer.
_CONTAINER_OR_FRACTION_PATTERN = r":[ \t\r\n]*+(?:[\[{]|-0|-?[0-9]++[.eE])"


def _flatten_request(request: Column) -> Column:
    """Rewrite nested arrays, nested objects and numeric category values as compact JSON strings."""

    def quote(text: Column) -> Column:
        return F.concat(F.lit('"'), text, F.lit('"'))

    def parse_as_array(token: Column) -> Column:
        array_json = F.concat(F.lit("["), token, F.lit("]"))
        return F.from_json(array_json, "array<string>", STRICT_JSON_OPTIONS)

    def stringify_token(token: Column, depth: Column, name: Column) -> Column:
        reserialized = F.btrim(F.to_json(parse_as_array(token)), F.lit("[]"))
        normalized = F.when(token.contains("\\"), reserialized).otherwise(token)
        is_category = parse_as_array(name)[0].isin(*CATEGORY_FIELDS)
        return (
            F.when(depth == 0, token)
            .when(depth > 1, F.regexp_replace(normalized, r'["\\]', r"\\$0"))
            .when(token.isin("[", "{"), F.concat(F.lit('"'), token))
            .when(token.isin("]", "}"), F.concat(token, F.lit('"')))
            .when(token.rlike(r"\A[-0-9]") & is_category, quote(token))
            .otherwise(token)
        )

    return rewrite_tokens(request, stringify_token)


def _parse_members(requests: DataFrame) -> DataFrame:
    """Replace `body` with a `members` struct, null unless `body` is a strictly valid JSON object."""
    body = F.col("body")
    valid_object = F.when(body.rlike(r"\A\s*\{"), valid_json_or_null(body))
    flattened = F.when(
        body.rlike(_CONTAINER_OR_FRACTION_PATTERN), _flatten_request(body)
    ).otherwise(body)
    return (
        requests.withColumn("body", evaluate_once(valid_object))
        .withColumn(
            "members",
            evaluate_once(F.from_json(flattened, _MEMBERS_SCHEMA, STRICT_JSON_OPTIONS)),
        )
        .drop("body")
    )


def _parse_int_member(name: str) -> Column:
    """Parse a member as a 32-bit integer, returning its default if absent or null if invalid."""
    member = F.col("members")[name]
    parsed_string = parse_integer(F.trim(member.cast("string")))
    value = F.when(F.schema_of_variant(member) == "STRING", parsed_string).otherwise(
        F.try_variant_get(member, "$", "bigint")
    )
    return F.when(member.isNull(), NUMBER_DEFAULTS[name]).otherwise(
        value.try_cast("int")
    )


def read_requests(requests: DataFrame) -> DataFrame:
    """Replace `body` with `error` and the `REQUEST_FIELDS` in a batch or streaming DataFrame.

    A numeric member may be a number (truncated toward zero), a boolean or a string of digits.
    `error` is `bad_body` if the body is not a JSON object, otherwise the name of the first invalid
    numeric member, if any. All request fields are null when `error` is set.
    """
    passthrough_columns = [name for name in requests.columns if name != "body"]
    error = F.coalesce(
        F.when(F.col("members").isNull(), BAD_BODY),
        *(F.when(F.col(name).isNull(), name) for name in NUMBER_DEFAULTS),
    )
    parsed = _parse_members(requests).withColumns(
        {name: _parse_int_member(name) for name in NUMBER_DEFAULTS}
    )
    fields = F.struct(
        *NUMBER_DEFAULTS, *(f"members.{name}" for name in CATEGORY_FIELDS)
    )
    return (
        parsed.withColumn("error", error)
        .withColumn("fields", F.when(F.col("error").isNull(), fields))
        .select(*passthrough_columns, "error", "fields.*")
    )


def read_request_categories(requests: DataFrame) -> DataFrame:
    """Return the category fields of each JSON object request, without validating numeric fields."""
    parsed = _parse_members(requests).filter("members IS NOT NULL")
    return parsed.select("request_id", *(f"members.{name}" for name in CATEGORY_FIELDS))
