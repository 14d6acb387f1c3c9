"""Strict parsing of JSON text of any size or nesting depth.

Spark's variant parser preserves JSON types, but rejects valid input with very long strings, keys
or numbers, or with very deep nesting. Such input is validated with `from_json`, whose limits are
configurable, and is then reduced to fit the variant parser's limits.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickyield.functions.arrays import let, prefix_scan

# Options for `from_json`: standard JSON only, and no limit on depth or length.
STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}

MAX_NAME_LENGTH = 1_000
MAX_SKELETON_DEPTH = 16

_MAX_SKELETON_STRING_LENGTH = 10_000
_MAX_SKELETON_NUMBER_LENGTH = 500

_STRING = r'"(?:[^"\\]++|\\.)*+"?'
_CHARACTER = r'(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
_TOKEN = rf'{_STRING}|[\[\]{{}}:,]|[^ \t\r\n"\[\]{{}}:,]++'


def parse_strict_json(text: Column) -> Column:
    """Parse exactly one JSON value as a variant; null if invalid or beyond the parser's limits.

    Spark's parser is strict but stops after the first value, so it would accept trailing content.
    The text is therefore parsed as `[text, hash of text]`, with the hash as a sentinel: it is the
    second element only if there is no trailing content after the value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )

    def unwrap(pair: Column) -> Column:
        sentinel_matches = F.try_variant_get(pair, "$[1]", "string") == sentinel
        return F.when(sentinel_matches, F.try_variant_get(pair, "$[0]", "variant"))

    return let(wrapped, unwrap)


def valid_json_or_null(text: Column) -> Column:
    """Return the text if it is exactly one valid JSON value, otherwise null.

    Object keys are truncated to `MAX_NAME_LENGTH` characters, because the parser's key length
    limit is not configurable.
    """
    long_key_pattern = (
        rf'("{_CHARACTER}{{{MAX_NAME_LENGTH}}}+){_CHARACTER}++(")(?=[ \t\r\n]*+:)'
    )
    truncated = F.regexp_replace(text, f"{long_key_pattern}|({_STRING})", "$1$2$3")

    def validate(value: Column) -> Column:
        sentinel = F.xxhash64(value)

        def is_valid_wrapped(prefix: str, suffix: str) -> Column:
            wrapped = F.concat(
                F.lit(prefix), value, F.lit(f'{suffix},"seal":'), sentinel, F.lit("}")
            )
            return (
                F.from_json(wrapped, "seal bigint", STRICT_JSON_OPTIONS)["seal"]
                == sentinel
            )

        # Only a single JSON value parses both inside an object and inside an array.
        return F.when(
            is_valid_wrapped('{"value":', "") & is_valid_wrapped('{"value":[', "]"),
            value,
        )

    return let(
        F.when(F.octet_length(text) > MAX_NAME_LENGTH, truncated).otherwise(text),
        validate,
    )


def rewrite_tokens(
    json_text: Column, rewrite: Callable[[Column, Column, Column], Column]
) -> Column:
    """Minify valid JSON and replace each token with `rewrite(token, depth, key)`.

    `depth` is the number of enclosing containers; a container does not enclose its own brackets.
    For the first token of an object member's value, `key` is that member's key token. A token is
    dropped if `rewrite` returns null.
    """

    def get_depth_delta(token: Column) -> Column:
        return (
            F.when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )

    def rewrite_and_join(tokens: Column, depths: Column) -> Column:
        def rewrite_token(token: Column, idx: Column) -> Column:
            return rewrite(
                token, F.least(depths[idx], depths[idx + 1]), F.get(tokens, idx - 2)
            )

        return F.array_join(F.transform(tokens, rewrite_token), "")

    def rewrite_with_depths(tokens: Column) -> Column:
        depths = prefix_scan(
            F.transform(tokens, get_depth_delta), lambda acc, delta: acc + delta
        )
        return let(depths, lambda token_depths: rewrite_and_join(tokens, token_depths))

    tokens = F.regexp_extract_all(json_text, F.lit(_TOKEN), 0)
    return F.when(json_text.isNotNull(), let(tokens, rewrite_with_depths))


def json_skeleton(json_text: Column) -> Column:
    """Reduce the output of `valid_json_or_null` to fit the variant parser's limits.

    Structure and types are preserved at the upper nesting levels. Deeply nested containers and
    very long strings are emptied, and very long numbers are replaced with 0.5.
    """

    def simplify_token(token: Column, depth: Column, _: Column) -> Column:
        is_string = token.startswith('"')
        length = F.length(token)
        simplified = (
            F.when(is_string & (length > _MAX_SKELETON_STRING_LENGTH), '""')
            .when(~is_string & (length > _MAX_SKELETON_NUMBER_LENGTH), "0.5")
            .otherwise(token)
        )
        return F.when(depth <= MAX_SKELETON_DEPTH, simplified)

    return rewrite_tokens(json_text, simplify_token)


def object_members(value: Column) -> Column:
    """Convert a JSON object to a map with case-sensitive keys; null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def has_value(member: Column) -> Column:
    """Return whether an object member is present and not JSON null."""
    return member.isNotNull() & ~F.is_variant_null(member)
