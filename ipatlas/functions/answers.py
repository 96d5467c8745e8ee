"""Expressions for lookup responses: the four location names, the lookup status and the JSON response body."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Response fields in serialization order, and the placeholder used for them on a lookup miss.
NAME_COLUMNS = ("continent_name", "country_name", "subdivision_1_name", "city_name")
NOT_FOUND = "not found"

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def has_geoname(geoname_id: str = "geoname_id") -> Column:
    """Return whether the geoname id is valid, meaning neither null nor 0. The result is never null."""
    return F.expr(_has_geoname_sql(geoname_id))


def lookup_status(ip_num: str = "ip_num") -> Column:
    """Derive the lookup status from ``ip_num``, ``block_ord``, ``geoname_id`` and ``loc_ord``."""
    return F.expr(f"""CASE WHEN {ip_num} IS NULL THEN 'invalid_ip'
                 WHEN block_ord IS NULL THEN 'no_block'
                 WHEN NOT {_has_geoname_sql("geoname_id")} THEN 'no_geoname'
                 WHEN loc_ord IS NULL THEN 'no_location'
                 ELSE 'found' END""")


def fill_not_found(located_df: DataFrame) -> DataFrame:
    """Set all four name columns to ``not found`` in rows without a valid geoname id.

    Rows with a valid id keep their null names, whether or not the id matches a place.
    """
    has_id = _has_geoname_sql("geoname_id")
    return located_df.withColumns(
        {name: F.expr(f"IF({has_id}, {name}, '{NOT_FOUND}')") for name in NAME_COLUMNS}
    )


def answer_json() -> Column:
    """Serialize the four name columns as a compact JSON object, including null fields."""
    return F.expr(
        f"to_json(struct({', '.join(NAME_COLUMNS)}), map('ignoreNullFields', 'false'))"
    )


def response_body(place_json: str) -> Column:
    """Build the response body: the place's JSON, ``not found`` names without a valid id, or empty for an unknown id."""
    not_found = json.dumps(
        dict.fromkeys(NAME_COLUMNS, NOT_FOUND), separators=(",", ":")
    )
    return F.expr(
        f"IF({_has_geoname_sql('geoname_id')}, coalesce({place_json}, ''), '{not_found}')"
    )


def drop_empty_input(requests_df: DataFrame, ip_column: str = "ip") -> DataFrame:
    """Drop requests with a null or empty IP, which are never looked up. Whitespace-only values are kept."""
    return requests_df.filter(f"{ip_column} != ''")


def parse_answers(responses_df: DataFrame, body: str = "body") -> DataFrame:
    """Parse each response body into the four name columns and an ``outcome`` column.

    The outcome is ``empty``, ``malformed`` (anything but one complete JSON object), ``not_found`` or ``answer``.
    """
    # Spark stops parsing after the first JSON value. Wrap the body in an array and append a hash-based
    # sentinel that the body cannot forge, so that trailing text invalidates the whole document.
    sentinel = f"string(xxhash64({body}))"
    wrapped_json = F.expr(f"""concat('[', {body}, ',{{"seal":"', {sentinel}, '"}}]')""")
    fields = ", ".join(f"{name} STRING" for name in (*NAME_COLUMNS, "seal"))
    is_object = f"size(_values) = 2 AND get(_values, 1).seal = {sentinel} AND get(_values, 0) IS NOT NULL"
    all_not_found = " AND ".join(
        f"_answer.{name} = '{NOT_FOUND}'" for name in NAME_COLUMNS
    )
    return (
        responses_df.withColumn(
            "_values",
            F.from_json(wrapped_json, f"ARRAY<STRUCT<{fields}>>", _STRICT_JSON_OPTIONS),
        )
        .selectExpr(
            "* EXCEPT (_values)", f"IF({is_object}, get(_values, 0), NULL) AS _answer"
        )
        .selectExpr(
            "* EXCEPT (_answer)",
            f"""CASE WHEN coalesce({body}, '') = '' THEN 'empty'
                     WHEN _answer IS NULL THEN 'malformed'
                     WHEN {all_not_found} THEN 'not_found'
                     ELSE 'answer' END AS outcome""",
            *(f"_answer.{name}" for name in NAME_COLUMNS),
        )
    )


def _has_geoname_sql(geoname_id: str) -> str:
    return f"({geoname_id} IS NOT NULL AND {geoname_id} != 0)"
