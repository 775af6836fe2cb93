"""Parse saved responses from two web APIs: retail electricity sales and economic series metadata."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from wattmart.functions import json
from wattmart.operators.conform import convert
from wattmart.schema.spec import Field, Table, decimal, text

HTTP_OK = 200
DEFAULT_TITLE = "N/A"

# Schema of a retail record. Prices are in cents per kWh and sales in MWh.
RETAIL_RECORD = Table(
    "retail_record",
    (
        text("period"),
        text("stateid"),
        text("sectorName"),
        decimal("price", 10, 4),
        decimal("sales", 15, 2),
    ),
)

_RESPONSE, _DATA, _SERIES = map(json.marked, ("response", "data", "seriess"))
_RETAIL_BODY_SCHEMA = f"{_RESPONSE}: struct<{_DATA}: array<string>>"
_SERIES_BODY_SCHEMA = f"{_SERIES}: array<string>"


def is_accepted() -> Column:
    """Return whether the request succeeded. A timeout has no status code and counts as a failure."""
    return F.col("status_code").eqNullSafe(HTTP_OK)


def json_records(df: DataFrame, column: str, record_spec: Table) -> DataFrame:
    """Explode ``response.data`` in ``column`` into one row per record, with the fields in ``record_spec``.

    Adds ``position`` (zero-based), ``record_count``, ``readable`` and the fields with lowercased
    names. A field that is missing, has the wrong type or overflows is null. For duplicate keys, the
    last value is used. A response with no records yields one row with a count of 0.
    """
    responses = _parse_json_document(df, column, _RETAIL_BODY_SCHEMA).drop(column)
    passthrough_cols = responses.drop("_document").columns
    data = F.col("_document")[_RESPONSE][_DATA]
    with_counts = responses.select(
        *passthrough_cols,
        F.col("_document").isNotNull().alias("readable"),
        _array_size_or_zero(data).alias("record_count"),
        data.alias("_data"),
    )
    exploded = with_counts.select(
        "*", F.posexplode_outer("_data").alias("position", "_element")
    )
    parsed = exploded.withColumn(
        "_members",
        F.explode(F.array(json.parse_members(F.col("_element"), record_spec.columns))),
    )
    extracted = parsed.withColumns(
        {
            field.name: _extract_field_text(F.col("_members"), field)
            for field in record_spec.fields
        }
    )
    typed_cols = [
        convert(F.col(field.name), StringType(), field).alias(field.name.lower())
        for field in record_spec.fields
    ]
    return extracted.select(
        *passthrough_cols, "position", "record_count", *typed_cols, "readable"
    )


def extract_series_title(
    df: DataFrame, column: str, default: str = DEFAULT_TITLE
) -> DataFrame:
    """Replace ``column`` with ``series_title``: the title of its first series, or ``default``."""
    with_title = _parse_json_document(df, column, _SERIES_BODY_SCHEMA).withColumn(
        "series_title", _first_series_title(default)
    )
    return with_title.drop(column, "_document")


def audit_responses(responses: DataFrame) -> DataFrame:
    """Report whether each request succeeded and, if so, the response's record count or series title."""
    service = F.when(is_accepted(), F.col("service"))
    masked_responses = responses.withColumn(
        "body", F.when(is_accepted(), F.col("body"))
    )
    return _parse_json_document(
        masked_responses, "body", f"{_RETAIL_BODY_SCHEMA}, {_SERIES_BODY_SCHEMA}"
    ).select(
        "response_id",
        "service",
        is_accepted().alias("accepted"),
        F.when(
            service == "retail",
            _array_size_or_zero(F.col("_document")[_RESPONSE][_DATA]),
        ).alias("data_points"),
        F.when(service == "series", _first_series_title(DEFAULT_TITLE)).alias(
            "series_title"
        ),
    )


def _parse_json_document(df: DataFrame, column: str, fields_ddl: str) -> DataFrame:
    """Parse ``column`` into ``_document``, which is null unless the input is a single complete JSON object."""
    marked = df.withColumn(column, json.mark_values(F.col(column)))
    parsed = marked.withColumn(
        "_document", json.parse_document(F.col(column), f"struct<{fields_ddl}>")
    )
    return parsed.withColumn(
        "_document", json.unwrap_document(F.col("_document"), F.col(column))
    )


def _extract_field_text(record: Column, field: Field) -> Column:
    extract = json.as_string if isinstance(field.dtype, StringType) else json.as_written
    return extract(record[json.marked(field.name)])


def _array_size_or_zero(array: Column) -> Column:
    return F.coalesce(F.array_size(array), F.lit(0))


def _first_series_title(default: str) -> Column:
    first_series = json.parse_members(F.get(F.col("_document")[_SERIES], 0), ["title"])
    return F.coalesce(
        json.as_string(first_series[json.marked("title")]), F.lit(default)
    )
