"""Validation of scoring request bodies (JSON text)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = ("recency", "frequency", "monetary_total")
DEFAULT_CUSTOMER = "CUSTOMER_001"

_NUMBER_TEXT = r"^[+-]?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_NUMERIC_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


def _field(body: Column, name: str) -> Column:
    return F.try_variant_get(body, f"$.{name}", "variant")


def _feature(body: Column, name: str) -> tuple[Column, Column]:
    """(value as double, error) for one feature: present and non-null, and a
    JSON number or a string holding a decimal number after trimming."""
    sub = _field(body, name)
    kind = F.schema_of_variant(sub)
    is_number = kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL")
    text = F.trim(F.try_variant_get(body, f"$.{name}", "string"))
    from_text = F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))
    value = (F.when(is_number, F.try_variant_get(body, f"$.{name}", "double"))
             .when(kind == "STRING", from_text))
    value = F.when(F.abs(value) < float("inf"), value)
    error = (F.when(sub.isNull() | (kind == "VOID"), F.lit("missing_field"))
             .when(value.isNull(), F.lit("not_a_number")))
    return value, error


def _parsed(requests: DataFrame) -> DataFrame:
    """Distinct requests with their body as the variant ``_body``, null where it is not JSON."""
    # Retries are identical rows: whole-row de-duplication is a hash
    # aggregate, where keeping one row per id would sort every column.
    distinct = requests.dropDuplicates()
    # The optimizer would copy the parse into every expression that uses it, but not across an explode.
    once = lambda df, name, value: df.withColumn(name, F.explode(F.array(value)))
    # As the first of exactly two elements, so that anything after the object makes the whole invalid.
    distinct = once(distinct, "_pair", F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(",1]"))))
    pair = F.col("_pair")
    alone = F.try_variant_get(pair, "$[1]", "variant").isNotNull() & F.try_variant_get(pair, "$[2]", "variant").isNull()
    return once(distinct, "_body", F.when(alone, F.try_variant_get(pair, "$[0]", "variant")))


def _is_object(body: Column) -> Column:
    return F.coalesce(F.schema_of_variant(body).startswith("OBJECT"), F.lit(False))


def named_requests(requests: DataFrame) -> DataFrame:
    """Arrival time and customer of every distinct request whose body is a JSON
    object that names its customer in a string; other keys are not looked at."""
    customer = _field(F.col("_body"), "customer_id")
    named = _parsed(requests).where(_is_object(F.col("_body")) & (F.schema_of_variant(customer) == "STRING"))
    return named.select("request_id", "received_at",
                        F.try_variant_get("_body", "$.customer_id", "string").alias("customer_id"))


def validate_requests(requests: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """One row per distinct request_id with parsed features or the first error.

    Checks run in order: the body is a JSON object (``invalid_json``), the
    customer id is absent, null or a string (``bad_customer_id``), then each
    feature in order (``missing_field``, ``not_a_number``) with ``field``
    naming it.  Retries share the request_id and are identical rows.
    """
    distinct = _parsed(requests)
    body = F.col("_body")
    cid = _field(body, "customer_id")
    cid_kind = F.schema_of_variant(cid)
    parsed = {n: _feature(body, n) for n in features}

    error = F.lit(None).cast("string")
    field = F.lit(None).cast("string")
    for name in reversed(features):
        err = parsed[name][1]
        field = F.when(err.isNotNull(), F.lit(name)).otherwise(field)
        error = F.coalesce(err, error)
    bad_cid = cid.isNotNull() & ~cid_kind.isin("STRING", "VOID")
    invalid = ~_is_object(body)
    error = F.when(invalid, F.lit("invalid_json")).when(bad_cid, F.lit("bad_customer_id")) \
        .otherwise(error)
    field = F.when(invalid | bad_cid, F.lit(None).cast("string")).otherwise(field)

    customer = F.coalesce(F.when(cid_kind == "STRING", F.try_variant_get(body, "$.customer_id",
                                                                           "string")),
                          F.lit(DEFAULT_CUSTOMER))
    staged = distinct.select("request_id", *[c for c in ("received_at",) if c in requests.columns],
                             customer.alias("customer_id"),
                             *[parsed[n][0].alias(n) for n in features],
                             error.alias("error"), field.alias("field"))
    ok = F.col("error").isNull()
    return staged.select("request_id", *[c for c in ("received_at",) if c in staged.columns],
                         F.when(~F.col("error").isin("invalid_json", "bad_customer_id")
                                | ok, F.col("customer_id")).alias("customer_id"),
                         *[F.when(ok, F.col(n)).alias(n) for n in features],
                         "error", "field")
