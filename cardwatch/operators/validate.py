"""Validation of raw messages and of the typed event feed against the event contract.

Raw messages pass four stages in order; the first that fails names the message's
``stage`` and the message becomes a dead letter with its bytes unchanged:

* ``encoding``: the bytes are not well-formed UTF-8;
* ``json``: the text is not strict JSON (one value, no BOM, no NaN, no repeated keys,
  no number beyond a double);
* ``schema``: the root is not an object, or a required key is missing, a key is
  unknown, a value has the wrong JSON type or breaks a pattern, bound or list;
* ``timestamp``: the event time is not a full ISO 8601 date and time.

Everything is a Column expression, evaluated inside whole-stage code generation;
no message ever fails the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch import config
from cardwatch.functions.jsonx import as_object, json_kind, with_strict_json
from cardwatch.functions.timex import parse_iso_instant

ALLOWED_FIELDS = config.REQUIRED_FIELDS + config.OPTIONAL_FIELDS


def _str_array(values) -> Column:
    return F.array(*[F.lit(v) for v in values])


def _sorted(arr: Column) -> Column:
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def _when_code(cond: Column, code: str) -> Column:
    return F.when(cond, F.lit(code))


def computed_once(df: DataFrame, columns: dict) -> DataFrame:
    """Add ``columns`` behind a one-row generator so later filters cannot re-inline them.

    Catalyst substitutes projected expressions into filters pushed below them; for
    the JSON parse that would repeat the parse once per reference.  A ``Generate``
    node is a boundary the optimizer keeps, so each expression runs once per row.
    """
    return df.select(
        "*", F.inline(F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()])))
    )


def decode_payloads(payloads: DataFrame) -> DataFrame:
    """Add ``utf8_ok``, the parsed JSON value ``doc`` (NULL unless strict JSON) and ``root_type``."""
    text = F.col("payload").cast("string")
    step = computed_once(payloads, {"utf8_ok": F.is_valid_utf8(text)})
    step = with_strict_json(step, text, "doc", when=F.col("utf8_ok"))
    return step.select("*", json_kind(F.col("doc")).alias("root_type"))


def _kind_col(name: str) -> str:
    return "_k_" + name.replace(".", "_")


def _field_checks(decoded: DataFrame, new_fields: Sequence[str]) -> DataFrame:
    """Per-message contract checks over object roots (NULL arrays for other messages).

    The object, the location object and the JSON type of every contract field are
    each computed once per row; the checks then only compare columns.
    """
    step = computed_once(decoded, {"_m": as_object(F.col("doc"))})
    m = F.col("_m")
    loc = F.element_at(m, F.lit("location"))
    step = computed_once(step, {"_loc": F.when(json_kind(loc) == "object", as_object(loc))})
    loc_m = F.col("_loc")
    kinds = {_kind_col(f): json_kind(F.element_at(m, F.lit(f))) for f in ALLOWED_FIELDS}
    kinds.update(
        {_kind_col(f"location.{f}"): json_kind(F.element_at(loc_m, F.lit(f))) for f in config.LOCATION_FIELDS}
    )
    step = computed_once(step, kinds)

    keys = F.map_keys(m)
    loc_keys = F.coalesce(F.map_keys(loc_m), F.array().cast("array<string>"))
    is_obj = F.col("root_type") == "object"

    def kind(name: str) -> Column:
        return F.col(_kind_col(name))

    def present(name: str) -> Column:
        return kind(name).isNotNull()

    missing = F.concat(
        F.filter(_str_array(config.REQUIRED_FIELDS), lambda k: ~F.array_contains(keys, k)),
        F.when(
            loc_m.isNotNull(),
            F.transform(
                F.filter(_str_array(config.LOCATION_FIELDS), lambda k: ~F.array_contains(loc_keys, k)),
                lambda k: F.concat(F.lit("location."), k),
            ),
        ).otherwise(F.array().cast("array<string>")),
    )
    unknown = F.concat(
        F.filter(keys, lambda k: ~F.array_contains(_str_array([*ALLOWED_FIELDS, *new_fields]), k)),
        F.transform(
            F.filter(loc_keys, lambda k: ~F.array_contains(_str_array(config.LOCATION_FIELDS), k)),
            lambda k: F.concat(F.lit("location."), k),
        ),
    )
    type_errors = F.array(
        *[_when_code(present(f) & (kind(f) != "string"), f) for f in config.STRING_FIELDS],
        _when_code(present("amount") & (kind("amount") != "number"), "amount"),
        _when_code(present("location") & (kind("location") != "object"), "location"),
        *[
            _when_code(present(f"location.{f}") & (kind(f"location.{f}") != "number"), f"location.{f}")
            for f in config.LOCATION_FIELDS
        ],
    )

    def num(v: Column) -> Column:
        return F.try_variant_get(v, "$", "double")

    card = F.try_variant_get(F.element_at(m, F.lit("card_id")), "$", "string")
    amount = num(F.element_at(m, F.lit("amount")))
    category = F.try_variant_get(F.element_at(m, F.lit("merchant_category")), "$", "string")
    lat = num(F.element_at(loc_m, F.lit("latitude")))
    lon = num(F.element_at(loc_m, F.lit("longitude")))
    amount_ok = kind("amount") == "number"
    value_errors = F.array(
        _when_code((kind("card_id") == "string") & ~card.rlike(config.CARD_ID_PATTERN), "pattern:card_id"),
        _when_code(amount_ok & (amount < F.lit(config.MIN_AMOUNT)), "minimum:amount"),
        _when_code(amount_ok & (amount >= F.lit(config.MAX_AMOUNT)), "maximum:amount"),
        _when_code(
            (kind("merchant_category") == "string")
            & ~category.isin(*config.MERCHANT_CATEGORIES),
            "enum:merchant_category",
        ),
        _when_code(
            (kind("location.latitude") == "number")
            & ((lat < config.LATITUDE_RANGE[0]) | (lat > config.LATITUDE_RANGE[1])),
            "range:location.latitude",
        ),
        _when_code(
            (kind("location.longitude") == "number")
            & ((lon < config.LONGITUDE_RANGE[0]) | (lon > config.LONGITUDE_RANGE[1])),
            "range:location.longitude",
        ),
    )
    ts_text = F.when(
        kind("timestamp") == "string",
        F.try_variant_get(F.element_at(m, F.lit("timestamp")), "$", "string"),
    )
    return computed_once(
        step,
        {
            "missing": F.when(is_obj, _sorted(missing)),
            "unknown": F.when(is_obj, _sorted(unknown)),
            "type_errors": F.when(is_obj, _sorted(type_errors)),
            "value_errors": F.when(is_obj, _sorted(value_errors)),
            "_ts_text": ts_text,
        },
    )


def check_payloads(payloads: DataFrame, new_fields: Sequence[str] = ()) -> DataFrame:
    """Annotate raw messages with every contract check, the failing stage and the error codes.

    Messages may also have the top-level keys in ``new_fields``, with any JSON value.  Their
    values are not kept.

    Output columns: the input columns, ``utf8_ok``, ``root_type``, ``is_json``,
    ``missing``, ``unknown``, ``type_errors``, ``value_errors`` (arrays, NULL unless
    the root is an object), ``event_ts``, ``stage``, ``errors`` and ``error_text``,
    plus the private parsed columns used by :func:`valid_events`.
    """
    checked = _field_checks(decode_payloads(payloads), new_fields)
    schema_codes = F.when(F.col("root_type") != "object", F.array(F.lit("type:root"))).otherwise(
        F.array_sort(
            F.array_distinct(
                F.concat(
                    F.transform("missing", lambda p: F.concat(F.lit("required:"), p)),
                    F.transform("unknown", lambda p: F.concat(F.lit("additional:"), p)),
                    F.transform("type_errors", lambda p: F.concat(F.lit("type:"), p)),
                    F.col("value_errors"),
                )
            )
        )
    )
    step = computed_once(
        checked.select("*", F.col("doc").isNotNull().alias("is_json")),
        {"_schema_codes": schema_codes, "event_ts": parse_iso_instant(F.col("_ts_text"))},
    )
    stage = (
        F.when(~F.col("utf8_ok"), F.lit("encoding"))
        .when(F.col("doc").isNull(), F.lit("json"))
        .when(F.size("_schema_codes") > 0, F.lit("schema"))
        .when(F.col("event_ts").isNull(), F.lit("timestamp"))
    )
    step = step.select("*", stage.alias("stage"))
    errors = (
        F.when(F.col("stage") == "schema", F.col("_schema_codes"))
        .when(F.col("stage").isNotNull(), F.array(F.col("stage")))
        .otherwise(F.array().cast("array<string>"))
    )
    return step.select("*", errors.alias("errors")).select(
        "*", F.array_join("errors", "; ").alias("error_text")
    )


def validation_errors(payloads: DataFrame) -> DataFrame:
    """Every message with its failing stage (NULL when valid), its codes and their joined text."""
    return check_payloads(payloads).select("arrival_seq", "stage", "errors", "error_text")


def dead_letters(checked: DataFrame) -> DataFrame:
    """Rejected messages from :func:`check_payloads`, bytes unchanged, with stage and errors."""
    return checked.where(F.col("stage").isNotNull()).select(
        "arrival_seq", "payload", "stage", "errors", "ingest_ts"
    )


def valid_events(checked: DataFrame) -> DataFrame:
    """Accepted messages from :func:`check_payloads` as typed events, values as given."""
    return event_fields(checked.where(F.col("stage").isNull()))


def event_fields(checked: DataFrame, keep=()) -> DataFrame:
    """Typed event columns of checked messages (NULL where a message has no such field).

    Columns named in ``keep`` are carried along after the event columns.
    """
    m = F.col("_m")

    def text(name: str) -> Column:
        return F.try_variant_get(F.element_at(m, F.lit(name)), "$", "string")

    def num(v: Column) -> Column:
        return F.try_variant_get(v, "$", "double")

    return checked.select(
        "arrival_seq",
        "ingest_ts",
        text("transaction_id").alias("transaction_id"),
        F.col("event_ts").alias("timestamp"),
        text("card_id").alias("card_id"),
        num(F.element_at(m, F.lit("amount"))).alias("amount"),
        text("merchant_id").alias("merchant_id"),
        text("merchant_category").alias("merchant_category"),
        F.struct(
            num(F.element_at(F.col("_loc"), F.lit("latitude"))).alias("latitude"),
            num(F.element_at(F.col("_loc"), F.lit("longitude"))).alias("longitude"),
        ).alias("location"),
        text("device_id").alias("device_id"),
        *keep,
    )


def event_errors(events: DataFrame) -> Column:
    """Sorted contract violation codes of a typed event row (empty array when valid)."""
    loc = F.col("location")
    lat, lon = loc.getField("latitude"), loc.getField("longitude")
    amount = F.col("amount")
    required = [
        _when_code(F.col(c).isNull(), f"required:{c}")
        for c in config.REQUIRED_FIELDS
    ] + [
        _when_code(loc.isNotNull() & loc.getField(f).isNull(), f"required:location.{f}")
        for f in config.LOCATION_FIELDS
    ]
    values = [
        _when_code(~F.col("card_id").rlike(config.CARD_ID_PATTERN), "pattern:card_id"),
        _when_code(F.isnan(amount) | (amount < F.lit(config.MIN_AMOUNT)), "minimum:amount"),
        _when_code(~F.isnan(amount) & (amount >= F.lit(config.MAX_AMOUNT)), "maximum:amount"),
        _when_code(
            ~F.col("merchant_category").isin(*config.MERCHANT_CATEGORIES), "enum:merchant_category"
        ),
        _when_code(
            F.isnan(lat) | (lat < config.LATITUDE_RANGE[0]) | (lat > config.LATITUDE_RANGE[1]),
            "range:location.latitude",
        ),
        _when_code(
            F.isnan(lon) | (lon < config.LONGITUDE_RANGE[0]) | (lon > config.LONGITUDE_RANGE[1]),
            "range:location.longitude",
        ),
    ]
    return F.array_sort(F.array_compact(F.array(*required, *values)))


def check_events(events: DataFrame) -> DataFrame:
    """The typed feed with an ``errors`` column of contract violation codes."""
    return events.select("*", event_errors(events).alias("errors"))


def invalid_events(events: DataFrame) -> DataFrame:
    """Rows of the typed feed that break the event contract, with their codes."""
    return check_events(events).where(F.size("errors") > 0).select("arrival_seq", "errors")


def clean_events(events: DataFrame) -> DataFrame:
    """Rows of the typed feed that satisfy the event contract, columns unchanged."""
    return check_events(events).where(F.size("errors") == 0).drop("errors")


def write_quarantine(events: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Split the typed feed into a clean event table and a quarantine table with codes.

    Each write scans the source with its own pushed-down, column-pruned read; the
    checks are cheap expressions, so rescanning beats caching the whole feed.
    """
    checked = check_events(events)
    checked.where(F.size("errors") > 0).write.mode("overwrite").parquet(quarantine_path)
    checked.where(F.size("errors") == 0).drop("errors").write.mode("overwrite").parquet(clean_path)
