"""Event messages: decode, route, parse into table rows, and encode.

A message is UTF-8 JSON ``{"event_type": "TXN"|"LOG"|"USER", "payload": {...}}``.
A message without ``event_type`` is a transaction; a message without
``payload`` is its own payload. Decoding uses Spark's VARIANT type, which
keeps the difference between an absent key and a JSON null and tells objects
from strings, all inside the JVM. Messages that cannot land get a reason
instead of stopping the stream:

* ``bad_json``     not valid UTF-8 JSON, or JSON that is not an object;
* ``unknown_type`` a type other than exactly TXN, LOG or USER (NULL included);
* ``bad_payload``  a NULL or non-object payload.

Parsing follows the ingest rules of each table: transaction text fields turn
NULL into '' and are cut to the column length; log and customer fields are
kept as sent. Unreadable times and numbers become NULL and are rejected later
by the table contract when the column is required.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnwatch.functions.text import blank_if_null, cut
from churnwatch.sources import schemas

ROUTES = {"TXN": "fact_transaction_ledger", "LOG": "app_activity_logs", "USER": "dim_customers"}
UNROUTED = "unrouted"

_ISO_TIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?\z"
_ISO_DATE = r"^\d{4}-\d{2}-\d{2}\z"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
_OPENS_OBJECT = r"^\s*\{"
_END = "end of message"

# A number in place of a value, with everything since the last one: other characters and
# whole strings. Each match starts where the one before ended, so no digits inside a string
# are taken for a number.
_NUMBER = (r'(?s)\G((?:[^"0-9\-]|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)'
           r'(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,}\]])')
# Marks a string as the spelling of a number: a code point that no text may contain.
_SPELLED = "\ufdd0"


def _field(payload: Column, name: str) -> Column:
    """The payload's field as a variant; SQL NULL when the key is absent."""
    return F.variant_get(payload, f"$.{name}", "variant")


def _spelled(text: Column) -> Column:
    """JSON text with every number turned into a marked string."""
    return F.regexp_replace(text, _NUMBER, f'$1"{_SPELLED}$2"')


def message_variant(value: Column) -> Column:
    """The parsed message when it is valid UTF-8 JSON text of an object, else NULL.

    The parser stops after the first complete value, so the text is parsed
    inside an array that an end marker closes: only if the marker is its second
    and last element was there nothing behind the object. Numbers are kept as
    marked strings, since a parsed number forgets how it was spelled (``5411.50``);
    ``as_sent`` removes the marks again.
    """
    text = value.cast("string")
    parsed = F.when(F.is_valid_utf8(text) & text.rlike(_OPENS_OBJECT),
                    F.try_parse_json(F.concat(F.lit("["), _spelled(text), F.lit(f', "{_END}"]'))))
    whole = (F.try_variant_get(parsed, "$[1]", "string") == _END) \
        & F.variant_get(parsed, "$[2]", "variant").isNull()
    return F.when(whole, F.variant_get(parsed, "$[0]", "variant"))


def as_sent(text: Column) -> Column:
    """Text or JSON text out of a parsed message, its numbers as the message spells them."""
    return F.regexp_replace(text, f'"?{_SPELLED}([-+.0-9eE]+)"?', "$1")


def envelope_parts(v: Column) -> tuple[Column, Column, Column, Column]:
    """(event_type, payload variant, payload JSON text, reason) of a parsed message."""
    ok = v.isNotNull()
    event_type = F.when(_field(v, "event_type").isNull(), F.lit("TXN")).otherwise(
        as_sent(F.try_variant_get(v, "$.event_type", "string")))
    payload_v = F.coalesce(_field(v, "payload"), v)
    json = F.to_json(payload_v)
    payload_text = F.when(~F.is_variant_null(payload_v), as_sent(json))
    payload_is_object = F.coalesce(json.startswith("{"), F.lit(False))
    reason = (F.when(~ok, F.lit("bad_json"))
               .when(~F.coalesce(event_type.isin(*ROUTES), F.lit(False)), F.lit("unknown_type"))
               .when(~payload_is_object, F.lit("bad_payload")))
    return F.when(ok, event_type), payload_v, F.when(ok, payload_text), reason


def decode(raw: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``event_type``, ``payload`` (JSON text) and ``reason`` to each message."""
    with_v = raw.withColumn("__message", message_variant(F.col(value_col)))
    event_type, _, payload_text, reason = envelope_parts(F.col("__message"))
    return with_v.select(*raw.columns, event_type.alias("event_type"),
                         payload_text.alias("payload"), reason.alias("reason"))


def route_of(event_type: str | Column = "event_type", reason: str | Column = "reason") -> Column:
    """The target table of a decoded message, or 'unrouted'."""
    et = F.col(event_type) if isinstance(event_type, str) else event_type
    rs = F.col(reason) if isinstance(reason, str) else reason
    out = F.lit(UNROUTED)
    for etype, table in ROUTES.items():
        out = F.when(rs.isNull() & (et == etype), F.lit(table)).otherwise(out)
    return out


def routed(decoded: DataFrame, event_type: str) -> DataFrame:
    """Messages of one type that decoded cleanly (case-sensitive match)."""
    return decoded.filter(F.col("reason").isNull() & (F.col("event_type") == event_type))


def _text(p: Column, name: str) -> Column:
    """A field as text: strings as they are, numbers as their text, NULL if absent."""
    return as_sent(F.try_variant_get(p, f"$.{name}", "string"))


def _timestamp(p: Column, name: str) -> Column:
    """ISO 'yyyy-MM-dd[T ]HH:mm:ss[.f{1,6}]' without zone; anything else NULL."""
    s = _text(p, name)
    return F.when(s.rlike(_ISO_TIME), s.try_cast("timestamp_ntz"))


def _date(p: Column, name: str) -> Column:
    s = _text(p, name)
    return F.when(s.rlike(_ISO_DATE), s.try_cast("date"))


def _decimal(p: Column, name: str) -> Column:
    """A JSON number, or text holding a decimal number, as double; else NULL.

    Numbers beyond the range of a double are NULL as well, not infinite.
    """
    s = _text(p, name)
    number = F.when(s.rlike(_DECIMAL_TEXT), s.try_cast("double"))
    return F.when(F.abs(number) < float("inf"), number)


def ledger_columns(p: Column) -> list[Column]:
    """The eight ledger columns from a TXN payload variant."""
    return [
        _text(p, "transaction_ref").alias("transaction_ref"),
        _text(p, "account_id").alias("account_id"),
        _timestamp(p, "posting_date").alias("posting_date"),
        cut(blank_if_null(_text(p, "transaction_code")), 50).alias("transaction_code"),
        _decimal(p, "amount").alias("amount"),
        cut(blank_if_null(_text(p, "merchant_description")), 255).alias("merchant_description"),
        cut(blank_if_null(_text(p, "merchant_category_code")), 10).alias("merchant_category_code"),
        cut(blank_if_null(_text(p, "channel_id")), 20).alias("channel_id")]


def log_columns(p: Column) -> list[Column]:
    """The seven app-log columns from a LOG payload variant, as sent."""
    return [
        _text(p, "log_id").alias("log_id"),
        _text(p, "customer_id").alias("customer_id"),
        _text(p, "event_type").alias("event_type"),
        _timestamp(p, "event_timestamp").alias("event_timestamp"),
        _text(p, "device_os").alias("device_os"),
        _text(p, "page_url").alias("page_url"),
        _text(p, "error_code").alias("error_code")]


def user_columns(p: Column, stored_at: Column) -> list[Column]:
    """The customer columns from a USER payload variant; ``created_at`` = ``stored_at``."""
    return [
        _text(p, "customer_id").alias("customer_id"),
        _text(p, "full_name").alias("full_name"),
        _text(p, "email").alias("email"),
        _text(p, "segment").alias("segment"),
        _date(p, "join_date").alias("join_date"),
        _decimal(p, "risk_profile_score").alias("risk_profile_score"),
        stored_at.alias("created_at")]


def arrival_time() -> Column:
    """The broker arrival time without zone: the default ``created_at`` of sign-ups."""
    return F.col("timestamp").cast("timestamp_ntz")


def _payload_variant() -> Column:
    return F.try_parse_json(_spelled(F.col("payload")))


def parse_transactions(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Ledger rows from TXN messages, keeping ``offset``, ``partition`` and ``keep``."""
    rows = routed(decoded, "TXN").select("offset", "partition", *keep,
                                         _payload_variant().alias("p"))
    return rows.select("offset", "partition", *keep, *ledger_columns(F.col("p")))


def parse_logs(decoded: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """App-log rows from LOG messages; NULLs and lengths as sent."""
    rows = routed(decoded, "LOG").select("offset", "partition", *keep,
                                         _payload_variant().alias("p"))
    return rows.select("offset", "partition", *keep, *log_columns(F.col("p")))


def parse_users(decoded: DataFrame, keep: tuple[str, ...] = (),
                stored_at: Column | None = None) -> DataFrame:
    """Customer rows from USER messages, inserted as new rows (never merged).

    ``created_at`` is the time the row is stored; by default the message's
    arrival time, so a replayed batch stores identical rows.
    """
    stored = stored_at if stored_at is not None else arrival_time()
    rows = routed(decoded, "USER").select("offset", "partition", *keep,
                                          stored.alias("stored_at"),
                                          _payload_variant().alias("p"))
    return rows.select("offset", "partition", *keep,
                       *user_columns(F.col("p"), F.col("stored_at")))


PARSERS = {"TXN": parse_transactions, "LOG": parse_logs, "USER": parse_users}

# ------------------------------------------------------------------ encoding

JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}

ENCODED_COLUMNS = {
    "TXN": schemas.LEDGER.fieldNames(),
    "LOG": schemas.LOGS.fieldNames(),
    "USER": [c for c in schemas.CUSTOMERS.fieldNames() if c != "created_at"],
}


def envelope(event_type: str, columns: list[str]) -> Column:
    """JSON text of ``{"event_type": ..., "payload": {columns}}`` with explicit nulls."""
    payload = F.struct(*[F.col(c) for c in columns])
    return F.to_json(F.struct(F.lit(event_type).alias("event_type"), payload.alias("payload")),
                     JSON_OPTIONS)


def encode(df: DataFrame, event_type: str, keep: list[str] | None = None) -> DataFrame:
    """Wrap each row of a table in the event envelope (``value`` as text)."""
    columns = ENCODED_COLUMNS[event_type]
    return df.select(*(keep or []), envelope(event_type, columns).alias("value"))
