"""REST payload shapes and the response envelope.

Each stored response is parsed once with ``from_json`` against a narrow schema
that holds only the fields the jobs use.  The parse keeps a corrupt-record
column, so truncated bodies are told apart from valid JSON whose expected array
is missing.  Only the rare bodies that fail the typed parse are looked at
again with ``get_json_object``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"
JSON_OPTIONS = {
    "columnNameOfCorruptRecord": CORRUPT,
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}


@dataclass(frozen=True)
class Payload:
    """One kind of document: which responses carry it and which array it holds."""

    endpoint: str | None  # None: any endpoint
    kind: str
    field: str
    element: str  # DDL of one array element, narrowed to the used fields


# The arrays each document kind carries, as the catalogue API returns them.
LISTING = Payload(None, "list", "results", "struct<name:string,url:string>")
ITEM = Payload("item", "detail", "stats", "struct<base_stat:string,stat:struct<name:string>>")
CATEGORY = Payload("category", "detail", "members", "struct<item:struct<name:string,url:string>>")
TAG = Payload("tag", "detail", "learned_by", "struct<name:string,url:string>")
COHORT = Payload("cohort", "detail", "families", "struct<name:string,url:string>")
FAMILY = Payload("family", "detail", "varieties", "struct<item:struct<name:string,url:string>>")

ALL_PAYLOADS = (LISTING, ITEM, CATEGORY, TAG, COHORT, FAMILY)

USABLE_REASONS = ("ok", "empty")


def payload_filter(payload: Payload) -> Column:
    """Rows of the response log that carry this payload (pushed to the scan)."""
    cond = F.col("kind") == payload.kind
    if payload.endpoint is not None:
        cond = cond & (F.col("endpoint") == payload.endpoint)
    return cond


def _schema(payloads: tuple[Payload, ...]) -> str:
    fields = {"id": "bigint", "name": "string", "count": "bigint"}
    for p in payloads:
        fields[p.field] = f"array<{p.element}>"
    fields[CORRUPT] = "string"
    return ", ".join(f"`{k}` {v}" for k, v in fields.items())


def _route(payloads: tuple[Payload, ...], pick) -> Column:
    """CASE over (kind, endpoint) choosing one expression per payload."""
    if len(payloads) == 1:
        return pick(payloads[0])
    out = None
    for p in payloads:
        cond = payload_filter(p)
        out = F.when(cond, pick(p)) if out is None else out.when(cond, pick(p))
    return out


def _alone(body: Column) -> Column:
    """One value and nothing behind it: a parser stops after the first value."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def _parses(body: Column) -> Column:
    """Strict JSON of any type; wrapped, so that it need not be an object."""
    wrapped = F.concat(F.lit('{"v":'), body, F.lit("}"))
    probe = F.from_json(wrapped, f"v string, `{CORRUPT}` string", JSON_OPTIONS)
    return F.coalesce(probe.isNotNull() & probe[CORRUPT].isNull(), F.lit(False))


def with_envelope(
    df: DataFrame,
    payloads: tuple[Payload, ...] = ALL_PAYLOADS,
    elements: bool = True,
    element_map: dict[str, object] | None = None,
) -> DataFrame:
    """Add ``reason``, ``n_elements``, ``doc_id``, ``doc_name``, ``doc_count``
    (and ``elements``) to a response frame.

    ``elements`` is the payload's typed array.  When several payloads are
    given, ``element_map`` maps each array field to a function that turns one
    element into a common struct, so that all rows share one element type.

    ``reason`` is the first that applies: ``failed`` (status not 200, NULL
    included), ``malformed`` (NULL body or invalid JSON), ``missing_field``
    (the payload's array is absent or not an array), ``empty`` or ``ok``.
    """
    parsed = df.withColumn(
        "__doc",
        F.when(F.col("status") == 200, F.from_json(F.col("body"), _schema(payloads), JSON_OPTIONS)),
    )
    doc = F.col("__doc")
    typed_ok = doc.isNotNull() & doc[CORRUPT].isNull()
    # Only bodies the typed parse rejected are read a second time.
    valid = _alone(F.col("body")) & (typed_ok | _parses(F.col("body")))
    raw_array = _route(payloads, lambda p: F.get_json_object(F.col("body"), f"$.{p.field}"))
    parsed = parsed.withColumns(
        {
            "__typed": typed_ok,
            "__valid": F.when(F.col("status") == 200, valid).otherwise(F.lit(False)),
            "__raw": F.when((F.col("status") == 200) & ~typed_ok, raw_array),
        }
    )
    typed_present = F.coalesce(_route(payloads, lambda p: doc[p.field].isNotNull()), F.lit(False))
    typed_size = _route(payloads, lambda p: F.size(doc[p.field]))
    is_array = F.when(F.col("__typed"), typed_present).otherwise(
        F.coalesce(F.col("__raw").startswith("["), F.lit(False))
    )
    n = F.when(F.col("__typed"), typed_size).otherwise(F.json_array_length(F.col("__raw")))
    reason = (
        F.when(F.coalesce(F.col("status") != 200, F.lit(True)), F.lit("failed"))
        .when(F.col("body").isNull() | ~F.col("__valid"), F.lit("malformed"))
        .when(~is_array, F.lit("missing_field"))
        .when(n == 0, F.lit("empty"))
        .otherwise(F.lit("ok"))
    )
    cols = {
        "reason": reason,
        "doc_id": F.when(F.col("__typed"), doc["id"]).otherwise(
            F.get_json_object(F.col("__raw_body"), "$.id").try_cast("bigint")
        ),
        "doc_name": F.when(F.col("__typed"), doc["name"]).otherwise(
            F.get_json_object(F.col("__raw_body"), "$.name")
        ),
        "doc_count": F.when(F.col("__typed"), doc["count"]).otherwise(
            F.get_json_object(F.col("__raw_body"), "$.count").try_cast("bigint")
        ),
    }
    parsed = parsed.withColumn("__raw_body", F.when(F.col("__valid") & ~F.col("__typed"), F.col("body")))
    out = parsed.withColumns(cols).withColumn(
        "n_elements", F.when(F.col("reason").isin(*USABLE_REASONS), n.cast("bigint"))
    )
    if elements:

        def pick(p: Payload) -> Column:
            arr = F.when(F.col("__typed"), doc[p.field]).otherwise(F.from_json(F.col("__raw"), f"array<{p.element}>"))
            if element_map and p.field in element_map:
                arr = F.transform(arr, element_map[p.field])
            return arr

        if len(payloads) > 1 and not element_map:
            raise ValueError("several payloads need an element_map to share one element type")
        out = out.withColumn("elements", _route(payloads, pick))
    return out.drop("__doc", "__typed", "__valid", "__raw", "__raw_body")


def usable(df: DataFrame) -> DataFrame:
    """Responses whose envelope can be parsed: status 200, valid JSON, array present."""
    return df.filter(F.col("reason").isin(*USABLE_REASONS))


def is_valid_json(body: Column | str) -> Column:
    """True when the text is one valid JSON value (NULL and empty text are not)."""
    b = F.col(body) if isinstance(body, str) else body
    return F.coalesce(_alone(b) & _parses(b), F.lit(False))
