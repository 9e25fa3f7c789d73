"""Resolve "304 Not Modified" revisit records to the content of their original responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    last,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
)

from starmart.llm.text import bind_once
from starmart.llm.urls import canonical_url
from starmart.operators.joins import enrich
from starmart.storage.scratch import materialize

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"

# Headers that a 304 must not update (RFC 9111, 3.1 and 3.2): hop-by-hop headers and
# headers that describe the stored payload.
NON_UPDATABLE_HEADERS = (
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "transfer-encoding",
    "upgrade",
    "content-digest",
    "content-encoding",
    "content-length",
    "content-md5",
    "content-range",
    "content-type",
)


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Return one row per not-modified revisit in ``captures``, e.g. from ``warc.parse_records``.

    Each revisit is matched to the latest strictly earlier full response (status 200, not
    truncated) with the same ``canonical_url``. Ties are broken by the highest record id.
    The output has the revisit's ``record_id``, ``url``, ``canonical_url`` and ``date``, the matched
    ``response_id`` and ``response_date``, and an ``outcome``:

    - ``resolved``: the ETags (weak or strong) match or, if either is missing, the Last-Modified
      dates do. ``payload`` and the merged ``headers`` are populated only for this outcome.
    - ``validator_mismatch``: the validators differ, so the 304 refers to another version.
    - ``no_validator``: the revisit and the response have no validator in common.
    - ``no_response``: no matching response exists, or the revisit lacks a usable URL or date.

    Duplicate responses do not affect the result. Duplicate revisits each produce a row.
    """
    is_revisit = (col("type") == "revisit") & col("profile").contains(
        NOT_MODIFIED_PROFILE
    )
    is_complete = ~col("is_truncated").eqNullSafe(True)
    is_full_response = (
        (col("type") == "response") & (col("status") == 200) & is_complete
    )
    records_df = materialize(
        captures.select(
            monotonically_increasing_id().alias("row"),
            when(is_full_response, True).when(is_revisit, False).alias("is_response"),
            canonical_url("url").alias("canonical_url"),
            *("record_id", "url", "date", "headers"),
            when(is_full_response, col("payload")).alias("payload"),
        ).filter(col("is_response").isNotNull())
    )
    responses_df = records_df.filter("is_response").selectExpr(
        "row AS response_row",
        "record_id AS response_id",
        "date AS response_date",
        "headers AS stored_headers",
        "payload",
    )
    revisits_df = records_df.filter("NOT is_response").drop("payload")
    matched_df = materialize(
        revisits_df.join(_join_prior_responses(records_df), "row", "left")
    )
    is_resolved = col("outcome") == "resolved"
    merged_headers = _merge_headers(col("stored_headers"), col("headers"))
    return (
        enrich(matched_df, responses_df, "response_row")
        .withColumn("outcome", _resolution_status())
        .select(
            *(
                "record_id",
                "url",
                "canonical_url",
                "date",
                "response_id",
                "response_date",
            ),
            "outcome",
            when(is_resolved, merged_headers).alias("headers"),
            when(is_resolved, col("payload")).alias("payload"),
        )
    )


def _join_prior_responses(records_df: DataFrame) -> DataFrame:
    """Map each revisit's ``row`` to its ``response_row`` with an as-of join.

    Captures are range-partitioned, so a hot URL is spread across several tasks. A revisit with no
    prior response in its own partition falls back to the last response from earlier partitions.
    """
    sort_cols = ["canonical_url", "date", "is_response", "record_id", "row"]
    timeline_df = materialize(
        records_df.dropna(subset=["canonical_url", "date"])
        .repartitionByRange(*sort_cols)
        .select(*sort_cols, spark_partition_id().alias("range"))
    )
    latest = F.max(when(col("is_response"), struct(*sort_cols)))
    prior_ranges = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carry_df = timeline_df.groupBy("range").agg(
        F.max(latest).over(prior_ranges).alias("carried")
    )

    window = Window.partitionBy("range", "canonical_url").orderBy(*sort_cols)
    local_match = last(when(col("is_response"), col("row")), ignorenulls=True).over(
        window
    )
    fallback = when(
        col("carried.canonical_url") == col("canonical_url"), col("carried.row")
    )
    return (
        timeline_df.join(broadcast(carry_df), "range")
        .withColumn("response_row", coalesce(local_match, fallback))
        .filter("NOT is_response")
        .select("row", "response_row")
    )


def _resolution_status() -> Column:
    def validator_matches(name: str) -> Column:
        values = (
            get(_get_header_values(col(c), name), 0)
            for c in ("headers", "stored_headers")
        )
        revisit_value, stored_value = (
            regexp_replace(value, r"\AW/", "") for value in values
        )
        return revisit_value == stored_value

    is_match = coalesce(validator_matches("etag"), validator_matches("last-modified"))
    return (
        when(col("response_row").isNull(), "no_response")
        .when(is_match, "resolved")
        .when(~is_match, "validator_mismatch")
        .otherwise("no_validator")
    )


def _merge_headers(stored: Column, revisit: Column) -> Column:
    """Merge updatable revisit headers into the stored headers, replacing all values per name."""
    hop_by_hop = split(
        lower(array_join(_get_header_values(revisit, "connection"), ",")), r"\s*,\s*"
    )

    def drop_headers(headers: Column, names: Column) -> Column:
        def filter_out(excluded: Column) -> Column:
            return F.filter(
                headers, lambda h: ~array_contains(excluded, lower(h["name"]))
            )

        return bind_once(names, filter_out)

    def apply_updates(updates: Column) -> Column:
        names = transform(updates, lambda header: lower(header["name"]))
        return concat(drop_headers(stored, names), updates)

    return bind_once(
        drop_headers(revisit, concat(lit(list(NON_UPDATABLE_HEADERS)), hop_by_hop)),
        apply_updates,
    )


def _get_header_values(headers: Column, name: str) -> Column:
    return F.filter(headers, lambda header: lower(header["name"]) == name)["value"]
