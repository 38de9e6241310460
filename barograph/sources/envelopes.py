"""Parse and resolve JSON envelopes: responses that contain a download link instead of data."""

import json

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, pandas_udf, struct, when

from barograph.operators.graph import find_terminal_nodes
from barograph.operators.joins import salted_join
from barograph.operators.reshape import union_all
from barograph.runtime import materialize
from barograph.sources.payloads import payload_kind

# The status of a successful envelope, and the fields that may contain its link, in priority order.
SUCCESS_STATUS = "SUCCESS"
LINK_FIELDS = ("object", "file")


def parse_envelope(payload: bytes) -> tuple[str | None, bytes | None]:
    """Parse an envelope, returning ``(None, link)`` on success or ``(error, None)`` on failure.

    The error is ``bad_json``, ``refused`` or ``no_link``. Parsing is done in Python because Spark's JSON
    functions would ignore trailing text and coerce a number to a link string.
    """
    try:
        envelope = json.loads(payload.decode("utf-8"))
    except (ValueError, RecursionError):
        envelope = None
    if not isinstance(envelope, dict):
        return "bad_json", None
    if envelope.get("status") != SUCCESS_STATUS:
        return "refused", None
    links = [
        link
        for link in map(envelope.get, LINK_FIELDS)
        if link and isinstance(link, str)
    ]
    return (
        (None, links[0].encode("utf-8", "surrogatepass"))
        if links
        else ("no_link", None)
    )


def resolve_envelope_links(files: DataFrame) -> DataFrame:
    """Follow each envelope's chain of links and return its final ``outcome`` and resolved ``data_file_id``.

    A link resolves to the latest download of its URL. The outcome is ``resolved``, ``failed``,
    ``not_landed``, ``loop``, or the error code of the last envelope in the chain.
    """

    @pandas_udf("fault string, link binary")
    def parse_envelope_udf(payloads: pd.Series) -> pd.DataFrame:
        rows = [
            (None, None) if payload is None else parse_envelope(payload)
            for payload in payloads
        ]
        return pd.DataFrame(rows, columns=["fault", "link"], dtype=object)

    kind = col("kind")
    parsed = files.withColumn("kind", payload_kind()).withColumn(
        "read", parse_envelope_udf(when(kind == "json", col("payload")))
    )
    # The outcome of any chain that terminates at this file.
    terminal_outcome = (
        when(kind == "failed", "failed")
        .when(kind != "json", "resolved")
        .otherwise(coalesce("read.fault", lit("not_landed")))
    )
    link = col("read.link").cast("string")
    nodes = materialize(
        parsed.select(
            "file_id",
            "source_url",
            "fetched_at",
            "kind",
            link.alias("link"),
            terminal_outcome.alias("outcome"),
        )
    )

    latest_file_id = max_by("file_id", struct("fetched_at", "file_id")).alias("target")
    latest_by_url = nodes.groupBy(col("source_url").alias("link")).agg(latest_file_id)
    outgoing_links = nodes.where("link IS NOT NULL").select(
        col("file_id").alias("node"), "link"
    )
    terminal_nodes = find_terminal_nodes(
        salted_join(outgoing_links, latest_by_url, ["link"], ["node"])
    )

    envelopes = nodes.where(kind == "json").select(
        col("file_id").alias("node"), "outcome"
    )
    target_outcomes = nodes.select(col("file_id").alias("target"), "outcome")
    chain_outcomes = salted_join(
        terminal_nodes, target_outcomes, ["target"], ["node"], "left"
    )
    return union_all(
        [chain_outcomes, envelopes.join(terminal_nodes, "node", "left_anti")]
    ).select(
        col("node").alias("file_id"),
        coalesce("outcome", lit("loop")).alias("outcome"),
        when(col("outcome") == "resolved", col("target")).alias("data_file_id"),
    )
