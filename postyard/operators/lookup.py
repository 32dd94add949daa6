"""Resolving lookup keys through a profile service, in request batches, from executors.

The keys are ranked and cut into batches of ``batch_size``; each batch is one group of
``applyInPandas`` and one call of ``lookup``, so a group never holds more than one
request's keys and the shuffle spreads requests over all executors. Task retries repeat
calls, so ``lookup`` must be safe to call twice with the same keys."""

from __future__ import annotations

import json
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame

from postyard.operators.handles import BATCH_SIZE, assign_batches

# A lookup takes up to ``BATCH_SIZE`` names and returns the profiles found (dicts with at
# least ``username``) and the names reported as not found.
Lookup = Callable[[list[str]], tuple[list[dict], list[str]]]

RESULT_SCHEMA = "batch bigint, lookup_key string, profile string, error string"


def lookup_in_batches(keys: DataFrame, lookup: Lookup, batch_size: int = BATCH_SIZE) -> DataFrame:
    """One row per profile returned (``profile`` as JSON text) and per name reported
    missing (``error``), keyed by the lower-cased name."""
    batches = assign_batches(keys.select("lookup_key"), batch_size)

    def call(group: pd.DataFrame) -> pd.DataFrame:
        batch = int(group["batch"].iloc[0])
        names = sorted(group["lookup_key"].tolist())
        found, missing = lookup(names)
        rows = [(batch, str(p.get("username", "")).lower(), json.dumps(p, separators=(",", ":")), None)
                for p in found or []]
        rows += [(batch, str(m).lower(), None, str(m)) for m in missing or []]
        return pd.DataFrame(rows, columns=["batch", "lookup_key", "profile", "error"])

    return batches.groupBy("batch").applyInPandas(call, RESULT_SCHEMA)
