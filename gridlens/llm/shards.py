"""Corpus sharding and cross-shard aggregation by fingerprint.

Each shard sends one request per distinct fingerprint, so even a hot key found in a third of all
documents costs one entry per shard. Requests are packed into arrays at six bytes per fingerprint.
Responses are returned in request order, so they do not need to include the fingerprints.

Shard and bucket counts both grow with the corpus, so an all-to-all shuffle would not scale. At high
shard counts, requests are therefore routed through relays. Each relay pre-aggregates the requests
from a group of shards for a range of buckets and forwards the result. This keeps the row count
linear in corpus size, and no task receives input from every shard.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.llm import arrays
from gridlens.llm.columns import null_to_empty

# A route is a range of buckets, and a fingerprint's lane is its bucket's offset within that range.
ASKING = "route int, shard int, lanes array<int>, fingerprints array<int>"
QUESTIONS = f"{ASKING}, values array<smallint>"
RELAYED = f"{ASKING}, values array<bigint>"
ANSWERS = "route int, shard int, answers array<int>"
MAX_VALUE = np.iinfo(np.int16).max
# With 32-bit fingerprints, about one in 8,000 collides within a bucket of this size.
FINGERPRINTS_PER_BUCKET = 1 << 19
# Per-row overhead, so that empty texts also count towards the shard size.
ROW_BYTES = 32
# Relays add a second shuffle, which is only worthwhile when direct rows hold few fingerprints each.
MAX_DIRECT_SHARDS = 16_384
# Maximum fan-out (relays per shard) and fan-in (shards per relay).
RELAY_FAN = 2048


class Routing(NamedTuple):
    """The total bucket count, and the number of buckets and shards that each relay serves."""

    n_buckets: int
    buckets_per_route: int = 1
    shards_per_relay: int | None = None


class Aggregator(NamedTuple):
    """Functions that aggregate the request values for a fingerprint into its response."""

    # Convert values and their shard ids to 64-bit states.
    start: Callable[[np.ndarray, np.ndarray], np.ndarray]
    # Reduce states to one per run, given the run offsets. Must be associative.
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray]
    # Convert merged states to 32-bit responses.
    finish: Callable[[np.ndarray], np.ndarray]


class Shards:
    """The ``doc_id`` and UTF-8 ``text`` of documents with a non-null id, hash-partitioned by id."""

    def __init__(self, documents: DataFrame, shard_bytes: int):
        texts = documents.filter(F.col("doc_id").isNotNull()).select(
            F.col("doc_id").cast("bigint"),
            null_to_empty("text").cast("binary").alias("text"),
        )
        self._n_bytes = texts.agg(F.sum(F.length("text") + ROW_BYTES)).first()[0] or 0
        self._n_shards = self._n_bytes // shard_bytes + 1
        shard = F.pmod(F.xxhash64("doc_id"), self._n_shards).cast("int")
        self._rows = texts.withColumn("shard", shard).repartition("shard")

    def routing(self, bytes_per_fingerprint: float) -> Routing:
        """Return a routing with enough buckets for each one's fingerprints to fit in task memory."""
        n_buckets = (
            int(self._n_bytes / bytes_per_fingerprint / FINGERPRINTS_PER_BUCKET) + 1
        )
        if self._n_shards <= MAX_DIRECT_SHARDS:
            return Routing(n_buckets)
        return Routing(n_buckets, -(-n_buckets // RELAY_FAN), RELAY_FAN)

    def map(self, func: Callable[[int, pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to each shard's id and sorted rows."""

        def process_shard(key, rows):
            return func(key[0].as_py(), _sort_rows(rows))

        return self._rows.groupBy("shard").applyInArrow(process_shard, schema)

    def map_with(
        self,
        side_input: DataFrame,
        func: Callable[[int, pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Like ``map``, but also pass the rows of ``side_input``, cogrouped by ``shard``."""

        def process_shard(key, rows, side_rows):
            return func(key[0].as_py(), _sort_rows(rows), side_rows)

        cogrouped = self._rows.groupBy("shard").cogroup(side_input.groupBy("shard"))
        return cogrouped.applyInArrow(process_shard, schema)


def _sort_rows(rows: pa.Table) -> pa.Table:
    """Sort rows after a shuffle so that their order is deterministic across passes and retries."""
    return rows.sort_by([("doc_id", "ascending"), ("text", "descending")])


class Fingerprints:
    """A shard's 64-bit hashes, each reduced to a bucket id and a 32-bit fingerprint.

    Fingerprints can collide, so responses must only be used as hints, never as final results.
    """

    def __init__(self, hashes: np.ndarray, routing: Routing):
        self._routing = routing
        buckets = (hashes >> 32) * routing.n_buckets >> 32
        keys = (buckets << 32 | hashes & 0xFFFFFFFF).view(np.int64)
        keys, self._order = arrays.sort_with_order(keys)
        self._runs = arrays.run_bounds(keys)
        self._keys = keys[self._runs[:-1]]

    def ask(self, shard: int, values: np.ndarray, combiner: np.ufunc) -> pa.Table:
        """Build the shard's requests (``QUESTIONS`` schema), combining values by fingerprint."""
        combined = combiner.reduceat(values[self._order], self._runs[:-1]).clip(
            max=MAX_VALUE
        )
        buckets_per_route = self._routing.buckets_per_route
        return _pack_by_route(
            shard, self._keys, combined.astype(np.int16), buckets_per_route
        )

    def read(self, responses: pa.Table) -> np.ndarray:
        """Return the response for each hash, in the original input order."""
        per_hash = np.empty(len(self._order), np.int32)
        per_hash[self._order] = np.repeat(
            _flatten_in_key_order(responses), np.diff(self._runs)
        )
        return per_hash


def aggregate_requests(
    requests: DataFrame, aggregator: Aggregator, routing: Routing
) -> DataFrame:
    """Aggregate requests by fingerprint and return the responses (``ANSWERS`` schema)."""
    if routing.shards_per_relay is None:

        def aggregate_bucket(rows: pa.Table) -> pa.Table:
            batch = _RequestBatch(rows)
            return batch.reply(aggregator.finish(batch.merged(aggregator)))

        return requests.groupBy("route").applyInArrow(aggregate_bucket, ANSWERS)

    def fan_out_responses(rows: pa.Table, responses: pa.Table) -> pa.Table:
        return _RequestBatch(rows).reply(_flatten_in_key_order(responses))

    partitioned_requests, merged_requests = relay(requests, aggregator, routing)
    state_aggregator = aggregator._replace(start=lambda states, _: states)
    relay_responses = aggregate_requests(
        merged_requests, state_aggregator, Routing(routing.n_buckets)
    ).selectExpr(
        "*",
        f"int(route div {routing.buckets_per_route}) AS to_route",
        "shard AS to_relay",
    )
    cogrouped = partitioned_requests.groupBy("route", "relay").cogroup(
        relay_responses.groupBy("to_route", "to_relay")
    )
    return cogrouped.applyInArrow(fan_out_responses, ANSWERS)


def relay(
    requests: DataFrame, aggregator: Aggregator, routing: Routing
) -> tuple[DataFrame, DataFrame]:
    """Return the requests partitioned by relay, and the pre-aggregated requests for the buckets."""

    def pre_aggregate(key, rows):
        (route, relay_id), batch = (part.as_py() for part in key), _RequestBatch(rows)
        keys = batch.keys + (route * routing.buckets_per_route << 32)
        return _pack_by_route(
            relay_id, keys, batch.merged(aggregator), buckets_per_route=1
        )

    relay_id = F.expr(f"int(shard div {routing.shards_per_relay})")
    partitioned_requests = requests.withColumn("relay", relay_id).repartition(
        "route", "relay"
    )
    return partitioned_requests, partitioned_requests.groupBy(
        "route", "relay"
    ).applyInArrow(pre_aggregate, RELAYED)


class _RequestBatch:
    """The requests received by one bucket or relay, sorted by lane and fingerprint."""

    def __init__(self, rows: pa.Table):
        self._rows = rows
        self._sizes = pc.list_value_length(rows["fingerprints"]).to_numpy()
        keys = _flatten(rows["fingerprints"]).view(np.uint32).astype(np.int64)
        if len(bucket_offsets := _flatten(rows["lanes"])):
            keys |= bucket_offsets.astype(np.int64) << 32
        keys, self._order = arrays.sort_with_order(keys)
        self._runs = arrays.run_bounds(keys)
        self.keys = keys[self._runs[:-1]]

    def merged(self, aggregator: Aggregator) -> np.ndarray:
        """Return one merged aggregation state per entry in ``keys``."""
        shards = np.repeat(self._rows["shard"].to_numpy(), self._sizes)
        states = aggregator.start(
            _flatten(self._rows["values"]).astype(np.int64), shards
        )
        return aggregator.merge(states[self._order], self._runs)

    def reply(self, results: np.ndarray) -> pa.Table:
        """Build each sender's responses (``ANSWERS`` schema) from one result per entry in ``keys``."""
        responses = np.empty(len(self._order), np.int32)
        responses[self._order] = np.repeat(results, np.diff(self._runs))
        response_lists = arrays.list_array(
            responses, arrays.sizes_to_offsets(self._sizes)
        )
        return self._rows.select(["route", "shard"]).append_column(
            "answers", response_lists
        )


def _pack_by_route(
    sender_id: int, keys: np.ndarray, values: np.ndarray, buckets_per_route: int
) -> pa.Table:
    """Pack sorted keys and values into one row per route. Single-bucket routes have empty lanes."""
    routes, bucket_offsets = np.divmod((keys >> 32).astype(np.int32), buckets_per_route)
    bounds = arrays.run_bounds(routes)
    return pa.table(
        {
            "route": routes[bounds[:-1]],
            "shard": np.full(len(bounds) - 1, sender_id, np.int32),
            "lanes": arrays.list_array(
                bucket_offsets, bounds * (buckets_per_route > 1)
            ),
            "fingerprints": arrays.list_array(keys.astype(np.int32), bounds),
            "values": arrays.list_array(values, bounds),
        }
    )


def _flatten(lists: pa.ChunkedArray) -> np.ndarray:
    return lists.combine_chunks().flatten().to_numpy()


def _flatten_in_key_order(responses: pa.Table) -> np.ndarray:
    return _flatten(responses.sort_by("route")["answers"])
