"""Outbox for alert payloads and their webhook delivery receipts."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wafsift.concurrency import run_concurrently
from wafsift.operators.alerts import AlertKind, pack_payloads
from wafsift.operators.upsert import upsert
from wafsift.sources.tables import Batch, Table
from wafsift.sources.webhook import Webhook
from wafsift.sources.workspace import materialize_with_metrics

MAX_CONNECTIONS = 8
PAYLOADS_PER_BATCH = 10_000

_SUCCESS_CONDITION = "status_code BETWEEN 200 AND 299"
_RECEIPT_TYPE = pa.struct(
    {
        "signature": pa.string(),
        "attempts": pa.int32(),
        "status_code": pa.int32(),
        "response_text": pa.string(),
    }
)


class Outbox:
    """Stores payloads in `<root>/payloads` and one receipt per delivery in `<root>/receipts`."""

    def __init__(self, spark: SparkSession, root: str):
        self._payloads = Table(spark, f"{root}/payloads", day_column="log_date")
        self._receipts = Table(spark, f"{root}/receipts")

    def put(self, payloads: DataFrame) -> None:
        """Upsert the payloads of complete windows, keyed by window start and chunk number."""
        upsert(self._payloads, payloads, ["window_start", "chunk_no"])

    def add_batch(self, payloads: DataFrame, batch: Batch) -> None:
        """Append the payloads of one micro-batch; a replayed batch is ignored."""
        self._payloads.append(payloads, batch)

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the payloads of `batch` have been committed."""
        return self._payloads.has_applied(batch)

    def add_findings(
        self,
        findings: Sequence[tuple[AlertKind, DataFrame]],
        batch: Batch | None = None,
    ) -> None:
        """Pack findings that are not yet in the outbox into payloads and append them atomically.

        Stored payloads are immutable, so a late finding goes into a new payload without affecting
        existing ones. `chunk_no` is scoped to this call, and `batch_no` is the number of `batch`.
        """
        tasks = (
            partial(self._pack_new, *kind_and_findings)
            for kind_and_findings in findings
        )
        payloads = reduce(
            DataFrame.unionByName, run_concurrently(self._payloads.spark, *tasks)
        )
        batch_no = F.lit(batch.number if batch else None).cast("int")
        self._payloads.append(payloads.withColumn("batch_no", batch_no), batch)

    def _pack_new(self, kind: AlertKind, findings: DataFrame) -> DataFrame:
        if self._payloads.exists():
            days = F.expr(f"collect_set(string(date({kind.time})))")
            findings, metrics = materialize_with_metrics(findings, days=days)
            existing_ids = self._payloads.read(metrics["days"]).selectExpr(
                "explode(finding_ids) AS _known"
            )
            join_condition = kind.finding_id() == F.col("_known")
            # Force a sort-merge join: Spark underestimates the size of exploded arrays and would
            # broadcast every ID alerted on these days.
            findings = findings.join(
                existing_ids.hint("merge"), join_condition, "left_anti"
            )
        return pack_payloads(findings, kind)

    def payloads(self) -> DataFrame:
        """Read all stored payloads."""
        return self._payloads.read()

    def receipts(self) -> DataFrame:
        """Read all delivery receipts."""
        return self._receipts.read()

    def pending(self) -> DataFrame:
        """Return the payloads that the webhook has not accepted yet."""
        if not self._receipts.exists():
            return self.payloads()
        return self.payloads().join(
            self.receipts().where(_SUCCESS_CONDITION), "payload_id", "left_anti"
        )

    def deliver(
        self,
        webhook: Webhook,
        connections: int = MAX_CONNECTIONS,
        payloads_per_step: int = PAYLOADS_PER_BATCH,
    ) -> None:
        """Post the pending payloads from `connections` tasks and record the responses.

        Receipts are committed about every `payloads_per_step` payloads, so a restart skips those
        already accepted. Delivery is at least once: a retried task posts its payloads again. The
        receiver can deduplicate on the idempotency key, which is the `payload_id`.
        """

        def post_payloads(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                pairs = zip(batch["payload_id"], batch["payload"])
                receipts = [
                    webhook.post(payload_id.as_py(), payload.as_py())
                    for payload_id, payload in pairs
                ]
                metadata = batch.drop_columns(["payload"])
                yield metadata.append_column(
                    "receipt", pa.array(receipts, _RECEIPT_TYPE)
                )

        metadata_columns = ["payload_id", "window_start", "chunk_no", "n_records"]
        pending, metrics = materialize_with_metrics(
            self.pending().select(*metadata_columns, "payload"), payloads=F.count("*")
        )
        receipt = F.lit(None).cast(from_arrow_type(_RECEIPT_TYPE))
        schema = pending.drop("payload").withColumn("receipt", receipt).schema
        num_steps = max(math.ceil(metrics["payloads"] / payloads_per_step), 1)
        for step in range(num_steps):
            step_payloads = pending.where(
                F.pmod(F.xxhash64("payload_id"), num_steps) == step
            )
            results = step_payloads.repartition(connections, "payload_id").mapInArrow(
                post_payloads, schema
            )
            self._receipts.append(results.select(*metadata_columns, "receipt.*"))
