"""Streaming jobs that monitor live training runs and deployed models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count_if, expr, when, window

from fakesift.functions import logits
from fakesift.operators import runs
from fakesift.operators.metrics import is_evaluable
from fakesift.plans.catalog import Catalog
from fakesift.schema import LABEL, TABLE_SCHEMAS
from fakesift.sources.increments import BUCKETS, keep_latest_revision
from fakesift.sources.scratch import materialize
from fakesift.streaming.job import StreamJob, deduplicate_stream


class RunMonitor(StreamJob):
    """Maintains one status row per training run: its best validation loss and whether it has since stalled.

    Each micro-batch recomputes losses only for the affected epochs, then derives run statuses from the stored losses.
    """

    def __init__(
        self,
        catalog: Catalog,
        folder: str,
        patience: int = runs.PATIENCE,
        n_buckets: int = BUCKETS,
    ):
        super().__init__(catalog, folder, n_buckets)
        self._patience = patience
        self.steps = self.table(
            "steps",
            TABLE_SCHEMAS["batch_metrics"],
            runs.latest_steps,
            bucket_key="run_id",
        )
        epoch_schema = "run_id bigint, epoch int, loss double, revision bigint"
        self.epochs = self.table(
            "epochs",
            epoch_schema,
            keep_latest_revision("run_id", "epoch"),
            bucket_key="run_id",
        )
        status_schema = (
            "run_id bigint, last_epoch int, best_epoch int, best_valid_loss double, epochs_since_best int, "
            "stalled boolean, revision bigint"
        )
        self.statuses = self.table(
            "statuses", status_schema, keep_latest_revision("run_id")
        )

    def source(self) -> DataFrame:
        return runs.collapse_other_series(
            self.catalog.table("batch_metrics", streaming=True), runs.IS_VALID_LOSS
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        revision_expr = f"{batch_id}L AS revision"
        self.steps.write(batch_df, batch_id)
        keys_df = materialize(batch_df.select("run_id", "epoch").distinct(), "touched")
        self.epochs.write(
            runs.validation_losses(self.steps.read_keys(keys_df)).selectExpr(
                "*", revision_expr
            ),
            batch_id,
        )
        statuses_df = runs.validation_progress(
            self.epochs.read_keys(keys_df.select("run_id")), self._patience
        )
        self.statuses.write(statuses_df.selectExpr("*", revision_expr), batch_id)

    def result(self) -> DataFrame:
        """Return the latest status for each run."""
        return self.statuses.read().drop("revision")


class HourlyQuality(StreamJob):
    """Aggregates each model's volume, flag count, accuracy and loss per UTC hour, updated as late predictions arrive."""

    output_mode = "update"

    def __init__(self, catalog: Catalog, folder: str):
        super().__init__(catalog, folder)
        schema = (
            "run_id bigint, hour_start timestamp, n_scored bigint, n_flagged bigint, n_judged bigint, "
            "accuracy double, loss double, revision bigint"
        )
        self.hours = self.table(
            "hours", schema, keep_latest_revision("run_id", "hour_start")
        )

    def source(self) -> DataFrame:
        predictions_df = deduplicate_stream(
            self.catalog.table("run_predictions", streaming=True), "run_id", "id"
        )
        hourly_df = predictions_df.groupBy("run_id", window("scored_at", "1 hour")).agg(
            expr("count(*) AS n_scored"),
            count_if(logits.is_finite("logit") & expr("logit > 0")).alias("n_flagged"),
            count_if(is_evaluable()).alias("n_judged"),
            avg(when(is_evaluable(), expr(f"int(int(logit > 0) = {LABEL})"))).alias(
                "accuracy"
            ),
            avg(when(is_evaluable(), logits.log_loss())).alias("loss"),
        )
        return hourly_df.withColumn("hour_start", col("window.start")).drop("window")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.write(batch_df.selectExpr("*", f"{batch_id}L AS revision"), batch_id)

    def result(self) -> DataFrame:
        """Return one row of metrics per run and hour."""
        return self.hours.read().drop("revision")
