"""Archive of raw delivery bytes, stored as Parquet and partitioned by run."""

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from wardlake.functions.times import utc_date
from wardlake.operators.keyed import filter_by_id_bitmap
from wardlake.sources.folders import Folder, escape_glob
from wardlake.tables import DELIVERIES, Table

# Partition label derived from a run's UTC start time, e.g. data_process_20240305_Hs07-09.
RUN_LABEL_FORMAT = "data_process_%Y%m%d_Hs%H-%M"

RAW_FILES = Table("raw_files", f"{DELIVERIES.schema}, error STRING")


def run_label(start_time: datetime) -> str:
    return start_time.astimezone(UTC).strftime(RUN_LABEL_FORMAT)


def get_daily_first_arrivals(deliveries: DataFrame) -> list[datetime]:
    """Return the earliest arrival time of each UTC day with deliveries, in ascending order."""
    first_arrivals = deliveries.groupBy(utc_date("arrived_at")).agg(
        expr("unix_seconds(min(arrived_at)) AS start")
    )
    return sorted(
        datetime.fromtimestamp(row.start, UTC) for row in first_arrivals.collect()
    )


class Archive:
    """An append-only Parquet dataset partitioned as ``run_label=<label>/landing=<random>/``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)

    def read(self) -> DataFrame:
        """Read all archived deliveries, with their ``run_label``."""
        schema = f"{RAW_FILES.schema}, run_label STRING, landing STRING"
        return (
            self.spark.read.schema(schema)
            .parquet(escape_glob(self.folder.url))
            .drop("landing")
        )

    def keep_run(self, deliveries: DataFrame, run_time: datetime) -> DataFrame:
        """Write one run's fetched deliveries and read them back, so that later actions do not refetch them."""
        path = f"{self.folder.url}/run_label={run_label(run_time)}/landing={uuid.uuid4().hex}"
        deliveries.select(*RAW_FILES.columns).write.parquet(path)
        return self.spark.read.schema(RAW_FILES.schema).parquet(escape_glob(path))

    def land(self, deliveries: DataFrame) -> None:
        """Archive recorded deliveries as one run per UTC day, skipping those that are already archived.

        A day keeps the label that it was first archived under, even if late-arriving data has an earlier timestamp.
        """
        run_labels = [
            name.removeprefix("run_label=") for name in self.folder.find("run_label=*")
        ]
        archived_labels = {
            datetime.strptime(label, RUN_LABEL_FORMAT).date(): label
            for label in reversed(run_labels)
        }
        labels = {
            start.date(): archived_labels.get(start.date(), run_label(start))
            for start in get_daily_first_arrivals(deliveries)
        }
        map_entries = ", ".join(f"'{day}', '{label}'" for day, label in labels.items())
        label_by_day = expr(f"CAST(map({map_entries}) AS MAP<STRING, STRING>)")
        new_deliveries = deliveries.withColumn(
            "run_label", label_by_day[utc_date("arrived_at").cast("string")]
        )
        if labels and run_labels:
            min_label = run_label(
                datetime.combine(min(labels), datetime.min.time(), UTC)
            )
            archived = self.read().filter(col("run_label") >= min_label)
            unarchived = deliveries.join(
                archived, ["delivery_id", "file_name", "arrived_at"], "left_anti"
            )
            new_deliveries = filter_by_id_bitmap(
                new_deliveries, unarchived, DELIVERIES.key
            )
        output_df = new_deliveries.withColumn("landing", lit(uuid.uuid4().hex))
        output_df.write.partitionBy("run_label", "landing").mode("append").parquet(
            self.folder.url
        )
