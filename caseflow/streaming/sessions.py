"""Running tally of contacts per participant and month from the contact log
read as a stream.

Rows arrive in any order, and late rows (keyed up to 400 days after the
session) still change their month.  Each row becomes an 'attempt' mark, plus a
'success' mark when the contact succeeded, for its (participant, day, contact
type).  Streaming deduplication keeps each mark once, so exact repeats and
repeated contacts of one day count once; an update-mode aggregation then keeps
per (participant, month) counts.  No watermark is used, because arrival order
says nothing about session dates: the state holds one entry per distinct mark
and per (participant, month).  Each micro-batch's changed rows are written to
their own folder named by batch id, so replaying a batch after a restart
overwrites the same folder; the latest row per key across batches is the
result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from caseflow.functions.text import is_yes
from caseflow.sources.schemas import SCHEMAS

KEYS = ("participant_id", "month")


def contact_marks(sessions: DataFrame) -> DataFrame:
    """One mark row per session row: 'attempt', and 'success' when successful.
    Works on batch and streaming DataFrames alike."""
    kinds = F.when(is_yes("successful_contact"), F.array(F.lit("attempt"), F.lit("success"))) \
        .otherwise(F.array(F.lit("attempt")))
    return (sessions.where(F.col("session_date").isNotNull())
            .select("participant_id", "session_date",
                    F.lower(F.trim("contact_type")).alias("contact_key"),
                    F.explode(kinds).alias("kind")))


def _monthly(marks: DataFrame) -> DataFrame:
    return marks.groupBy("participant_id", F.trunc("session_date", "month").alias("month")).agg(
        F.count_if(F.col("kind") == "attempt").alias("attempts"),
        F.count_if(F.col("kind") == "success").alias("successful"))


def session_tally(sessions: DataFrame) -> DataFrame:
    """The batch form of the tally: attempts and successful (participant, day,
    contact type) marks per participant and month."""
    return _monthly(contact_marks(sessions).distinct())


def exact_glob(path: str) -> str:
    """A glob matching exactly ``path``, so a stream can read a table stored as
    a single Parquet file as well as a folder of files."""
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def start_session_tally(spark: SparkSession, sessions_path: str, output_path: str,
                        checkpoint_path: str, files_per_trigger: int | None = None,
                        available_now: bool = True) -> StreamingQuery:
    """Start the streaming tally over the Parquet files at ``sessions_path``.

    ``checkpoint_path`` and ``output_path`` must be on shared storage; a
    restarted query resumes from the checkpoint.  A batch takes all new files
    unless ``files_per_trigger`` says otherwise.
    """
    reader = spark.readStream.schema(SCHEMAS["case_sessions"])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(exact_glob(sessions_path))
    marks = contact_marks(stream).dropDuplicates(
        ["participant_id", "session_date", "contact_key", "kind"])
    counts = _monthly(marks)
    out = output_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    writer = (counts.writeStream.outputMode("update").foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_session_tally(spark: SparkSession, output_path: str) -> DataFrame:
    """Current tally: for each (participant, month) the row of the latest batch."""
    updates = spark.read.parquet(output_path)
    latest = updates.groupBy(*KEYS).agg(
        F.max_by(F.struct("attempts", "successful"), "batch_id").alias("_t"))
    return latest.select(*KEYS, F.col("_t.attempts").alias("attempts"),
                         F.col("_t.successful").alias("successful"))
