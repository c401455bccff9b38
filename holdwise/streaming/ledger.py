"""Continuous ledger load: parse ledger lines as files land, append balance rows and
write rejects. Parsing is per line, so each micro-batch is independent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdwise import schemas
from holdwise.sources.ledger_text import classify_lines
from holdwise.streaming.state import init_table, read_all, run_available, write_batch

_BALANCES = (
    "book_id long, file string, line_no int, date date, account string, amount_number decimal(20,8), "
    "amount_currency string"
)
_REJECTS = "book_id long, file string, line_no int, text string, reason string"


class LedgerStream:
    def __init__(self, spark: SparkSession, root: str):
        self.root = root
        init_table(spark, f"{root}/balances", _BALANCES)
        init_table(spark, f"{root}/rejects", _REJECTS)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        lines = classify_lines(batch).persist()
        balances = lines.where(F.col("kind") == "balance").select(
            "book_id", "file", "line_no", "date", "account", "amount_number", F.col("currency").alias("amount_currency")
        )
        rejects = lines.where(F.col("kind") == "reject").select("book_id", "file", "line_no", "text", "reason")
        write_batch(balances, f"{self.root}/balances", batch_id)
        write_batch(rejects, f"{self.root}/rejects", batch_id)
        lines.unpersist()


def run_ledger_stream(
    spark: SparkSession, source_dir: str, root: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
) -> None:
    reader = spark.readStream.schema(schemas.LEDGER_LINE).option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    run_available(reader.parquet(source_dir).writeStream.foreachBatch(LedgerStream(spark, root)), f"{root}/_checkpoint")


def loaded_balances(spark: SparkSession, root: str) -> DataFrame:
    return read_all(spark, f"{root}/balances")


def loaded_rejects(spark: SparkSession, root: str) -> DataFrame:
    return read_all(spark, f"{root}/rejects")
