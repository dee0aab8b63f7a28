"""Streaming job that records the best match for each search request."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from retailmart.plans.search.index import SearchIndex, index_raw_documents
from retailmart.plans.search.retrieval import get_best_matches
from retailmart.sources.tables import Table
from retailmart.streaming.job import StreamJob


class SearchAnswersStream(StreamJob):
    """Run a stream of search requests against a fixed version of a persisted index."""

    source_table = "search_requests"

    def __init__(self, spark: SparkSession, root: str, index: SearchIndex) -> None:
        super().__init__(spark, root)
        self.index = index

    @classmethod
    def for_raw_tables(cls, spark: SparkSession, raw_dir: str, root: str) -> Self:
        return cls(spark, root, index_raw_documents(spark, raw_dir, f"{root}/index"))

    def merge(self, batch_df: DataFrame, batch_id: int) -> None:
        self._answers().append(get_best_matches(self.index, batch_df), batch_id)

    def read(self) -> DataFrame:
        return self._answers().read()

    def _answers(self) -> Table:
        return Table(self.spark, f"{self.root}/answers")
