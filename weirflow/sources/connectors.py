"""Connectors for historians without a native Spark reader, built on the Python data source API.

Subclasses implement fetching one tag for one time range. Spark pushes down a query's tag and time filters, and each tag
and time interval becomes an input partition. Connectors for large fleets can split these further, e.g. by site or file.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    EqualTo,
    Filter,
    GreaterThan,
    GreaterThanOrEqual,
    In,
    InputPartition,
    LessThan,
    LessThanOrEqual,
)

from weirflow.functions.times import SECONDS_PER_DAY
from weirflow.schemas import TABLE_SCHEMAS
from weirflow.sources.requests import Source, TagRequest, historian_source
from weirflow.workspace import checkpoint

TIMESTAMP_RESOLUTION = timedelta(microseconds=1)
_EPOCH = datetime.fromtimestamp(0, UTC)


class PointConnector(DataSource):
    """Base class for data sources that read historian points.

    The ``stretch_seconds`` option sets the time interval that each task reads. Intervals are aligned to the epoch, so
    by default they are UTC days.
    """

    @abstractmethod
    def fetch(
        self, tag: str, start: datetime, end: datetime, *split_args: object
    ) -> Iterable[tuple | pa.RecordBatch]:
        """Fetch a tag's points in ``[start, end)``, with columns in ``schema`` order. Runs on executors."""

    def pieces(self, tag: str, start: datetime, end: datetime) -> Iterable[tuple]:
        """Split an interval into tasks and return the extra ``fetch`` arguments for each. Runs during planning."""
        return [()]

    def schema(self) -> str:
        return TABLE_SCHEMAS["historian_points"]

    def reader(self, schema: object) -> DataSourceReader:
        return _PointReader(
            self,
            timedelta(
                seconds=float(self.options.get("stretch_seconds", SECONDS_PER_DAY))
            ),
        )


@dataclass
class _PointReader(DataSourceReader):
    connector: PointConnector
    stretch: timedelta
    tags: set[str] | None = None
    start: datetime | None = None
    end: datetime | None = None

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Push down tag and time filters. Spark reapplies every filter, so a connector may fetch a wider range."""
        for predicate in filters:
            column = getattr(predicate, "attribute", None)
            if column == ("tag",) and isinstance(predicate, (In, EqualTo)):
                requested_tags = (
                    set(predicate.value) - {None}
                    if isinstance(predicate, In)
                    else {predicate.value}
                )
                self.tags = (
                    requested_tags if self.tags is None else self.tags & requested_tags
                )
            if column == ("ts",) and isinstance(
                predicate, (GreaterThan, GreaterThanOrEqual, EqualTo)
            ):
                self.start = max(
                    filter(None, [self.start, predicate.value.astimezone(UTC)])
                )
            if column == ("ts",) and isinstance(
                predicate, (LessThan, LessThanOrEqual, EqualTo)
            ):
                self.end = min(
                    filter(
                        None,
                        [
                            self.end,
                            predicate.value.astimezone(UTC) + TIMESTAMP_RESOLUTION,
                        ],
                    )
                )
        return filters

    def partitions(self) -> list[InputPartition]:
        if None in (self.tags, self.start, self.end):
            raise ValueError(
                "A query of a point connector must name its tags and both ends of its time range."
            )
        if self.stretch < TIMESTAMP_RESOLUTION:
            raise ValueError("stretch_seconds must be positive.")
        scans = [
            (tag, *interval) for tag in sorted(self.tags) for interval in self._spans()
        ]
        return [
            InputPartition((*scan, *split_args))
            for scan in scans
            for split_args in self.connector.pieces(*scan)
        ]

    def _spans(self) -> Iterator[tuple[datetime, datetime]]:
        start = self.start
        while start < self.end:
            end = min(start + self.stretch - (start - _EPOCH) % self.stretch, self.end)
            yield start, end
            start = end

    def read(
        self, partition: InputPartition | None
    ) -> Iterator[tuple | pa.RecordBatch]:
        # Spark creates one empty placeholder partition when there is nothing to fetch.
        if partition and partition.value:
            yield from self.connector.fetch(*partition.value)


def register_connector_source(
    spark: SparkSession, connector: type[PointConnector], **options: object
) -> Source:
    """Register a connector as a Spark data source and return it as a source for ``SourceRegistry``.

    This enables filter pushdown for Python data sources in the session. Each request fetches its points only once.
    """
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(connector)

    def handle_request(request: TagRequest) -> DataFrame:
        points_df = spark.read.format(connector.name()).options(**options).load()
        filtered_df = points_df.where(
            points_df.tag.isin(request.columns) & request.covers_time()
        )
        return historian_source(checkpoint(filtered_df))(request)

    return handle_request
