"""Warehouse facade for ingesting files, building and testing models, and reading results."""

import logging
from collections import ChainMap
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from functools import partial
from importlib.resources import files
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from tallyhouse.files import HadoopPath
from tallyhouse.functions.arithmetic import or_zero
from tallyhouse.functions.columns import any_of
from tallyhouse.functions.dates import timestamp_ntz_literal
from tallyhouse.functions.parsing import TOTAL_TYPE
from tallyhouse.models import staging
from tallyhouse.models.dimensions import Calendar
from tallyhouse.operators.joins import lookup
from tallyhouse.operators.merging import semi_join
from tallyhouse.operators.union import union_by_name
from tallyhouse.plans.catalog import (
    LAYERS,
    MODELS,
    SURROGATE_KEY_DIMENSIONS,
    Model,
    select_models,
)
from tallyhouse.quality.suite import DataTest, parse_tests, run_tests
from tallyhouse.runtime import (
    run_in_parallel,
    materialize,
    scratch_scope,
    repartition_if_small,
)
from tallyhouse.sources import landing
from tallyhouse.sources.deliveries import Delivery
from tallyhouse.sources.feeds import Clients, DocumentFeed, Feed
from tallyhouse.sources.store import Rows, TableStore
from tallyhouse.sources.tables import read_table, table_path

logger = logging.getLogger(__name__)

RUN_TIME_COLUMN = "built_at"
TEST_RESULTS = "test_results"


def mart_tests() -> list[DataTest]:
    """Load the tests declared in the packaged ``mart_tests.toml``."""
    return parse_tests((files(__package__) / "mart_tests.toml").read_text())


@dataclass(frozen=True)
class Warehouse:
    """Entry point to the raw tables and the store of ingested data and built models.

    Attributes:
        store: Table store for ingested rows, models, quarantine tables and test results.
        raw_folder: Location of externally ingested raw tables, which are read-only.
        run_time: Timestamp added to dimensions and test results. Set it for reproducible runs.
        load_period: Fact table partition granularity by load time: ``day``, ``week`` or ``month``.
            Updates rewrite whole partitions, so large warehouses should use ``day``.
    """

    store: TableStore
    raw_folder: str | None = None
    clients: Clients = field(default_factory=Clients.default)
    calendar: Calendar = Calendar()
    tests: Sequence[DataTest] = field(default_factory=mart_tests)
    run_time: datetime = field(
        default_factory=lambda: datetime.now(UTC).replace(tzinfo=None)
    )
    load_period: str = "month"
    _computed: Mapping[str, DataFrame] = field(default_factory=dict, repr=False)

    @classmethod
    def open(
        cls,
        spark: SparkSession,
        raw_folder: str | None,
        store_folder: str | None = None,
        calendar: Calendar | None = None,
        **options,
    ) -> Self:
        """Open a warehouse in ``store_folder``, by default a new folder in shared cluster storage.

        A previously built warehouse keeps its calendar unless ``calendar`` is provided.
        """
        store = TableStore(spark, store_folder)
        if calendar is None:
            calendar = (
                Calendar.of(store.read("dim_date"))
                if "dim_date" in store
                else Calendar()
            )
        return cls(store, raw_folder, calendar=calendar, **options)

    @property
    def spark(self) -> SparkSession:
        return self.store.spark

    def __contains__(self, name: str) -> bool:
        """Return whether a table can be read without recomputing it."""
        return name in self._computed or (
            name in self.store and not self.is_outdated(name)
        )

    def is_outdated(self, name: str) -> bool:
        """Return whether a stored non-core model is older than a raw table or an upstream layer.

        ``build`` and ``update`` keep only the core models current, and publish those together.
        """
        model = MODELS.get(name)
        if model is None or model.layer is None or model.core:
            return False
        upstream_layers = LAYERS[: LAYERS.index(model.layer)]
        versions = self.store.versions()
        sources = [feed.table for feed in self.clients.feeds()]
        sources += [
            other.name for other in MODELS.values() if other.layer in upstream_layers
        ]
        return any(versions.get(source, 0) > versions[name] for source in sources)

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table, combining rows from ``raw_folder`` and the store."""
        df = (
            self._computed[feed.table]
            if feed.table in self._computed
            else self._landed(feed)
        )
        return (
            repartition_if_small(df, "source_file")
            if isinstance(feed, DocumentFeed)
            else df
        )

    def records(self, kind: str) -> DataFrame:
        """Read all clients' cleaned customers, orders, products or payments, keeping duplicates."""
        if feeds := self.clients.feeds(kind):
            return staging.read_cleaned_records(feeds, self.raw)
        return staging.create_empty_records(self.spark, kind)

    def table(self, name: str) -> DataFrame:
        """Return the latest published table, or compute the model if it is unpublished or stale."""
        if name in self._computed:
            return self._computed[name]
        if name in self or name not in MODELS:
            return self.store.read(name)
        return MODELS[name].derive(self)

    def tables(self, *names: str) -> list[DataFrame]:
        return run_in_parallel(self.table, names)

    def register_views(self) -> None:
        """Register each up-to-date stored table as a temporary view of the same name."""
        for name in self.store.names():
            if name in self:
                self.table(name).createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)
                logger.warning("%s is outdated; build it again to query it.", name)

    @contextmanager
    def draft(self, run_id: str | None = None) -> Iterator[tuple[Self, set[str]]]:
        """Yield a copy backed by a :meth:`TableStore.draft`, and the draft's completed tables."""
        with self.store.draft(run_id) as (store, completed):
            yield replace(self, store=store), completed

    def using(self, tables: Mapping[str, DataFrame]) -> Self:
        """Return a copy in which the given DataFrames override raw tables or models."""
        return replace(self, _computed={**self._computed, **tables})

    def reusing(self, *names: str) -> Self:
        """Return a copy with the named tables materialized to avoid recomputing them on read."""
        missing = [name for name in names if name not in self]
        materialized_dfs = run_in_parallel(
            lambda name: materialize(self.table(name)), missing
        )
        return self.using(dict(zip(missing, materialized_dfs)))

    @scratch_scope()
    def publish(self, name: str) -> DataFrame:
        """Recompute a model, overwrite its output tables and return the stored result."""
        model = MODELS[name]
        tables = model.tables(self)
        if model.layer == "dimension":
            tables = {table: self.stamped(df) for table, df in tables.items()}
        self.store.commit(
            replace=tables, layouts=model.layout and {name: model.layout(self)}
        )
        logger.info("Wrote %s under %s.", ", ".join(tables), self.store.root)
        return self.store.read(name)

    def build(
        self,
        select: Sequence[str] = (),
        extended: bool = False,
        run_id: str | None = None,
    ) -> DataFrame:
        """Build models layer by layer, publish them atomically and return a summary.

        ``select`` lists layers or models and defaults to all layers. Selecting a layer builds only
        its core models unless ``extended`` is set. Among the selected models, readers never see new
        surrogate keys alongside stale facts. Rerun an interrupted build with the same ``run_id`` to
        skip the models already written.
        """
        models = select_models(select, extended)
        with self.draft(run_id) as (draft, completed):
            for layer in LAYERS:
                pending = [
                    m.name
                    for m in models
                    if m.layer == layer and m.name not in completed
                ]
                run_in_parallel(draft.publish, pending)
        self._warn_of_old_keys({model.name for model in models})
        return self.summary(select, extended)

    def summary(self, select: Sequence[str] = (), extended: bool = False) -> DataFrame:
        """Return each selected model's stored row count, total amount and unmatched row count."""
        return union_by_name(map(self._summary, select_models(select, extended)))

    def tested_models(
        self, select: Sequence[str] = (), extended: bool = False
    ) -> list[str]:
        """Return the names of the models in a :meth:`build` selection that have declared tests."""
        tested = {test.table for test in self.tests}
        return [
            model.name
            for model in select_models(select, extended)
            if model.name in tested
        ]

    def test(
        self, models: Sequence[str] = (), store_failures: bool = False
    ) -> DataFrame:
        """Run the tests for ``models`` (all by default), then persist and return the results."""
        tests = [test for test in self.tests if not models or test.table in models]
        if untested := set(models) - {test.table for test in tests}:
            raise ValueError(
                f"No tests are declared for {', '.join(sorted(untested))}."
            )
        results = run_tests(
            self.spark, tests, self.table, self.store if store_failures else None
        )
        timestamped_df = results.withColumn(
            "tested_at", timestamp_ntz_literal(self.run_time)
        )
        self.store.commit(append={TEST_RESULTS: timestamped_df})
        return results

    def land(self, delivery: Delivery, feeds: Sequence[Feed] = ()) -> None:
        """Ingest a delivery for ``feeds`` (all by default), skipping files already loaded."""
        self.store.commit(append=self.load(delivery, feeds))

    def load(self, delivery: Delivery, feeds: Sequence[Feed] = ()) -> dict[str, Rows]:
        """Return the rows that :meth:`land` would append to each table, without committing."""
        feeds, target = feeds or self.clients.feeds(), col("target_table")
        delivery = delivery.narrowed(lambda files_df: self._not_given(files_df, feeds))
        document_feeds = [feed for feed in feeds if isinstance(feed, DocumentFeed)]
        loaders = [
            partial(landing.document_load, delivery.where(target == feed.table), feed)
            for feed in document_feeds
        ]
        if csv_feeds := [feed for feed in feeds if feed not in document_feeds]:
            not_document = target.isNull() | ~target.isin(
                [feed.table for feed in document_feeds]
            )
            loaders.append(
                partial(landing.csv_load, delivery.where(not_document), csv_feeds)
            )
        return dict(
            ChainMap(*run_in_parallel(lambda loader: loader(self.store), loaders))
        )

    def stamped(self, dimension_df: DataFrame) -> DataFrame:
        return dimension_df.withColumn(
            RUN_TIME_COLUMN, timestamp_ntz_literal(self.run_time)
        )

    def _warn_of_old_keys(self, built: set[str]) -> None:
        rebuilt_keys = {
            key for name, (_, key) in SURROGATE_KEY_DIMENSIONS.items() if name in built
        }
        others = [
            name for name in self.store.names() if rebuilt_keys and name not in built
        ]
        if stale := [
            name for name in others if rebuilt_keys & set(self.store.schema(name).names)
        ]:
            logger.warning(
                "Members were renumbered, but %s still hold old keys.", stale
            )

    def _landed(self, feed: Feed) -> DataFrame:
        raw_dfs = [self._given(feed)] if self._is_given(feed) else []
        if feed.table in self.store:
            raw_dfs.append(self.store.read(feed.table))
        if not raw_dfs:
            raise FileNotFoundError(
                f"The raw table {feed.table} is neither given nor landed."
            )
        return union_by_name(raw_dfs)

    def _is_given(self, feed: Feed) -> bool:
        if self.raw_folder is None:
            return False
        return HadoopPath(self.spark, table_path(self.raw_folder, feed.table)).exists()

    def _given(self, feed: Feed) -> DataFrame:
        return read_table(self.spark, self.raw_folder, feed.table, feed.schema)

    def _not_given(self, files_df: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
        raw_dfs = [
            self._given(feed).select(
                lit(feed.table).alias("target_table"), "source_file"
            )
            for feed in filter(self._is_given, feeds)
        ]
        if not raw_dfs:
            return files_df
        join_keys = raw_dfs[0].columns
        loaded_df = materialize(
            semi_join(union_by_name(raw_dfs).distinct(), files_df, join_keys)
        )
        return lookup(files_df, loaded_df, join_keys, "left_anti")

    def _summary(self, model: Model) -> DataFrame:
        total = or_zero(F.sum(model.amount)) if model.amount else lit(None)
        is_unmatched = any_of(map(col, model.unmatched))
        unmatched_count = count_if(is_unmatched) if model.unmatched else lit(None)
        return self.store.read(model.name).select(
            lit(model.name).alias("model"),
            lit(model.layer).alias("layer"),
            count("*").alias("row_count"),
            total.cast(TOTAL_TYPE).alias("amount_total"),
            unmatched_count.cast("bigint").alias("unmatched_rows"),
        )
