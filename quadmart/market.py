"""A snapshot of the marketplace as named DataFrames."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_distinct, col, explode, inline

from quadmart.model.rules import Parent, role_flag
from quadmart.model.tables import ADDED_LINKS, TABLES, TEXT
from quadmart.operators.joins import KeySample, skew_join, materialize_key_sample
from quadmart.runtime.parallel import ResultCache
from quadmart.runtime.scratch import Scratch


class Market:
    """An immutable snapshot of the marketplace's tables. ``replace`` returns a new snapshot.

    Each table is a DataFrame or a function that loads it lazily. Feeds listed in
    ``without_copies`` are known to have no duplicates, which saves jobs a shuffle.
    ``issued_ids`` holds the id high-water mark of each table that has had rows deleted.
    """

    def __init__(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        without_copies: Iterable[str] = (),
        issued_ids: Mapping[str, int | None] | None = None,
    ):
        self._tables = dict(tables)
        self._without_copies = frozenset(without_copies)
        self._last_ids: dict[str, int] = {}
        self.issued_ids = dict(issued_ids or {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        """Return the raw table, including any duplicates."""
        if name not in self._tables:
            raise KeyError(f"no table {name} among {sorted(self._tables)}")
        table = self._tables[name]
        if not isinstance(table, DataFrame):
            table = self._tables[name] = table()
        return table

    def replace(
        self, tables: Mapping[str, DataFrame], *, without_copies: bool = False
    ) -> "Market":
        """Return a new snapshot with the given tables replaced."""
        deduplicated = self._without_copies.difference(tables).union(
            tables if without_copies else ()
        )
        return Market({**self._tables, **tables}, deduplicated, self.issued_ids)

    def rows(self, name: str, *columns: str) -> DataFrame:
        """Return deduplicated rows with the primary key and ``columns`` (all columns by default).

        Duplicates are dropped after the projection, so only the selected columns are read and
        shuffled, and later filters are still pushed down to the scan.
        """
        table = TABLES[name]
        df = self[name].select(
            *dict.fromkeys([*table.key, *(columns or table.columns)])
        )
        return df.distinct() if table.feed and name not in self._without_copies else df

    def sample(self, name: str, df: DataFrame | None = None) -> KeySample:
        """Sample the key distribution of table ``name``, or of a derived ``df`` with that name.

        The sample determines how joins and sorts are partitioned and never affects results.
        """
        return KeySample(self[name] if df is None else df)

    def reusable(self, df: DataFrame) -> DataFrame:
        """Prepare ``df`` for reuse. It stays lazy here so that views reflect their base tables."""
        return df

    def last_id(self, name: str) -> int:
        """Return the highest id issued for a table. Ids of deleted rows are never reused."""
        if name not in self._last_ids:
            max_ids = self[name].agg(F.max(TABLES[name].id)).first()[
                0
            ], self.issued_ids.get(name)
            self._last_ids[name] = max((n for n in max_ids if n is not None), default=0)
        return self._last_ids[name]

    def holders(self, role: str, *columns: str) -> DataFrame:
        """Return the id (as ``<role>_id``) and ``columns`` of the accounts that have ``role``."""
        accounts = self["accounts"].filter(col(role_flag(role)))
        return accounts.select(col("user_id").alias(f"{role}_id"), *columns)

    def ids(self, parent: Parent) -> DataFrame:
        """Return the valid values for a foreign key that references ``parent``."""
        if parent.role:
            return self.holders(parent.role)
        return self.rows(parent.table, TABLES[parent.table].id)

    def subjects(self) -> DataFrame:
        """Return one row per subject listed by each university."""
        return self["universities"].select(inline("subjects"), "university_id")

    def product_links(self, *columns: str) -> DataFrame:
        """Return ``subject_ids`` and ``category_names`` arrays with the product id and ``columns``.

        Each product has one row with its source arrays, plus one row per added link.
        No link appears in more than one row.
        """
        arrays = {
            f"{column}s": array(column) for column in ("subject_id", "category_name")
        }
        source_links = self["products"].select("product_id", *arrays, *columns)
        if ADDED_LINKS.name not in self:
            return source_links
        added_links = self[ADDED_LINKS.name]
        if columns:
            added_links = skew_join(
                added_links, self.rows("products", *columns), "product_id"
            )
        return source_links.union(
            added_links.withColumns(arrays).select(*source_links.columns)
        )

    def subject_links(self, *columns: str) -> DataFrame:
        """Return distinct (product id, subject id) pairs with the product's ``columns``."""
        return self._entries("subject_ids", "subject_id", columns)

    def category_links(self, *columns: str) -> DataFrame:
        """Return distinct (product id, category ``spelling``) pairs with ``columns``."""
        return self._entries("category_names", "spelling", columns)

    def _entries(
        self, array_column: str, name: str, columns: tuple[str, ...]
    ) -> DataFrame:
        element = explode(array_distinct(array_column)).alias(name)
        links = self.product_links(*columns).select("product_id", element, *columns)
        return links.filter(col(name).isNotNull())


class CachedMarket(Market):
    """A snapshot shared by the reports in one run, with common results cached in ``scratch``."""

    def __init__(self, market: Market, scratch: Scratch):
        super().__init__(market._tables, market._without_copies, market.issued_ids)
        self._scratch = scratch
        self._samples = ResultCache()

    def sample(self, name: str, df: DataFrame | None = None) -> KeySample:
        if df is None:
            free_text_columns = [
                f.name for f in TABLES[name].fields if f.type == TEXT and not f.check
            ]
            df = self[name].drop(*free_text_columns)
        return self._samples.get(
            name, lambda: materialize_key_sample(df, self._scratch)
        )

    def reusable(self, df: DataFrame) -> DataFrame:
        return self._scratch.keep(df)
