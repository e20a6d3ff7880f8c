"""Top-k recommendation lists.

A *list table* has one row per user: (user_id, books, scores, n_compared), with books in descending score order.
Storing a list in one row makes it hundreds of times cheaper to shuffle than one row per entry.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    asc,
    col,
    desc,
    least,
    lit,
    posexplode,
    size,
)

from shelfwise.defaults import MIN_LIKED_RATING
from shelfwise.operators.grouping import top_k
from shelfwise.operators.model import FactorModel
from shelfwise.operators.numbering import number_globally
from shelfwise.operators.search import (
    INNER_PRODUCT,
    VectorIndex,
    build_index,
    search_exact,
    search_exhaustive,
    search_index,
)
from shelfwise.operators.search.index import Cells
from shelfwise.sources import store

_LIST_COLUMNS = ("user_id", "books", "scores", "n_compared")


def top_k_books(
    users: DataFrame,
    books: DataFrame,
    k: int,
    exclude: DataFrame | None = None,
    user_data: DataFrame | None = None,
) -> DataFrame:
    """Return each user's exact top ``k`` books, omitting the (user_id, book_id) pairs in ``exclude``.

    ``user_data`` has one row per ``user_id`` and is joined to the lists, which shuffles less data than a later join.
    """
    excluded = (
        None
        if exclude is None
        else exclude.select("user_id", "book_id").toDF("id", "match")
    )
    query_data = (
        None if user_data is None else user_data.withColumnRenamed("user_id", "id")
    )
    lists = search_exact(users, books, INNER_PRODUCT, k, excluded, query_data)
    return lists.toDF(*_LIST_COLUMNS, *lists.columns[len(_LIST_COLUMNS) :])


def top_k_books_brute_force(users: DataFrame, books: DataFrame, k: int) -> DataFrame:
    """Compute the same lists as ``top_k_books`` by scoring every book for every user."""
    return search_exhaustive(users, books, INNER_PRODUCT, k).toDF(*_LIST_COLUMNS)


def top_k_users(model: FactorModel, k: int) -> DataFrame:
    """Return each book's ``k`` highest-scoring users as (book_id, rank, user_id, score)."""
    lists = search_exact(model.books, model.users, INNER_PRODUCT, k)
    return explode_with_rank(lists, "id", "matches", "merits").toDF(
        "book_id", "rank", "user_id", "score"
    )


def top_k_candidates(
    candidates: DataFrame, k: int, min_score: float = MIN_LIKED_RATING
) -> DataFrame:
    """Return each user's top ``k`` candidates scoring at least ``min_score`` as (user_id, rank, book_id, score)."""
    eligible = candidates.filter(col("score") >= min_score)
    ranked = top_k(eligible, ["user_id"], [desc("score"), asc("book_id")], k)
    return ranked.select("user_id", "rank", "book_id", "score")


def truncate_lists(
    lists: DataFrame, k: int | None = None, min_score: float | None = None
) -> DataFrame:
    """Truncate each list to at most ``k`` books scoring at least ``min_score``. Rows with empty lists are kept."""
    scores = (
        col("scores")
        if min_score is None
        else F.filter("scores", lambda score: score >= min_score)
    )
    length = size(scores) if k is None else least(size(scores), lit(k))
    return lists.withColumns(
        {name: F.slice(name, 1, length) for name in ("books", "scores")}
    )


def explode_lists(lists: DataFrame) -> DataFrame:
    """Explode a list table into (user_id, rank, book_id, score) rows."""
    return explode_with_rank(lists, "user_id", "books", "scores").toDF(
        "user_id", "rank", "book_id", "score"
    )


def explode_with_rank(
    lists: DataFrame, key_col: str, entries_col: str, values_col: str
) -> DataFrame:
    """Explode two parallel array columns into (key, rank, entry, value) rows with 1-based ranks."""
    exploded = lists.select(key_col, posexplode(arrays_zip(entries_col, values_col)))
    entry = col("col")[entries_col].alias("entry")
    value = col("col")[values_col].alias("value")
    return exploded.select(key_col, (col("pos") + 1).alias("rank"), entry, value)


@dataclass(frozen=True)
class BookIndex:
    """A persistent search index over book vectors.

    Postings are partitioned by shard on disk and sorted by cell, so a search reads only the shards that it probes.
    ``id_map`` (id, dense_id) assigns consecutive ids to the books, for tools that address them by position.
    """

    vectors: VectorIndex
    id_map: DataFrame
    effort: float

    @classmethod
    def build(
        cls, books: DataFrame, effort: float, seed: int, n_cells: int | None = None
    ) -> "BookIndex":
        """Index all book vectors, with ``effort`` as the default for searches."""
        return cls(
            index_books(books, seed, n_cells),
            number_globally(books.select("id"), ["id"], "dense_id"),
            effort,
        )

    def best_books(
        self, users: DataFrame, k: int, effort: float | None = None
    ) -> DataFrame:
        """Return a list table of each user's approximate top ``k`` books, with exact scores."""
        return approximate_top_k_books(
            users, self.vectors, k, self.effort if effort is None else effort
        )

    def save(self, path: str, **provenance: object) -> "BookIndex":
        """Replace the index and id map at ``path`` in a single commit and return the reloaded index."""
        spark = self.id_map.sparkSession
        staged = store.StagedVersion(spark, path)
        staged.write_all(
            cells=self.vectors.cells.to_frame(spark).coalesce(1), id_map=self.id_map
        )
        postings = self.vectors.postings.hint(
            "rebalance", "shard"
        ).sortWithinPartitions("shard", "cell")
        staged.write(postings, "postings", partition_by=["shard"])
        staged.commit(
            {
                "effort": self.effort,
                "stretch": self.vectors.cells.stretch.tolist(),
                **provenance,
            }
        )
        return BookIndex.load(spark, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BookIndex":
        """Load the latest index saved at ``path``."""
        version = store.require_current_version(spark, path)
        cells = Cells.from_frame(
            version.table("cells"), np.array(version.settings["stretch"])
        )
        vectors = VectorIndex(INNER_PRODUCT, cells, version.table("postings"))
        return cls(vectors, version.table("id_map"), version.settings["effort"])


def index_books(books: DataFrame, seed: int, n_cells: int | None = None) -> VectorIndex:
    """Build a maximum inner product search index over book vectors."""
    return build_index(books, INNER_PRODUCT, seed, n_cells)


def approximate_top_k_books(
    users: DataFrame, index: VectorIndex, k: int, effort: float
) -> DataFrame:
    """Search a book index and return a list table. At ``effort`` 1 the result matches ``top_k_books``."""
    return search_index(users, index, k, effort).toDF(*_LIST_COLUMNS)
