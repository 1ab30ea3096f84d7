"""An inverted index stored as a table with one posting per lexeme and document."""

from collections.abc import Collection
from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orbitmart.functions.text import is_one_of
from orbitmart.search.analysis import Analyzer
from orbitmart.session import run_concurrently, get_shuffle_partitions
from orbitmart.sources.warehouse import Load, Snapshot

# Maximum lexemes to push down to the scan as literals. More would read every bucket anyway.
MAX_PUSHED_LEXEMES = 5_000


def build_search_vectors(documents: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Replace the documents' ``text`` column with the search vector column ``search``."""
    return documents.withColumn("search", analyzer.vector("text")).drop("text")


def build_postings(vectors: DataFrame) -> DataFrame:
    """Explode vectors into one row per ``lexeme`` and document ``id``, with its ``positions``."""
    # With plain ``inline``, Catalyst adds a filter that would compute the vector a second time.
    entries = vectors.selectExpr("id", "inline_outer(search)")
    return entries.where("lexeme IS NOT NULL").select("lexeme", "id", "positions")


@dataclass(frozen=True)
class SearchIndex:
    """A warehouse-backed index with postings in ``table`` and document ids in ``ids_table``.

    Postings are partitioned by lexeme hash bucket and sorted by lexeme, so searches benefit from
    partition pruning and page skipping. A frequent lexeme is stored as many small rows instead of
    one long list, and a skewed bucket is written by several tasks. Analyzer settings are stored
    in the table properties so that later batches and searches are analyzed consistently.
    """

    table: str

    @property
    def ids_table(self) -> str:
        return f"{self.table}_ids"

    def build(
        self,
        load: Load,
        vectors: DataFrame,
        analyzer: Analyzer,
        buckets: int | None = None,
    ) -> None:
        """Index the ``search`` vectors produced by ``analyzer``, overwriting any existing index.

        ``buckets`` defaults to the number of shuffle partitions, so it scales with the data.
        """
        buckets = buckets or get_shuffle_partitions(vectors)
        run_concurrently(
            load.spark,
            lambda: load.replace(
                self.table, _build_bucketed_postings(vectors, buckets), "bucket"
            ),
            lambda: load.replace(self.ids_table, vectors.select("id")),
        )
        load.set_properties(
            self.table, buckets=buckets, analyzer=analyzer.to_settings()
        )

    def extend(self, load: Load, documents: DataFrame) -> None:
        """Add the documents whose ids are not yet indexed, leaving existing postings unchanged."""
        new_documents = documents.join(load.read(self.ids_table), "id", "left_anti")
        self.add(load, build_search_vectors(new_documents, self.analyzer(load)))

    def add(self, load: Load, vectors: DataFrame) -> None:
        """Add the ``search`` vectors of documents that are known to be new."""
        buckets = load.properties(self.table)["buckets"]
        run_concurrently(
            load.spark,
            lambda: load.append(self.table, _build_bucketed_postings(vectors, buckets)),
            lambda: load.append(self.ids_table, vectors.select("id")),
        )

    def analyzer(self, snapshot: Snapshot) -> Analyzer:
        return Analyzer.from_settings(snapshot.properties(self.table)["analyzer"])

    def read(self, snapshot: Snapshot) -> DataFrame:
        """Read all postings."""
        return snapshot.read(self.table).drop("bucket")

    def read_for(self, snapshot: Snapshot, terms: DataFrame) -> DataFrame:
        """Read the postings that match the ``lexeme`` column of ``terms``."""
        distinct_lexemes = terms.select("lexeme").distinct()
        lexemes = [
            lexeme for (lexeme,) in distinct_lexemes.take(MAX_PUSHED_LEXEMES + 1)
        ]
        if len(lexemes) > MAX_PUSHED_LEXEMES:
            return self.read(snapshot).join(terms, "lexeme", "left_semi")
        return self.read_lexemes(snapshot, lexemes)

    def read_lexemes(self, snapshot: Snapshot, lexemes: Collection[str]) -> DataFrame:
        """Read the postings for a small set of lexemes, pruning partitions to avoid a full scan."""
        bucket_count = snapshot.properties(self.table)["buckets"]
        bucket_ids = {crc32(lexeme.encode()) % bucket_count for lexeme in lexemes}
        predicate = F.col("bucket").isin(bucket_ids) & is_one_of("lexeme", lexemes)
        return snapshot.read(self.table).where(predicate).drop("bucket")


def _build_bucketed_postings(vectors: DataFrame, buckets: int) -> DataFrame:
    return (
        build_postings(vectors)
        .selectExpr("*", f"int(crc32(lexeme) % {buckets}) AS bucket")
        .hint("rebalance", "bucket")
        .sortWithinPartitions("bucket", "lexeme", "id")
    )
