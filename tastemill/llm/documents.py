"""Helpers for deduplicating documents by id and processing their text in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastemill.llm.ragged import bounded_slices, offsets_from_sizes
from tastemill.plans.ranking import top_k
from tastemill.plans.scratch import materialize, materialize_summary
from tastemill.session import setting

BLOOM_FILTER_SETTINGS = "spark.sql.optimizer.runtime.bloomFilter"
BATCH_SIZE_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 5 * 2**20
CHUNK_BYTES = 2**20

Chunk = tuple[pa.Array, pa.Array]


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, preserving all columns.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    """
    return deduplicate_by_key(df, "doc_id", "text")


def deduplicate_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Return the row with the greatest ``order_by`` value for each non-null ``key``.

    In the common case of no duplicates, the check reads and shuffles only the key column.
    """
    df = df.where(F.col(key).isNotNull())
    if df.groupBy(key).count().where("count > 1").count() == 0:
        return df
    sort_key = F.struct(F.col(order_by), F.to_json(F.struct("*")))
    return (
        df.groupBy(key)
        .agg(F.max_by(F.struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def sanitize_text(text: Column | str = "text") -> Column:
    """Coerce text to valid UTF-8 and replace null with an empty string."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def document_texts(df: DataFrame) -> DataFrame:
    """Deduplicate documents and return their ``doc_id`` and sanitized ``text``."""
    deduplicated = deduplicate_documents(df.select("doc_id", "text"))
    return deduplicated.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )


def fetch_texts(
    requests: DataFrame, texts: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Join ``requests`` to ``texts`` on ``doc_id``, apply ``transform`` and materialize the result.

    Usually few documents are requested. Spark's size-bounded runtime Bloom filter prunes most of
    the rest before the shuffle. It is only built for a filtered table, hence the dummy predicate.
    """
    spark = texts.sparkSession
    flagged_requests = materialize_summary(requests.withColumn("is_asked", F.lit(1)))
    with (
        setting(
            spark, f"{BLOOM_FILTER_SETTINGS}.applicationSideScanSizeThreshold", "0"
        ),
        setting(spark, f"{BLOOM_FILTER_SETTINGS}.creationSideThreshold", "1g"),
    ):
        joined = (
            flagged_requests.where("is_asked > 0")
            .drop("is_asked")
            .join(texts, "doc_id")
        )
        return materialize(transform(joined))


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts up to ``max_bytes``. An oversized text gets its own slice."""
    return bounded_slices(
        offsets_from_sizes(pc.binary_length(texts).to_numpy()), max_bytes
    )


def map_texts(
    texts: DataFrame,
    func: Callable[[Iterator[Chunk]], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition of a two-column (key, text) DataFrame.

    ``func`` receives chunks of keys and whole texts, and yields columns matching ``schema`` with
    any number of rows. The result is materialized to avoid rescanning the text.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch[0][chunk_slice], batch[1][chunk_slice])
            for batch in batches
            for chunk_slice in text_slices(batch[1], chunk_bytes)
        )
        for columns in func(chunks):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    with setting(texts.sparkSession, BATCH_SIZE_SETTING, str(BATCH_BYTES)):
        return materialize(texts.mapInArrow(process_partition, schema))


def sample_passages(
    labelled: DataFrame, max_per_label: int, max_chars: int
) -> DataFrame:
    """Sample up to ``max_per_label`` training passages of up to ``max_chars`` for each ``label``.

    Passages are drawn from as many distinct texts as possible, at any position. Sampling is
    deterministic and depends only on the texts. Returns ``label``, ``rank`` and ``passage``.
    """
    hashed = labelled.select("label", "text", F.xxhash64("text").alias("draw"))
    ranked_hashes = top_k(
        hashed.select("label", "draw").distinct(), "label", ["draw"], max_per_label
    )
    sampled_keys = F.broadcast(materialize(ranked_hashes.drop("rank")))
    texts = hashed.join(sampled_keys, ["label", "draw"], "left_semi").distinct()

    passages = F.regexp_extract_all("text", F.lit(f"(?s).{{1,{max_chars}}}"), 0)
    shuffled = F.array_sort(
        F.transform(
            passages,
            lambda passage: F.struct(F.xxhash64(passage), passage.alias("text")),
        )
    )
    exploded = texts.select(
        "label", "draw", F.posexplode(shuffled["text"]).alias("turn", "passage")
    )
    return top_k(exploded, "label", ["turn", "draw"], max_per_label).select(
        "label", "rank", "passage"
    )
