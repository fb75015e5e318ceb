"""Score document quality with a byte-level convolutional network."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, lit, xxhash64

from reelmart.llm.byte_network import ByteNetwork, split_into_chunks, fit
from reelmart.llm.columns import text_or_empty
from reelmart.llm.sampling import sample_documents
from reelmart.llm.tasks import with_computed_columns
from reelmart.llm.worker_memory import task_memory
from reelmart.sources.scratch import materialize, temporary_folder


@task_memory()
def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_documents: int = 8000,
    max_bytes: int = 32 << 20,
    steps: int = 800,
    seed: int = 0,
) -> ByteNetwork:
    """Train the network on the documents whose ``doc_id`` has a label of 0 or 1.

    Texts are sampled by hash without truncation, up to ``max_documents`` texts and ``max_bytes`` in
    total. Each training step may draw any chunk of any sampled text. Other label values and null
    ids are ignored, multiple labels for one id are averaged, and rows are deduplicated. With no
    training data, the network scores every text 0.5.
    """
    sampled_labels = (
        labels.select("doc_id", col(label).cast("double").alias("label"))
        .where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", lit(seed)))
        .limit(max_documents)
    )
    encoded = docs.select("doc_id", _to_utf8("text").alias("text"))
    labelled = encoded.join(broadcast(sampled_labels), "doc_id")
    with temporary_folder(docs.sparkSession) as temp_dir:
        sample = sample_documents(
            materialize(labelled, temp_dir), max_documents, max_bytes
        )
        rows = sorted(sample.toLocalIterator())
    chunked_texts = [split_into_chunks(row.text) for row in rows]
    return fit(chunked_texts, np.array([row.label for row in rows]), steps, seed)


def score(docs: DataFrame, network: ByteNetwork, text: str = "text") -> DataFrame:
    """Add ``score``, the probability of label 1, computed over the full text.

    A null text is treated as empty, and an empty text is scored as one chunk of padding. Rows are
    scored independently, including duplicates. An existing ``score`` column is overwritten, and
    empty input returns no rows.
    """

    def predict_batch(texts: pa.Array) -> list[np.ndarray]:
        return [
            network.probabilities(
                [split_into_chunks(text) for text in texts.to_pylist()]
            )
        ]

    return with_computed_columns(docs, _to_utf8(text), "score double", predict_batch)


def _to_utf8(text: str):
    return text_or_empty(text).cast("binary")
