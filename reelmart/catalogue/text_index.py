"""A persistent positional inverted index of film titles and descriptions.

Postings are hash-partitioned and sorted by word, so a search scans only its words' partitions and
skips most of the data within them. An update appends a layer with postings for the edited films
only. Each film's entry points to its current layer, which supersedes its postings in older layers.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    bool_or,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    crc32,
    first,
    lit,
    log10,
    lower,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType

from reelmart.catalogue import mirror
from reelmart.concurrency import run_concurrently
from reelmart.functions.text import words
from reelmart.operators.joins import join_salted
from reelmart.operators.membership import filter_by_batch_keys
from reelmart.sources.extracts import extract_path, land_extract
from reelmart.sources.layers import LayerStore
from reelmart.sources.literals import literal_rows
from reelmart.sources.schemas import BOOLEAN, ID, INTEGER, TEXT, columns
from reelmart.sources.scratch import (
    materialize,
    materialize_with_metrics,
    released_steps,
)

FIELDS = ("title", "description")
# A keyword ending in this wildcard matches every word that starts with the preceding prefix.
PREFIX_WILDCARD = "*"

_ENTRIES_SCHEMA = columns(
    film_id=ID, layer=INTEGER, seq=ID, removed=BOOLEAN, title=TEXT
)
_POSTINGS_SCHEMA = columns(
    word=TEXT,
    film_id=ID,
    layer=INTEGER,
    **dict.fromkeys(FIELDS, ArrayType(INTEGER)),
    shard=INTEGER,
)


class TextIndex:
    """An inverted index stored under one directory, tokenised with ``functions.text.words``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._layers = LayerStore(spark, path)

    def exists(self) -> bool:
        """Return whether the index has been built."""
        return len(self._layers) > 0

    def build(self, films: DataFrame, shards: int = 16) -> None:
        """Build a full index of ``films``, replacing any existing contents."""
        base_versions = films.withColumns(
            {"seq": lit(None).cast(ID), "removed": lit(False)}
        )
        self._add(
            *self._indexed(base_versions, shards), shards, films.count(), folded=True
        )

    def update(self, changes: DataFrame) -> int:
        """Apply catalogue edits in one commit and return the number of film ids changed.

        The edit with the highest ``seq`` wins for each id, even across batches, so batches may
        overlap, repeat or arrive out of order. The text of unedited films is not read.
        """
        shards = self._shards()
        with released_steps(self._spark):
            latest_changes = materialize(
                mirror.latest(mirror.to_upserts_and_deletes(changes))
            )
            entries = self._entries(latest_changes)
            indexed_state = entries.selectExpr(
                "film_id", "seq AS known", "NOT removed AS was_present"
            )
            pending = latest_changes.join(indexed_state, "film_id", "left").where(
                "known IS NULL OR seq > known"
            )
            film_count_delta = count_if(~col("removed")) - count_if("was_present")
            pending, changed_count, film_count_delta = materialize_with_metrics(
                pending, count("*"), film_count_delta
            )
            if changed_count:
                self._add(
                    *self._indexed(pending, shards),
                    shards,
                    self._films() + film_count_delta,
                )
        if self._layers.is_deep():
            self.fold()
        return changed_count

    def fold(self) -> None:
        """Compact the index into a single layer, dropping superseded postings."""
        entries = self._entries()
        live_postings = self._postings().join(
            entries, ["film_id", "layer"], "left_semi"
        )
        self._add(entries, live_postings, self._shards(), self._films(), folded=True)

    def search(self, phrases: Sequence[str]) -> DataFrame:
        """Return ``phrase``, ``film_id``, ``title`` and per-field hit counts for phrase matches.

        A phrase matches where its words are consecutive within a field, and overlapping occurrences
        all count. A phrase without words matches nothing, and duplicate phrases count once.
        """
        terms = self._terms(phrases)
        term_postings = self.postings_of(phrases).join(broadcast(terms), "word")

        def get_start_positions(field: str) -> Column:
            return transform(field, lambda position: position - col("offset"))

        def count_hits(field: str) -> Column:
            starts_by_term = collect_list(get_start_positions(field))
            common_starts = aggregate(
                starts_by_term, first(get_start_positions(field)), array_intersect
            )
            return size(common_starts).cast("long").alias(f"{field}_hits")

        # Each group has at most one row per word of its phrase.
        matches = materialize(
            term_postings.groupBy("phrase", "length", "film_id", "layer")
            .agg(count("*").alias("terms"), *map(count_hits, FIELDS))
            .where("terms = length AND title_hits + description_hits > 0")
        )
        live_matches = matches.join(self._entries(matches), ["film_id", "layer"])
        return live_matches.select(
            "phrase", "film_id", "title", "title_hits", "description_hits"
        )

    def rank(
        self,
        optional: Sequence[str],
        required: Sequence[str] = (),
        excluded: Sequence[str] = (),
    ) -> DataFrame:
        """Return ``film_id``, ``title``, ``matched_terms`` and ``score`` for keyword matches.

        A film must match every required keyword, no excluded keyword, and at least one keyword
        overall. Each occurrence of a matching word adds log10(total films / films with that
        word) ** 2, as in ``search.score_relevance``. Keywords are case-insensitive and deduplicated.
        """
        keywords_by_role = {
            "optional": ["", *optional],
            "required": required,
            "excluded": excluded,
        }
        keyword_rows = [
            (keyword, role)
            for role, keywords in keywords_by_role.items()
            for keyword in keywords
        ]
        terms = (
            literal_rows(self._spark, keyword_rows, "struct<term:string,role:string>")
            .groupBy(lower("term").alias("word"))
            .agg(
                *(bool_or(col("role") == role).alias(role) for role in keywords_by_role)
            )
            .select("*", _shard_column(self._shards()))
            .collect()
        )
        term_predicates = [_matches_term(term) for term in terms]
        term_frequency = sum(map(size, FIELDS)).alias("uses")
        postings = self._postings().where(reduce(Column.__or__, term_predicates))
        term_postings = materialize(
            postings.select("shard", "word", "film_id", "layer", term_frequency)
        )
        live_postings = materialize(
            term_postings.join(self._entries(term_postings), ["film_id", "layer"])
        )

        idf_by_word = live_postings.groupBy("word").agg(
            log10(self._films() / count("*")).alias("rarity")
        )
        match_flags = [bool_or(predicate) for predicate in term_predicates]
        checks = [
            has_term for has_term, term in zip(match_flags, terms) if term.required
        ]
        checks += [
            ~has_term for has_term, term in zip(match_flags, terms) if term.excluded
        ]
        return (
            join_salted(live_postings, idf_by_word, ["word"], "film_id")
            .groupBy("film_id", "title")
            .agg(
                sum(has_term.cast("int") for has_term in match_flags).alias(
                    "matched_terms"
                ),
                F.sum(col("uses") * col("rarity") ** 2).alias("score"),
                reduce(Column.__and__, checks, lit(True)).alias("passes"),
            )
            .where("passes")
            .drop("passes")
        )

    def postings_of(self, phrases: Sequence[str]) -> DataFrame:
        """Read the postings for the phrases' words, using predicates pushed down to the scan."""
        query_terms = (
            self._terms(phrases).select("word", _shard_column(self._shards())).collect()
        )
        shards, query_words = (
            [row[name] for row in query_terms] for name in ("shard", "word")
        )
        return self._postings().where(
            col("shard").isin(shards) & col("word").isin(query_words)
        )

    def _shards(self) -> int:
        if not self.exists():
            raise FileNotFoundError(f"there is no index at {self._path}")
        return self._layers.notes["shards"]

    def _films(self) -> int:
        return self._layers.notes["films"]

    def _terms(self, phrases: Sequence[str]) -> DataFrame:
        distinct_phrases = [(phrase,) for phrase in {"", *phrases}]
        return literal_rows(
            self._spark, distinct_phrases, "struct<phrase:string>"
        ).select(
            "phrase",
            size(words("phrase")).alias("length"),
            posexplode(words("phrase")).alias("offset", "word"),
        )

    def _postings(self) -> DataFrame:
        return self._layers.read("postings", _POSTINGS_SCHEMA)

    def _entries(self, films: DataFrame | None = None) -> DataFrame:
        """Return the latest entry for each film, optionally restricted to ``films``."""
        entries = self._layers.read("entries", _ENTRIES_SCHEMA)
        filtered = (
            entries
            if films is None
            else filter_by_batch_keys(entries, films, "film_id")
        )
        latest = F.max(struct(*_ENTRIES_SCHEMA.names[1:])).alias("latest")
        return filtered.groupBy("film_id").agg(latest).select("film_id", "latest.*")

    def _indexed(self, films: DataFrame, shards: int) -> tuple[DataFrame, DataFrame]:
        """Build the entries and postings for the next layer."""
        with_layer = films.withColumn("layer", lit(len(self._layers)))
        words_by_field = posexplode(array(*map(words, FIELDS))).alias("field", "words")
        occurrences = with_layer.select("film_id", "layer", words_by_field).select(
            "film_id", "layer", "field", posexplode("words").alias("position", "word")
        )
        # Range-partition by word and film to avoid skew on common words. The aggregation reuses
        # this partitioning.
        partition_cols = ("shard", "word", "film_id")
        partitioned = occurrences.withColumn(
            "shard", _shard_column(shards)
        ).repartitionByRange(*partition_cols)
        positions = (
            sort_array(collect_list(when(col("field") == i, col("position")))).alias(
                name
            )
            for i, name in enumerate(FIELDS)
        )
        return with_layer.select(_ENTRIES_SCHEMA.names), partitioned.groupBy(
            *partition_cols, "layer"
        ).agg(*positions)

    def _add(
        self,
        entries: DataFrame,
        postings: DataFrame,
        shards: int,
        film_count: int,
        folded: bool = False,
    ) -> None:
        sorted_postings = postings.select(_POSTINGS_SCHEMA.names).orderBy(
            "shard", "word", "film_id"
        )
        postings_writer = sorted_postings.write.partitionBy("shard")
        with self._layers.add(
            {"shards": shards, "films": film_count}, folded
        ) as layer_dir:
            writes = [
                partial(land_extract, entries.orderBy("film_id"), layer_dir, "entries"),
                partial(postings_writer.parquet, extract_path(layer_dir, "postings")),
            ]
            run_concurrently(self._spark, writes)


def _shard_column(shards: int) -> Column:
    return (crc32(col("word").cast("binary")) % shards).cast("int").alias("shard")


def _matches_term(term: Row) -> Column:
    """Build the predicate that selects a keyword's postings.

    Prefix matches span all shards, forming one contiguous range in each.
    """
    if term.word.endswith(PREFIX_WILDCARD):
        return col("word").startswith(term.word.removesuffix(PREFIX_WILDCARD))
    return (
        lit(term.word != "") & (col("shard") == term.shard) & (col("word") == term.word)
    )
