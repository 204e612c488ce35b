"""Redaction of personal data and the terms that disclose it (Sánchez and Batet, 2016).

Redacting an address is of little use if the name next to it is unique in the corpus. An entity
found in a fraction *p* of the texts has an information content of -log2 *p* bits, and a term
discloses as many bits as its pointwise mutual information (PMI) with the entity. Both are computed
over the whole corpus. A term that exceeds the disclosure limits is generalised to its prefix, or
removed if the prefix exceeds them too. Counts use distinct texts, so duplicates do not affect the
result, and only include terms outside the identifiers.

Only DataFrame functions are used: no Python runs on the executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vegloom.distributed.skew import tiled_join, with_group_totals
from vegloom.distributed.staging import stage
from vegloom.llm.identifiers import IDENTIFIERS, Identifier, find_identifiers
from vegloom.llm.rows import (
    join_group_rows,
    salted_join,
    row_key,
    stage_for_join,
    text_or_empty,
)
from vegloom.llm.spans import find_all, let, replace_spans

TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"
STEM_LENGTH = 3
GENERALISED, REMOVED = "generalised", "removed"

# Tolerance in bits, so that rounding error cannot prune a term at the threshold.
_EPSILON = 1e-9
# Spark map lookups are linear scans, so each document's risky terms are hashed into buckets.
_N_BUCKETS = 256


@dataclass(frozen=True)
class DisclosureLimits:
    """Thresholds at which a term is considered to disclose an entity.

    The term must disclose at least ``max_share`` of the entity's bits, and at least ``min_bits``,
    which rules out common words. A term and an entity co-occur if a text contains both, at any
    distance. All pairs are scored by the same estimator, smoothed as if each term appeared in
    ``smoothing`` additional random texts. It cannot distinguish a name from any other word that
    occurs nowhere else.
    """

    max_share: float = 0.9
    min_bits: float = 3.0
    smoothing: float = 0.25


def sanitise(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    identifiers: Sequence[Identifier] = IDENTIFIERS,
    everywhere: bool = True,
) -> DataFrame:
    """Return ``(doc_id, spans, text)`` for every row: the detected spans and the sanitised text.

    Spans are ``(start, end, kind, replacement)``. Term spans have the kind ``generalised`` or
    ``removed``. A term that discloses an entity is redacted in the documents containing that
    entity. If those make up most of the term's texts, it is redacted in all other documents too,
    or, when ``everywhere`` is false, only in those that contain an identifier.

    Spans with the same start are ordered by identifier kind, with terms last. Null texts are
    treated as empty, and long texts are not truncated. Rows with null ids and duplicate rows are
    all returned. Other columns are ignored regardless of name, and empty input gives empty output.
    """
    texts = docs.select("doc_id", row_key(), text_or_empty().alias("text"))
    text = F.col("text")
    identifier_spans = find_identifiers(F.col("text"), identifiers)
    texts_in_scope = texts if everywhere else texts.where(F.size(identifier_spans) > 0)
    cooccurrence = _Cooccurrence(docs, limits, identifiers)
    local_terms, global_terms = cooccurrence.risky_terms()

    def filter_to_global_terms(terms: DataFrame) -> DataFrame:
        return join_group_rows(terms, global_terms, "term", "key").select("key", "term")

    global_matches = filter_to_global_terms(
        texts_in_scope.select("key", F.explode(_extract_words(text)).alias("term"))
    )
    local_matches = salted_join(
        cooccurrence.keys, local_terms, "content", ("key", "term")
    )
    risky_terms = stage(global_matches.union(local_matches.select("key", "term")))
    risky_stems = filter_to_global_terms(
        risky_terms.withColumn("term", _stem(F.col("term")))
    )
    return (
        texts.join(
            stage(_group_terms_by_document(risky_terms.union(risky_stems))),
            "key",
            "left",
        )
        .select(
            "doc_id",
            "text",
            _build_redaction_spans(text, identifier_spans, F.col("risky")).alias(
                "spans"
            ),
        )
        .select("doc_id", "spans", replace_spans(text, F.col("spans")).alias("text"))
    )


def compute_term_disclosures(
    docs: DataFrame,
    limits: DisclosureLimits = DisclosureLimits(),
    identifiers: Sequence[Identifier] = IDENTIFIERS,
) -> DataFrame:
    """Return ``(entity, term, n_term, bits, share, too_much)`` per co-occurring entity and term.

    Terms are lowercased words and their stems, such as ``mar*``. Entities are hashed so that the
    output does not itself list them.
    """
    return _Cooccurrence(docs, limits, identifiers).all_pairs()


class _Cooccurrence:
    """Entity-term co-occurrence statistics over texts deduplicated by ``content`` hash."""

    def __init__(
        self,
        docs: DataFrame,
        limits: DisclosureLimits,
        identifiers: Sequence[Identifier],
    ):
        content_hash = F.unhex(F.md5(text_or_empty())).alias("content")
        texts = docs.select(row_key(), content_hash, text_or_empty().alias("text"))
        hash_counts = stage(texts.groupBy("content").count())
        duplicate_hashes = stage_for_join(
            hash_counts.where("count > 1").select("content")
        )
        deduplicated = (
            texts.join(duplicate_hashes, "content")
            .dropDuplicates(["content"])
            .select("text")
        )
        self._texts = (
            texts.join(duplicate_hashes, "content", "left_anti")
            .select("text")
            .union(deduplicated)
        )
        self._n_texts = hash_counts.count()
        self._limits = limits
        entity_docs = _holders(texts, identifiers)
        self.keys = entity_docs.select("key", "content").distinct()
        self._holders = stage(entity_docs.drop("key").dropDuplicates(["content"]))

    def all_pairs(self) -> DataFrame:
        """Score every co-occurring entity-term pair for ``compute_term_disclosures``."""
        terms = self._terms(self._holders)
        mentions = self._mentions(merge_alike=False)
        scores = self._scores(F.col("count"), F.col("n_entity"))
        return (
            tiled_join(stage(terms), mentions, ["content"], ("term", "entity"))
            .groupBy("entity", "n_entity", "term", "n_term")
            .count()
            .withColumns(scores)
            .select("entity", "term", "n_term", *scores)
        )

    def risky_terms(self) -> tuple[DataFrame, DataFrame]:
        """Return the terms that disclose an entity, as local and global DataFrames.

        Local terms are keyed by the ``content`` hash of the text where they co-occur with the
        entity. Global terms co-occur with it in most of their texts. Whether a single co-occurrence
        is enough depends only on the frequencies of a text's entities, so that case is decided
        without generating pairs.
        """
        mentions = self._mentions(merge_alike=True)
        entity_stats = mentions.groupBy("content").agg(
            F.collect_set("n_entity").alias("counts"),
            F.expr("count_if(n_entity > 1) AS load"),
        )
        terms = stage(
            self._terms(self._holders.join(entity_stats, "content"), "counts", "load")
            .where(self._could_disclose(F.array_max("counts")))
            .withColumn(
                "at_once", F.exists("counts", lambda n: self._is_too_much(F.lit(1), n))
            )
            .drop("counts")
        )
        recurring_mentions = mentions.where("n_entity > 1")
        cooccurrences = _meetings(
            terms.where("n_term > 1 AND load > 0"), recurring_mentions
        ).where(self._could_disclose(F.col("n_entity")))
        mention_lookup = recurring_mentions.selectExpr(
            "content AS busiest", "entity", "1 AS there"
        )
        risky_pairs = stage(
            cooccurrences.groupBy("entity", "n_entity", "term", "n_term", "busiest")
            .count()
            .join(mention_lookup, ["busiest", "entity"], "left")
            .withColumn("n_both", F.expr("count + coalesce(there, 0)"))
            .where(self._is_too_much(F.col("n_both"), F.col("n_entity")))
        )
        is_majority = 2 * F.col("n_both") > F.col("n_term")
        local_terms = (
            cooccurrences.join(
                risky_pairs.where(~is_majority), ["entity", "term"], "left_semi"
            )
            .select("content", "term")
            .union(risky_pairs.where("there = 1").select("busiest", "term"))
            .union(terms.where("at_once").select("content", "term"))
        )
        global_terms = risky_pairs.where(is_majority).selectExpr(
            "term", "n_term AS n_rows"
        )
        return local_terms.distinct(), stage(global_terms.distinct())

    def _mentions(self, merge_alike: bool) -> DataFrame:
        """Return ``(content, entity, n_entity)`` for each entity in each text.

        Entities that occur in exactly the same texts give the same results, so ``merge_alike``
        deduplicates them to one representative.
        """
        mentions = self._holders.select(
            "content", F.explode("entities").alias("entity")
        )
        entities = mentions.groupBy("entity").agg(
            F.count("*").alias("n_rows"),
            F.bit_xor(F.xxhash64("content")).alias("texts"),
        )
        if merge_alike:
            entities = entities.groupBy("n_rows", "texts").agg(
                F.min("entity").alias("entity")
            )
        with_counts = join_group_rows(
            mentions, entities.drop("texts"), "entity", "content"
        )
        return stage(with_counts.withColumnRenamed("n_rows", "n_entity"))

    def _terms(self, entity_docs: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``(content, term, n_term)`` for each term in the texts with an identifier."""

        def explode_with_counts(
            df: DataFrame, terms: Column | str, n_term: int, n_rows: int
        ) -> DataFrame:
            count_cols = F.lit(n_term).alias("n_term"), F.lit(n_rows).alias("n_rows")
            return df.select(F.explode(terms).alias("term"), *count_cols)

        frequencies = (
            explode_with_counts(
                self._texts, _extract_words_and_stems(F.col("text")), 1, 0
            )
            .union(explode_with_counts(self._holders, "inner", -1, 0))
            .union(explode_with_counts(self._holders, "terms", 0, 1))
            .groupBy("term")
            .agg(F.sum("n_term").alias("n_term"), F.sum("n_rows").alias("n_rows"))
            .where("n_rows > 0")
        )
        terms = entity_docs.select(
            "content", *extra_cols, F.explode("terms").alias("term")
        )
        return join_group_rows(terms, frequencies, "term", "content").drop("n_rows")

    def _information(self, count: Column) -> Column:
        return F.log2(self._n_texts / count)

    def _scores(self, n_both: Column, n_entity: Column) -> dict[str, Column]:
        limits = self._limits
        entity_bits = self._information(n_entity)
        pseudocount = limits.smoothing * n_entity / self._n_texts
        bits = entity_bits + F.log2(
            (n_both + pseudocount) / (F.col("n_term") + limits.smoothing)
        )
        share = F.coalesce(F.try_divide(bits, entity_bits), F.lit(0.0))
        exceeds_limits = (share >= limits.max_share) & (bits >= limits.min_bits)
        return {"bits": bits, "share": share, "too_much": exceeds_limits}

    def _is_too_much(self, n_both: Column, n_entity: Column) -> Column:
        return self._scores(n_both, n_entity)["too_much"]

    def _could_disclose(self, n_entity: Column) -> Column:
        """Build a pruning filter: a term discloses at most its own information content."""
        share_bits = self._limits.max_share * self._information(n_entity)
        required_bits = F.greatest(share_bits, F.lit(self._limits.min_bits))
        return self._information(F.col("n_term")) + _EPSILON >= required_bits


def _holders(texts: DataFrame, identifiers: Sequence[Identifier]) -> DataFrame:
    """Return ``(key, content, entities, terms, inner)`` for each document with an identifier.

    ``inner`` contains the terms that occur only inside identifiers, and ``terms`` all the others.
    """
    text = F.col("text")
    identifier_spans = F.col("found")
    terms = F.col("terms")
    non_empty_spans = F.filter(
        F.array(find_identifiers(text, identifiers)), lambda spans: F.size(spans) > 0
    )
    mask_spans = F.transform(
        identifier_spans, lambda span: span.withField("replacement", F.lit(" "))
    )
    return stage(
        texts.withColumn("found", F.explode(non_empty_spans))
        .withColumn("terms", _extract_words_and_stems(text))
        .withColumn(
            "outside", _extract_words_and_stems(replace_spans(text, mask_spans))
        )
        .select(
            "key",
            "content",
            F.array_distinct(
                F.transform(
                    identifier_spans,
                    lambda span: F.xxhash64(span["kind"], span["entity"]),
                )
            ).alias("entities"),
            F.array_intersect(terms, "outside").alias("terms"),
            F.array_except(terms, "outside").alias("inner"),
        )
    )


def _meetings(terms: DataFrame, mentions: DataFrame) -> DataFrame:
    """Join each term to the entities in its texts, skipping the text with the most (``busiest``).

    A pair that co-occurs at least twice is still found, and is looked up in the skipped text
    afterwards. This avoids cross-joining the terms of a directory listing with all its addresses.
    Any remaining skew is handled by the tiled join.
    """
    aggregations = {"top": (F.max, F.struct("load", "content"))}
    remaining_terms = stage(
        with_group_totals(terms, ["term"], "content", aggregations)
        .selectExpr("content", "term", "n_term", "top.content AS busiest")
        .where("content != busiest")
    )
    return tiled_join(remaining_terms, mentions, ["content"], ("term", "entity"))


def _group_terms_by_document(terms: DataFrame) -> DataFrame:
    """Return ``(key, risky)``, where ``risky`` maps each hash bucket to the document's terms."""
    return (
        terms.groupBy("key", _term_bucket(F.col("term")).alias("bucket"))
        .agg(F.collect_set("term").alias("terms"))
        .groupBy("key")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bucket", "terms"))).alias(
                "risky"
            )
        )
    )


def _redact_word(word: Column, risky_terms: Column) -> Column:
    """Classify a risky word as removed if its stem is also risky, and otherwise as generalised."""

    def is_risky(term: Column) -> Column:
        return F.array_contains(F.try_element_at(risky_terms, _term_bucket(term)), term)

    return F.when(
        is_risky(word), F.when(is_risky(_stem(word)), REMOVED).otherwise(GENERALISED)
    )


def _term_bucket(term: Column) -> Column:
    return F.pmod(F.hash(term), F.lit(_N_BUCKETS))


def _build_redaction_spans(
    text: Column, identifier_spans: Column, risky_terms: Column
) -> Column:
    def build_ranked_span(
        match: Column, rank: Column, kind: Column, replacement: Column
    ) -> Column:
        start = match["start"].alias("start")
        end = match["end"].alias("end")
        span = F.struct(
            start, end, kind.alias("kind"), replacement.alias("replacement")
        )
        return F.struct(start, rank.alias("rank"), span.alias("span"))

    def build_placeholder(kind: Column) -> Column:
        return F.concat(F.lit("["), F.upper(kind), F.lit("]"))

    def build_identifier_span(span: Column, rank: Column) -> Column:
        return build_ranked_span(
            span, rank, span["kind"], build_placeholder(span["kind"])
        )

    def build_term_span(word: Column) -> Column:
        def build_span_if_risky(kind: Column) -> Column:
            replacement = F.when(kind == GENERALISED, _stem(word["value"])).otherwise(
                build_placeholder(kind)
            )
            return F.when(
                kind.isNotNull(),
                build_ranked_span(word, F.lit(2**31 - 1), kind, replacement),
            )

        return let(
            let(F.lower(word["value"]), lambda term: _redact_word(term, risky_terms)),
            build_span_if_risky,
        )

    term_spans = F.array_compact(
        F.transform(find_all(text, TERM_PATTERN), build_term_span)
    )
    term_spans_or_empty = F.when(risky_terms.isNotNull(), term_spans).otherwise(
        F.array()
    )
    return F.sort_array(
        F.concat(
            F.transform(identifier_spans, build_identifier_span), term_spans_or_empty
        )
    )["span"]


def _extract_words(text: Column) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0))


def _extract_words_and_stems(text: Column) -> Column:
    return let(
        _extract_words(text),
        lambda words: F.concat(words, F.array_distinct(F.transform(words, _stem))),
    )


def _stem(word: Column) -> Column:
    return F.concat(F.substring(word, 1, STEM_LENGTH), F.lit("*"))
