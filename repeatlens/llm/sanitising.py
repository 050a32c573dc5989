"""Redact PII and the terms that could disclose it, based on information content (Sánchez and Batet 2016).

Masking an email address achieves little if its owner's rare surname appears next to it. With probabilities estimated
over the corpus, an entity ``c`` has information content ``IC(c) = -log P(c)``, of which a term ``t`` discloses
``PMI(c; t) = log P(c, t) / (P(c) P(t))``, using document-level co-occurrence. A term that discloses too large a
fraction is replaced by a broader term if that is safe by the same measure, and removed otherwise.

All counts are partially aggregated before the shuffle, and only documents that mention an entity are shuffled.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    log,
    monotonically_increasing_id,
    struct,
    try_divide,
    xxhash64,
)

from repeatlens.functions.sql import aliased_columns
from repeatlens.llm.identifiers import Span, normalise_entity, find_identifiers
from repeatlens.llm.support.batches import slice_by_bytes, value_udf
from repeatlens.llm.support.documents import unique_column_name, text_or_empty
from repeatlens.llm.support.joins import broadcast_if_small, salted_join
from repeatlens.sources.scratch import materialize

PROTECTED = "protected"
GENERALISED = "generalised"
REMOVED = "removed"

_TERM = re.compile(r"\w+")
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int>>"
_TERMS_PER_FLUSH = 250_000


@dataclass(frozen=True)
class SanitisationPolicy:
    """Defines the protected entities and the threshold at which a term discloses one.

    Entities are all identifiers plus the lowercase words in ``protected_terms``. A term occurs in a document if it
    appears anywhere outside the entity mentions. It discloses an entity if it reveals at least ``max_disclosure`` of
    the entity's information content.

    Every pair is scored, however rare. To discount chance co-occurrences, each term's counts are smoothed with
    ``prior_documents`` pseudo-documents that mention the entity at its base rate. This affects rare terms the most.

    ``broader_terms`` maps lowercase words to more general ones. Any other word is generalised by truncation, to its
    first ``stem_length`` characters followed by an asterisk.
    """

    max_disclosure: float = 0.9
    prior_documents: float = 0.5
    stem_length: int = 3
    protected_terms: frozenset[str] = frozenset()
    broader_terms: Mapping[str, str] = field(default_factory=dict)

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of all protected entity mentions in the text."""
        words = _TERM.finditer(text) if self.protected_terms else ()
        protected_spans = [
            Span(PROTECTED, *word.span())
            for word in words
            if word[0].lower() in self.protected_terms
        ]
        return find_identifiers(text) + protected_spans

    def broader(self, term: str) -> str:
        """Return the generalisation of a term, or the term itself if it has none."""
        stem = term[: self.stem_length]
        return self.broader_terms.get(term) or (term if stem == term else f"{stem}*")

    def terms(self, text: str, mentions: Sequence[Span]) -> set[str]:
        """Return the lowercased words outside the mentions, along with their generalisations."""
        terms = {
            word.lower()
            for gap in _gaps(text, mentions)
            for word in _TERM.findall(text, *gap)
        }
        return terms.union(map(self.broader, terms))

    def contents(self, row: Mapping) -> tuple[list[str], list[str]]:
        """Return the distinct entities and terms of a document."""
        text = row["text"]
        mentions = [Span(**span) for span in row["spans"]]
        return sorted(
            {normalise_entity(text, mention) for mention in mentions}
        ), sorted(self.terms(text, mentions))

    def rewrite(self, row: Mapping) -> tuple[str, list[Span]]:
        """Redact a document's mentions and ``disclosing`` terms, returning the new text and the changed spans."""
        text = row["text"]
        mentions = [Span(**span) for span in row["spans"]]
        disclosing = set(row["disclosing"] or ())
        generalised, removed = {}, []
        for word in _words_outside_mentions(text, mentions) if disclosing else ():
            if (term := word[0].lower()) in disclosing:
                if (
                    self.broader(term) in disclosing
                    or self.broader(term) in self.protected_terms
                ):
                    removed.append(Span(REMOVED, *word.span()))
                else:
                    generalised[Span(GENERALISED, *word.span())] = self.broader(term)
        spans = [*mentions, *generalised, *removed]
        parts = []
        cursor = 0
        for span in sorted(spans, key=lambda span: (span.start, -span.end)):
            if span.end > cursor:
                parts += [
                    text[cursor : span.start],
                    generalised.get(span, f"[{span.kind.upper()}]"),
                ]
                cursor = span.end
        return "".join([*parts, text[cursor:]]), spans


def sanitise(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Sanitise the ``text`` of every row and add a ``spans`` column, replacing any existing one.

    Each mention becomes a placeholder such as ``[EMAIL]``. A term that discloses one of a document's entities is
    generalised, or becomes ``[REMOVED]``, throughout that document. ``spans`` lists the ``kind``, ``start`` and ``end``
    of each change in the original text, ordered by kind (identifiers, protected, generalised, removed), then by start.

    Documents that mention no entity are unchanged, including those with null or empty text. Texts are not truncated.
    Every row counts as a document, including duplicates. Other columns pass through, and empty input returns no rows.
    """
    row_id_col = unique_column_name(documents, "row")
    change_col = unique_column_name(documents, "change")
    annotated = _with_mentions(documents, policy)
    pii_documents = materialize(
        annotated.filter("size(spans) > 0").withColumn(
            row_id_col, monotonically_increasing_id()
        )
    )
    contents = _extract_entities_and_terms(
        pii_documents.select(col(row_id_col).alias("row"), "text", "spans"), policy
    )

    # Entities that occur in exactly the same documents are disclosed by the same terms, so keep one per document set.
    entities = _entity_document_counts(contents).dropDuplicates(
        ["with_entity", "first_row", "rows_hash"]
    )
    n_documents = documents.count()
    cooccurrences = materialize(
        _cooccurrences(documents, n_documents, contents, entities, policy)
    )
    disclosures = materialize(
        _find_disclosures(cooccurrences, n_documents, policy).select(
            "entity", "term", "together"
        )
    )
    row_disclosures = salted_join(
        cooccurrences, disclosures, ["entity", "term"], "together", "row"
    )
    terms_by_row = (
        row_disclosures.groupBy("row")
        .agg(collect_set("term"))
        .toDF(row_id_col, change_col)
    )
    rewrite_udf = value_udf(
        policy.rewrite, f"struct<text: string, spans: {_SPANS_SCHEMA}>"
    )
    redacted = pii_documents.join(terms_by_row, row_id_col, "left")
    redacted = redacted.withColumn(
        change_col,
        rewrite_udf(struct("text", "spans", col(change_col).alias("disclosing"))),
    )
    redacted = redacted.withColumns(
        {"text": col(change_col)["text"], "spans": col(change_col)["spans"]}
    ).drop(row_id_col, change_col)
    return annotated.filter("size(spans) = 0").union(redacted)


def disclosing_terms(
    documents: DataFrame, policy: SanitisationPolicy = SanitisationPolicy()
) -> DataFrame:
    """Return the ``entity`` and ``term`` pairs that :func:`sanitise` acts on, with counts and ``disclosure`` scores.

    The result contains unredacted entities, so it is as sensitive as the original texts.
    """
    texts = documents.select(
        monotonically_increasing_id().alias("row"), text_or_empty().alias("text")
    )
    contents = _extract_entities_and_terms(
        _with_mentions(texts, policy).filter("size(spans) > 0"), policy
    )
    n_documents = documents.count()
    return _find_disclosures(
        _cooccurrences(
            documents, n_documents, contents, _entity_document_counts(contents), policy
        ),
        n_documents,
        policy,
    )


def _with_mentions(documents: DataFrame, policy: SanitisationPolicy) -> DataFrame:
    # Mark the UDF nondeterministic so that a filter on its result does not re-evaluate it in another Python worker.
    return documents.withColumn(
        "spans",
        value_udf(policy.mentions, _SPANS_SCHEMA).asNondeterministic()(text_or_empty()),
    )


def _extract_entities_and_terms(
    pii_documents: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Return a materialized DataFrame with the ``entities`` and ``terms`` of each document."""
    contents_udf = value_udf(
        policy.contents, "struct<entities: array<string>, terms: array<string>>"
    )
    extracted = pii_documents.select(
        "row", contents_udf(struct("text", "spans")).alias("contents")
    )
    return materialize(extracted.select("row", "contents.*"))


def _entity_document_counts(contents: DataFrame) -> DataFrame:
    """Count the documents that mention each entity. ``first_row`` and ``rows_hash`` identify the document set."""
    entity_rows = contents.select("row", explode("entities").alias("entity"))
    aggregations = aliased_columns(
        with_entity="count(*)", first_row="min(row)", rows_hash="bit_xor(xxhash64(row))"
    )
    return entity_rows.groupBy("entity").agg(*aggregations)


def _cooccurrences(
    documents: DataFrame,
    n_documents: int,
    contents: DataFrame,
    entities: DataFrame,
    policy: SanitisationPolicy,
) -> DataFrame:
    """Return one row per document, entity and term, with the document frequencies of the entity and the term.

    A term is pruned only if it is too common to disclose the entity even if it occurred in all the entity's documents.
    """

    def may_disclose(entity_count: Column) -> Column:
        max_smoothed_count = (n_documents + policy.prior_documents) * F.pow(
            entity_count / max(1, n_documents), policy.max_disclosure
        )
        return col("with_term") <= ceil(max_smoothed_count - policy.prior_documents)

    entities = materialize(entities.select("entity", "with_entity"))
    entity_rows = contents.select("row", explode("entities").alias("entity"))
    entity_rows = salted_join(entity_rows, entities, ["entity"], "with_entity", "row")

    term_rows = contents.select("row", explode("terms").alias("term"))
    candidates = materialize(
        term_rows.groupBy("term").agg(*aliased_columns(n_rows="count(*)"))
    )
    max_entity_count = entities.agg(F.max("with_entity")).first()[0] or 0
    rare_terms = _term_document_counts(documents, candidates, policy).filter(
        may_disclose(lit(max_entity_count))
    )
    term_rows = salted_join(
        term_rows,
        materialize(rare_terms.join(candidates, "term")),
        ["term"],
        "n_rows",
        "row",
    )

    cooccurrences = entity_rows.join(term_rows, "row").filter(
        may_disclose(col("with_entity"))
    )
    return cooccurrences.select("row", "entity", "term", "with_entity", "with_term")


def _find_disclosures(
    cooccurrences: DataFrame, n_documents: int, policy: SanitisationPolicy
) -> DataFrame:
    pair_counts = cooccurrences.groupBy(
        "entity", "term", "with_entity", "with_term"
    ).agg(*aliased_columns(together="count(*)"))
    base_rate = col("with_entity") / n_documents
    prior = policy.prior_documents
    rate_given_term = (col("together") + prior * base_rate) / (col("with_term") + prior)
    scored = pair_counts.withColumn(
        "disclosure", try_divide(log(rate_given_term / base_rate), -log(base_rate))
    )
    disclosures = scored.filter(col("disclosure") >= policy.max_disclosure)
    return disclosures.select(
        "entity", "term", "together", "with_entity", "with_term", "disclosure"
    )


def _term_document_counts(
    documents: DataFrame, candidates: DataFrame, policy: SanitisationPolicy
) -> DataFrame:
    """Compute the document frequency of each candidate term over the whole corpus."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for text in (
            text
            for batch in batches
            for chunk in slice_by_bytes(batch["text"])
            for text in chunk.to_pylist()
        ):
            if len(counts) > _TERMS_PER_FLUSH:
                yield _counts_to_batch(counts)
                counts = Counter()
            counts.update(policy.terms(text, policy.mentions(text)))
        yield _counts_to_batch(counts)

    partial_counts = documents.select(text_or_empty().alias("text")).mapInArrow(
        count_terms, "term string, n long"
    )
    candidate_hashes = broadcast_if_small(
        candidates.select(xxhash64("term").alias("hash"))
    )
    candidate_counts = partial_counts.join(
        candidate_hashes, xxhash64("term") == col("hash"), "left_semi"
    )
    return candidate_counts.groupBy("term").agg(*aliased_columns(with_term="sum(n)"))


def _counts_to_batch(counts: Counter) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "term": pa.array(list(counts), pa.string()),
            "n": pa.array(counts.values(), pa.int64()),
        }
    )


def _words_outside_mentions(text: str, mentions: Sequence[Span]) -> list[re.Match]:
    return [
        word for gap in _gaps(text, mentions) for word in _TERM.finditer(text, *gap)
    ]


def _gaps(text: str, mentions: Sequence[Span]) -> Iterator[tuple[int, int]]:
    cursor = 0
    for mention in sorted(mentions, key=lambda span: span.start):
        yield cursor, mention.start
        cursor = max(cursor, mention.end)
    yield cursor, len(text)
