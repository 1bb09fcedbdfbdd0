"""Information-theoretic sanitisation (Sánchez and Batet, 2016), using only built-in Spark functions.

Masking an address is not enough if it can be inferred from a name in the same text. ``disclosure`` finds such
terms; this module generalises or redacts them along with the entities themselves.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    format_string,
    inline,
    left,
    lit,
    lower,
    monotonically_increasing_id,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
)

from kinetrace.llm.corpus import (
    read_documents,
    make_temp_column_names,
    text_or_empty,
    expand_struct,
    wrap_in_struct,
)
from kinetrace.llm.disclosure import TERM_PATTERN, Generaliser, find_risky_forms
from kinetrace.llm.personal_data import (
    ENTITY_KINDS,
    find_entities,
    may_contain_entities,
)
from kinetrace.llm.scratch import materialise_and_clean_up, materialise
from kinetrace.llm.spans import (
    find_matches,
    sort_spans,
    replace_spans,
    drop_nested_spans,
)
from kinetrace.operators.skew import salted_join

REDACTION_PLACEHOLDER = "[REDACTED]"

_SPANS_SCHEMA = "array<struct<start: int, end: int, kind: string, replacement: string>>"


def first_letters(term: Column) -> Column:
    """Generalise a term to its first three letters and an ellipsis, which requires no taxonomy."""
    return concat(left(term, lit(3)), lit("…"))


def find_sensitive_spans(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    generalise: Generaliser = first_letters,
    names_only: bool = True,
) -> DataFrame:
    """Return the rows that contain an entity, with their ``spans`` (``start``, ``end``, ``kind``, ``replacement``).

    Every entity is masked with its kind. A term is risky if it discloses more than ``max_disclosure``
    of an entity anywhere in the same text, even if neither appears in any other text. In texts containing
    both, every occurrence of the term becomes ``generalise(term)``, or is redacted if that is null or also
    risky. These spans have the kind ``term``. By default only terms capitalised like names are scored;
    disable ``names_only`` for scripts without capital letters.

    Frequencies are computed over all rows. Exact duplicate texts count once, as they add no evidence.
    """
    row_id_col, entities_col, term_spans_col = make_temp_column_names(3)
    pii_docs = _with_entities(docs.drop("spans"), entities_col).where(
        size(entities_col) > 0
    )
    pii_docs = materialise(
        pii_docs.withColumn(row_id_col, monotonically_increasing_id()), "personal-texts"
    )

    row_digests = pii_docs.select(
        col(row_id_col).alias("member"),
        unhex(sha2(text_or_empty(), 256)).alias("digest"),
    )
    distinct_texts = row_digests.groupBy("digest").agg(
        F.min("member").alias("row"), count("*").alias("count")
    )
    distinct_texts = materialise(distinct_texts, "original-texts")
    mentions = pii_docs.select(
        col(row_id_col).alias("row"),
        col(entities_col).alias("entities"),
        text_or_empty().alias("text"),
    )
    mentions = materialise(
        mentions.join(distinct_texts, "row", "left_semi"), "mentions"
    )
    risky_forms = materialise(
        find_risky_forms(docs, mentions, max_disclosure, generalise, names_only),
        "risky-terms",
    )
    replacements = materialise(
        _build_replacements(risky_forms, generalise), "term-replacements"
    )
    spans_by_digest = (
        _find_term_spans(mentions, replacements)
        .toDF("row", term_spans_col)
        .join(distinct_texts, "row")
        .select("digest", term_spans_col)
    )
    spans_by_row = salted_join(
        row_digests, spans_by_digest, ["digest"], "member", sizes=distinct_texts
    )
    annotated = pii_docs.join(
        spans_by_row.select(col("member").alias(row_id_col), term_spans_col),
        row_id_col,
        "left",
    )
    spans = _combine_spans(col(entities_col), col(term_spans_col)).cast(_SPANS_SCHEMA)
    return expand_struct(annotated, struct(spans.alias("spans"))).drop(
        row_id_col, entities_col, term_spans_col
    )


def sanitise(
    docs: DataFrame,
    max_disclosure: float = 0.9,
    generalise: Generaliser = first_letters,
    names_only: bool = True,
) -> DataFrame:
    """Add ``spans`` (see ``find_sensitive_spans``) and ``sanitised_text`` to every row.

    Existing columns with those names are overwritten. Texts without an entity, including nulls, pass through
    unchanged and are not shuffled. Duplicate rows are sanitised identically, and empty input returns no rows.
    """
    [entities_col], docs = make_temp_column_names(1), docs.drop(
        "spans", "sanitised_text"
    )
    clean_docs = (
        _with_entities(docs, entities_col)
        .where(size(entities_col) == 0)
        .drop(entities_col)
    )
    pii_docs = find_sensitive_spans(docs, max_disclosure, generalise, names_only)
    all_docs = clean_docs.withColumn("spans", array().cast(_SPANS_SCHEMA)).unionByName(
        pii_docs
    )
    return all_docs.withColumn(
        "sanitised_text", replace_spans(col("text").cast("string"), col("spans"))
    )


def sanitise_text_column(
    docs: DataFrame, derived_columns: Mapping[str, Callable[[Column], Column]]
) -> DataFrame:
    """Sanitise ``text`` without adding columns, recomputing ``derived_columns`` for rows whose text changed."""
    is_changed = size("spans") > 0
    text = col("sanitised_text")
    row = col("row").withField("text", text)
    for name, derive in derived_columns.items():
        row = row.withField(
            name, when(is_changed, derive(text)).otherwise(col("row")[name])
        )
    return sanitise(wrap_in_struct(docs)).select(inline(array(row)))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's entity counts by kind, a digest of its entity spans, and all spans to be sanitised.

    No intermediate copies of the text are retained after the job.
    """

    def filter_by_kind(kind: str) -> Column:
        return F.filter("spans", lambda span: span.kind == kind)

    def format_spans(*kinds: str) -> Column:
        spans = concat(*map(filter_by_kind, kinds))
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    docs = read_documents(spark, data_dir).select("doc_id", "text")
    pii_docs = materialise_and_clean_up(
        lambda: find_sensitive_spans(docs).drop("text"), "personal-spans"
    )
    clean_docs = (
        docs.select("doc_id")
        .exceptAll(pii_docs.select("doc_id"))
        .withColumn("spans", array().cast(_SPANS_SCHEMA))
    )
    return pii_docs.union(clean_docs).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in ENTITY_KINDS
        ),
        sha2(format_spans(*ENTITY_KINDS), 256).alias("base_sha256"),
        format_spans(*ENTITY_KINDS, "term").alias("spans"),
    )


def _with_entities(docs: DataFrame, output_col: str) -> DataFrame:
    text = text_or_empty()
    entities = when(may_contain_entities(text), find_entities(text)).otherwise(array())
    return expand_struct(docs, struct(entities.alias(output_col)))


def _build_replacements(risky_forms: DataFrame, generalise: Generaliser) -> DataFrame:
    """Return the ``replacement`` for each risky term in each ``row``."""
    terms = risky_forms.select(
        "row", col("form").alias("term"), generalise(col("form")).alias("form")
    )
    terms = terms.join(
        risky_forms.withColumn("is_risky", lit(True)), ["row", "form"], "left"
    )
    replacement = coalesce(
        when(col("is_risky").isNull(), col("form")), lit(REDACTION_PLACEHOLDER)
    )
    return terms.select("row", "term", replacement.alias("replacement"))


def _find_term_spans(mentions: DataFrame, replacements: DataFrame) -> DataFrame:
    """Collect a span for every occurrence of a risky term, grouped by row."""
    affected = mentions.join(replacements, "row", "left_semi")
    words = affected.select(
        "row", inline(find_matches(col("text"), TERM_PATTERN))
    ).withColumn("term", lower("value"))
    span = struct("start", "end", lit("term").alias("kind"), "replacement")
    return (
        words.join(replacements, ["row", "term"]).groupBy("row").agg(collect_list(span))
    )


def _combine_spans(entities: Column, term_spans: Column) -> Column:
    """Merge entity and risky-term spans in text order, dropping term spans nested inside an entity."""

    def to_masked_span(entity: Column) -> Column:
        return struct(
            entity.start, entity.end, entity.kind, format_string("[%S]", entity.kind)
        )

    spans = concat(
        transform(entities, to_masked_span).cast(_SPANS_SCHEMA),
        coalesce(term_spans, array()),
    )
    return drop_nested_spans(sort_spans(spans), lambda span: span.kind == "term")
