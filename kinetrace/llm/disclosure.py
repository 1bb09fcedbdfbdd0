"""Estimate how much a text's terms disclose about its entities, based on co-occurrence in the corpus.

An entity mentioned in n of N texts has information content log(N / n). A term's disclosure score is its pointwise
mutual information with the entity divided by that value, and is close to 1 if it only occurs with the entity.

Every text contains ordinary words that are unique to it, which by chance appear to disclose its address just as
a name does. Counts cannot distinguish the two cases, so a term must also be capitalised like a proper noun.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_union,
    bit_xor,
    broadcast,
    ceil,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    log,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from kinetrace.llm.corpus import text_or_empty
from kinetrace.llm.scratch import materialise
from kinetrace.llm.spans import sort_spans, let, replace_spans
from kinetrace.operators.skew import salted_join
from kinetrace.session import MAX_BROADCAST_ROWS, get_setting

Generaliser = Callable[[Column], Column]

TERM_PATTERN = r"[\p{L}\p{M}]++"

_CAPITALISED = r"^\p{Lu}\p{M}*+\p{Ll}"
_LOWER_CASE = r"^\p{Ll}"
_SENTENCE_END_PATTERN = r"[.!?](?<!Mr\.|Mrs\.|Ms\.|Dr\.|Prof\.)\s|[\r\n]"
_ENTITY_PLACEHOLDER = "\ufffc"
# Lidstone smoothing: added to a term's document counts both with and without the entity.
_PSEUDO_COUNT = 0.25
# Maximum size of the duplicate-text bitmap filter, in 64-bit words.
_FILTER_WORDS = 1 << 20
_ENTITIES_PER_TILE, _MAX_TILES = 64, 256


def find_risky_forms(
    docs: DataFrame,
    mentions: DataFrame,
    threshold: float,
    generalise: Generaliser,
    names_only: bool,
) -> DataFrame:
    """Return the (``row``, ``form``) pairs whose disclosure score exceeds ``threshold`` for any entity in that row.

    A form is a term or its generalisation. ``mentions`` must have one row per distinct ``text`` in ``docs`` that
    contains ``entities``.
    """
    terms = (
        _find_proper_nouns(mentions)
        if names_only
        else mentions.select(explode(_extract_terms()).alias("term"))
    )
    candidates = (
        terms.select(explode(array("term", generalise(col("term")))).alias("form"))
        .dropna()
        .distinct()
    )
    candidates = materialise(candidates, "candidate-terms")
    frequencies, n_texts = _count_document_frequencies(docs, candidates, generalise)

    n_tiles = least(ceil(size("entities") / _ENTITIES_PER_TILE), lit(_MAX_TILES)).alias(
        "tiles"
    )
    forms = materialise(
        _prefilter_forms(
            mentions.select("row", n_tiles, _explode_forms(generalise)), candidates
        ),
        "personal-terms",
    )
    forms = salted_join(forms, frequencies, ["form"], "row").withColumn(
        "tile", pmod(xxhash64("form"), "tiles")
    )
    # Texts such as contact directories have many terms and entities, so salt the join to spread their pairs across tasks.
    entities = _deduplicate_entities(mentions.select("row", "entities", n_tiles))
    entities = entities.withColumn("tile", explode(sequence(lit(0), col("tiles") - 1)))
    pairs = forms.join(entities, ["row", "tiles", "tile"])
    # The co-occurrence count cannot exceed either document frequency, so pruning by this bound drops no risky pairs.
    pairs = materialise(
        pairs.where(
            _disclosure_score(least("with_entity", "with_form"), n_texts) > threshold
        ),
        "candidate-pairs",
    )
    cooccurrences = materialise(
        pairs.groupBy("entity", "form", "with_entity", "with_form").count(),
        "co-occurrences",
    )
    risky_pairs = cooccurrences.where(
        _disclosure_score(col("count"), n_texts) > threshold
    ).select("entity", "form")
    return (
        salted_join(pairs, risky_pairs, ["entity", "form"], "row", sizes=cooccurrences)
        .select("row", "form")
        .distinct()
    )


def _find_proper_nouns(mentions: DataFrame) -> DataFrame:
    """Return each ``term`` that is capitalised in more texts than it is lower-cased, excluding entity spans.

    Any word is capitalised at the start of a sentence, so the first word only counts if the sentence has an entity.
    """

    def strip_ambiguous_first_word(sentence: Column) -> Column:
        without_first_word = regexp_replace(sentence, rf"^\P{{L}}*+{TERM_PATTERN}", "")
        return when(sentence.contains(_ENTITY_PLACEHOLDER), sentence).otherwise(
            without_first_word
        )

    entity_spans = transform(
        "entities",
        lambda entity: struct(
            entity.start, entity.end, lit(_ENTITY_PLACEHOLDER).alias("replacement")
        ),
    )
    masked_text = let(
        sort_spans(entity_spans), lambda spans: replace_spans(col("text"), spans)
    )
    filtered_text = array_join(
        transform(
            split(masked_text, _SENTENCE_END_PATTERN), strip_ambiguous_first_word
        ),
        " ",
    )
    words = mentions.select(
        explode(
            array_distinct(regexp_extract_all(filtered_text, lit(TERM_PATTERN), 0))
        ).alias("word")
    )
    case_vote = when(col("word").rlike(_CAPITALISED), 1).when(
        col("word").rlike(_LOWER_CASE), -1
    )
    return (
        words.groupBy(lower("word").alias("term"))
        .agg(F.sum(case_vote).alias("lead"))
        .where("lead > 0")
    )


def _extract_terms() -> Column:
    return array_distinct(regexp_extract_all(lower("text"), lit(TERM_PATTERN), 0))


def _explode_forms(generalise: Generaliser) -> Column:
    """Explode a text into one row per ``form``: its terms and their generalisations."""

    def with_generalisations(terms: Column) -> Column:
        return array_union(terms, transform(terms, lambda term: generalise(term)))

    return explode(let(_extract_terms(), with_generalisations)).alias("form")


def _prefilter_forms(forms: DataFrame, candidates: DataFrame) -> DataFrame:
    """Semi-join ``forms`` to the candidate hashes if they are small enough to broadcast. Non-candidates may remain."""
    if candidates.count() > get_setting(forms.sparkSession, MAX_BROADCAST_ROWS):
        return forms
    hashes = broadcast(candidates.select(xxhash64("form").alias("hash")))
    return forms.join(hashes, xxhash64("form") == col("hash"), "left_semi")


def _count_document_frequencies(
    docs: DataFrame, candidates: DataFrame, generalise: Generaliser
) -> tuple[DataFrame, int]:
    """Return the number of distinct texts containing each candidate ``form``, and the total number of distinct texts.

    To avoid shuffling every text, all rows are counted and one negatively weighted row per duplicate group cancels the excess.
    """
    texts = docs.select(text_or_empty().alias("text"))
    corrections = materialise(
        _find_duplicate_texts(texts).select("text", (1 - col("count")).alias("weight")),
        "copied-texts",
    )
    weighted = texts.withColumn("weight", lit(1).cast("long")).union(corrections)
    forms = _prefilter_forms(
        weighted.select("weight", _explode_forms(generalise)), candidates
    )
    return (
        forms.groupBy("form").agg(F.sum("weight").alias("with_form")),
        weighted.agg(F.sum("weight")).first()[0] or 0,
    )


def _find_duplicate_texts(texts: DataFrame) -> DataFrame:
    """Return each ``text`` that occurs more than once, with its ``count``.

    Duplicate hashes populate a bitmap filter of bounded size, and only texts that pass the filter are shuffled.
    """
    word_index = pmod(shiftright("hash", 6), lit(_FILTER_WORDS)).alias("word")
    hashed = texts.withColumn("hash", xxhash64("text"))
    duplicate_hashes = hashed.groupBy("hash").count().where("count > 1")
    bitmap = duplicate_hashes.groupBy(word_index).agg(
        expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits")
    )
    candidates = (
        hashed.select("*", word_index)
        .join(broadcast(bitmap), "word")
        .where("bit_get(bits, int(hash & 63)) = 1")
    )
    return candidates.groupBy("text").count().where("count > 1")


def _deduplicate_entities(mentions: DataFrame) -> DataFrame:
    """Return ``row``, ``tiles``, ``entity`` and ``with_entity`` (its row count) for each representative entity.

    Entities that occur in exactly the same rows have equal disclosure scores, so one is kept per 128-bit checksum
    of the row set. A contact directory's terms are then processed once rather than once per address.
    """
    entity_rows = mentions.select(
        "row", "tiles", explode(array_distinct("entities.entity")).alias("entity")
    )
    entity_rows = materialise(entity_rows, "entities")
    checksum = struct(*(bit_xor(xxhash64(lit(seed), "row")) for seed in range(2)))
    entity_stats = entity_rows.groupBy("entity").agg(
        count("*").alias("with_entity"), checksum.alias("rows")
    )
    representatives = (
        entity_stats.groupBy("with_entity", "rows")
        .agg(F.min("entity").alias("entity"))
        .drop("rows")
    )
    return salted_join(entity_rows, representatives, ["entity"], "row")


def _disclosure_score(cooccurrence_count: Column, n_texts: int) -> Column:
    """Compute the fraction of an entity's information that a form discloses. Smoothing discounts low counts."""
    entity_given_form = (cooccurrence_count + _PSEUDO_COUNT) / (
        col("with_form") + 2 * _PSEUDO_COUNT
    )
    return 1 + try_divide(
        log(entity_given_form), log(lit(n_texts) / col("with_entity"))
    )
