"""Mask personally identifiable information (PII) and terms that could be used to infer it.

Masking an address is not enough if a rare name beside it occurs only with that address. Following
Sánchez and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a
term discloses the fraction PMI(entity, term) / IC(entity) of an entity's information content, with
probabilities estimated from document frequencies. Only built-in Spark expressions are used.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_max,
    arrays_zip,
    bit_xor,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    log,
    lower,
    md5,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_divide,
    unhex,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from corkboard.llm.corpus import Corpus, let
from corkboard.llm.workspace import Workspace, keep
from corkboard.operators.joins import find_hot_keys, salted_join
from corkboard.session import get_shuffle_partitions

REMOVED = "[REDACTED]"
STEM_LENGTH = 3

# Maximum number of spans (about 100 bytes each) or term keys to broadcast to avoid a shuffle.
_BROADCAST_SPANS = 500_000
# Upper bounds on the number and byte length of common terms, independent of corpus size.
_COMMON_TERMS = 500_000
_COMMON_TERM_BYTES = 48
_SPAN_FIELDS = ("kind", "start", "end", "replacement")
_TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
_TERM = f"{_TERM_CHARACTER}++"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def luhn_digit(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    digits = reverse(regexp_extract_all(value, lit("[0-9]"), 0))
    checksum = aggregate(transform(digits, luhn_digit), lit(0), lambda acc, x: acc + x)
    return size(digits).between(14, 19) & (checksum % 10 == 0)


@dataclass(frozen=True)
class EntityRecognizer:
    """Regex recognizer for one entity ``kind``.

    Matches of ``pattern`` are validated by ``valid`` and normalised by ``canonical`` for comparison.
    """

    kind: str
    pattern: str
    valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower


# Possessive quantifiers prevent backtracking, and matches start only at the beginning of a run of
# matching characters. This keeps matching time linear and stack depth constant for any run length.
IDENTIFIERS = (
    EntityRecognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityRecognizer("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    EntityRecognizer(
        "card", r"[0-9](?:[ -]?[0-9]){13,}+", _is_card_number, _extract_digits
    ),
    EntityRecognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
        _extract_digits,
    ),
)


def _build_name_recognizer(names: Sequence[str]) -> EntityRecognizer:
    escaped_names = (
        "".join(rf"\x{{{ord(character):x}}}" for character in name)
        for name in sorted(filter(None, names), key=len, reverse=True)
    )
    pattern = (
        f"(?<!{_TERM_CHARACTER})(?iu:{'|'.join(escaped_names)})(?!{_TERM_CHARACTER})"
    )
    return EntityRecognizer("name", pattern)


def _find_matches(texts: DataFrame, patterns: Sequence[str]) -> DataFrame:
    """Return one row per leftmost, non-overlapping match of each pattern.

    The ``text`` column is replaced by ``rank`` (the pattern index), ``value``, ``start`` and ``end``.
    """
    other_cols = [name for name in texts.columns if name != "text"]
    match_arrays = [
        arrays_zip(
            transform(split("text", pattern), lambda gap: length(gap)).alias("gap"),
            regexp_extract_all("text", lit(pattern), 0).alias("value"),
        )
        for pattern in patterns
    ]
    offset_window = Window.partitionBy("row", "rank").orderBy("number")
    return (
        texts.select(
            *other_cols, posexplode(array(*match_arrays)).alias("rank", "found")
        )
        .select(*other_cols, "rank", posexplode_outer("found").alias("number", "match"))
        .select(*other_cols, "rank", "number", "match.*")
        .filter(col("value").isNotNull())
        .withColumn("end", F.sum(col("gap") + length("value")).over(offset_window))
        .select(
            *other_cols,
            "rank",
            "value",
            (col("end") - length("value")).alias("start"),
            "end",
        )
    )


def _find_mentions(
    texts: DataFrame, recognizers: Sequence[EntityRecognizer]
) -> DataFrame:
    """Return valid matches with their ``kind``, normalised ``entity`` and text hash (``version``)."""
    value = col("value")
    entity = when(lit(False), None)
    for rank, recognizer in enumerate(recognizers):
        entity_key = concat(lit(f"{recognizer.kind}:"), recognizer.canonical(value))
        entity = entity.when(
            (col("rank") == rank) & recognizer.valid(value), entity_key
        )
    kind = array(*(lit(recognizer.kind) for recognizer in recognizers))[col("rank")]
    hashed_texts = texts.withColumn("version", unhex(md5("text")))
    matches = _find_matches(
        hashed_texts, [recognizer.pattern for recognizer in recognizers]
    )
    return matches.withColumns({"kind": kind, "entity": entity}).filter(
        "entity IS NOT NULL"
    )


def _generalise_term(term: Column) -> Column:
    """Generalise a term to its prefix followed by a wildcard."""
    return concat(left(term, lit(STEM_LENGTH)), lit("*"))


def _vocabulary(text: Column) -> Column:
    """Return a text's distinct lowercase terms and their distinct generalisations."""
    terms = array_distinct(regexp_extract_all(lower(text), lit(_TERM), 0))
    return let(
        terms,
        lambda terms: concat(terms, array_distinct(transform(terms, _generalise_term))),
    )


def _group_entities_into_subjects(
    workspace: Workspace, mentions: DataFrame, min_texts: int, documents: int
) -> DataFrame:
    """Map each text hash (``version``) to its subjects and their document counts (``n_subject``).

    Entities that occur in exactly the same texts have identical statistics and form one
    ``subject``. A directory listing thousands of entities is therefore paired with its terms once.
    """
    entity_texts = mentions.select("entity", "version", "row").distinct()
    entity_texts = entity_texts.groupBy("entity", "version").agg(
        count("*").alias("copies")
    )
    entity_texts = workspace.save(entity_texts, "mentioned")
    entities = entity_texts.groupBy("entity").agg(
        bit_xor(xxhash64("version")).alias("subject"),
        F.sum("copies").alias("n_subject"),
        count("*").alias("texts"),
    )
    entities = entities.filter(col("texts") >= min_texts)
    subject_texts = workspace.look_up(
        entity_texts, entities, ["entity"], at_most=documents
    )
    return subject_texts.select("version", "copies", "subject", "n_subject").distinct()


def _select_representative_texts(
    candidate_docs: DataFrame, text_hashes: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Deduplicate texts that mention a subject by ``version`` and attach their ``subjects`` list."""
    subject = struct("subject", "n_subject", "copies")
    subject_lists = subjects.groupBy("version").agg(
        collect_list(subject).alias("subjects")
    )
    first_rows = text_hashes.groupBy("version").agg(F.min("row").alias("row"))
    return candidate_docs.join(first_rows.join(subject_lists, "version"), "row")


def _filter_common_terms(term_counts: DataFrame) -> DataFrame:
    """Keep short terms above a fixed fraction of the total count, which bounds the result size."""
    total = term_counts.agg(F.sum("count")).first()[0] or 0
    is_short = octet_length("term") <= _COMMON_TERM_BYTES
    return term_counts.filter((col("count") > total // _COMMON_TERMS) & is_short)


def _disclosure_score(cooccurrence_count: Column, documents: int) -> Column:
    """Compute PMI(subject, term) / IC(subject) from document frequencies.

    The term occurs in ``count`` documents, of which ``cooccurrence_count`` mention the subject.
    """
    information_content = log(lit(float(documents)) / col("n_subject"))
    pmi = information_content + log(cooccurrence_count / col("count"))
    return try_divide(pmi, information_content)


def _find_candidate_terms(
    workspace: Workspace,
    unique_texts: DataFrame,
    term_counts: DataFrame,
    common_terms: DataFrame,
    documents: int,
    max_disclosure: float,
) -> DataFrame:
    """Return each text's (``subject``, ``term``) pairs that could exceed ``max_disclosure``.

    Disclosure is highest when a term occurs in all of the subject's documents. Pairs are pruned if
    this upper bound is within the threshold; for ``common_terms``, this happens before any shuffle.
    """
    may_disclose = _disclosure_score(col("n_subject"), documents) > max_disclosure
    term = explode(_vocabulary(col("text"))).alias("term")
    terms = unique_texts.select("version", "subjects", term).join(
        broadcast(common_terms), "term", "left"
    )
    pairs = terms.select("version", "term", "count", inline("subjects"))
    pairs = workspace.save(
        pairs.filter(isnull("count") | may_disclose).drop("count"), "pairs"
    )
    pairs_with_counts = salted_join(
        pairs, term_counts, ["term"], hot=find_hot_keys(pairs, ["term"], documents)
    )
    candidates = workspace.save(pairs_with_counts.filter(may_disclose), "candidates")
    workspace.discard(pairs)
    return candidates


def _find_disclosive_terms(
    workspace: Workspace,
    corpus: Corpus,
    candidate_docs: DataFrame,
    mentions: DataFrame,
    max_disclosure: float,
    min_texts: int,
) -> DataFrame:
    """Return the span and ``replacement`` of each term that discloses an entity in its document."""
    subjects = workspace.save(
        _group_entities_into_subjects(workspace, mentions, min_texts, corpus.count),
        "subjects",
    )
    text_hashes = workspace.save(
        mentions.select("version", "row").distinct(), "versions"
    )
    unique_texts = workspace.save(
        _select_representative_texts(candidate_docs, text_hashes, subjects), "examples"
    )
    terms = corpus.texts.select(explode(_vocabulary(col("text"))).alias("term"))
    term_counts = workspace.save(terms.groupBy("term").count(), "counts")
    common_terms = _filter_common_terms(term_counts)

    pairs = _find_candidate_terms(
        workspace, unique_texts, term_counts, common_terms, corpus.count, max_disclosure
    )
    cooccurrences = pairs.groupBy("subject", "n_subject", "term", "count").agg(
        F.sum("copies").alias("n_both"), count("*").alias("texts")
    )
    is_disclosive = _disclosure_score(col("n_both"), corpus.count) > max_disclosure
    disclosive_terms = cooccurrences.filter(
        (col("texts") >= min_texts) & is_disclosive
    ).select("subject", "term")
    disclosive_terms = workspace.look_up(
        pairs, disclosive_terms, ["subject", "term"], "left_semi", corpus.count
    )
    disclosive_terms = workspace.save(
        disclosive_terms.select("version", "term").distinct(), "risky"
    )

    disclosive_prefixes = disclosive_terms.filter(col("term").endswith("*"))
    disclosive_prefixes = disclosive_prefixes.select(
        "version", col("term").alias("broader"), lit(REMOVED).alias("gone")
    )
    # Offsets are summed per row. Repartition first: whole texts shuffle far less data than exploded words.
    texts = unique_texts.select("row", "version", "text").repartition(
        get_shuffle_partitions(workspace.spark), "row"
    )
    spans = _find_matches(texts, [_TERM]).withColumn("term", lower("value"))
    if disclosive_terms.count() <= _BROADCAST_SPANS:
        join_key = xxhash64("version", "term")
        disclosive_keys = broadcast(disclosive_terms.select(join_key.alias("key")))
        spans = spans.join(disclosive_keys, join_key == col("key"), "left_semi")
    else:
        safe_terms = common_terms.select("term").join(
            disclosive_terms.select("term").distinct(), "term", "left_anti"
        )
        spans = spans.join(broadcast(safe_terms), "term", "left_anti")
    spans = (
        spans.join(disclosive_terms, ["version", "term"], "left_semi")
        .withColumn("broader", _generalise_term(col("term")))
        .join(disclosive_prefixes, ["version", "broader"], "left")
    )
    span = struct("start", "end", coalesce("gone", "broader").alias("replacement"))
    spans = spans.groupBy("version").agg(collect_list(span).alias("places"))
    doc_spans = workspace.look_up(text_hashes, spans, ["version"], at_most=corpus.count)
    return doc_spans.select("row", inline("places"))


def _collect_edits(mentions: DataFrame, term_spans: DataFrame) -> DataFrame:
    """Collect sorted edits per ``row``, dropping term spans that overlap a masked entity.

    ``resume`` is the largest end offset of the preceding edits, where unedited text resumes.
    """
    placeholder = concat(lit("["), upper("kind"), lit("]"))
    masks = mentions.select(
        "row", "start", "end", placeholder.alias("replacement"), "rank", "kind"
    )
    spans = masks.unionByName(
        term_spans.withColumn("kind", lit("term")), allowMissingColumns=True
    )

    start = col("start")
    end = col("end")
    is_mask = col("rank").isNotNull()
    doc_window = Window.partitionBy("row")
    prev_mask_end = F.max(when(is_mask, end)).over(doc_window.orderBy(start))
    next_mask_start = F.min(when(is_mask, start)).over(doc_window.orderBy(start.desc()))
    no_overlap = (zeroifnull(prev_mask_end) <= start) & (
        coalesce(next_mask_start, end) >= end
    )
    preceding_window = doc_window.orderBy(start, "rank").rowsBetween(
        Window.unboundedPreceding, -1
    )
    edit = struct(start, "rank", "kind", end, "replacement", "resume")
    return (
        spans.withColumn("wanted", is_mask | no_overlap)
        .filter("wanted")
        .withColumn("resume", zeroifnull(F.max(end).over(preceding_window)))
        .groupBy("row")
        .agg(sort_array(collect_list(edit)).alias("edits"))
    )


def _apply_edits(text: Column, edits: Column) -> Column:
    def rewrite(characters: Column) -> Column:
        def render_segment(edit: Column) -> Column:
            gap_length = greatest(edit["start"] - edit["resume"], lit(0))
            gap_chars = F.slice(characters, edit["resume"] + 1, gap_length)
            is_visible = edit["end"] > edit["resume"]
            return concat_ws("", gap_chars, when(is_visible, edit["replacement"]))

        suffix = substr(text, array_max(edits["end"]) + 1)
        return concat_ws("", transform(edits, render_segment), suffix)

    return when(edits.isNull(), text).otherwise(let(split(text, ""), rewrite))


def sanitise(
    docs: DataFrame,
    protected: Sequence[str] = (),
    max_disclosure: float = 0.95,
    min_texts: int = 1,
) -> DataFrame:
    """Mask email and IP addresses, card and phone numbers, and the ``protected`` names.

    In documents that mention such an entity, terms with a disclosure score above ``max_disclosure``
    are generalised to a prefix, or redacted if the prefix also exceeds the threshold. This includes
    words unique to one document, such as a rare surname. To preserve these, raise ``min_texts``,
    the minimum number of distinct texts in which the term and entity must co-occur. An entity that
    occurs in every document has zero information content. Adds the following columns:

    - ``spans``: structs of ``kind``, ``start``, ``end`` and ``replacement``, sorted by start and
      then in ``IDENTIFIERS`` order. Offsets are in code points, and ``end`` is exclusive.
      Identifiers of different kinds may overlap; ``term`` spans never overlap another span.
    - ``sanitised_text``: the text with the spans replaced.

    Null and empty texts have no spans and are unchanged. Duplicate rows get the same result.
    See :mod:`corkboard.llm.corpus` for other input edge cases.
    """
    name_recognizers = [_build_name_recognizer(protected)] if any(protected) else []
    corpus = Corpus.of(docs)
    prefilter_pattern = "|".join(
        ["[0-9@]", *(recognizer.pattern for recognizer in name_recognizers)]
    )
    recognizers = [*IDENTIFIERS, *name_recognizers]
    entity_pattern = "|".join(recognizer.pattern for recognizer in recognizers)
    is_candidate = col("text").rlike(prefilter_pattern) & col("text").rlike(
        entity_pattern
    )
    with Workspace(docs.sparkSession) as workspace:
        candidate_docs = workspace.save(corpus.texts.filter(is_candidate), "suspects")
        mentions = workspace.save(
            _find_mentions(candidate_docs, recognizers), "mentions"
        )
        term_spans = _find_disclosive_terms(
            workspace, corpus, candidate_docs, mentions, max_disclosure, min_texts
        )
        edits = keep(_collect_edits(mentions, term_spans), "edits")
    if edits.agg(zeroifnull(F.sum(size("edits")))).first()[0] <= _BROADCAST_SPANS:
        edits = broadcast(edits)

    def to_span(edit: Column) -> Column:
        return struct(*(edit[name].alias(name) for name in _SPAN_FIELDS))

    return corpus.attach(
        edits,
        lambda annotations: {
            "spans": coalesce(transform(annotations["edits"], to_span), array()),
            "sanitised_text": _apply_edits(col("text"), annotations["edits"]),
        },
    )
