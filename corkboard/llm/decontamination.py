"""Find benchmark items in documents, also where their numbers, names or units were changed.

Items and documents are reduced to *templates*, in which those are typed placeholders. Windows of
the templates are joined by hash. A match counts if it fills the slots consistently: where the item
repeats a value, the document repeats its own. A match that is nearly all slots, such as a row of
numbers, has to agree in its values. Everything here is built-in expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    flatten,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    try_divide,
    when,
    xxhash64,
)

from corkboard.llm.corpus import Corpus, text_or_empty
from corkboard.llm.workspace import Workspace, keep

# English number words, and the units that are recognised behind a number, with or without an "s".
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion
""".split()
UNITS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre
    inch inches ft foot feet yard mile mph kph
    mg g kg gram kilogram ton tonne oz ounce lb pound
    ml l liter litre cup pint quart gallon
    ms sec second min minute h hr hour day week month year
    cent dollar euro yen usd eur gbp percent degree
""".split()

# The eight-byte keys of up to so many benchmark windows are broadcast, and only hits are shuffled.
MAX_BROADCAST_WINDOWS = 10_000_000

_CAPITALISED_WORD_PATTERN = r"\p{Lu}\p{Ll}[\p{L}\p{M}]*+"
_SYMBOL_PATTERN = r"[\p{Sc}%°]"
# A name of one or more words, a kana or Han character, a word, a number, or a unit's sign.
_TOKEN_PATTERN = "|".join(
    [
        f"{_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})*+",
        r"[\u3040-\u9fff]",
        r"[\p{L}\p{M}]++",
        r"\p{N}++(?:[.,:/]\p{N}++)*+",
        _SYMBOL_PATTERN,
    ]
)


def tokens(text: Column) -> Column:
    """A text's names, words, numbers and signs of units, without the punctuation."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def template(tokens: Column) -> Column:
    """Token by token: ``<number>``, ``<name>``, ``<unit>``, or else the word in lower case."""
    # A few passes over one string, with a tab before each token, beat a few tests of every token.
    numbers = "|".join(NUMBER_WORDS)
    units = "|".join(UNITS)
    line = concat_ws("\t", lit(""), tokens)
    line = regexp_replace(
        line, rf"\t(?:\p{{N}}[^\t]*+|(?i:{numbers})(?![^\t]))", "\t<number>"
    )
    line = lower(regexp_replace(line, r"\t\p{Lu}\p{Ll}[^\t]*+", "\t<name>"))
    line = regexp_replace(
        line, rf"<number>\t(?:{units})s?(?![^\t])", "<number>\t<unit>"
    )
    line = regexp_replace(line, rf"\t{_SYMBOL_PATTERN}", "\t<unit>")
    return F.slice(split(line, "\t"), 2, F.size(tokens))


def _is_slot(token: Column) -> Column:
    return token.startswith("<")


def _count_fixed_words(shape: Column | str) -> Column:
    return F.size(F.filter(shape, lambda token: ~_is_slot(token)))


def _serialize_values(values: Column | str) -> Column:
    return lower(array_join(values, "\t"))


def _alignment_offset() -> Column:
    return (col("place") - col("item.place")).alias("offset")


def _collect_union(arrays: Column) -> Column:
    return array_distinct(flatten(collect_list(arrays)))


def _count_matched_words() -> Column:
    """How many of an item's fixed words lie in a group of hits."""

    def place(token: Column, at: Column) -> Column:
        return when(~_is_slot(token), col("item.place") + at)

    return F.size(_collect_union(array_compact(transform("item.shape", place))))


def _build_windows(texts: DataFrame, widths: Column) -> DataFrame:
    """Every window of the given ``widths``: its ``place``, ``key``, ``shape`` and ``values``."""
    carried = [name for name in texts.columns if name != "text"]
    size = col("n_tokens")
    width = col("width")
    place = col("place")
    places = when(size >= width, sequence(lit(1), size - width + 1))
    return (
        texts.select(*carried, tokens(col("text")).alias("tokens"))
        .withColumns(
            {"template": template(col("tokens")), "n_tokens": F.size("tokens")}
        )
        .withColumn("width", explode(widths))
        .withColumn("place", explode(places))
        .select(
            *carried,
            size,
            place,
            xxhash64(F.slice("template", place, width)).alias("key"),
            F.slice("template", place, width).alias("shape"),
            F.slice("tokens", place, width).alias("values"),
        )
    )


def _verbatim_key() -> Column:
    return xxhash64("key", _serialize_values("values"))


def _build_benchmark_windows(
    benchmark: DataFrame, width: int, min_words: int
) -> DataFrame:
    """The telling windows of each item, as written and as it reads without its capitals.

    The ``match_key`` is that of the template, or that of the values if the window has no fixed
    word or the whole item has too few.
    """
    spellings = explode(array(text_or_empty(), lower(text_or_empty())))
    items = benchmark.select("item_id", spellings.alias("text")).distinct()
    variable = _count_fixed_words(template(tokens(col("text")))) >= min_words
    items = items.withColumns({"spelling": xxhash64("text"), "variable": variable})
    windows = _build_windows(items, array(least(col("n_tokens"), lit(width))))
    telling = windows.filter(F.size(split(array_join("values", " "), " ")) >= min_words)
    item = struct(*windows.columns).alias("item")
    by_template = col("variable") & (_count_fixed_words("shape") > 0)
    match_key = when(by_template, col("key")).otherwise(_verbatim_key())
    return telling.select(match_key.alias("match_key"), item)


def _match_windows(windows: DataFrame, items: DataFrame, min_words: int) -> DataFrame:
    """The documents' windows, each with every window of an ``item`` that it matches."""
    fixed = _count_fixed_words("shape")
    keys = array(when(fixed > 0, col("key")), when(fixed < min_words, _verbatim_key()))
    keyed = windows.withColumn("match_key", explode(array_compact(keys)))
    return keyed.join(items, "match_key").select("row", "place", "values", "item")


def _match_aligned_windows(
    hits: DataFrame, wordless: DataFrame, texts: DataFrame, width: int, min_words: int
) -> DataFrame:
    """The hits of the items' ``wordless`` windows, at offsets where enough fixed words match.

    Looking only there avoids pairing every row of numbers with every other.
    """
    spelling = col("item.spelling").alias("spelling")
    anchors = hits.groupBy("row", spelling, _alignment_offset()).agg(
        _count_matched_words().alias("words")
    )
    wanted = (
        anchors.filter(col("words") >= min_words)
        .join(wordless.select(spelling, "item"), "spelling")
        .select(
            "row",
            (col("item.place") + col("offset")).alias("place"),
            "item.key",
            "item",
        )
    )
    windows = _build_windows(texts.join(wanted, "row", "left_semi"), array(lit(width)))
    return windows.join(wanted, ["row", "place", "key"]).select(hits.columns)


def _build_alignments(hits: DataFrame, min_words: int) -> DataFrame:
    """Per document, item and offset between them: the ``places`` matched, and their slots' fit.

    The hits at an offset count as a ``whole`` if they hold enough fixed words between them. Those
    that tell by themselves are also judged apart, so that stray values nearby can't hide them.
    """
    item = col("item")

    def binding(token: Column, at: Column) -> Column:
        pair = concat_ws("\t", item["values"][at], col("values")[at])
        return when(_is_slot(token), lower(pair))

    quoted = _serialize_values("values") == _serialize_values(item["values"])
    telling = quoted | (_count_fixed_words(item["shape"]) >= min_words)
    readings = when(telling, lit([True, False])).otherwise(lit([True]))
    hits = hits.withColumn("whole", explode(readings))
    places = sequence(item["place"], item["place"] + F.size(item["shape"]) - 1)
    alignment = (
        "row",
        "item.item_id",
        "item.spelling",
        "item.n_tokens",
        _alignment_offset(),
        "whole",
    )
    aligned = hits.groupBy(*alignment).agg(
        F.min("place").alias("start"),
        F.max(col("place") + F.size("values")).alias("end"),
        _collect_union(places).alias("places"),
        _collect_union(array_compact(transform(item["shape"], binding))).alias(
            "bindings"
        ),
        _count_matched_words().alias("words"),
    )
    aligned = aligned.filter(~col("whole") | (col("words") >= min_words))
    expected = transform("bindings", lambda pair: substring_index(pair, "\t", 1))
    found = transform("bindings", lambda pair: substring_index(pair, "\t", -1))
    one_to_one = least(F.size(array_distinct(expected)), F.size(array_distinct(found)))
    consistency = coalesce(try_divide(one_to_one, F.size("bindings")), lit(1.0))
    return aligned.withColumns(
        {"consistency": consistency, "changed": expected != found}
    )


def _find_leaked_items(alignments: DataFrame, min_tokens: int) -> DataFrame:
    """Per ``row``, the ``leaks``: the items of which its alignments cover enough."""
    matched = col("matched_tokens")
    best = F.max(struct("item_id", matched, "reparameterised"))
    covered = F.size(array_distinct(flatten(collect_set("places"))))
    # One phrase of a document may fit an item in many places, but counts only for its own length.
    spanned = F.max("end") - F.min("start")
    # An item that repeats a pattern also fits its own quotation when shifted, which is no change.
    seen = transform("places", lambda place: place + col("offset"))
    changed = F.size(_collect_union(when(~col("changed"), seen))) < F.size(
        _collect_union(seen)
    )
    return (
        alignments.groupBy("row", "item_id", "spelling", "n_tokens")
        .agg(
            least(covered, spanned).alias("matched_tokens"),
            changed.alias("reparameterised"),
        )
        .filter((matched >= min_tokens) | (5 * matched >= 4 * col("n_tokens")))
        .groupBy("row", "item_id")
        .agg(best.alias("leak"))
        .groupBy("row")
        .agg(sort_array(collect_list("leak")).alias("leaks"))
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_words: int = 4,
    min_tokens: int = 13,
    min_consistency: float = 0.75,
    broadcast_windows: int = MAX_BROADCAST_WINDOWS,
) -> DataFrame:
    """Mark the documents that hold an item of ``benchmark``, which has ``item_id`` and ``text``.

    Templates are compared in windows of ``window`` tokens, or whole if an item is shorter. Where
    the matches at one offset hold fewer than ``min_words`` fixed words in all, they say too little,
    so their values must match as well. Matches at one offset count if their consistency is
    ``min_consistency`` or more: the number of different slot values on the side that has fewer,
    over the number of different pairings. An item has leaked if such matches cover ``min_tokens``
    of its tokens, or four fifths of them. The result adds:

    - ``leaks``, by ``item_id``, each with the ``matched_tokens`` and whether any slot was
      ``reparameterised``;
    - ``contaminated``, if there are any.

    Null and empty texts match nothing, on either side, and nor does an item of fewer than
    ``min_words`` words and numbers in all. Repeated items count once, and an item without an id is
    reported under null. :mod:`corkboard.llm.corpus` has the rules for other odd input.
    """
    if not 1 <= min_words <= window:
        raise ValueError("min_words must be between 1 and the size of a window")
    corpus = Corpus.of(docs)
    with Workspace(docs.sparkSession) as work:
        items = work.save(
            _build_benchmark_windows(benchmark, window, min_words), "items"
        )
        wordless = col("item.variable") & (_count_fixed_words("item.shape") == 0)
        count, widths, any_wordless = items.agg(
            F.count("*"), collect_set(F.size("item.shape")), bool_or(wordless)
        ).first()
        windows = _build_windows(corpus.texts, lit(sorted(widths)).cast("array<int>"))
        if count <= broadcast_windows:
            windows = windows.join(
                broadcast(items.select("item.key")), "key", "left_semi"
            )
        hits = _match_windows(windows, items, min_words)
        if any_wordless:
            hits = work.save(hits, "hits")
            more = _match_aligned_windows(
                hits, items.filter(wordless), corpus.texts, window, min_words
            )
            hits = hits.union(more)
        aligned = _build_alignments(hits.repartition("row"), min_words)
        consistent = aligned.filter(col("consistency") >= min_consistency)
        leaks = keep(_find_leaked_items(consistent, min_tokens), "leaks")
    return corpus.attach(
        leaks,
        lambda facts: {
            "contaminated": facts.isNotNull(),
            "leaks": coalesce(facts["leaks"], array()),
        },
    )
