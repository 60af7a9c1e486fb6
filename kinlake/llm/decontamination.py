"""Benchmark contamination detection, including items whose numbers, names and units have been changed.

Each text has two views: its lowercased words, and a template in which numbers, names, units and pronouns are
replaced by typed placeholders. Sliding windows (n-grams) of both views are hash-joined to those of the benchmark.
A template match counts only if its slots are filled consistently. Only built-in Spark functions are used.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    arrays_zip,
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    row_number,
    rtrim,
    sequence,
    shiftrightunsigned,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
    xxhash64,
    zip_with,
)

from kinlake.llm.documents import join_key_table, with_document_key
from kinlake.operators.joins import skew_join
from kinlake.runtime import materialize

WINDOW_WORDS = 8
MIN_OVERLAP = 10
MIN_ITEM_WORDS = 5
MIN_FIXED_WORDS = 3
BLOOM_INDEX_BITS = 21

VERBATIM, TEMPLATE = 0, 1
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"
PRONOUN = "<pronoun>"

CAPITALISED_WORD_PATTERN = r"\p{Lu}[\p{Ll}\p{M}]++(?!\p{L})"
TOKEN_PATTERN = rf"{CAPITALISED_WORD_PATTERN}(?: {CAPITALISED_WORD_PATTERN}){{1,2}}|[\p{{L}}\p{{M}}]++|[0-9]++(?:[.,][0-9]++){{0,5}}"

# English words that are replaced by placeholders in the template view.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million
""".split()
UNIT_NOUNS = """
    second minute hour day week month year millimeter centimeter meter kilometer millimetre centimetre metre
    kilometre yard mile gram kilogram ton tonne ounce pound milliliter liter millilitre litre cup pint gallon
    cent dollar euro degree
""".split()
OTHER_UNITS = "inch inches foot feet mm cm m km ft mi mg g kg oz lb lbs ml l mph kph usd eur gbp yen percent".split()
PRONOUNS = "he him his she her hers they them their theirs".split()

# English words that are capitalized at the start of a sentence and should not be treated as names.
SENTENCE_OPENERS = """
    a after all an and are as at before but by calculate can did do does each every find for from given how if
    in is it let of on so suppose that the then there these this to was we what when where which while who why
    with you
""".split()


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **match_options: int,
) -> DataFrame:
    """Return each row's id and ``contaminated`` flag, plus its top match's ``item_id``, ``match`` and ``overlap``.

    See :func:`find_leaks` for the matching rules and ``match_options``. There is one output row per input row,
    including duplicates and null ids; other columns are ignored. Null or empty text is never flagged, and an empty
    benchmark flags nothing. Clean rows have a null ``item_id`` and an overlap of 0.
    """
    keyed_docs = with_document_key(docs, id_column, text_column)
    flagged = skew_join(
        keyed_docs.select("key"),
        find_leaks(keyed_docs, benchmark, **match_options),
        "key",
        "left",
    )
    return flagged.select(
        col("key.id").alias(id_column),
        col("match").isNotNull().alias("contaminated"),
        "item_id",
        "match",
        coalesce("overlap", lit(0)).alias("overlap"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    **match_options: int,
) -> DataFrame:
    """Drop the rows that :func:`flag_contamination` would flag and return the rest unchanged, with all columns."""
    keyed_docs = with_document_key(docs, id_column, text_column)
    contaminated_keys = materialize(
        find_leaks(keyed_docs, benchmark, **match_options).select("key")
    )
    return join_key_table(
        keyed_docs.select("key", "row"), contaminated_keys, "key", "left_anti"
    ).select("row.*")


def find_leaks(
    rows: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    min_overlap: int = MIN_OVERLAP,
) -> DataFrame:
    """Return the top match for each ``key`` whose ``text`` matches a benchmark row (``item_id``, ``text``).

    A text matches when shared n-grams of ``window`` words cover ``min_overlap`` words, or the item's length if that
    is smaller. Case, punctuation and whitespace are ignored. Items with fewer than ``MIN_ITEM_WORDS`` words are too
    short to identify and are skipped. ``match`` is ``verbatim`` or ``template``. The top match has the largest
    ``overlap``; ties prefer a verbatim match, then the smallest ``item_id``.
    """
    benchmark_windows = materialize(_build_benchmark_windows(benchmark, window))
    widths = [
        row.width for row in benchmark_windows.select("width").distinct().collect()
    ] or [window]
    doc_windows = _windows(_build_views(rows), widths).select(
        "key", "view", "start", "hash"
    )
    hits = skew_join(
        _apply_bloom_filter(doc_windows, benchmark_windows), benchmark_windows, "hash"
    )
    hit = struct("view", "start", "width", "source", "constraints")
    candidates = materialize(
        hits.distinct().groupBy("key").agg(collect_list(hit).alias("hits"))
    )

    candidate_texts = join_key_table(
        rows.select("key", "text"), candidates.select("key"), "key", "left_semi"
    ).distinct()
    runs = _find_consistent_runs(_tokenize(candidate_texts).join(candidates, "key"))

    by_item = Window.partitionBy("key", "view", "source.item_id").orderBy("start")
    new_words = col("end") - greatest("start", lag("end").over(by_item))
    overlaps = (
        runs.withColumn("new_words", greatest(new_words, lit(0)))
        .groupBy("key", "view", "source.item_id")
        .agg(
            F.sum("new_words").alias("overlap"),
            F.min("source.item_words").alias("item_words"),
        )
        .filter(col("overlap") >= least("item_words", lit(min_overlap)))
    )
    top_match = F.min(
        struct((-col("overlap")).alias("rank"), "view", "item_id", "overlap")
    )
    match_type = when(col("worst.view") == VERBATIM, "verbatim").otherwise("template")
    leaks = overlaps.groupBy("key").agg(top_match.alias("worst"))
    return leaks.select(
        "key", "worst.item_id", match_type.alias("match"), "worst.overlap"
    )


def _tokenize(rows: DataFrame) -> DataFrame:
    """Split each text into ``tokens`` and their lowercased ``words``. A name of up to three words is one token."""
    tokenized = rows.select(
        "key", regexp_extract_all("text", lit(TOKEN_PATTERN), 0).alias("tokens")
    )
    return tokenized.withColumn(
        "words", transform("tokens", lambda token: lower(token))
    )


def _canonicalize_token(token: Column, word: Column) -> Column:
    units = [*UNIT_NOUNS, *(f"{noun}s" for noun in UNIT_NOUNS), *OTHER_UNITS]
    return (
        when((word < "a") | word.isin(NUMBER_WORDS), NUMBER)
        .when(
            word.isin(units + PRONOUNS),
            when(word.isin(PRONOUNS), PRONOUN).otherwise(UNIT),
        )
        .when(
            (token != word)
            & ~word.isin(SENTENCE_OPENERS)
            & token.rlike(f"^{CAPITALISED_WORD_PATTERN}"),
            NAME,
        )
        .otherwise(word)
    )


def _normalize_slot_value(word: Column) -> Column:
    """Normalize a slot value by reducing a name to its last word and a unit to its singular."""
    return rtrim(substring_index(word, " ", -1), lit("s"))


def _build_views(rows: DataFrame) -> DataFrame:
    """Return the ``symbols`` of each text, with one row per ``view`` (verbatim and template)."""
    verbatim = split(array_join("words", " "), " ")
    views = array(verbatim, zip_with("tokens", "words", _canonicalize_token))
    return _tokenize(rows).select("key", posexplode(views).alias("view", "symbols"))


def _windows(views: DataFrame, widths: Sequence[int | Column]) -> DataFrame:
    """Generate every sliding ``window`` of each width, with its zero-based ``start`` and its ``hash``.

    Whole-stage codegen fuses these steps into one loop that reads the symbols without copying them.
    """
    with_width = views.withColumn("width", explode(array(*map(lit, widths))))
    last_start = size("symbols") - col("width")
    with_start = with_width.filter(last_start >= 0).withColumn(
        "start", explode(sequence(lit(0), last_start))
    )
    window = F.slice("symbols", col("start") + 1, col("width"))
    return with_start.withColumns({"window": window, "hash": xxhash64("view", window)})


def _build_benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return the distinct benchmark windows with their slot ``constraints`` and ``source`` item.

    Windows are deduplicated across items so that common phrases do not cause join fan-out.
    """
    items = (
        with_document_key(benchmark, "item_id", "text").select("key", "text").distinct()
    )
    views = (
        _build_views(items)
        .withColumn("item_words", size("symbols"))
        .filter(col("item_words") >= MIN_ITEM_WORDS)
    )
    n_fixed_words = size(F.filter("window", lambda symbol: ~symbol.startswith("<")))
    windows = (
        _windows(views, [least("item_words", lit(window))])
        .select("key", "view", "start", "width", "hash", "item_words", "window")
        .join(_build_slot_constraints(items, window), ["key", "view", "start"], "left")
    )
    first_item = F.min(struct("key.id", "item_words"))
    source = struct(
        count("*").alias("uses"),
        first_item["id"].alias("item_id"),
        first_item["item_words"].alias("item_words"),
    )
    distinct_windows = windows.groupBy("hash", "window", "width", "constraints").agg(
        source.alias("source")
    )
    return distinct_windows.filter(n_fixed_words >= min(MIN_FIXED_WORDS, window)).drop(
        "window"
    )


def _build_slot_constraints(items: DataFrame, window: int) -> DataFrame:
    """Build the slot constraints of each template window, with positions relative to the window start.

    A slot that equals an earlier slot in the benchmark item must also equal it in the document. A name that
    differs from the previous name in the item must also differ from it in the document.
    """
    pairs = _tokenize(items).select(
        "key", posexplode(arrays_zip("tokens", "words")).alias("start", "pair")
    )
    token = col("pair.tokens")
    word = col("pair.words")
    slots = pairs.select(
        "key",
        "start",
        _canonicalize_token(token, word).alias("kind"),
        _normalize_slot_value(word).alias("value"),
    )

    by_value = Window.partitionBy("key", "kind", "value").orderBy("start")
    by_kind = Window.partitionBy("key", "kind").orderBy("start")
    is_different_name = (col("kind") == NAME) & (
        lag("value").over(by_kind) != col("value")
    )
    prev_positions = {
        True: when(col("kind").isin(NUMBER, NAME, UNIT), lag("start").over(by_value)),
        False: when(is_different_name, lag("start").over(by_kind)),
    }
    links = [
        struct("start", position.alias("earlier"), lit(equal).alias("equal"))
        for equal, position in prev_positions.items()
    ]
    slot_links = slots.withColumn("links", array(*links))
    window_frame = Window.partitionBy("key").orderBy("start").rowsBetween(0, window - 1)
    window_links = slot_links.withColumn(
        "links", flatten(collect_list("links").over(window_frame))
    )

    def to_relative_positions(link: Column) -> Column:
        slot_offset = link["start"] - col("start")
        prev_offset = link["earlier"] - col("start")
        return struct(
            slot_offset.alias("slot"),
            prev_offset.alias("earlier"),
            link["equal"].alias("equal"),
        )

    constraints = transform(
        F.filter("links", lambda link: link["earlier"].isNotNull()),
        to_relative_positions,
    )
    return window_links.select(
        "key", lit(TEMPLATE).alias("view"), "start", constraints.alias("constraints")
    )


def _apply_bloom_filter(
    doc_windows: DataFrame, benchmark_windows: DataFrame
) -> DataFrame:
    """Keep the windows whose ``hash`` passes a Bloom filter of the benchmark hashes, to reduce shuffle volume.

    The filter is a table of at most ``2 ** BLOOM_INDEX_BITS`` 64-bit blocks, regardless of benchmark size.
    """
    block_index = shiftrightunsigned("hash", 64 - BLOOM_INDEX_BITS).alias("cell")
    bits = [
        expr(f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))")
        for shift in (0, 6, 12, 18)
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = benchmark_windows.groupBy(block_index).agg(
        bit_or(mask).alias("bits")
    )
    probed = doc_windows.select("*", block_index).join(broadcast(bloom_filter), "cell")
    return probed.filter(col("bits").bitwiseAND(mask) == mask).select(
        *doc_windows.columns
    )


def _find_consistent_runs(candidates: DataFrame) -> DataFrame:
    """Merge consecutive ``hits`` into runs from ``start`` to ``end``, keeping those with no constraint violation.

    Constraints that refer to a position before the run are ignored, since that text was not copied. Each run
    takes its ``source`` from the window that occurs least often in the benchmark.
    """

    def get_slot_value(position: Column) -> Column:
        return _normalize_slot_value(get("words", position))

    def check_constraints(hit: Column) -> Column:
        start = hit["start"]
        violations = F.filter(
            hit["constraints"],
            lambda rule: (
                get_slot_value(start + rule["slot"])
                == get_slot_value(start + rule["earlier"])
            )
            != rule["equal"],
        )
        conflict_position = coalesce(start + array_max(violations["earlier"]), lit(-1))
        return hit.dropFields("constraints").withField("clash", conflict_position)

    checked_hits = candidates.select(
        "key", inline(transform("hits", check_constraints))
    )
    best_hit = F.min(struct("clash", "source", "width"))
    best_hit_per_start = checked_hits.groupBy("key", "view", "start").agg(
        best_hit.alias("best")
    )
    run_id = col("start") - row_number().over(
        Window.partitionBy("key", "view").orderBy("start")
    )
    return (
        best_hit_per_start.withColumn("run", run_id)
        .groupBy("key", "view", "run")
        .agg(
            F.max(col("start") + col("best.width")).alias("end"),
            F.min("start").alias("start"),
            F.min("best.source").alias("source"),
            F.max("best.clash").alias("clash"),
        )
        .filter(col("clash") < col("start"))
    )
