"""Finding benchmark items in documents, even with other numbers, names and units put in.

Texts become templates, in which such words are typed slots. Windows of the templates are joined by
hash. A match counts if it fills the item's slots consistently: "Ann gives Bob 3 km, so Ann ..." is
found in "Eve gives Dan 7 miles, so Eve ..." but not in "Eve gives Dan 7 miles, so Dan ...".
Everything runs as built-in functions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_set,
    concat,
    explode_outer,
    expr,
    flatten,
    inline,
    inline_outer,
    lit,
    lower,
    regexp_extract_all,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tractile.llm.corpus import unique_column_name, row_key
from tractile.llm.expressions import bind, covered_positions, window_at, window_starts
from tractile.llm.word_lists import STOP_WORDS
from tractile.operators.skew import LookupTable

WINDOW_SIZE = 8
MIN_FIXED_WORDS = 3
MIN_MATCHED_TOKENS = 13

TOKEN_PATTERN = r"[0-9]++(?:[.,][0-9]++)*+|[a-zA-Z\p{L}\p{M}]++|[$€£%]"
NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Units of length, mass, volume, time and currency, excluding those that are also common words.
UNITS = """
    mm cm km meter meters metre metres kilometer kilometers kilometre kilometres inch inches feet yard yards
    mile miles mg kg gram grams kilogram kilograms ounce ounces pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ % cent cents dollar dollars euro euros percent degree degrees
""".split()

# Common sentence-initial words in questions. Like stop words, they are not treated as names when capitalized.
SENTENCE_STARTERS = """
    after all before calculate can did do does each every find given her his how its let so suppose their then
    there these what when where who why
""".split()


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(TOKEN_PATTERN), 0)


def _to_template(tokens: Column, with_names: bool = True) -> Column:
    """Map each token to its type placeholder or its lowercase form. Token types are context-independent."""

    def normalize_token(token: Column) -> Column:
        lowercased = lower(token)
        placeholder = when((token >= "0") & (token < ":"), NUMBER).when(
            lowercased.isin(UNITS), UNIT
        )
        if with_names:
            is_capitalized = ~token.between("a", "zz") & token.rlike(r"^\p{Lu}\p{Ll}")
            placeholder = placeholder.when(
                is_capitalized
                & ~lowercased.isin(*sorted(STOP_WORDS), *SENTENCE_STARTERS),
                NAME,
            )
        return placeholder.otherwise(lowercased)

    return transform(tokens, normalize_token)


def _window_hashes(template: Column, width: int) -> Column:
    return transform(
        window_starts(template, width),
        lambda start: xxhash64(*window_at(template, start, width)),
    )


def _build_windows(tokens: Column, width: int, with_names: bool = True) -> Column:
    """Return each window's ``start``, template ``hash`` and ``slots`` (structs of ``kind`` and ``value``)."""

    def build_slot(kind: Column, token: Column) -> Column:
        return when(
            kind.isin(NUMBER, NAME, UNIT),
            struct(kind.alias("kind"), lower(token).alias("value")),
        )

    def build_window_array(template: Column, slots: Column) -> Column:
        def build_window(window_hash: Column, start: Column) -> Column:
            window_slots = array_compact(array(*window_at(slots, start, width)))
            return struct(
                start.alias("start"),
                window_hash.alias("hash"),
                window_slots.alias("slots"),
            )

        return transform(_window_hashes(template, width), build_window)

    def build_from_template(template: Column) -> Column:
        return bind(
            zip_with(template, tokens, build_slot),
            partial(build_window_array, template),
        )

    return bind(_to_template(tokens, with_names), build_from_template)


def _tokenize_benchmark(benchmark: DataFrame) -> DataFrame:
    """Return deduplicated items with their ``tokens`` and an ``item`` key that distinguishes items sharing an id."""
    items = benchmark.select(
        "item_id", _tokenize(col("text")).alias("tokens")
    ).distinct()
    item_key = struct(
        "item_id", size("tokens").alias("n_tokens"), xxhash64("tokens").alias("hash")
    )
    return items.select(item_key.alias("item"), "tokens")


def _build_benchmark_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Build each item's windows with and without name slots, so that copies with different casing still match."""
    window_variants = concat(
        *(
            _build_windows(col("tokens"), width, with_names)
            for with_names in (True, False)
        )
    )
    windows = _tokenize_benchmark(benchmark).select("item", inline(window_variants))
    return windows.distinct().toDF("item", "item_start", "hash", "item_slots")


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, width: int
) -> DataFrame:
    """Join document windows to benchmark windows on the template hash.

    Documents are prefiltered by hash, so slots are only extracted for those with at least one match.
    """
    benchmark_lookup = LookupTable(_build_benchmark_windows(benchmark, width), ["hash"])
    keyed_docs = docs.select(row_key().alias("key"), "text")
    tokens = _tokenize(col("text"))
    # A non-outer explode adds a size filter, which makes Spark evaluate each array twice.
    doc_hashes = keyed_docs.select(
        "key",
        bind(_to_template(tokens), partial(_window_hashes, width=width)).alias(
            "hashes"
        ),
    )
    hash_matches = benchmark_lookup.join(
        doc_hashes.select("key", explode_outer("hashes").alias("hash")), "left_semi"
    )
    candidates = LookupTable(hash_matches.select("key").distinct(), ["key"]).join(
        keyed_docs, "left_semi"
    )
    windows = candidates.select(
        "key", inline_outer(bind(tokens, partial(_build_windows, width=width)))
    )
    # Windows that are almost all slots (e.g. lists of numbers) cause false positives, so they must match verbatim.
    return benchmark_lookup.join(windows).filter(
        f"size(slots) <= {width - MIN_FIXED_WORDS} OR slots = item_slots"
    )


def _find_alignments(windows: DataFrame) -> DataFrame:
    """Group matching windows into item-document alignments with their ``starts`` and a ``consistent`` flag.

    An alignment is consistent if each name and unit in the item has a single substitution and no two
    names share one. Numbers often repeat by coincidence, so equal numbers may map to different values.
    """
    substitutions_sql = "zip_with(item_slots, slots, (was, now) -> struct(was.kind, was.value AS was, now.value AS now))"
    alignments = windows.groupBy(
        "key", "item", expr("start - item_start AS shift")
    ).agg(
        collect_set("item_start").alias("starts"),
        expr(f"array_distinct(flatten(collect_set({substitutions_sql}))) AS slots"),
    )

    def has_unique_values(field: str, *kinds: str) -> Column:
        slots = F.filter("slots", lambda slot: slot["kind"].isin(*kinds))
        return size(array_distinct(slots[field])) == size(slots)

    return alignments.withColumn(
        "consistent",
        has_unique_values("was", NAME, UNIT) & has_unique_values("now", NAME),
    )


def _find_template_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int, min_tokens: int
) -> DataFrame:
    alignments = _find_alignments(
        _find_matching_windows(docs, benchmark, width)
    ).filter("consistent")
    changed_slots = F.filter("slots", lambda slot: slot["was"] != slot["now"])
    matches = alignments.groupBy("key", "item").agg(
        size(covered_positions(flatten(collect_set("starts")), width)).alias(
            "matched_tokens"
        ),
        size(array_distinct(flatten(collect_set(changed_slots)))).alias(
            "changed_slots"
        ),
    )
    return matches.filter(
        f"matched_tokens >= least({min_tokens}, item.n_tokens)"
    ).selectExpr(
        "key",
        "item.item_id",
        "matched_tokens",
        "matched_tokens / item.n_tokens AS coverage",
        "changed_slots",
    )


def _find_verbatim_leaks(
    docs: DataFrame, items: DataFrame, widths: list[int]
) -> DataFrame:
    """Find full copies of ``items``, matching each as a single window. ``widths`` must include every item length."""

    def lowercase_tokens(tokens: Column) -> Column:
        return transform(tokens, lambda token: lower(token))

    def hash_windows(words: Column) -> Column:
        return array_distinct(
            concat(*(_window_hashes(words, width) for width in widths))
        )

    # Hashing an array is equivalent to hashing its elements in order, so item and window hashes are comparable.
    item_lookup = LookupTable(
        items.select("item", xxhash64(lowercase_tokens(col("tokens"))).alias("hash")),
        ["hash"],
    )
    doc_hashes = docs.select(
        row_key().alias("key"),
        bind(lowercase_tokens(_tokenize(col("text"))), hash_windows).alias("hashes"),
    )
    matches = (
        item_lookup.join(
            doc_hashes.select("key", explode_outer("hashes").alias("hash"))
        )
        .select("key", "item")
        .distinct()
    )
    return matches.selectExpr(
        "key",
        "item.item_id",
        "item.n_tokens AS matched_tokens",
        "1D AS coverage",
        "0 AS changed_slots",
    )


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, width: int, min_tokens: int
) -> DataFrame:
    leaks = _find_template_leaks(docs, benchmark, width, min_tokens)
    short_items = _tokenize_benchmark(benchmark).filter(
        f"item.n_tokens BETWEEN 1 AND {width - 1}"
    )
    widths = sorted(
        row.n_tokens for row in short_items.select("item.n_tokens").distinct().collect()
    )
    return (
        leaks.unionByName(_find_verbatim_leaks(docs, short_items, widths))
        if widths
        else leaks
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and number of matching benchmark items (``n_items``).

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item contaminates a document if consistent
    matches cover the whole item or at least ``min_tokens`` of its tokens, ignoring case, punctuation and
    whitespace. ``item_id``, ``matched_tokens``, ``coverage`` and ``changed_slots`` (0 for a verbatim copy)
    describe the item with the highest coverage. Ties are broken by longest match, then smallest id.

    Items shorter than ``window`` tokens must match in full without substitutions, because such short templates
    cause false positives. Documents and items with no tokens, including null and empty texts, never match.
    Benchmark items are deduplicated. Duplicate documents and documents with a null id are evaluated normally.
    """
    sort_key = "struct(-coverage, -matched_tokens, item_id, changed_slots)"
    leak_summary = (
        _find_leaks(docs, benchmark, window, min_tokens)
        .groupBy("key")
        .agg(
            expr("count(*) AS n_items"),
            expr(
                f"min_by(struct(item_id, matched_tokens, coverage, changed_slots), {sort_key}) AS best"
            ),
        )
    )
    report = LookupTable(leak_summary, ["key"]).join(
        docs.select(row_key().alias("key")), "left"
    )
    return report.selectExpr(
        "key.doc_id", "best IS NOT NULL AS contaminated", "n_items", "best.*"
    ).fillna(0, ["n_items", "matched_tokens", "coverage", "changed_slots"])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_SIZE,
    min_tokens: int = MIN_MATCHED_TOKENS,
) -> DataFrame:
    """Drop the rows that :func:`find_contamination` flags as contaminated, preserving all columns."""
    join_key = unique_column_name(docs, "key")
    contaminated_keys = (
        _find_leaks(docs, benchmark, window, min_tokens)
        .select(col("key").alias(join_key))
        .distinct()
    )
    return (
        LookupTable(contaminated_keys, [join_key])
        .join(docs.withColumn(join_key, row_key()), "left_anti")
        .drop(join_key)
    )
