"""Rule-based PII detection, extended by bootstrapping patterns from the contexts of the rule matches.

The seeds are the rule matches and values that look like secrets. The words around each seed yield lexical patterns,
such as ``call me at _``, and its shape yields another pattern. Patterns and identifiers form a bipartite graph and are
scored alternately: a pattern by the identifiers it matches, and an identifier by its best pattern. Non-PII numbers and
ordinary words are the negative seeds. Only built-in Spark functions are used, and the texts are scanned twice: once to
extract identifiers, and once to count how often their patterns surround ordinary words.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    forall,
    get,
    greatest,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from bronzegate.functions.columns import let, total
from bronzegate.llm.documents import text_or_empty
from bronzegate.operators.joins import skew_safe_join
from bronzegate.operators.sieves import bloom_filter_rows
from bronzegate.storage.scratch import (
    materialize,
    materialize_counting,
    write_with_metrics,
    create_small_df,
)

# The context of a match consists of the whole words within this many characters on either side.
_CONTEXT_CHARS = 64
_SIDES = ("before", "after")
_SLOT_MARKER = "_"
# Offsets, relative to the slot, of the context words used to build patterns.
_NEIGHBOUR_OFFSETS = {"far_left": -2, "left": -1, "right": 1, "far_right": 2}


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    reversed_digits = regexp_extract_all(
        reverse(_extract_digits(value)), lit("[0-9]"), 0
    )
    checksum = aggregate(
        transform(reversed_digits, luhn_term), lit(0), lambda acc, term: acc + term
    )
    return when(
        F.length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


# Maps each PII kind to its regex and the validator that a match must pass. The lookbehinds and possessive quantifiers
# don't change what matches: they prevent quadratic runtime and stack overflows on long runs of characters.
DETECTION_RULES: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
}

# Candidate identifiers: groups of digits, or a token of at least seven characters containing a digit or an at sign.
IDENTIFIER_PATTERN = (
    r"(?<![\p{L}0-9._%+@/-])(?:"
    r"(?=[0-9()\x20.-]{7})\(?[0-9]{2,}+\)?(?:[\x20.-][0-9]{2,}+)++(?![\p{L}@])"
    r"|(?=[\p{L}._%+/-]*+[0-9@])[\p{L}0-9._%+@/-]{6,}[\p{L}0-9])"
)

# The kind assigned to negative seeds. It sorts before all other kinds, so it loses every tie.
NON_PII = "(harmless)"

# Full-match regexes for weak seeds, which train patterns but are not conclusive: a checksum looks like a key. Such a
# secret is flagged only if a trusted pattern also matches it. Dates and year ranges are never flagged.
KIND_HINTS = {
    "secret": r"[0-9A-Fa-f]{32,}+|(?=[^0-9]*+[0-9])(?=[^a-z]*+[a-z])(?=[^A-Z]*+[A-Z])[0-9A-Za-z]{32,}+",
    NON_PII: r"[12][0-9]{3}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./][12][0-9]{3}|[12][0-9]{3}-[12][0-9]{3}",
}


@dataclass(frozen=True)
class BootstrapConfig:
    """Settings for pattern scoring and convergence.

    A pattern's support for a kind is the summed confidence of its distinct identifiers of that kind, minus the support
    expected by chance, estimated from how often it surrounds an ordinary word. Its confidence is that support divided
    by the number of its known identifiers, including non-PII ones, plus one for smoothing. Unknown identifiers are
    ignored, however many there are. With the defaults, six seeds of the same kind are needed for ``min_confidence``.

    With ``shapes``, an identifier with all digits replaced by 0 is also a pattern, which catches mistyped card numbers.
    Bootstrapping stops when an iteration adds no identifier and raises no confidence by more than ``tolerance``.
    Confidences never decrease and are bounded by 1, so it always converges.
    """

    min_confidence: float = 0.85
    shapes: bool = True
    tolerance: float = 1e-4

    def __post_init__(self):
        if not self.tolerance > 0:
            raise ValueError(f"the tolerance must be above 0, not {self.tolerance}")


def _find_matches(
    text: Column, kind: str | None, pattern: str, validator: Callable[[Column], Column]
) -> Column:
    """Return every regex match, with the length of the preceding gap and the context up to the adjacent matches."""

    def build_match_structs(values: Column, gaps: Column) -> Column:
        return transform(
            values,
            lambda value, index: struct(
                lit(kind).cast("string").alias("kind"),
                index.alias("number"),
                value.alias("value"),
                validator(value).alias("valid"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    def with_gaps(values: Column) -> Column:
        return let(
            when(size(values) > 0, split(text, pattern)),
            lambda gaps: build_match_structs(values, gaps),
        )

    return let(regexp_extract_all(text, lit(pattern), 0), with_gaps)


def _mentions(matches_df: DataFrame) -> DataFrame:
    """Return the valid rule matches and the candidates (null ``kind``) that overlap none of them, with offsets."""
    row_window = Window.partitionBy("row")
    length = F.length("value")
    end = F.sum(col("gap") + length).over(row_window.orderBy(col("kind"), "number"))
    rule_end, rule_start = (
        when(col("kind").isNotNull(), col(name)) for name in ("end", "start")
    )
    overlaps_rule = (
        F.max(rule_end).over(row_window.orderBy("start")) > col("start")
    ) | (F.min(rule_start).over(row_window.orderBy(desc("start"))) < col("end"))
    return (
        matches_df.select("row", inline("matches"))
        .withColumn("end", end)
        # The running sum spans all kinds in a row, so rebase each kind's offsets to the start of the text.
        .withColumn("offset", col("end") - col("gap") - length)
        .withColumn(
            "offset",
            F.max(when(col("number") == 0, col("offset"))).over(
                row_window.orderBy("kind", "number")
            ),
        )
        .withColumn("end", col("end") - col("offset"))
        .withColumn("start", col("end") - length)
        .filter("valid")
        .withColumn("covered", coalesce(overlaps_rule, lit(False)))
        .filter(col("kind").isNotNull() | ~col("covered"))
        .select("row", "kind", "value", "start", "end", "before", "after")
    )


def _background_contexts(docs: DataFrame) -> DataFrame:
    """Return the words at ``_NEIGHBOUR_OFFSETS`` for each word surrounded by ordinary words. Texts are deduplicated."""
    segments_df = (
        docs.select("text")
        .distinct()
        .select(explode(split(lower("text"), "[0-9@]+")).alias("stretch"))
    )
    words_df = segments_df.select(
        regexp_extract_all("stretch", lit(r"\p{L}+"), 0).alias("words")
    )
    context_count = greatest(size("words") - len(_NEIGHBOUR_OFFSETS), lit(0))
    shifted_words = [
        F.slice("words", 3 + offset, context_count)
        for offset in _NEIGHBOUR_OFFSETS.values()
    ]
    return words_df.select(inline(arrays_zip(*shifted_words))).toDF(*_NEIGHBOUR_OFFSETS)


def _build_context_patterns(
    far_left: Column, left: Column, right: Column, far_right: Column
) -> list[Column]:
    """Build lexical patterns from the context words. A pattern is null if any of its words is null."""
    slot, space = lit(_SLOT_MARKER), lit(" ")
    return [
        concat(left, space, slot),
        concat(far_left, space, left, space, slot),
        concat(left, space, slot, space, right),
        concat(slot, space, right, space, far_right),
    ]


def _mention_patterns() -> Column:
    """Return the lexical patterns around a mention. Words are lowercased runs of letters."""

    def extract_whole_words(side: str, partial_word_regex: str) -> Column:
        context = when(F.length(side) < _CONTEXT_CHARS, col(side)).otherwise(
            regexp_replace(side, partial_word_regex, "")
        )
        return regexp_extract_all(lower(context), lit(r"\p{L}+"), 0)

    before, after = map(extract_whole_words, _SIDES, (r"\A\p{L}+", r"\p{L}+\z"))
    left, far_left = (try_element_at(before, lit(index)) for index in (-1, -2))
    right, far_right = (get(after, index) for index in (0, 1))
    return array_compact(
        array(*_build_context_patterns(far_left, left, right, far_right))
    )


def _hinted_kind() -> Column:
    return coalesce(
        *[
            when(col("value").rlike(rf"\A(?:{regex})\z"), kind)
            for kind, regex in KIND_HINTS.items()
        ]
    )


def _decimal_confidence() -> Column:
    """Cast the confidence to decimal so that sums are order-independent and reruns select the same patterns."""
    return col("confidence").cast("decimal(12,9)")


def _background(
    docs: DataFrame, graph_df: DataFrame, min_confidence: float
) -> DataFrame:
    """Compute each pattern's background ``rate``: the fraction of all ordinary words in the corpus that it surrounds.

    Patterns with too few identifiers to reach ``min_confidence`` need no rate and are filtered out before the shuffle.
    """
    count = col("count")
    candidates_df = (
        graph_df.groupBy("pattern")
        .count()
        .filter(count / (count + 1) >= min_confidence)
        .select("pattern")
    )
    # The slot marker on its own matches every word, so its count is the total word count.
    candidates_df = candidates_df.union(
        create_small_df(docs.sparkSession, [(_SLOT_MARKER,)], "pattern string")
    )
    patterns = array(
        lit(_SLOT_MARKER), *_build_context_patterns(*map(col, _NEIGHBOUR_OFFSETS))
    )
    counts_df = (
        bloom_filter_rows(
            _background_contexts(docs).select(explode(patterns).alias("pattern")),
            candidates_df,
        )
        .groupBy("pattern")
        .count()
    )
    word_count = total(when(col("pattern") == _SLOT_MARKER, count))
    counts_df, metrics = write_with_metrics(
        counts_df,
        lambda observed_df: materialize(observed_df, "background"),
        words=word_count,
    )
    return counts_df.select("pattern", (count / max(metrics["words"], 1)).alias("rate"))


def _select_trusted_patterns(
    graph_df: DataFrame,
    known_df: DataFrame,
    background_df: DataFrame,
    min_confidence: float,
) -> DataFrame:
    support = F.sum(_decimal_confidence())
    by_kind = graph_df.join(known_df, "value").groupBy("pattern", "kind")
    by_kind = by_kind.agg(F.count("*").alias("values"), support.alias("support"))
    best_kind_df = by_kind.groupBy("pattern").agg(
        F.max(struct("support", "kind")).alias("best"),
        (F.sum("values") + 1).alias("tried"),
    )
    best_kind_df = best_kind_df.selectExpr(
        "pattern", "best.kind", "double(best.support) AS support", "tried"
    )
    candidates_df = best_kind_df.filter(
        col("support") / col("tried") >= min_confidence
    ).join(background_df, "pattern", "left")
    kind_totals_df = known_df.groupBy("kind").agg(
        support.cast("double").alias("of_kind")
    )
    confidence = (col("support") - col("of_kind") * coalesce("rate", lit(0.0))) / col(
        "tried"
    )
    scored_df = skew_safe_join(candidates_df, kind_totals_df, ["kind"]).select(
        "pattern", "kind", confidence.alias("confidence")
    )
    return scored_df.filter(
        (col("confidence") >= min_confidence) & (col("kind") != NON_PII)
    )


def _resolve_claims(labels_df: DataFrame, tolerance: float) -> tuple[DataFrame, int]:
    """Materialize the highest-confidence label for each identifier.

    Also return the number of identifiers that are new or exceed their ``former`` confidence by more than ``tolerance``.
    """
    best_df = labels_df.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best"),
        F.max("former").alias("former"),
    )
    is_changed = col("former").isNull() | (
        col("confidence") - col("former") > tolerance
    )
    known_df, changed_count = materialize_counting(
        best_df.select("value", "best.*", "former"), "identifiers", is_changed
    )
    return known_df.drop("former"), changed_count


class PiiDetector:
    """Detects PII in a DataFrame of documents.

    ``seeds`` optionally adds known identifiers as ``kind`` and ``value``. The kind may be built in, custom or
    ``NON_PII``. The rules take the leftmost non-overlapping matches of each kind and drop those that fail validation.
    An empty or null text has no spans, and rows are scanned independently, regardless of ``doc_id``. Repeated
    occurrences of an identifier don't add to a pattern's support. If two kinds tie for a pattern or an identifier, the
    one that sorts last alphabetically wins.
    """

    def __init__(
        self,
        docs: DataFrame,
        seeds: DataFrame | None = None,
        settings: BootstrapConfig = BootstrapConfig(),
    ):
        matchers = [(kind, *rule) for kind, rule in DETECTION_RULES.items()] + [
            (None, IDENTIFIER_PATTERN, lambda value: lit(True))
        ]
        matches_df = docs.select(
            "doc_id",
            monotonically_increasing_id().alias("row"),
            concat(
                *[_find_matches(text_or_empty(), *matcher) for matcher in matchers]
            ).alias("matches"),
        )
        self._found = materialize(matches_df, "matches")
        self._mentions = materialize(_mentions(self._found), "mentions")
        shape = concat(lit("="), regexp_replace("value", "[1-9]", "0"))
        patterns = (
            array_append(_mention_patterns(), shape)
            if settings.shapes
            else _mention_patterns()
        )
        edges_df = self._mentions.select("value", explode(patterns).alias("pattern"))
        self._graph = materialize(edges_df.distinct(), "graph")
        self._background = _background(docs, self._graph, settings.min_confidence)
        self._settings = settings

        self._proven = self._mentions.select("kind", "value").dropna()
        if seeds is not None:
            self._proven = self._proven.unionByName(
                seeds.select("kind", "value").dropna()
            )
        hinted_df = self._mentions.select(
            _hinted_kind().alias("kind"), "value"
        ).dropna()
        seed_labels_df = hinted_df.join(self._proven, "value", "anti").unionByName(
            self._proven
        )
        seed_labels_df = seed_labels_df.withColumns(
            {"confidence": lit(1.0), "former": lit(None).cast("double")}
        )
        self._known, changed_count = _resolve_claims(seed_labels_df, settings.tolerance)
        while changed_count:
            previous_df = self._known.withColumn("former", col("confidence"))
            labels_df = previous_df.unionByName(
                self._claims(), allowMissingColumns=True
            )
            self._known, changed_count = _resolve_claims(labels_df, settings.tolerance)

    def patterns(self) -> DataFrame:
        """Return each trusted ``pattern`` with its ``kind`` and ``confidence``. Shape patterns start with ``=``."""
        return _select_trusted_patterns(
            self._graph, self._known, self._background, self._settings.min_confidence
        )

    def _claims(self) -> DataFrame:
        return skew_safe_join(self._graph, self.patterns(), ["pattern"], "inner").drop(
            "pattern"
        )

    def identifiers(self) -> DataFrame:
        """Return each ``value`` confirmed by a rule, supplied seed or pattern, with its ``kind`` and ``confidence``."""
        confirmed_df = (
            self._claims().drop("confidence").unionByName(self._proven).distinct()
        )
        return self._known.filter(col("kind") != NON_PII).join(
            confirmed_df, ["kind", "value"], "semi"
        )

    def spans(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``spans``, sorted by start and then in ``DETECTION_RULES`` order.

        A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, a ``confidence`` and a ``learned``
        flag. An identifier learned from one document is flagged in all documents.
        """
        rule_matches_df = self._mentions.filter(col("kind").isNotNull()).withColumn(
            "confidence", lit(1.0)
        )
        learned_df = (
            self._mentions.filter(col("kind").isNull())
            .drop("kind")
            .join(self.identifiers(), "value")
        )
        flagged_df = rule_matches_df.withColumn("learned", lit(False)).unionByName(
            learned_df.withColumn("learned", lit(True))
        )
        rule_order = array_position(lit(list(DETECTION_RULES)), col("kind")).alias(
            "order"
        )
        span = struct("kind", "start", "end", "confidence", "learned").alias("span")
        spans_df = flagged_df.groupBy("row").agg(
            sort_array(collect_list(struct("start", rule_order, span)))["span"].alias(
                "spans"
            )
        )
        empty_spans = array().cast(spans_df.schema["spans"].dataType)
        return self._found.join(spans_df, "row", "left").select(
            "doc_id", coalesce("spans", empty_spans).alias("spans")
        )
