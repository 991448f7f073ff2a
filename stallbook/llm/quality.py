"""Quality rules, applied as a cascade that short-circuits at the first rule to reject a text.

Each rule's cost and rejection rate are measured on a sample, and the rules are ordered so that
cheap ones drop most texts. The order affects run time, but never which texts are kept. Measures
are computed lazily, at most once per text, when a rule first needs them. Everything is a built-in,
row-level Spark expression, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from inspect import signature
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_size,
    col,
    concat_ws,
    flatten,
    java_method,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from stallbook.llm.corpus import bind_once, sanitize_text

SAMPLE_ROWS = 1000

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

ComputedMeasures = Mapping[str, Column]

# A function whose parameter names identify the measures it depends on.
Formula = Callable[..., Column]


def _make_char_counter(character_class: str) -> Formula:
    return lambda text: length(regexp_replace(text, f"[^{character_class}]+", ""))


def _find_duplicates(
    values: Column, is_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the `values` that match a neighbour once sorted, or null for fewer than two values."""

    def find_adjacent(arr: Column) -> Column:
        last_idx = array_size(arr) - 1
        pair_ends = F.filter(
            sequence(lit(1), last_idx), lambda i: is_equal(arr[i - 1], arr[i])
        )
        pairs = transform(pair_ends, lambda i: array(arr[i - 1], arr[i]))
        return when(last_idx > 0, flatten(pairs))

    return bind_once(sort_array(values), find_adjacent)


def _count_repeated_trigram_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs at least twice.

    Sorting hashes is cheap and leaves few candidates, which are then compared exactly.
    """

    def get_trigram(pos: Column) -> list[Column]:
        return [words[pos], words[pos + 1], words[pos + 2]]

    def pack_hash_and_position(pos: Column) -> Column:
        return shiftleft(xxhash64(*get_trigram(pos)), 32).bitwiseOR(pos)

    def resolve_trigram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(pos)).alias("phrase"), pos.alias("at")
        )

    n_words = array_size(words)
    hashed = transform(
        when(n_words > 3, sequence(lit(0), n_words - 3)), pack_hash_and_position
    )
    candidates = array_distinct(
        _find_duplicates(hashed, lambda a, b: shiftright(a.bitwiseXOR(b), 32) == 0)
    )
    repeated = _find_duplicates(
        transform(candidates, resolve_trigram), lambda a, b: a.phrase == b.phrase
    )
    covered = flatten(
        transform(repeated, lambda match: sequence(match.at, match.at + 2))
    )
    return zeroifnull(array_size(array_distinct(covered)))


# The measures available for a `text`. Words are delimited by ASCII whitespace, characters are code
# points, and only lines containing a word are counted.
MEASURES: dict[str, Formula] = {
    "text": lambda: sanitize_text(),
    "words": lambda text: regexp_extract_all(text, lit(WORD_PATTERN), 0),
    "lines": lambda text: F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    ),
    "n_chars": lambda text: length(text),
    "n_words": lambda words: array_size(words),
    "word_chars": lambda words: length(array_join(words, "")),
    "n_symbols": _make_char_counter(r"#*$%&|<>"),
    "n_capitals": _make_char_counter(r"\p{Lu}"),
    "n_digits": _make_char_counter(r"0-9"),
    "n_lines": lambda lines: array_size(lines),
    "n_dup_lines": lambda lines: array_size(lines) - array_size(array_distinct(lines)),
    "n_repeat_words": _count_repeated_trigram_words,
}
COUNT_MEASURES = MEASURES.keys() - {"text", "words", "lines"}


class QualityRule(NamedTuple):
    """A named predicate over a text's `MEASURES` that is true when the text should be dropped."""

    name: str
    rejects: Formula


BASE_RULES = (
    QualityRule("too_short", lambda n_words: n_words < 50),
    QualityRule(
        "repeated_phrases",
        lambda n_repeat_words, n_words: 100 * n_repeat_words > 50 * n_words,
    ),
)
RULES = (
    *BASE_RULES,
    QualityRule(
        "many_symbols", lambda n_symbols, n_chars: 100 * n_symbols > 3 * n_chars
    ),
    QualityRule(
        "mostly_capitals", lambda n_capitals, n_chars: 100 * n_capitals > 40 * n_chars
    ),
    QualityRule(
        "mostly_digits", lambda n_digits, n_chars: 100 * n_digits > 40 * n_chars
    ),
    QualityRule(
        "repeated_lines", lambda n_dup_lines, n_lines: 100 * n_dup_lines > 70 * n_lines
    ),
    QualityRule("run_together", lambda word_chars, n_words: word_chars > 20 * n_words),
    QualityRule("spaced_out", lambda word_chars, n_words: word_chars < 2 * n_words),
)


class RuleEstimate(NamedTuple):
    """A cascade stage: a rule, its cost per text, and its rejection rate on texts that reach it."""

    rule: QualityRule
    nanoseconds: float
    rejection_rate: float


def _bind_measures(
    names: Sequence[str],
    known: ComputedMeasures,
    callback: Callable[[ComputedMeasures], Column],
) -> Column:
    """Call `callback` with the `known` measures, extended with any missing ones in `names`."""
    name = next((name for name in names if name not in known), None)
    if name is None:
        return callback(known)

    def bind_measure(value: Column, measures: ComputedMeasures) -> Column:
        value = value.cast("long") if name in COUNT_MEASURES else value
        return bind_once(
            value,
            lambda bound: _bind_measures(names, {**measures, name: bound}, callback),
        )

    return _bind_formula(MEASURES[name], known, bind_measure)


def _bind_formula(
    formula: Formula,
    known: ComputedMeasures,
    callback: Callable[[Column, ComputedMeasures], Column] = lambda value, _: value,
) -> Column:
    """Bind the inputs of `formula`, then call `callback` with its value and all bound measures."""
    names = list(signature(formula).parameters)
    return _bind_measures(
        names,
        known,
        lambda measures: callback(formula(*map(measures.get, names)), measures),
    )


def fails_any(rules: Sequence[QualityRule], known: ComputedMeasures) -> Column:
    """Return whether any of the `rules` rejects a text, given its `known` measures."""
    return reduce(
        or_, (_bind_formula(rule.rejects, known) for rule in rules), lit(False)
    )


def order_by_rejection_per_cost(
    rules: Sequence[QualityRule],
    costs: Sequence[float],
    outcomes: Mapping[tuple[bool, ...], int],
) -> list[RuleEstimate]:
    """Order rules greedily by how many of the remaining texts they reject per unit of cost.

    `outcomes` counts the sampled texts by which rules reject them, so overlapping rejections are
    not double-counted (Babu et al., "Adaptive Ordering of Pipelined Stream Filters").
    Ties are broken by lower cost, then by input order.
    """
    pending, remaining, cascade = list(range(len(rules))), dict(outcomes), []
    while pending:
        n_rejected = {
            i: sum(count for fails, count in remaining.items() if fails[i])
            for i in pending
        }
        best = max(pending, key=lambda i: (n_rejected[i] / costs[i], -costs[i]))
        rate = n_rejected[best] / max(1, sum(remaining.values()))
        cascade.append(RuleEstimate(rules[best], costs[best], rate))
        pending.remove(best)
        remaining = {
            fails: count for fails, count in remaining.items() if not fails[best]
        }
    return cascade


def plan_cascade(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile every rule on about `sample_rows` texts and choose an evaluation order.

    The measures named in `report` are always computed, so they are excluded from rule costs.
    """
    fraction = min(1.0, sample_rows / max(1, docs.count()))
    sample = docs.select("text").sample(fraction, seed=0)

    def nano_time() -> Column:
        return java_method(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def profile_rule(rule: QualityRule, known: ComputedMeasures) -> Column:
        def evaluate_timed(start: Column) -> Column:
            fails = _bind_formula(rule.rejects, known)
            return struct(fails.alias("fails"), (nano_time() - start).alias("cost"))

        return bind_once(nano_time(), evaluate_timed)

    trials = _bind_measures(
        report, {}, lambda known: array(*(profile_rule(rule, known) for rule in rules))
    )
    profiled = sample.select(trials.alias("trials"))
    costs = array(*(F.sum(col("trials.cost")[i]) for i in range(len(rules))))
    # Collects at most one row per sampled text to the driver.
    stats = profiled.groupBy("trials.fails").agg(F.count("*"), costs).collect()
    outcomes = {tuple(fails): count for fails, count, _ in stats}
    n_sampled = max(1, sum(outcomes.values()))
    mean_costs = [
        max(1.0, sum(totals[i] for *_, totals in stats) / n_sampled)
        for i in range(len(rules))
    ]
    return order_by_rejection_per_cost(rules, mean_costs, outcomes)


def _first_rejection(
    cascade: Sequence[RuleEstimate], known: ComputedMeasures
) -> Column:
    """Return the name of the first rule that rejects the text; later rules are not evaluated."""
    if not cascade:
        return lit(None).cast("string")
    rule = cascade[0].rule

    def short_circuit(is_rejected: Column, measures: ComputedMeasures) -> Column:
        return when(is_rejected, rule.name).otherwise(
            _first_rejection(cascade[1:], measures)
        )

    return _bind_formula(rule.rejects, known, short_circuit)


def evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES, report: Sequence[str] = ()
) -> DataFrame:
    """Add the columns `kept`, `rejected_by`, and the `MEASURES` named in `report`.

    `rejected_by` names the rule at which the cascade stopped; if several rules reject a text, it
    may differ between runs. A null text is treated as empty: all its measures are 0 and it is
    rejected as too short. Each row is evaluated independently, regardless of its other columns.
    """
    cascade = plan_cascade(docs, rules, report)

    def build_result(known: ComputedMeasures) -> Column:
        rejection = _first_rejection(cascade, known).alias("rejected_by")
        return struct(*(known[name].alias(name) for name in report), rejection)

    fields = {name: col("kept")[name] for name in (*report, "rejected_by")}
    evaluated = docs.withColumn("kept", _bind_measures(report, {}, build_result))
    return evaluated.withColumns({**fields, "kept": fields["rejected_by"].isNull()})


def filter_by_quality(
    docs: DataFrame, rules: Sequence[QualityRule] = RULES
) -> DataFrame:
    """Return the rows that `evaluate_rules` marks as kept, without adding any columns."""
    return docs.where(_first_rejection(plan_cascade(docs, rules), {}).isNull())
