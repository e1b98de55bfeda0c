"""Secret detection using regex rules and a character-level randomness model.

Regex rules match secrets with a known format. To detect the rest, every long token is scored by
two character-level Markov chains, one trained on random strings and one on ordinary identifiers.
A token is flagged if it is much more likely under the first. Training and scanning use only
Spark SQL.
"""

import math
import string
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gapwright.functions.sql import constant_array
from gapwright.llm.corpus import bounded_sample
from gapwright.llm.expressions import let, prefix_sums, text_or_empty

# Valid token characters. A character's state is its 1-based index; 0 is the start state.
ALPHABET = string.ascii_letters + string.digits + "+/_-"
_N_STATES = len(ALPHABET) + 1
_TOKEN_CLASS = "A-Za-z0-9+/_-"

# Words common in source code identifiers, which a prose corpus may lack.
CODE_WORDS = """
    abstract access account adapter address application array async attribute backup balance buffer
    build cache callback check class client column command config connection context count
    create current customer data database default delete device directory document element enable
    error event exception export factory field file filter format function get group handler header
    image import index input instance item java job json key layout length library list load local
    manager map max memory message method model module name network new node number object option
    output package page parse path payment post process profile property provider query queue read
    remove report request resource response result save schema search server service session set
    size source start state status stream string system table test thread timeout type update user
    util value version view widget window worker write
""".split()


@dataclass(frozen=True)
class SecretRule:
    """A rule that flags a whole ``pattern`` match if ``group`` is at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", "[0-9a-f]{24,}"),
)
RANDOM_KIND = "random"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of state transitions in random strings versus ordinary identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.5) -> "RandomnessModel":
        """Fit both Markov chains to ``(token, is_random)`` rows, ignoring rows with nulls.

        Spark counts the transitions, and the driver collects only the two count tables, whose size
        is bounded by the alphabet. With no samples, both chains are uniform and no token is flagged.
        """
        states = F.concat(F.array(F.lit(0)), _encode_states(F.col("token")))
        transitions = let(
            states,
            lambda s: F.transform(
                s, lambda state, i: _transition_index(F.get(s, i - 1), state)
            ),
        )
        exploded = samples.select(
            "is_random", F.explode(transitions).alias("step")
        ).dropna()
        counts = {True: Counter(), False: Counter()}
        for is_random, transition, count in (
            exploded.groupBy("is_random", "step").count().collect()
        ):
            counts[is_random][transition] = count
        random_logp, ordinary_logp = (
            _log_probabilities(counts[label], smoothing) for label in (True, False)
        )
        return cls(tuple(round(a - b, 4) for a, b in zip(random_logp, ordinary_logp)))

    def score(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio per character; positive means likely random."""

        def sum_log_ratios(ratios: Column) -> Column:
            def add_transition(acc: Column, state: Column) -> Column:
                total = acc["sum"] + F.get(
                    ratios, _transition_index(acc["state"], state)
                )
                return F.struct(state.alias("state"), total.alias("sum"))

            initial = F.struct(F.lit(0).alias("state"), F.lit(0.0).alias("sum"))
            return F.aggregate(_encode_states(token), initial, add_transition)["sum"]

        return F.try_divide(
            let(constant_array(self.log_ratios, "double"), sum_log_ratios),
            F.length(token),
        )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 20,
    min_score: float = 0.3,
) -> DataFrame:
    """Add a ``secrets`` array of (kind, start, end) spans, in code points with exclusive ends.

    Each rule in ``RULES`` yields its leftmost non-overlapping matches; an assignment span runs from
    the keyword to the end of the value. Tokens of at least ``min_length`` characters that score
    above ``min_score`` are added as 'random', unless covered by the preceding span. Spans are
    sorted by start offset, then by rule order.

    Every row, including duplicates, is scanned independently and without truncation. Null or empty
    text has no spans, and empty input returns no rows. Other columns pass through unchanged,
    including nulls, and an existing ``secrets`` column is overwritten.
    """
    text = text_or_empty()
    span_arrays = [
        _find_match_spans(text, rule, i, _min_length_predicate(rule))
        for i, rule in enumerate(RULES)
    ]
    token_rule = SecretRule(RANDOM_KIND, f"[{_TOKEN_CLASS}]{{{min_length},}}")
    span_arrays.append(
        _find_match_spans(
            text, token_rule, len(RULES), lambda token: model.score(token) > min_score
        )
    )

    def drop_covered_spans(spans: Column) -> Column:
        def should_keep(span: Column, index: Column) -> Column:
            previous_end = F.coalesce(F.get(spans, index - 1)["end"], F.lit(0))
            return (span["kind"] != RANDOM_KIND) | (previous_end < span["end"])

        return F.filter(spans, should_keep)

    def select_output_fields(span: Column) -> Column:
        return F.struct(
            *(span[field].alias(field) for field in ("kind", "start", "end"))
        )

    sorted_spans = let(F.sort_array(F.concat(*span_arrays)), drop_covered_spans)
    return docs.withColumn("secrets", F.transform(sorted_spans, select_output_fields))


def generate_labelled_samples(
    docs: DataFrame, max_documents: int = 1000, pairs_per_doc: int = 40
) -> DataFrame:
    """Generate synthetic ``(token, is_random)`` training rows for an unlabelled corpus.

    Up to ``max_documents`` documents are sampled. Each yields ``pairs_per_doc`` code-style
    identifiers built from its words and ``CODE_WORDS``, and as many digests in common key encodings.
    """
    text = text_or_empty()
    sampled = bounded_sample(docs.select("doc_id", "text"), "doc_id", max_documents)

    def generate_pairs(words: Column) -> Column:
        def generate_pair(seed: Column) -> Column:
            return F.array(
                _generate_identifier(words, seed), _generate_random_string(seed)
            )

        indices = F.sequence(F.lit(1), F.lit(pairs_per_doc))
        return F.transform(
            indices, lambda n: let(F.xxhash64("doc_id", n), generate_pair)
        )

    pairs = let(F.regexp_extract_all(text, F.lit("[a-z]{2,20}"), 0), generate_pairs)
    tokens = sampled.select(F.explode(pairs).alias("pair")).select(F.posexplode("pair"))
    return tokens.select(
        F.col("col").alias("token"), (F.col("pos") == 1).alias("is_random")
    )


def _generate_identifier(words: Column, seed: Column) -> Column:
    code_words = constant_array(CODE_WORDS, "string")
    use_code_words = _seeded_choice(F.lit([True, False]), seed, "origin") | (
        F.size(words) == 0
    )
    vocabulary = F.when(use_code_words, code_words).otherwise(words)
    number = F.pmod(seed, _seeded_choice(F.lit([10, 100, 2100]), seed, "digits")).cast(
        "string"
    )

    def apply_naming_style(parts: Column) -> Column:
        pascal_case = F.array_join(F.transform(parts, _capitalise), "")
        styles = [
            *(F.array_join(parts, sep) for sep in ("", "_", "-", "/")),
            *(_ascii_upper(F.array_join(parts, sep)) for sep in ("", "_")),
            *(
                F.concat_ws(sep, parts[0], parts[1], number, parts[2])
                for sep in ("_", "-", "/")
            ),
            F.concat(_seeded_choice(code_words, seed, "verb"), pascal_case),
            F.concat(pascal_case, number),
        ]
        return _seeded_choice(F.array(*styles), seed, "style")

    return let(
        F.array(*(_seeded_choice(vocabulary, seed, f"part {n}") for n in range(3))),
        apply_naming_style,
    )


def _generate_random_string(seed: Column) -> Column:
    digest = F.sha2(seed.cast("string"), 256)
    base64 = F.rtrim(F.base64(F.unhex(digest)), F.lit("="))
    alphanumeric = F.translate(base64, "+/", "")
    lowercase = F.translate(
        alphanumeric, string.ascii_uppercase, string.ascii_lowercase
    )
    encodings = [
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        _ascii_upper(alphanumeric),
        lowercase,
    ]
    hexadecimal = F.substring(digest, 1, 32)
    return _seeded_choice(
        F.array(*encodings, hexadecimal, _ascii_upper(hexadecimal)), seed, "alphabet"
    )


def _ascii_upper(text: Column) -> Column:
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _capitalise(word: Column) -> Column:
    return F.overlay(word, _ascii_upper(F.substring(word, 1, 1)), 1)


def _seeded_choice(options: Column, seed: Column, salt: str) -> Column:
    return F.get(
        options, F.pmod(F.xxhash64(seed, F.lit(salt)), F.size(options)).cast("int")
    )


def _encode_states(token: Column) -> Column:
    return F.transform(
        F.split(token, ""), lambda character: F.instr(F.lit(ALPHABET), character)
    )


def _transition_index(state: Column, next_state: Column) -> Column:
    return state * _N_STATES + next_state


def _log_probabilities(counts: Counter, smoothing: float) -> list[float]:
    log_probs = []
    for row_start in range(0, _N_STATES**2, _N_STATES):
        row = [counts[i] + smoothing for i in range(row_start, row_start + _N_STATES)]
        total = sum(row)
        log_probs += [math.log(count / total) for count in row]
    return log_probs


def _min_length_predicate(rule: SecretRule) -> Callable[[Column], Column]:
    return lambda value: F.length(value) >= rule.min_length


def _find_match_spans(
    text: Column,
    rule: SecretRule,
    rule_index: int,
    predicate: Callable[[Column], Column],
) -> Column:
    """Return spans passing ``predicate``; end offsets are prefix sums of gap and match lengths."""
    pattern = F.lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(match),
            "place": F.lit(rule_index),
            "end": end,
        }
        aliased = (field.alias(name) for name, field in fields.items())
        return F.struct(*aliased, F.lit(rule.kind).alias("kind"))

    def locate_matches(captures: Column) -> Column:
        matches = F.regexp_extract_all(text, pattern, 0) if rule.group else captures
        gaps = F.slice(F.split(text, rule.pattern), 1, F.size(captures))
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        candidates = F.zip_with(matches, prefix_sums(lengths), build_span)
        spans = F.filter(candidates, lambda _, i: predicate(F.get(captures, i)))
        return F.when(F.exists(captures, predicate), spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, pattern, rule.group), locate_matches)
