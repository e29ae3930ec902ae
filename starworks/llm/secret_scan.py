"""Secret scans: a generous pattern finds candidates, and a random forest removes false positives.

All of it is SQL functions on the arrays of one row, so a scan runs no Python and shuffles nothing.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    concat,
    concat_ws,
    floor,
    get,
    inline,
    left,
    lit,
    log2,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from starworks.llm.corpus import whole_text
from starworks.llm.forest import RandomForestScorer
from starworks.sources.scratch import materialize_to_parquet

MASK = "[SECRET]"

# Words of which identifiers and placeholders are made, and random keys are not.
DICTIONARY = tuple(
    "access account admin api app auth build cache change class client code config content data"
    " default demo dummy env error event example fake field file form get handler here host http"
    " image index info input insert item key list local login main message model name none null"
    " number object page pass path place holder port private public read redacted replace request"
    " response sample secret server service session set string test text the time todo token type"
    " update url user util value version view word write your".split()
)

# How keys commonly begin: a short tag, encoded JSON, or the fixed letters of cloud access keys.
_KEY_PREFIX = "^([a-z]{2,4}[_-]|eyJ|AKIA|ASIA|AIza)"
# How many characters on either side of a candidate are searched for these words.
_CONTEXT_CHARS = 32
_SECRET_WORDS = "token|secret|passw|pwd|key|credential|auth(?!or\\b)|bearer"
_HARMLESS_WORDS = (
    "commit|sha-?\\d|md5|checksum|digest|etag|hash|integrity|revision|uuid|[\\W_]id\\b"
    "|order|version|public"
)
_EXAMPLE_WORDS = "example|sample|dummy|placeholder|changeme|your|insert|fake|test"
_CONFIG_PATHS = "env|config|settings|secret|credential|deploy"
_EXAMPLE_PATHS = "test|fixture|example|sample|doc|readme|lock"

_SECRET_NAME = rf"(?i:{_SECRET_WORDS})\w{{0,{_CONTEXT_CHARS}}}"
_GAP = rf"[ \t]{{0,{_CONTEXT_CHARS}}}"
# Where a scheme, an address or another secret name comes first, the secret lies further on.
_VALUE_PREFIX_PATTERN = (
    rf"""(?i:bearer|basic|token) \S|[^\s"']*?(?:://|{_SECRET_NAME}["']?{_GAP}[:=])"""
)
# A value of any length, quoted or not, that a colon or an equals sign gives to a secret name.
_NAMED_VALUE_PATTERN = (
    # The cheap tests come first, since searching backwards for the name is slow.
    rf"""(?<=[:= \t"'])(?=[^\s"'=:])(?<!\w[ "'])(?<=[:=]{_GAP}["']?)"""
    rf"""(?<={_SECRET_NAME}["']?{_GAP}(?::=?|=){_GAP}["']?)"""
    rf"""(?!{_VALUE_PREFIX_PATTERN})(?:(?<=\w=)[^\s"'&;,]++|(?<=["'])[^\s"']++|[^\s"']*[^\s"'.,;])"""
)
_CANDIDATE_PATTERN = "|".join(
    [
        # The body of a private key block.
        r"(?<=\n)(?<=PRIVATE KEY-----\r?\n)[\w+/=\r\n]*[\w+/=]",
        # A quoted value that is assigned to something.
        r"""(?<=["'])(?<=[=:] ?["'])[^\s"']{8,}+(?=["'])""",
        # A bare value after a name and an equals sign, up to the next parameter.
        r"""(?<=\w=)[^\s"'=&;,]{8,}+={0,2}""",
        # The password in an address, but not a port and a path.
        r"(?<=:)(?<=://[\w.-]{1,64}:)(?!\d++/)(?:[^\s/@]++|(?<!:)/)++(?=@)",
        _NAMED_VALUE_PATTERN,
        # A value after a secret name and a space, unless it is a plain word or number.
        r"""(?<=\w )(?![=:])(?=[^\s"']*?(?:[A-Za-z]\d|\d[A-Za-z]|[a-z][A-Z]|[!#%*]\w))"""
        rf"""(?<={_SECRET_NAME} )(?!{_VALUE_PREFIX_PATTERN}|[\w.-]++[:=(][^=\s])[^\s"']*[^\s"'.,;]""",
        # A JSON web token, in either alphabet of base64.
        r"(?<![\w-])eyJ[\w+/-]++\.[\w+/-]++\.[\w+/-]++",
        # A long run of key characters with a cloud prefix, a digit or a change to upper case.
        r"(?<![\w+/-])(?=[\w+/-]{12})(?=A[KS]IA[\w+/]{16}|[\w+/-]*?(?:\d|[a-z][A-Z]))"
        r"[\w+/-]++(?:={1,2}(?![\w\"']))?+",
    ]
)
# All that stands between a name and its value.
_ASSIGNMENT_PATTERN = r"""^["']?[ \t]*(?::=?|=|[ \t])[ \t]*["']?\z"""


class SecretClassifier:
    """A random forest, trained on construction from findings that people have labelled.

    ``findings`` has ``path``, the text ``before`` the candidate, its ``value``, the text ``after``
    it and ``is_secret``. Rows with a null label or value are ignored; some other row is needed.
    """

    def __init__(
        self,
        findings: DataFrame,
        dictionary: Sequence[str] = DICTIONARY,
        trees: int = 15,
        depth: int = 8,
    ):
        longest_first = sorted(dictionary, key=len, reverse=True)
        self._dictionary = "|".join(f"\\Q{word.lower()}\\E" for word in longest_first)
        labelled = findings.filter(
            col("is_secret").isNotNull() & (F.length("value") > 0)
        )
        features = self._features(
            *map(whole_text, ("path", "before", "value", "after"))
        )
        label = col("is_secret").cast("double").alias("label")
        examples = materialize_to_parquet(
            labelled.select(label, inline(array(features)))
        )
        if examples.isEmpty():
            raise ValueError("A secret filter needs labelled findings.")
        names = examples.columns[1:]
        vectors = VectorAssembler(inputCols=names, outputCol="features").transform(
            examples
        )
        learner = RandomForestClassifier(
            numTrees=trees, maxDepth=depth, featureSubsetStrategy="0.5", seed=7
        )
        self._forest = RandomForestScorer(
            findings.sparkSession, learner.fit(vectors), names
        )

    def probability(
        self, path: Column, before: Column, value: Column, after: Column
    ) -> Column:
        """Return how likely a candidate is a real secret."""
        return _let(
            self._features(path, before, value, after), self._forest.probability
        )

    def _features(
        self, path: Column, before: Column, value: Column, after: Column
    ) -> Column:
        length = F.length(value)
        before = lower(right(before, lit(_CONTEXT_CHARS)))
        after = lower(left(after, lit(_CONTEXT_CHARS)))

        def rate(pattern: str) -> Column:
            return regexp_count(value, lit(pattern)) / length

        uncovered = F.length(regexp_replace(lower(value), self._dictionary, ""))
        features = {
            "length": length,
            "case_changes": rate("[a-z](?=[A-Z])|[A-Z](?=[a-z])"),
            "digit_changes": rate(r"[A-Za-z](?=\d)|\d(?=[A-Za-z])"),
            "symbol_changes": rate(r"[^\W_](?=[\W_])|[\W_](?=[^\W_])"),
            "repeats": rate(r"(.)(?=\1)"),
            "digits": rate(r"\d"),
            "has_prefix": value.rlike(_KEY_PREFIX),
            "dictionary_coverage": 1 - uncovered / length,
            "config_path": lower(path).rlike(_CONFIG_PATHS),
            "example_path": lower(path).rlike(_EXAMPLE_PATHS),
            "assigned": before.rlike(r"""[=:]\s*["']?$"""),
            "in_address": before.rlike(":$") & after.startswith("@"),
            "secret_name": before.rlike(rf"({_SECRET_WORDS})\w*\W*$"),
            "harmless_name": before.rlike(rf"({_HARMLESS_WORDS})\w*\W*$"),
            "secret_nearby": concat_ws(" ", before, after).rlike(_SECRET_WORDS),
            "example_nearby": concat(before, lower(value), after).rlike(_EXAMPLE_WORDS),
        }
        return struct(
            *(own.cast("double").alias(name) for name, own in features.items())
        )


def find_secrets(
    docs: DataFrame,
    model: SecretClassifier,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``n_candidates``, its ``secrets`` and its ``redacted`` text.

    A secret is a half-open range of code points with its probability, never the value itself.
    ``path_column`` says where a text came from; a null path is an empty one. Null and empty texts
    have no candidates and are redacted to empty ones. Repeated rows are each scanned.
    """

    def report(parts: Column) -> Column:
        return _struct(
            n_candidates=(size(parts) - 1).cast("long"),
            secrets=_secret_spans(parts, threshold),
            redacted=_redact_parts(parts, threshold),
        )

    parts = _split_and_score(model, path_column)
    return docs.select("doc_id", inline(transform(array(parts), report)))


def redact_secrets(
    docs: DataFrame,
    model: SecretClassifier,
    path_column: str | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Return all rows and columns, with ``MASK`` for each secret in ``text``. Nulls stay null."""
    redacted = _redact_parts(_split_and_score(model, path_column), threshold)
    return docs.withColumn("text", when(col("text").isNotNull(), redacted))


def _struct(**fields: Column) -> Column:
    return struct(*(field.alias(name) for name, field in fields.items()))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often and in whichever loops ``body`` uses it."""
    return transform(array(value), lambda evaluated: body(evaluated))[0]


def _split_and_score(model: SecretClassifier, path_column: str | None) -> Column:
    """Cut a text into (``before``, ``value``, ``probability``); the last part has no value."""
    path = whole_text(path_column) if path_column else lit("")
    values = regexp_extract_all(whole_text(), lit(_CANDIDATE_PATTERN), 0)

    def judged(between: Column, values: Column) -> Column:
        def part(before: Column, number: Column) -> Column:
            value = get(values, number)
            after = get(between, number + 1)
            # A long name such as clientSecret is itself a candidate, yet still names this value.
            name = when(before.rlike(_ASSIGNMENT_PATTERN), get(values, number - 1))
            context = concat_ws("", name, before)
            judge = _let(
                context, lambda context: model.probability(path, context, value, after)
            )
            return _struct(
                before=before, value=value, probability=when(value.isNotNull(), judge)
            )

        return transform(between, part)

    def cut(values: Column) -> Column:
        whole = array(whole_text())
        between = when(size(values) == 0, whole).otherwise(
            split(whole_text(), _CANDIDATE_PATTERN)
        )
        return _let(between, lambda between: judged(between, values))

    return _let(values, cut)


def _redact_parts(parts: Column, threshold: float) -> Column:
    def masked(part: Column) -> Column:
        value = when(part.probability >= threshold, MASK).otherwise(part.value)
        return concat_ws("", part.before, value)

    return array_join(transform(parts, masked), "")


def _secret_spans(parts: Column, threshold: float) -> Column:
    def span(part: Column, end: Column) -> Column:
        return _struct(
            start=end - F.length(part.value), end=end, probability=part.probability
        )

    lengths = transform(
        parts, lambda part: F.length(part.before) + F.length(part.value)
    )
    spans = zip_with(parts, _prefix_sums(lengths.cast("array<long>")), span)
    return F.filter(spans, lambda found: found.probability >= threshold)


def _prefix_sums(numbers: Column) -> Column:
    """Add to each element those before it, in steps of doubling reach."""

    def step(sums: Column, power: Column) -> Column:
        reach = F.pow(2, power).cast("int")
        return transform(sums, lambda own, at: own + zeroifnull(get(sums, at - reach)))

    return aggregate(sequence(lit(0), floor(log2(size(numbers)))), numbers, step)
