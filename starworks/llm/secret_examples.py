"""Synthetic labelled findings to bootstrap a secret classifier until real ones have been triaged.

No value is a real credential: each is derived from a hash of the example's row id.
"""

import itertools
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    get,
    initcap,
    inline,
    left,
    lit,
    pmod,
    repeat,
    sha2,
    struct,
    translate,
    unhex,
    upper,
    when,
)

_FINDING_SCHEMA = (
    "struct<before: string, value: string, after: string, is_secret: boolean>"
)
_SECRET_NAMES = (
    "token api_key apiKey secret client_secret password passwd access_token auth_token private_key"
    " SECRET_KEY DB_PASSWORD credential Authorization"
).split()
_HARMLESS_NAMES = (
    "commit sha256 md5 checksum digest etag hash integrity revision request_id uuid order version"
    " public_key file class url"
).split()
_NEUTRAL_NAMES = "value see use with data item export and".split()
_ASSIGNMENTS = (' = "', "='", "=", " = ", ": ", '": "', " ")
_ENDINGS = ('"', '",', "'", " ", "\n", "")
_KEY_PREFIXES = ("key_", "sk-", "tok_live_", "pat_", "AIza")
_PLACEHOLDERS = "your example dummy sample test changeme placeholder insert".split()
_WORDS = (
    "api key token secret password here value user name default access config client server"
    " request handler account data file path"
).split()
_PATHS = (
    "",
    "crawl/page",
    "src/client.py",
    ".env",
    "config/production.yml",
    "deploy/settings.ini",
    "docs/README.md",
    "tests/fixtures.py",
    "package-lock.json",
)


def generate_synthetic_findings(spark: SparkSession, n_rows: int = 6000) -> DataFrame:
    """Generate typical findings with ``path``, ``before``, ``value``, ``after`` and ``is_secret``.

    Secrets are random keys and passwords in credential contexts, and prefixed keys anywhere. False
    positives are hashes and ids assigned to other names, numbers, words, code and placeholders.
    """
    sampler = _DeterministicSampler()
    secret_name = sampler.one_of(_SECRET_NAMES)
    harmless_name = sampler.one_of(_HARMLESS_NAMES)
    neutral_name = sampler.one_of(_NEUTRAL_NAMES)
    any_name = sampler.one_of([secret_name, harmless_name, neutral_name])
    random_value = sampler.one_of(
        [sampler.hex(), upper(sampler.hex()), sampler.base64(20, 64)]
    )
    word = sampler.one_of(_WORDS)
    other_word = sampler.one_of(_WORDS)
    separator = sampler.one_of("_-")
    digits = translate(sampler.hex(), "abcdef", "").substr(
        lit(1), sampler.number(12, 20)
    )
    password = concat(
        sampler.base64(4, 9), sampler.one_of(["", *"!#%*"]), sampler.base64(4, 9)
    )
    placeholder = concat(
        sampler.one_of(_PLACEHOLDERS), separator, word, separator, other_word
    )
    env_var = concat(lit("${"), upper(concat_ws("_", word, other_word)), lit("}"))
    jwt = concat(
        lit("eyJ"), concat_ws(".", *(sampler.base64(20, 64) for _ in range(3)))
    )
    pem_body = concat_ws("\n", *(sampler.base64(64, 64) for _ in range(4)))
    short_password = concat(
        sampler.base64(2, 3), sampler.number(0, 9), sampler.base64(3, 3)
    )
    identifier = sampler.letters()
    other_identifier = sampler.one_of([sampler.letters(), word])
    number = left(digits, sampler.number(1, 6))
    config_value = sampler.one_of(
        [identifier, initcap(identifier), upper(identifier), number]
    )
    code_fragment = concat(identifier, sampler.one_of("._-(["), other_identifier)
    camel_case = concat(
        sampler.one_of([identifier, initcap(identifier)]), initcap(other_identifier)
    )
    suffix = sampler.one_of(["", "", "", "()", *"()[:?!"])

    def build_context(name: Column) -> tuple[Column, Column]:
        return concat(name, sampler.one_of(_ASSIGNMENTS)), sampler.one_of(_ENDINGS)

    url_context = lit("scheme://user:"), lit("@host/data")
    pem_context = lit("PRIVATE KEY-----\n"), lit("\n-----END")
    templates = [
        (True, build_context(secret_name), random_value),
        (True, build_context(secret_name), sampler.hex()),
        (True, build_context(secret_name), password),
        (True, build_context(secret_name), short_password),
        (
            True,
            build_context(any_name),
            concat(sampler.one_of(_KEY_PREFIXES), sampler.base64(24, 48)),
        ),
        (True, build_context(any_name), jwt),
        (
            True,
            build_context(any_name),
            concat(lit("AKIA"), upper(sampler.base64(16, 16))),
        ),
        (True, url_context, password),
        (True, pem_context, pem_body),
        (False, build_context(harmless_name), random_value),
        (False, build_context(neutral_name), random_value),
        (False, build_context(any_name), digits),
        (False, build_context(secret_name), concat(config_value, suffix)),
        (False, build_context(secret_name), concat(code_fragment, suffix)),
        (False, build_context(any_name), concat(camel_case, suffix)),
        (False, build_context(secret_name), sampler.one_of([placeholder, env_var])),
        (
            False,
            build_context(secret_name),
            repeat(sampler.one_of("xX0*"), sampler.number(8, 40)),
        ),
        (False, url_context, sampler.one_of([placeholder, env_var, word])),
        (
            False,
            build_context(any_name),
            concat(word, initcap(other_word), sampler.number(1, 256)),
        ),
        (
            False,
            build_context(any_name),
            concat_ws("/", word, sampler.number(1, 2030), other_word),
        ),
    ]
    structs = [
        struct(before, value, after, lit(is_secret)).cast(_FINDING_SCHEMA)
        for is_secret, (before, after), value in templates
    ]
    sampled_finding = inline(array(sampler.one_of(structs)))
    examples_df = spark.range(n_rows, numPartitions=1).select("id", sampled_finding)
    # Real secrets are rarer in documentation, tests and lock files (the last three paths).
    path = when(
        col("is_secret") & (sampler.number(0, 3) > 0), sampler.one_of(_PATHS[:-3])
    )
    return examples_df.select(
        path.otherwise(sampler.one_of(_PATHS)).alias("path"), "*"
    ).drop("id")


class _DeterministicSampler:
    """Generates independent, reproducible samples from salted hashes of the ``id`` column."""

    def __init__(self):
        self._salts = itertools.count()

    def number(self, low: int, high: int) -> Column:
        return pmod(F.hash("id", lit(next(self._salts))), lit(high - low + 1)) + low

    def one_of(self, options: Sequence[Column | str]) -> Column:
        return get(array(*map(lit, options)), self.number(0, len(options) - 1))

    def _digest(self) -> Column:
        return sha2(concat_ws(":", "id", lit(next(self._salts))), 512)

    def hex(self) -> Column:
        return left(self._digest(), 8 * self.number(3, 8))

    def letters(self) -> Column:
        return translate(
            left(self._digest(), self.number(1, 13)), "0123456789", "iotnsrlump"
        )

    def base64(self, min_length: int, max_length: int) -> Column:
        return left(
            F.base64(unhex(self._digest())), self.number(min_length, max_length)
        )
