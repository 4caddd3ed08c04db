"""Synthetic labelled findings to bootstrap a secret classifier until real labelled data is available.

All values are fake: each is derived from a hash of the row number and formatted as a credential or a false positive.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    base64,
    col,
    concat_ws,
    lit,
    pmod,
    printf,
    regexp_replace,
    sha2,
    size,
    unhex,
)

from foliotrace.functions.columns import strings
from foliotrace.llm.secret_scan import DICTIONARY

# printf formats for values. Arguments are random strings: 1 hex, 2 alphanumeric, 3 digits, 4 and 5 words, 6 letters.
HEX_FORMATS = ("%1$.32s", "%1$.40s", "%1$.64s", "%1$.32S", "%1$.40S", "%1$.24s")
RANDOM_FORMATS = ("%2$.20s", "%2$.28s", "%2$.32s", "%2$.40s", "%2$.43s=", "%2$.64s")
PROVIDER_KEY_FORMATS = (
    "AKIA%2$.16S",
    "AIza%2$.35s",
    "ghp_%2$.36s",
    "glpat-%2$.20s",
    "sk-%2$.48s",
    "sk_live_%2$.24s",
    "xoxb-%3$.12s-%2$.24s",
    "eyJ%2$.33s.eyJ%1$.40s.%2$.43S",
    "-----BEGIN PRIVATE KEY-----\n%2$.64s\n%2$.64S\n-----END PRIVATE KEY-----",
)
# Provider-issued credentials that happen to contain few or no digits.
FEW_DIGIT_KEY_FORMATS = (
    "AKIA%6$.16S",
    "AIza%6$.35s",
    "ghp_%6$.36s",
    "glpat-%6$.20s",
    "sk_live_%6$.24s",
    "AKIA%6$.10S%2$.6S",
)
PASSWORD_FORMATS = (
    "%2$.8s%3$.1s",
    "%2$.12s",
    "%2$.10s!%3$.2s",
    "%2$.14s#",
    "%2$.5s@%3$.4s",
    "%2$.16s",
)
NUMBER_FORMATS = (
    "%3$.16s",
    "%3$.19s",
    "%3$.24s",
    "%3$.4s-%3$.6s-%3$.8s",
    "+%3$.2s-%3$.4s-%3$.9s",
)
UUID_FORMATS = ("%1$.8s-%3$.4s-4%1$.3s-a%3$.3s-%1$.12s",)
IDENTIFIER_FORMATS = (
    "%4$s_%5$s_v%3$.1s_%4$s",
    "/%4$s/%3$.4s/%5$s/%4$s",
    "%4$s-%5$s-%3$.8s",
    "%4$S_%5$S_%3$.3s_%4$S",
)
PLACEHOLDER_FORMATS = (
    "your_%4$s_here",
    "<%4$S_%5$S>",
    "${%4$S_%5$S}",
    "%4$s.%5$s",
    "get_%4$s(%5$s)",
    "%4$s%5$s",
    "%4$s-%5$s",
    "changeme",
    "xxxxxxxxxxxxxxxxxxxx",
    "********",
    "00000000000000000000000000000000",
)
# Names and placeholders that only share a prefix with provider-issued credentials.
PREFIXED_WORD_FORMATS = (
    "sk-%4$s-based-%5$s",
    "sk-overview-of-the-%4$s",
    "sk-frequently-asked-questions",
    "sk_live_YOUR_%4$S_HERE",
    "glpat-your-%4$s-here",
    "github_pat_%4$s_%5$s",
    "xoxb-%4$s-%5$s-token",
    "ghp_xxxxxxxxxxxxxxxxxxxxxxxx",
)
PLAIN_WORDS = (
    "Patience",
    "whatever",
    "throughout",
    "Understanding",
    "between",
    "nothing.",
    "carefully",
    "forgotten",
)

KEY_PREFIXES = (
    'api_key = "',
    "SECRET_KEY=",
    '"access_token": "',
    "Authorization: Bearer ",
    "token: ",
    "my key is ",
)
PASSWORD_PREFIXES = ("password = '", "DB_PASSWORD=", "pwd: ", '"passphrase": "')
URL_LEADS = ("postgres://admin:", "url = 'https://deploy:")
URL_TAILS = ("@db.example.com/main", "@localhost:5432")
CHECKSUM_PREFIXES = (
    "commit ",
    "sha256: ",
    'md5 = "',
    "request_id=",
    "ETag: ",
    "data:image/png;base64,",
    "public_key = ",
)
EXAMPLE_PREFIXES = (
    "for example, api_key = ",
    "dummy_token = '",
    "# a fake secret: ",
    "SAMPLE_KEY=",
)
PROSE_PREFIXES = ("", "as shown in ", "and then ", "see\n", "(", "card ", "| ")
SUFFIXES = ("", '"', "\n", " and so on", "';\n", ") was used")
LIVE_PATHS = (
    "",
    "web",
    "forum",
    "src/client.py",
    "app/.env",
    "config/settings.yaml",
    "deploy/run.sh",
)
EXAMPLE_PATHS = (
    "tests/test_client.py",
    "docs/usage.md",
    "examples/start.js",
    "README.md",
)
ALL_PATHS = LIVE_PATHS + EXAMPLE_PATHS

# Each template is (is_secret, value formats, prefixes, suffixes, paths).
FINDING_TEMPLATES = (
    (True, HEX_FORMATS, KEY_PREFIXES, SUFFIXES, ALL_PATHS),
    (
        True,
        RANDOM_FORMATS + UUID_FORMATS,
        KEY_PREFIXES + PASSWORD_PREFIXES,
        SUFFIXES,
        ALL_PATHS,
    ),
    (
        True,
        PROVIDER_KEY_FORMATS,
        KEY_PREFIXES + PROSE_PREFIXES + ("access_key_id = ",),
        SUFFIXES,
        ALL_PATHS,
    ),
    (True, PASSWORD_FORMATS, PASSWORD_PREFIXES, SUFFIXES, LIVE_PATHS),
    (True, PASSWORD_FORMATS, URL_LEADS, URL_TAILS, LIVE_PATHS),
    (False, PASSWORD_FORMATS, PASSWORD_PREFIXES, SUFFIXES, EXAMPLE_PATHS),
    (
        False,
        HEX_FORMATS + RANDOM_FORMATS + UUID_FORMATS,
        CHECKSUM_PREFIXES,
        SUFFIXES,
        ALL_PATHS,
    ),
    (
        False,
        HEX_FORMATS + NUMBER_FORMATS + UUID_FORMATS + IDENTIFIER_FORMATS,
        PROSE_PREFIXES,
        SUFFIXES,
        ALL_PATHS,
    ),
    (
        False,
        PLACEHOLDER_FORMATS + IDENTIFIER_FORMATS + PLAIN_WORDS,
        KEY_PREFIXES + PASSWORD_PREFIXES,
        SUFFIXES,
        ALL_PATHS,
    ),
    (False, HEX_FORMATS + RANDOM_FORMATS, EXAMPLE_PREFIXES, SUFFIXES, ALL_PATHS),
    (False, PREFIXED_WORD_FORMATS, KEY_PREFIXES + PROSE_PREFIXES, SUFFIXES, ALL_PATHS),
    (True, FEW_DIGIT_KEY_FORMATS, KEY_PREFIXES + PROSE_PREFIXES, SUFFIXES, ALL_PATHS),
)


def generate_synthetic_findings(
    spark: SparkSession, count: int = 5_000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` findings for ``secret_scan.train_forest``, distributed evenly across the templates."""

    def salted_key(salt: str) -> Column:
        return concat_ws(":", lit(seed), "id", lit(salt))

    def sample(options: Column, salt: str) -> Column:
        return options[pmod(F.hash(salted_key(salt)), size(options))]

    def sample_from_template(options: Sequence[Sequence[str]], salt: str) -> Column:
        return sample(array(*map(strings, options))[template_index], salt)

    template_index = (col("id") % len(FINDING_TEMPLATES)).cast("int")
    labels, formats, prefixes, suffixes, paths = zip(*FINDING_TEMPLATES)
    format_args = (
        sha2(salted_key("hex"), 256),
        regexp_replace(
            base64(unhex(sha2(salted_key("letters"), 512))), "[^A-Za-z0-9]", ""
        ),
        regexp_replace(sha2(salted_key("digits"), 512), "[a-f]", ""),
        sample(strings(DICTIONARY), "word"),
        sample(strings(DICTIONARY), "other word"),
        regexp_replace(
            base64(unhex(sha2(salted_key("only letters"), 512))), "[^A-Za-z]", ""
        ),
    )
    return spark.range(count, numPartitions=1).select(
        sample_from_template(paths, "path").alias("path"),
        sample_from_template(prefixes, "lead").alias("before"),
        printf(sample_from_template(formats, "shape"), *format_args).alias("value"),
        sample_from_template(suffixes, "tail").alias("after"),
        lit(list(labels))[template_index].alias("is_secret"),
    )
