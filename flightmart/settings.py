"""Deployment-specific configuration."""

import os

from pyspark.sql import SparkSession

from flightmart.errors import ConfigurationError

# Spark redacts the value of any config key containing "secret" from its logs.
SALT_SETTING = "spark.flightmart.secret.salt"
SALT_VARIABLE = "FLIGHTMART_MASK_SALT"

REDACTION_SETTING = "spark.sql.redaction.string.regex"
# Query plans show the salt as a literal in the hash expression. Match it by position so the regex does not contain it.
SALT_REDACTION_PATTERN = (
    r"(?<=sha2\(cast\(concat\().*?(?=, \w+#\d+\))|(?<='sha2\('concat\().*?(?=, '\w+\))"
)


def mask_salt(spark: SparkSession) -> str:
    """Return the secret salt for hashing passports and national ids.

    There is deliberately no default: a known salt would let an attacker brute-force the ids. As a side effect, this
    configures the session to redact the salt from any query plans it prints or logs.
    """
    salt = spark.conf.get(SALT_SETTING, os.environ.get(SALT_VARIABLE, ""))
    if not salt:
        raise ConfigurationError(
            f"The masking salt is unset or empty; set {SALT_SETTING} or {SALT_VARIABLE}"
        )
    pattern = spark.conf.get(REDACTION_SETTING, None)
    if SALT_REDACTION_PATTERN not in (pattern or ""):
        spark.conf.set(
            REDACTION_SETTING,
            (
                f"{pattern}|{SALT_REDACTION_PATTERN}"
                if pattern
                else SALT_REDACTION_PATTERN
            ),
        )
    return salt
