"""Labels for findings of the secret scan, by rule, for corpora without labelled ones.

A value of letters and digits after a credential's name counts as a secret.
Candidates without such a name count as false positives if they are words,
numbers, addresses or paths; all others are unclear and not learned from.
Documents may know one form of credential only, so each finding is also shown
in the other common forms, and secrets as keys of known services too, which
need no name before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.llm.secret_scan import KNOWN_KEY, NAME

NAMED = NAME + r"""(?:\\?["'`])?$"""
#: What stands before and after a credential in its common forms.
FORMS = [
    ("API_KEY=", "\n"), ("Authorization: Bearer ", "\n"), ('"token": "', '"}'), ('access_token = "', '"\n'), ("client_secret='", "'\n"), ("password: ", "\n"),
]


def labelled_findings(findings: DataFrame) -> DataFrame:
    """``candidate, before, after, is_secret`` of ``findings (candidate, before, after)`` as found and in all forms.

    ``is_secret`` is null where unclear.
    """
    value, named = F.col("candidate"), F.col("before").rlike(NAMED)
    plain = value.rlike(r"^[^0-9]*$|@|://")
    found = findings.select(
        "candidate",
        "before",
        "after",
        F.when(value.rlike(KNOWN_KEY.pattern), True)
        .when(named & value.rlike("[0-9]") & value.rlike("[A-Za-z]") & ~plain, True)
        .when(~named & (plain | value.rlike(r"^[0-9.:/_+-]*$|/.*/")), False)
        .alias("is_secret"),
    )
    # keys of other alphabets than hexadecimal, and short values
    mixed = F.translate("candidate", "0123456789abcdef", "4kQ7zR2mXb9TfW3j")
    short = lambda c: F.substring(c, F.lit(1), (F.pmod(F.xxhash64("candidate"), F.lit(10)) + 7).cast("int"))
    values = F.when(F.col("is_secret"), F.array("candidate", mixed, short("candidate"), short(mixed))).otherwise(F.array("candidate", short("candidate")))
    context = F.substring(F.regexp_replace("before", NAMED, ""), -12, 12)
    forms = F.array(*(F.struct(F.concat(context, F.lit(b)).alias("before"), F.concat(F.lit(a), "after").alias("after")) for b, a in FORMS))
    shown = (
        found.where(F.col("is_secret") | (~F.col("is_secret") & plain))
        .select("is_secret", F.explode(forms).alias("form"), values.alias("values"))
        .select(F.explode("values").alias("candidate"), "form.before", "form.after", "is_secret")
        .where(~F.col("is_secret") | value.rlike("[0-9]") & value.rlike("[A-Za-z]"))
    )
    letters = F.regexp_replace(F.concat(mixed, F.reverse(mixed), mixed), "[^A-Za-z0-9]", "x")
    keys = F.array(*(F.concat(F.lit(start), F.substring(text, 1, n)) for start, text, n in [("AKIA", F.upper(letters), 16), ("ghp_", letters, 36), ("xoxb-", letters, 24), ("sk_live_", letters, 24)]))
    unnamed = found.where(F.col("is_secret") & (F.length("candidate") >= 12)).select(
        F.explode(keys).alias("candidate"), F.concat(context, F.lit(" ")).alias("before"), F.lit(" ").alias("after"), "is_secret"
    )
    return found.unionByName(shown).unionByName(unnamed)
