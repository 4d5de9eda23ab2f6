"""Tokenize a table's personal identifier (PII) columns. None of these operations shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.contracts import IDENTIFIER_FIELDS
from tillwatch.functions.cipher import TokenKey, can_tokenize, recode
from tillwatch.functions.sql import all_of, failed_rule_codes, with_columns
from tillwatch.functions.strict_json import (
    JsonField,
    strip_whitespace,
    with_json_fields,
)


def tokenize_columns(
    df: DataFrame,
    key: TokenKey,
    columns: Sequence[str] = IDENTIFIER_FIELDS,
    null_on_invalid: bool = False,
) -> DataFrame:
    """Replace the values in the given columns with tokens.

    A value that cannot be tokenized fails the job, or becomes null if ``null_on_invalid`` is set.
    """
    tokens = {
        name: recode(name, encrypt=key, blank_unfit=null_on_invalid) for name in columns
    }
    return df.withColumns(tokens)


def detokenize_columns(
    df: DataFrame, key: TokenKey, columns: Sequence[str] = IDENTIFIER_FIELDS
) -> DataFrame:
    """Restore the original values using the key passed to :func:`tokenize_columns`."""
    return df.withColumns({name: recode(name, decrypt=key) for name in columns})


def rotate_columns(
    df: DataFrame,
    old_key: TokenKey,
    new_key: TokenKey,
    columns: Sequence[str] = IDENTIFIER_FIELDS,
) -> tuple[DataFrame, DataFrame]:
    """Re-tokenize the columns with a new key.

    Returns the rotated rows and the rows rejected for containing an invalid token. Rejected rows
    include ``reasons`` and omit ``columns``, since an invalid token may be a plaintext identifier.
    """
    rules = {f"bad_{name}": can_tokenize(name) for name in columns}
    can_rotate = all_of(rules.values())
    tokens = {name: recode(name, decrypt=old_key, encrypt=new_key) for name in columns}
    rejected_df = with_columns(
        df.filter(f"NOT ({can_rotate})"), reasons=failed_rule_codes(rules)
    )
    return df.filter(can_rotate).withColumns(tokens), rejected_df.drop(*columns)


def tokenize_requests(requests: DataFrame, key: TokenKey) -> DataFrame:
    """Return the user and account tokens for each request whose body has a string ``user_id``.

    If either value cannot be tokenized, ``status`` is ``refused`` and both tokens are null.
    """
    user, account = map(JsonField, IDENTIFIER_FIELDS)
    identifiers = f"struct({strip_whitespace(user.string)} AS holder, {strip_whitespace(account.string)} AS account)"
    # Use a generator instead of a filter, because predicate pushdown would repeat the JSON parsing.
    plaintext_df = with_json_fields(requests, "body", IDENTIFIER_FIELDS).selectExpr(
        "request_id", f"inline(IF({user.is_string}, array({identifiers}), NULL))"
    )
    is_tokenizable = all_of(map(can_tokenize, ("holder", "account")))
    validated_df = with_columns(plaintext_df, fits=is_tokenizable).selectExpr(
        "request_id",
        "IF(fits, 'tokenized', 'refused') AS status",
        "IF(fits, holder, NULL) AS user_token",
        "IF(fits, account, NULL) AS account_token",
    )
    return tokenize_columns(validated_df, key, ("user_token", "account_token"))
