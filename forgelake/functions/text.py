"""String helpers for flags, logins and repository names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, lower, split_part

# Lowercase string values treated as true.
TRUE_VALUES = ("true", "t", "1", "yes", "y")

# Placeholders for a missing login: extraction writes the first and cleaning the second.
UNLINKED_LOGIN = "unknown"
MISSING_LOGIN = "Unknown"

BOT_SUFFIX = "[bot]"


def is_truthy(flag_col: str) -> Column:
    """Check whether a flag is in ``TRUE_VALUES``, ignoring case. Nulls and whitespace-padded values are false."""
    return coalesce(lower(col(flag_col).cast("string")).isin(*TRUE_VALUES), lit(False))


def login_or_placeholder(login_col: str) -> Column:
    """Replace a null login with ``MISSING_LOGIN``."""
    return coalesce(login_col, lit(MISSING_LOGIN))


def is_human_login(login_col: str) -> Column:
    """Check that a login is not null, a placeholder or a bot account."""
    login = col(login_col)
    return (
        login.isNotNull()
        & ~login.isin(UNLINKED_LOGIN, MISSING_LOGIN)
        & ~login.endswith(BOT_SUFFIX)
    )


def parse_repo_owner(repo_id_col: str) -> Column:
    """Extract the owner from ``owner/name``. Return the whole ID if it has no slash."""
    return split_part(repo_id_col, lit("/"), lit(1))


def parse_repo_name(repo_id_col: str) -> Column:
    """Extract the name from ``owner/name``. Return an empty string if the ID has no slash."""
    return split_part(repo_id_col, lit("/"), lit(2))


def make_repo_id(owner_col: str, name_col: str) -> Column:
    """Return ``owner/name``, or null if either part is null."""
    return concat(owner_col, lit("/"), name_col)
