"""Text expressions for names and email addresses."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, lower, nullif, split, trim


def email_domain(email: Column | str) -> Column:
    """Return the text between the first '@' and the next one or the end; null without an '@'."""
    return get(split(email, "@", 3), 1)


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Concatenate first and last name with a space; null if either is null."""
    return concat(first_name, lit(" "), last_name)


def normalize_text(text: Column | str) -> Column:
    """Trim and lowercase the text; null if the result is empty."""
    return nullif(lower(trim(text)), lit(""))


def quoted(name: str) -> str:
    """Quote a column name that may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"
