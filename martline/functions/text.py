"""Text normalisation and masking."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martline.functions.dates import as_column


def trim_spaces(c) -> Column:
    """Remove leading and trailing U+0020 only; tabs and other blanks stay."""
    return F.trim(as_column(c))


def email_domain(email="email") -> Column:
    """Text between the first and second '@'; NULL when there is no '@'."""
    return F.get(F.split(as_column(email), "@"), 1)


def digits_only(phone="phone") -> Column:
    return F.regexp_replace(as_column(phone), "[^0-9]", "")


def normalized_address(address="address") -> Column:
    return F.lower(trim_spaces(address))


def full_name(first="first_name", last="last_name") -> Column:
    """First and last name joined by one space, skipping NULL parts ('' if both NULL)."""
    return F.concat_ws(" ", as_column(first), as_column(last))


def mask_letters(c) -> Column:
    """Upper-case letters → 'X', lower-case → 'x', digits → 'n'; the rest unchanged."""
    return F.mask(as_column(c), F.lit("X"), F.lit("x"), F.lit("n"), F.lit(None).cast("string"))


def mask_email(c) -> Column:
    """Mask the local part (before the first '@') and keep the domain part."""
    e = as_column(c)
    at = F.instr(e, "@")
    return F.when(at == 0, mask_letters(e)).otherwise(
        F.concat(mask_letters(F.substring(e, F.lit(1), at - 1)), F.substring(e, at, F.length(e)))
    )


def pseudonym(c, salt: str) -> Column:
    """Stable pseudonym: equal inputs map to equal outputs, others (practically) never collide."""
    return F.when(
        as_column(c).isNotNull(),
        F.concat(F.lit("anon-"), F.sha2(F.concat(F.lit(salt), as_column(c)), 256)),
    )
