"""A copy of the tickets without personal data, for analysts and developers.

Tokens are keyed hashes (HMAC-SHA-256).  A plain hash would not do: there are few
enough document numbers to hash them all and look the tokens up.  The key enters
the tasks inside the pickled function.  As a literal of a built-in expression it
would show in query plans, and so in logs.
"""

from __future__ import annotations

import hmac

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skyledger.plans.journeys import NO_DOCUMENT
from skyledger.sources.sinks import read_back, replace_table

PERSONAL = ("passenger_id", "passenger_name", "contact_data")


def tokeniser(secret: str, column: str):
    """A column function that gives each text its token, 64 hexadecimal digits; NULL stays NULL.

    Every column has a key of its own, so a text in two columns has two tokens.
    """
    key = hmac.digest(secret.encode(), column.encode(), "sha256")

    def tokens(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: hmac.digest(key, t.encode(), "sha256").hex(), na_action="ignore")

    return F.pandas_udf(tokens, StringType())


def mask_tickets(tickets: DataFrame, secret: str) -> DataFrame:
    """Tickets with a token for each passenger's document number, name and contact data.

    Equal texts get equal tokens, in every run with the same ``secret``, and
    different texts different ones, so counts of passengers stay the same.  The
    placeholder for missing documents names nobody and stays.  Columns other than
    the five of a ticket are left out, as they might hold personal data, too.
    """
    if not secret:
        raise ValueError("masking needs a secret")
    masked = {c: tokeniser(secret, c)(F.col(c)) for c in PERSONAL}
    masked["passenger_id"] = F.when(F.col("passenger_id") == NO_DOCUMENT, F.lit(NO_DOCUMENT)).otherwise(masked["passenger_id"])
    return tickets.select("ticket_no", "book_ref", *(masked[c].alias(c) for c in PERSONAL))


def mask_personal_data(tickets: DataFrame, target: str, secret: str) -> DataFrame:
    """Replace the table ``target`` with the masked tickets and return it read back."""
    replace_table(mask_tickets(tickets, secret), target)
    return read_back(tickets.sparkSession, target)
